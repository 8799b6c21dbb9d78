"""Locating the input tables of the jobs inside a tables folder, and preparing the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.json import use_json_settings
from tallyloom.sources.dump import read_dump_table
from tallyloom.sources.offsets import read_offset_commits
from tallyloom.sources.topics import read_topic_archive, spread_for_parsing

# The two archived issue topics, the JSON-lines backfill and the offset commit history.
FEED_TABLES = ("issue_feed_a", "issue_feed_b")
DUMP_TABLE = "issue_dump"
OFFSETS_TABLE = "consumer_offsets"

# The consumer group whose committed positions a restarted job resumes from.
COUNTING_GROUP = "issue-counts"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed_paths(tables_dir: str) -> list[str]:
    """The archives of both issue topics in a tables folder."""
    return [table_path(tables_dir, name) for name in FEED_TABLES]


def feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both issue topics merged (UNION ALL), with the session set up for payload parsing."""
    use_json_settings(spark)
    return read_topic_archive(spark, feed_paths(tables_dir))


def feeds_for_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics merged, spread over the cores when the input has too few splits."""
    return spread_for_parsing(feeds(spark, tables_dir))


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the JSON-lines backfill, spread over the cores when the table has too few splits."""
    use_json_settings(spark)
    return spread_for_parsing(read_dump_table(spark, table_path(tables_dir, DUMP_TABLE)), ["path", "line_no"])


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer-offset commit history of a tables folder."""
    return read_offset_commits(spark, table_path(tables_dir, OFFSETS_TABLE))

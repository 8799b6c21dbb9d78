"""Consumer offset commit history: one row per committed position of a group in a partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFSET_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """The offset commit history of the consumer groups."""
    return spark.read.parquet(path).select(*OFFSET_COLUMNS)

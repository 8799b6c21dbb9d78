"""Batch jobs over the issues and comments that the feeds tell of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import envelope as E
from tallyloom.operators import messages as M
from tallyloom.operators import search, tracker, trends
from tallyloom.operators.tokens import WORD, metric_tokens
from tallyloom.plans.batch import MAX_BROADCAST_REPEATS
from tallyloom.plans.tables import feeds_for_parsing
from tallyloom.sources.topics import LINEAGE
from tallyloom.streaming.sinks import run_folder


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every issue and comment, computed from all messages."""
    return tracker.latest_versions(tracker.tracker_versions(feeds_for_parsing(spark, tables_dir)))


def issue_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, issue, occurrences, issues, weight): the stored word index over all issues."""
    folder = run_folder(spark, "issue_search_index")
    postings = search.issue_words(current_versions(spark, tables_dir)).checkpoint(eager=True)
    search.write_index(search.weighted(postings), folder)
    return search.read_index(spark, folder).select(*search.INDEX_COLUMNS)


def commenter_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: comments, issues commented on, and the times of the first and last comment."""
    return tracker.commenter_profiles(current_versions(spark, tables_dir))


def first_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue: its first answer by someone else, or nulls while there is none."""
    return tracker.first_responses(current_versions(spark, tables_dir))


def open_issues_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: open issues, and how many were opened, closed and reopened."""
    versions = tracker.versions_by_time(tracker.tracker_versions(feeds_for_parsing(spark, tables_dir)))
    return tracker.open_issues_by_day(tracker.version_history(versions.where(F.col("kind") == tracker.ISSUE)))


def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The words that rose most in each week, each stored record counted once."""
    raw = feeds_for_parsing(spark, tables_dir)
    dated = E.require_valid_keys(raw).withColumn("week", trends.week_of(F.col("timestamp")))
    tagged = M.with_copies(dated, M.repeated_records(raw), MAX_BROADCAST_REPEATS)
    if tagged is None:  # too many repeats to send around: drop the copies by a shuffle of the texts
        texts = E.message_texts(dated, keep=[*LINEAGE, "week"]).dropDuplicates(LINEAGE).withColumn("copies", F.lit(1))
    else:
        texts = E.message_texts(tagged, keep=["week", "copies"])
    tokens = metric_tokens(texts, keep=["week", "copies"], metrics=(WORD,)).where(F.col("token") != "")
    seen = tokens.groupBy("week", F.col("token").alias("word"), "copies").agg(F.count(F.lit(1)).alias("seen"))
    weekly = seen.groupBy("week", "word").agg(F.sum(F.expr("seen div copies")).alias("count"))
    return trends.rising_words(weekly.checkpoint(eager=True), k)

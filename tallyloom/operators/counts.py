"""Counting operators: all-time token totals, rankings, summaries and sketches.

Totals are plain ``groupBy(...).count()``: Spark counts partially in every task before the
shuffle, so a hot word or a bot commenter costs one row per task, not one per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.tokens import COMMENTER, WORD, metric_tokens


def dual_counts(texts: DataFrame) -> DataFrame:
    """(metric, token, count) for both metrics from one pass over the message texts."""
    return metric_tokens(texts).groupBy("metric", "token").agg(F.count(F.lit(1)).alias("count"))


def dual_counts_once_per_record(texts: DataFrame) -> DataFrame:
    """(metric, token, count) counting each record once, from texts with a ``copies``
    column (how many rows hold that record; copies are identical rows).

    Each token of a record with c copies is seen c times, so counts are grouped by
    ``copies`` first and divided exactly before they are summed.
    """
    tokens = metric_tokens(texts, keep=["copies"])
    per_level = tokens.groupBy("metric", "token", "copies").agg(F.count(F.lit(1)).alias("seen"))
    return per_level.groupBy("metric", "token").agg(F.sum(F.expr("seen div copies")).cast("bigint").alias("count"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count): all-time occurrences of every word of the body texts."""
    tokens = metric_tokens(texts, metrics=(WORD,))
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def commenter_counts(texts: DataFrame) -> DataFrame:
    """(commenter, count): all-time occurrences of every commenter-name token."""
    tokens = metric_tokens(texts, metrics=(COMMENTER,))
    return tokens.groupBy(F.col("token").alias("commenter")).agg(F.count(F.lit(1)).alias("count"))


def counts_per_topic(texts: DataFrame, metric: str, name: str) -> DataFrame:
    """(topic, token, count) for one metric, kept apart per input topic."""
    tokens = metric_tokens(texts, keep=["topic"], metrics=(metric,))
    return tokens.groupBy("topic", F.col("token").alias(name)).agg(F.count(F.lit(1)).alias("count"))


def drop_empty_tokens(dual: DataFrame) -> DataFrame:
    """The totals without the empty token; tokens of white space or punctuation stay."""
    return dual.where(F.col("token") != "")


def add_counts(*totals: DataFrame) -> DataFrame:
    """Sum several (metric, token, count) tables key by key; a missing side counts 0."""
    stacked = totals[0]
    for table in totals[1:]:
        stacked = stacked.unionByName(table)
    return stacked.groupBy("metric", "token").agg(F.sum("count").cast("bigint").alias("count"))


def ranked(counts: DataFrame, token: str, k: int) -> DataFrame:
    """The ``k`` largest counts, ties by token in code-point order, with a 1-based rank.

    The limit runs as a per-task top-k merged once, so only ``k`` rows per task move; the
    rank is then numbered over those ``k`` rows in a single partition.
    """
    order = [F.desc("count"), F.asc(token)]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_summary(dual: DataFrame) -> DataFrame:
    """Per metric: distinct tokens, occurrences, empty-token occurrences and the top count."""
    return dual.groupBy("metric").agg(
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.sum("count").cast("bigint").alias("occurrences"),
        F.coalesce(F.sum(F.when(F.col("token") == "", F.col("count"))), F.lit(0)).cast("bigint").alias("empty_occurrences"),
        F.max("count").alias("top_count"),
    )


def approx_distinct_tokens(tokens: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per metric, a HyperLogLog++ estimate of the distinct tokens.

    Each task keeps one small sketch per metric and only sketches are shuffled.
    """
    return tokens.groupBy("metric").agg(
        F.approx_count_distinct("token", rsd=relative_error).cast("bigint").alias("estimate")
    )


def frequent_tokens(tokens: DataFrame, support: float, error: float) -> DataFrame:
    """Heavy hitters with bounded error, without a total for every token.

    Returns (token, estimate) containing every token with count >= ``support`` * N and none
    below (``support`` - ``error``) * N, each estimate within ``error`` * N of the truth.
    Every task keeps one sketch of ``8 / error`` counters; sketches are merged, and N comes
    from the same aggregation.  Tokens whose estimate reaches (``support`` - ``error / 2``) * N
    are reported.
    """
    counters = math.ceil(8 / error)
    most = math.ceil(1 / (support - error)) + 1  # no more tokens can be that frequent
    top = F.expr(f"approx_top_k(token, {most}, {counters})")
    found = tokens.agg(top.alias("top"), F.count("token").alias("n"))
    rows = found.select("n", F.explode("top").alias("row"))
    return rows.where(F.col("row.count") >= F.lit(support - error / 2) * F.col("n")).select(
        F.col("row.item").alias("token"), F.col("row.count").cast("bigint").alias("estimate")
    )

"""The update stream of running totals, computed in batch from record time.

A streaming count publishes, after each micro-batch, the new total of every key that
batch changed.  Taking one micro-batch per UTC day of record time gives a reproducible
version of that stream for backfills and audits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.envelope import message_texts, require_valid_keys
from tallyloom.operators.tokens import METRICS, metric_tokens

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY).cast("int"))


def daily_counts(messages: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """(batch_day, metric, token, count): occurrences added by each day's messages."""
    dated = require_valid_keys(messages).withColumn("batch_day", utc_date(F.col("timestamp")))
    texts = message_texts(dated, keep=["batch_day"])
    tokens = metric_tokens(texts, keep=["batch_day"], metrics=metrics)
    return tokens.groupBy("batch_day", "metric", "token").agg(F.count(F.lit(1)).alias("count"))


def running_totals(daily: DataFrame) -> DataFrame:
    """(batch_day, metric, token, total): the new total of every key changed that day.

    The window is partitioned by key, and each key holds at most one row per day, so
    even the hottest word sorts only a few hundred rows.
    """
    so_far = Window.partitionBy("metric", "token").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("batch_day", "metric", "token", F.sum("count").over(so_far).cast("bigint").alias("total"))


def update_audit(daily: DataFrame) -> DataFrame:
    """Per (batch_day, metric): keys updated and occurrences added."""
    return daily.groupBy("batch_day", "metric").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )


def batch_ids(updates: DataFrame, day_column: str = "batch_day") -> DataFrame:
    """Number the day batches 0, 1, 2, ... in date order, as a stream numbers micro-batches.

    Only the distinct days are ranked (a few hundred rows) and joined back by day.
    """
    days = updates.select(day_column).distinct()
    numbered = days.select(day_column, (F.row_number().over(Window.orderBy(day_column)) - 1).cast("long").alias("batch_id"))
    return updates.join(F.broadcast(numbered), day_column)

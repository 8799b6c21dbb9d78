"""Words whose use rose from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.updates import utc_date


def week_of(timestamp: Column) -> Column:
    """The Monday, in UTC, of the week in which a time lies."""
    return F.next_day(F.date_sub(utc_date(timestamp), 7), "Mon")


def rising_words(weekly: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that rose most in each week against the week before, ranked.

    ``weekly`` is (week, word, count).  Two weeks are compared by the log-likelihood ratio of the
    word's shares, which favours rises that chance explains badly, and of those only words whose
    share grew.  A week after one without words has no rows.
    """
    after = weekly.select(F.date_add("week", 7).alias("week"), "word", F.lit(0).cast("long").alias("count"), F.col("count").alias("previous"))
    pairs = weekly.withColumn("previous", F.lit(0).cast("long")).unionByName(after)
    words = pairs.groupBy("week", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    totals = pairs.groupBy("week").agg(F.sum("count").alias("a"), F.sum("previous").alias("b"))  # one row for each week
    count, previous, a, b = (F.col(name).cast("double") for name in ("count", "previous", "a", "b"))
    risen = words.join(F.broadcast(totals), "week").where((F.col("b") > 0) & (F.col("count") > 0) & (count / a > previous / b))
    share = (count + previous) / (a + b)
    term = lambda n, size: F.when(n == 0, F.lit(0.0)).otherwise(n * F.ln(n / (size * share)))
    scored = risen.select("week", "word", "count", "previous", (2 * (term(count, a) + term(previous, b))).alias("score"))
    best = Window.partitionBy("week").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("week", F.col("rank").cast("int"), "word", "count", "previous", "score")

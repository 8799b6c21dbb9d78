"""Approximate answers checked against exact counts: distinct tokens and heavy hitters."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyloom.operators.counts import frequent_tokens
from tallyloom.plans import batch


def exact(spark, folder):
    return Counter({(r.metric, r.token): r["count"] for r in batch.dual_count_job(spark, folder).collect()})


def test_distinct_estimate_within_five_percent(spark, medium):
    counts = exact(spark, medium)
    for row in batch.approx_distinct_tokens(spark, medium).collect():
        truth = sum(1 for (m, _) in counts if m == row.metric)
        assert abs(row.estimate - truth) <= 0.05 * truth


def test_frequent_words_bounds(spark, medium):
    words = {t: c for (m, t), c in exact(spark, medium).items() if m == "word"}
    n = sum(words.values())
    got = {r.word: r.estimate for r in batch.approx_frequent_words(spark, medium).collect()}
    for word, count in words.items():
        if count >= 0.001 * n:
            assert word in got
    for word, estimate in got.items():
        assert words[word] >= 0.0005 * n
        assert abs(estimate - words[word]) <= 0.0005 * n


def test_frequent_tokens_with_tight_capacity(spark):
    # Made-up skewed tokens: one hot token, a few warm ones, a long tail, split over tasks.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(10) for _ in range(200)] + [(f"tail{i}",) for i in range(5000)]
    tokens = spark.createDataFrame(rows, "token string").repartition(7)
    n = len(rows)
    got = {r.token: r.estimate for r in frequent_tokens(tokens, support=0.02, error=0.01).collect()}
    truth = Counter(t for (t,) in rows)
    for token, count in truth.items():
        if count >= 0.02 * n:
            assert token in got
    for token, estimate in got.items():
        assert truth[token] >= 0.01 * n
        assert abs(estimate - truth[token]) <= 0.01 * n
    assert tokens.where(F.col("token") == "hot").count() == 3000

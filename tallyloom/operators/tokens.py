"""Token operators: split the per-message texts into word and commenter-name tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import name_core, names_of, word_core, words_of

WORD = "word"
COMMENTER = "commenter"
METRICS = (WORD, COMMENTER)


def token_cores(texts: DataFrame, keep: list[str], metrics=METRICS) -> DataFrame:
    """The texts of the chosen metrics with their lower-cased, trailing-separator-free
    cores, computed once in a projection of their own so the tokenizers that test and
    split them read columns."""
    columns = []
    if WORD in metrics:
        columns += [F.col("body_text"), word_core(F.col("body_text")).alias("body_core")]
    if COMMENTER in metrics:
        columns += [F.col("commenter_text"), name_core(F.col("commenter_text")).alias("names_core")]
    return texts.select(*keep, *columns)


def _words() -> Column:
    return words_of(F.col("body_text"), F.col("body_core"))


def _names() -> Column:
    return names_of(F.col("commenter_text"), F.col("names_core"))


def word_tokens(texts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` and ``word``."""
    cores = token_cores(texts, keep, (WORD,))
    return cores.select(*keep, F.posexplode(_words()).alias("pos", "word"))


def commenter_tokens(texts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per commenter-name token: ``keep`` columns, ``pos`` and ``commenter``."""
    cores = token_cores(texts, keep, (COMMENTER,))
    return cores.select(*keep, F.posexplode(_names()).alias("pos", "commenter"))


def metric_token_arrays(texts: DataFrame, keep: list[str], metrics=METRICS, more: Sequence[Column] = ()) -> DataFrame:
    """The chosen metrics of each message as rows of (``keep``..., metric, tokens ARRAY).

    With both metrics one input row gives two rows, so a single scan and parse feeds
    both; a single metric never tokenizes the other text.  ``more`` are further (metric, tokens)
    structs, made from the ``keep`` columns.
    """
    arrays = {
        WORD: F.struct(F.lit(WORD).alias("metric"), _words().alias("tokens")),
        COMMENTER: F.struct(F.lit(COMMENTER).alias("metric"), _names().alias("tokens")),
    }
    cores = token_cores(texts, keep, metrics)
    return cores.select(*keep, F.inline(F.array(*[arrays[m] for m in METRICS if m in metrics], *more)))


def metric_tokens(texts: DataFrame, keep: list[str] | None = None, metrics=METRICS, more: Sequence[Column] = ()) -> DataFrame:
    """One row per token of the chosen metrics: (``keep``..., metric, token)."""
    keep = list(keep or [])
    arrays = metric_token_arrays(texts, keep, tuple(metrics), more)
    return arrays.select(*keep, "metric", F.explode("tokens").alias("token"))

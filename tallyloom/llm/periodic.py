"""Periodic runs: stretches where a few words come round again and again.

A run of period ``p`` holds each of its words every ``p`` words, so a word that is rare in a stretch
of text cannot be part of a run there.  Such words split a text into segments, and the segments
again, until every word left is frequent in its own segment.  Only these segments are searched for
equal words at a distance.  Texts are searched many at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

RUN_REPEATS = 4
RUN_WORDS = 6
CHARS_AT_ONCE = 4_000_000
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
RUN = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]


def split_by_frequency(words: np.ndarray, segment: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and lengths of the segments in which every word is frequent enough for a run.

    ``words`` are numbers, and ``segment`` numbers the texts that they come from, in order.
    """
    at, span = np.arange(len(words)), int(words.max(initial=0)) + 1
    while len(at):
        _, word, count = np.unique(segment * span + words[at], return_inverse=True, return_counts=True)
        frequent = count[word] >= RUN_REPEATS
        split = np.zeros(int(segment[-1]) + 1, bool)
        split[segment[~frequent]] = True
        whole = ~split[segment]
        starts = np.flatnonzero(whole & np.r_[True, np.diff(segment) != 0])
        yield at[starts], np.bincount(segment)[segment[starts]]
        parts = frequent & ~whole
        at, segment = at[parts], segment[parts]
        segment = np.cumsum(np.r_[False, (np.diff(at) != 1) | (np.diff(segment) != 0)][: len(at)])
        enough = np.bincount(segment)[segment] >= RUN_WORDS
        at, segment = at[enough], segment[enough]


def _equal_stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """Bounds of the positions around ``at`` whose words come again ``lag`` words later."""
    low, size = at, 32
    while low:
        begin = max(0, low - size)
        differ = np.flatnonzero(words[begin:low] != words[begin + lag : low + lag])
        if len(differ):
            low = begin + int(differ[-1]) + 1
            break
        low, size = begin, 2 * size
    high, size, end = at, 32, len(words) - lag
    while high < end:
        stop = min(end, high + size)
        differ = np.flatnonzero(words[high:stop] != words[high + lag : stop + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, size = stop, 2 * size
    return low, high


def scan_lags(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in segments that share no word numbers, longest first.

    A run has four periods at least, so every ``lag``-th word is equal four times in a row within
    it; the rest is compared only around such places.  Inside a known run whose period divides the
    lag they would find that run again.
    """
    runs, wide, ends = [], [], np.cumsum(sizes)
    for lag in range(1, int(sizes[0]) // RUN_REPEATS + 1 if len(sizes) else 0):
        least = max(RUN_WORDS, RUN_REPEATS * lag)
        every = words[: ends[np.searchsorted(-sizes, -least, "right") - 1] : lag]
        same = every[1:] == every[:-1]
        same = same[: -2 or None] & same[1:-1] & same[2:] if len(same) > 2 else same[:0]
        wide = [run for run in wide if run[1] > lag]
        for start, length, period in wide:
            if lag % period == 0:
                same[-(-start // lag) : -(-(start + length) // lag) - 1] = False
        places, i = (np.flatnonzero(same) * lag).tolist(), 0
        while i < len(places):
            low, high = _equal_stretch(words, places[i], lag)
            if high + lag - low >= least:
                runs.append((low, high + lag - low, lag))
                wide.append(runs[-1])
            i = max(i + 1, bisect_left(places, high))
    return runs


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of many texts, given the numbers of their words one text after the other.

    Two results: the text of each run, and rows of (start in all words, length, period), both
    in the order of text, start and period.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    parts = list(split_by_frequency(words, text))
    starts, lengths = (np.concatenate([part[i] for part in parts] or [np.zeros(0, np.int64)]) for i in (0, 1))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    segment = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(segment)) + (starts - before)[segment]
    found = np.array(scan_lags(segment * (int(words.max(initial=0)) + 1) + words[at], lengths), np.int64).reshape(-1, 3)
    found[:, 0] = at[found[:, 0]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return text[found[:, 0]], found


def _described(texts: pa.Array) -> pa.Array:
    """Number of words, runs, and what is left without the repeats, for each text."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words = split.flatten()
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    words = words.filter(real)
    bounds = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][np.r_[0, np.cumsum(pc.list_value_length(split))]]
    sizes = np.diff(bounds)
    text, runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
    # Everything after the first period of a run is a repeat.
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    left = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][bounds].astype(np.int32), words.filter(pa.array(kept)))
    runs[:, 0] -= bounds[text]
    rows = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=RUN)
    lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32), rows)
    return pa.StructArray.from_arrays([pa.array(sizes), lists, pc.binary_join(left, " ")], ["n_words", "runs", "collapsed"])


def _with_runs(batches: Iterator[pa.RecordBatch], chars_at_once: int) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, a text, gives way to what is found in it."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        blocks = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // chars_at_once
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(cuts):
            rows = batch.slice(start, end - start)
            columns = [*rows.columns[:-1], _described(rows.columns[-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def find_periodic_runs(documents: DataFrame, text: str = "text", name: str = "periodic", chars_at_once: int = CHARS_AT_ONCE) -> DataFrame:
    """``documents`` with a struct column ``name`` that tells where words repeat periodically.

    Its fields are ``n_words``, ``runs`` as (start, length, period) in words, by start and period,
    and ``collapsed``: the words joined by one space, without those after the first period of any
    run.  A run has its smallest period, at least four periods and six words, and no neighbouring
    word extends it.  Null and empty texts have no words and an empty ``collapsed``.  An existing
    column ``name`` is replaced; rows and their other columns stay as they are.
    """
    others = documents.drop(name)
    rows = others.select("*", documents[text].cast("string").alias(name))
    return rows.mapInArrow(partial(_with_runs, chars_at_once=chars_at_once), StructType(others.schema.fields).add(name, DataType.fromDDL(FOUND)))

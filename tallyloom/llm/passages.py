"""Windows of text that also start earlier in the corpus, found without sorting all of it.

A text is a sequence of units (bytes or words) and a window is ``width`` of them in a row.

1. Each window has an anchor: the least hash of the short grams inside it.  Equal windows have
   equal anchors, and neighbouring windows mostly share one, so they are handled as runs.
2. Runs meet by anchor.  A run whose whole stretch of text occurred before is repeated as it is.
   Only runs that share an anchor but differ in their text need a closer look.
3. Those stretches are fetched and their suffixes are put into classes of equal windows by the
   method that the caller names.
4. The repeated intervals of a document are applied to its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import stored

CHUNK = 1 << 20  # units hashed at once
BASE = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Rule:
    """What is compared, and which windows count as repeated.

    ``encode`` turns a text into units of 64 bits.  ``classes`` takes units, window starts and the
    width, and gives equal numbers to equal windows.  With ``within_document``, an earlier start in
    the same document counts too.
    """

    width: int
    gram: int
    encode: Callable[[str | None], np.ndarray]
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    within_document: bool


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


FORWARD, BACKWARD = _powers(BASE, 2 * CHUNK), _powers(pow(BASE, -1, 1 << 64), 2 * CHUNK)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def _runs(units: np.ndarray, ends: np.ndarray, rule: Rule) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (anchor, hash of the stretch, first window, windows).

    ``ends`` gives for each unit where its document ends; no run crosses that.
    """
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * FORWARD[: len(units)], out=sums[1:])
    grams = _mixed((sums[rule.gram :] - sums[: -rule.gram]) * BACKWARD[: len(units) - rule.gram + 1])
    anchors = _least(grams, rule.width - rule.gram + 1)
    valid = ends[: len(anchors)] >= np.arange(len(anchors)) + rule.width
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (ends[1 : len(anchors)] != ends[: len(anchors) - 1]) | (valid[1:] != valid[:-1])
    # The first gram with the least hash is left behind, so equal windows never share a run.
    change[1:] |= grams[: len(anchors) - 1] == anchors[:-1]
    first = np.flatnonzero(change)
    count = np.diff(np.r_[first, len(anchors)])
    first, count = first[valid[first]], count[valid[first]]
    stretch = _mixed((sums[first + count - 1 + rule.width] - sums[first]) * BACKWARD[first]) + count.astype(np.uint64)
    return anchors[first].view(np.int64), stretch.view(np.int64), first, count


def _not_first(leader: np.ndarray, doc: np.ndarray, rule: Rule) -> np.ndarray:
    """Which members of sorted groups repeat the group's leader."""
    later = np.arange(len(leader)) != leader
    return later & (doc != doc[leader]) if not rule.within_document else later


def leaders(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by these keys, the index of the first row with the same keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Intervals joined where they touch or overlap within a row."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    new = np.ones(len(row), bool)
    if len(row):
        first = leaders(row)
        rank = np.cumsum(first == np.arange(len(row)))  # keeps the running maximum inside a row
        span = int(end.max()) + 1
        reach = np.maximum.accumulate(end + rank * span) - rank * span
        new[1:] = (row[1:] != row[:-1]) | (start[1:] > reach[:-1])
        heads = np.flatnonzero(new)
        return row[heads], start[heads], reach[np.r_[heads[1:], len(row)] - 1]
    return row, start, end


RUN = ["anchor", "stretch", "doc", "row", "start", "windows"]
REPEAT = ["row", "start", "windows"]


def _batch(names: list[str], columns: list, nulls: dict[str, np.ndarray] | None = None) -> pa.RecordBatch:
    arrays = [pa.array(x, pa.int64(), mask=(nulls or {}).get(name)) for name, x in zip(names, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def _find_runs(rule: Rule):
    """Batches of (doc, row, text) to runs; repeats within a chunk come out as intervals already.

    An interval has a null ``stretch``.  This combines copies before the shuffle.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, np.ndarray]]]:
        chunk, size = [], 0
        for batch in batches:
            for doc, row, text in zip(batch.column("doc").to_pylist(), batch.column("row").to_pylist(), batch.column("text"), strict=True):
                units = rule.encode(text.as_py())
                for at in range(0, max(1, len(units) - rule.width + 1), CHUNK):
                    piece = units[at : at + CHUNK + rule.width - 1]
                    if len(piece) >= rule.width:
                        chunk.append((doc, row, at, piece))
                        size += len(piece)
                    if size >= CHUNK // 2:
                        yield chunk
                        chunk, size = [], 0
        if chunk:
            yield chunk

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sizes = np.array([len(x[3]) for x in chunk])
            ends = np.cumsum(sizes)
            anchor, stretch, first, windows = _runs(np.concatenate([x[3] for x in chunk]), np.repeat(ends, sizes), rule)
            piece = np.searchsorted(ends, first, "right")
            doc, row, at = (np.array([x[i] for x in chunk], np.int64)[piece] for i in range(3))
            start = first - (ends - sizes)[piece] + at
            order = np.lexsort((start, row, doc, stretch, anchor))
            rows = [x[order] for x in (anchor, stretch, doc, row, start, windows)]
            again = _not_first(leaders(rows[0], rows[1]), rows[2], rule)
            yield _batch(RUN, [x[~again] for x in rows])
            row, start, end = merged(rows[3][again], rows[4][again], (rows[4] + rows[5])[again])
            yield _batch(RUN, [_mixed(row.view(np.uint64)).view(np.int64), row, row, row, start, end - start], {"stretch": np.ones(len(row), bool)})

    return find


def _compare_runs(rule: Rule):
    """Runs sorted by anchor, stretch and place to (row, start, windows, anchor).

    A null anchor marks a repeated interval, any other a run that needs a closer look.  Only the
    leaders of the last stretch are carried from batch to batch.
    """
    names = [*REPEAT, "anchor"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, told = [np.empty(0, np.int64)] * len(RUN), np.empty(0, bool)

        def step(new: list[np.ndarray], last: bool) -> pa.RecordBatch:
            nonlocal kept, told
            anchor, stretch, doc, row, start, windows = rows = [np.concatenate(x) for x in zip(kept, new, strict=True)]
            told = np.r_[told, np.zeros(len(new[0]), bool)]
            group, leader = leaders(anchor), leaders(anchor, stretch)
            again = _not_first(leader, doc, rule)
            several = np.zeros(len(anchor), bool)
            np.logical_or.at(several, group, (leader != group) | told)
            ask = several[group] & ~again & ~told
            out = again | ask
            carried = np.zeros(len(anchor), bool) if last or not len(anchor) else (leader == leader[-1]) & ~again
            told = (told | ask)[carried]
            kept = [x[carried] for x in rows]
            return _batch(names, [x[out] for x in (row, start, windows, anchor)], {"anchor": again[out]})

        for batch in batches:
            done = np.asarray(batch.column("stretch").is_null())
            rows = [batch.column(name).fill_null(0).to_numpy() for name in RUN]
            yield _batch(names, [x[done] for x in (*rows[3:], rows[0])], {"anchor": np.ones(done.sum(), bool)})
            yield step([x[~done] for x in rows], last=False)
        yield step([np.empty(0, np.int64)] * len(RUN), last=True)

    return compare


def _fetch(rule: Rule):
    """Batches of (doc, row, text, asked) to the stretches of units of the runs asked for."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[], [], [], [], []]
            for doc, row, text, asked in zip(*map(batch.column, ("doc", "row", "text", "asked")), strict=True):
                if runs := asked.as_py():
                    units = rule.encode(text.as_py())
                    for run in runs:
                        stretch = units[run["start"] : run["start"] + run["windows"] - 1 + rule.width]
                        for column, x in zip(rows, (run["anchor"], doc.as_py(), row.as_py(), run["start"], stretch.tobytes()), strict=True):
                            column.append(x)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds, strict=True)], ["anchor", "doc", "row", "start", "units"])

    return fetch


def _classify(rule: Rule):
    """Stretches, sorted by anchor, to the repeated intervals (row, start, windows) among them."""

    def repeated(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        units = np.frombuffer(b"".join([x[3] for x in rows]), np.uint64)
        sizes = np.array([len(x[3]) // 8 for x in rows], np.int64)
        counts, ends = sizes - rule.width + 1, np.cumsum(sizes)
        stretch = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
        label = rule.classes(units, (ends - sizes)[stretch] + within, rule.width)
        doc, row, start = (np.array([x[i] for x in rows], np.int64)[stretch] for i in range(3))
        start = start + within
        order = np.lexsort((start, row, doc, label))
        again = _not_first(leaders(label[order]), doc[order], rule)
        row, start = row[order][again], start[order][again]
        row, start, end = merged(row, start, start + 1)
        return _batch(REPEAT, [row, start, end - start])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, doc, row, start, units in zip(*[batch.column(i).to_pylist() for i in range(5)], strict=True):
                if size >= CHUNK and anchor != last:
                    yield repeated(rows)
                    rows, size = [], 0
                rows.append((doc, row, start, units))
                size += len(units) // 8
                last = anchor
        if rows:
            yield repeated(rows)

    return classify


def with_repeats(documents: DataFrame, rule: Rule, doc_id: str, text: str, job: str) -> DataFrame:
    """(doc_id, text, repeats): each document with its repeated intervals of units.

    ``repeats`` is an array of (start, end), sorted and disjoint, or null.  Ids are integers and
    give the order of documents, null ids last.  Rows that share an id, or have none, are ordered
    by a row number, and each has its own intervals.
    """
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc")
    numbered = documents.select(F.col(doc_id).alias("id"), doc, F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    own = stored(numbered, f"{job}_texts", "zstd")  # a row number must not change between the steps
    runs = own.select("doc", "row", "text").mapInArrow(_find_runs(rule), ", ".join(f"{name} long" for name in RUN))
    met = runs.repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc", "row", "start")
    found = stored(met.mapInArrow(_compare_runs(rule), "row long, start long, windows long, anchor long"), job)

    by_row = own.repartition("row")  # the texts are shuffled once and used twice
    asked = found.where("anchor is not null").groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("asked"))
    stretches = by_row.join(asked, "row", "left").select("doc", "row", "text", "asked")
    stretches = stretches.mapInArrow(_fetch(rule), "anchor long, doc long, row long, start long, units binary")
    classified = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_classify(rule), "row long, start long, windows long")

    intervals = found.where("anchor is null").select("row", "start", "windows").unionByName(classified)
    spans = F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") - 1 + rule.width).alias("end"))))
    return by_row.join(intervals.groupBy("row").agg(spans.alias("repeats")), "row", "left").select(F.col("id").alias("doc_id"), "text", "repeats")


def kept_units(n: int, repeats: list[dict[str, int]] | None) -> tuple[np.ndarray, int]:
    """Mask of the units outside all repeats, and the number of maximal removed runs."""
    change = np.zeros(n + 1, np.int64)
    for span in repeats or ():
        change[span["start"]] += 1
        change[span["end"]] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return keep, int(np.count_nonzero(np.diff(np.r_[True, keep].astype(np.int8)) < 0))

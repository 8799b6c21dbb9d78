"""Removal of benchmark text from training documents.

Each batch of training documents is a shard with its own suffix array over words.  Every distinct
window of the benchmark items is looked up in it by binary search, and adjacent hits are joined into
the longest verbatim matches.  Only then are the windows traced to the items that hold them, so text
that many items share costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.llm.columns import free_name, let
from tallyloom.llm.tables import stored

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000  # benchmark text that is sent to the tasks at once
# ASCII letters in lower case, digits and all other bytes of UTF-8 make words.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MATCHES = "array<struct<item_id:{0},item_start:int,start:int,length:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def _keys(ids: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` word ids from each position on, as byte strings that sort like the words' ids."""
    return np.ascontiguousarray(ids[at[:, None] + np.arange(width)].astype(">u4")).view(f"S{4 * width}").ravel()


class TestWindows:
    """All distinct windows of a block of benchmark items, and the places where the items have them.

    Places are positions in all items' words, one item after the other with a gap between them.
    """

    __test__ = False

    def __init__(self, items: list[tuple[object, str | None]], width: int):
        self.width, self.words, self.items = width, {}, [item for item, _ in items]
        ids, place, size, starts, end = [], [], [], [], 0
        for _, text in items:
            words = [self.words.setdefault(word, len(self.words) + 1) for word in words_of(text)]
            own = min(width, len(words))
            for at in range(len(words) - own + 1 if words else 0):
                ids.append(words[at : at + own] + [0] * (width - own))
                place.append(end + at)
                size.append(own)
            starts.append(end)
            end += len(words) + 1
        self.starts, windows = np.array(starts, np.int64), np.array(ids, np.int64).reshape(-1, width)
        low = _keys(windows.ravel(), np.arange(len(windows)) * width, width)
        self.low, first, window = np.unique(low, return_index=True, return_inverse=True)
        order = np.argsort(window, kind="stable")
        self.places = np.array(place, np.int64)[order]
        self.bounds = np.searchsorted(window[order], np.arange(len(first) + 1)).tolist()
        self.size = np.array(size, np.int64)[first]
        past = np.where(np.arange(width) < self.size[:, None], windows[first], 0xFFFFFFFF)
        self.high = _keys(past.ravel(), np.arange(len(past)) * width, width)

    def _places_of(self, window: int) -> np.ndarray:
        return self.places[self.bounds[window] : self.bounds[window + 1]]

    def _longest(self, place: np.ndarray, window: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Longest matches as (place in the documents, length, place in the items), from hits in order.

        A match goes on while some item has all of its windows in a row.
        """
        sizes, begin, last, items = self.size[window].tolist(), 0, -2, self.places[:0]
        for at, own, size in zip(place.tolist(), window.tolist(), sizes, strict=True):
            new = self._places_of(own)
            if size < self.width:  # a whole item
                yield at, size, int(new[0])
                continue
            longer = new[np.isin(new, items + 1, assume_unique=True)] if at == last + 1 else new[:0]
            if not len(longer):
                if len(items):
                    yield begin, last + self.width - begin, int(items[0]) - (last - begin)
                begin, longer = at, new
            last, items = at, longer
        if len(items):
            yield begin, last + self.width - begin, int(items[0]) - (last - begin)

    def search(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Two tables: (document, item, start in the item, start in the document, length) of the longest
        matches, with one item for each, and (document, item) of all items with windows in a document."""
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        starts = np.cumsum(np.r_[0, sizes + 1])[:-1]
        ids = np.zeros(int(sizes.sum()) + len(sizes) + self.width, np.int64)
        get = self.words.get
        for start, words in zip(starts.tolist(), documents, strict=True):
            ids[start : start + len(words)] = [get(word, 0) for word in words]
        # A match lies in a run of words that the benchmark has; other suffixes are not sorted.
        gaps = np.flatnonzero(ids == 0)
        known = np.flatnonzero(ids)
        left = gaps[np.searchsorted(gaps, known)] - known
        suffixes = known[left >= (self.size.min() if len(self.size) else 1)]
        keys = _keys(ids, suffixes, self.width)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        window = np.repeat(np.arange(len(first)), last - first)
        rank = np.arange(len(window)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        place = suffixes[first[window] + rank]
        order = np.argsort(place, kind="stable")
        place, window = place[order], window[order]

        matches = np.array(list(self._longest(place, window)), np.int64).reshape(-1, 3)
        document = np.searchsorted(starts, matches[:, 0], "right") - 1
        item = np.searchsorted(self.starts, matches[:, 2], "right") - 1
        table = np.column_stack([document, item, matches[:, 2] - self.starts[item], matches[:, 0] - starts[document], matches[:, 1]])
        held = np.unique(np.column_stack([np.searchsorted(starts, place, "right") - 1, window]), axis=0)
        at, holders = np.flatnonzero(np.diff(held[:, 0], prepend=-1)).tolist() + [len(held)], [np.zeros((0, 2), np.int64)]
        for a, b in pairwise(at):
            items = np.unique(np.searchsorted(self.starts, np.concatenate([self._places_of(x) for x in held[a:b, 1].tolist()]), "right") - 1)
            holders.append(np.column_stack([np.full(len(items), held[a, 0]), items]))
        return table[np.lexsort((table[:, 3], document))], np.concatenate(holders)


def _matcher(items: list[tuple[object, str | None]], id_type: DataType, width: int):
    """Column function from a text to its number of words and its matches with these items."""
    windows, ids = TestWindows(items, width), to_arrow_type(id_type)
    fields = [pa.field("item_id", ids), *[pa.field(name, pa.int32()) for name in ("item_start", "start", "length")]]
    name = id_type.simpleString()
    ids_of = lambda numbers: pa.array([windows.items[i] for i in numbers.tolist()], ids)

    @F.arrow_udf(f"struct<n_words:int,matches:{MATCHES.format(name)},items:array<{name}>>")
    def match(texts: pa.Array) -> pa.Array:
        documents = [words_of(text.as_py()) for text in texts]
        matches, holders = windows.search(documents)
        bounds = lambda table: pa.array(np.searchsorted(table[:, 0], np.arange(len(documents) + 1)), pa.int32())
        columns = [ids_of(matches[:, 1]), *[pa.array(x, pa.int32()) for x in matches[:, 2:].T]]
        rows = pa.ListArray.from_arrays(bounds(matches), pa.StructArray.from_arrays(columns, fields=fields))
        found = pa.ListArray.from_arrays(bounds(holders), ids_of(holders[:, 1]))
        return pa.StructArray.from_arrays([pa.array(map(len, documents), pa.int32()), rows, found], ["n_words", "matches", "items"])

    return match


def _covered(matches: Column) -> Column:
    """Words in at least one match."""
    spans = F.sort_array(
        F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b")))
    )
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, x: Column) -> Column:
        new = F.greatest(F.lit(0), x["b"] - F.greatest(seen["end"], x["a"]))
        return F.struct(F.greatest(seen["end"], x["b"]).alias("end"), (seen["n"] + new).alias("n"))

    return F.aggregate(spans, zero, add, lambda seen: seen["n"].cast("long"))


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with ``benchmark``, a struct of what they share with benchmark items.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``matches`` (longest
    runs of equal words as (item_id, item_start, start, length), with one item for each) and ``items``
    (the ids of all items with windows in the document, without repeats).  A window is
    ``window_words`` words of an item; an item with fewer is one window.  Null and empty texts have
    no words, on either side.  An existing ``benchmark`` column is replaced.

    The items go to every task in blocks of about ``block_chars`` characters; between blocks the
    documents are stored with the matches found so far.
    """
    items = benchmark.select(F.col(item_id), F.col(item_text)).where(F.col(item_text).isNotNull())
    total = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks, found = max(1, math.ceil(total / block_chars)), free_name(documents, "found")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).collect()
        match = _matcher([tuple(row) for row in rows], items.schema[0].dataType, window_words)
        new = match(F.col(text))
        if block:
            documents = stored(documents, "decontamination")
            earlier = F.col(found)
            joined = lambda x: [F.concat(earlier[name], x[name]).alias(name) for name in ("matches", "items")]
            new = let(new, lambda x: F.struct(x["n_words"].alias("n_words"), *joined(x)))
        documents = documents.withColumn(found, new)
    m = F.col(found)
    hits, ids = _covered(m["matches"]), F.array_distinct(m["items"])
    shared = F.struct(m["n_words"].cast("long").alias("n_words"), hits.alias("n_hit"), m["matches"].alias("matches"), ids.alias("items"))
    return documents.withColumn("benchmark", shared).drop(found)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no window of a benchmark item, with their own columns only."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return benchmark_matches(rows, benchmark, **options).where("benchmark.n_hit = 0").select("row.*")

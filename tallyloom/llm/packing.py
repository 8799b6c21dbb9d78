"""Packing of tokenized documents into training sequences of one length.

Documents are dealt into groups at random, and every group is packed on its own by first-fit
decreasing.  A tournament tree over the bins keeps the largest free space of each subtree at its
top, so the first bin with room is found by walking down once.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.token_store import VISIBLE

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 1 << 15
CACHED_WORDS = 500_000  # in each of two generations
TEXT_BYTES_AT_ONCE = 8 << 20
# Latin letters, a digit, or ASCII punctuation but the apostrophe, which may start a suffix such as 's.
UNITS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")


class WordCache:
    """Token ids of texts, looked up word by word, as little-endian 32-bit numbers.

    The tokenizer drops white space, ignores case, and keeps letters, digits and punctuation apart.
    So a text's ids are those of its words in turn, and a word's are those of its units, which the
    model can merge alone.  Units live in two generations: a full young one becomes the old one,
    whose units return to the young one when they are met again.  This changes no result.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray | list[str]) -> list[memoryview]:
        """Ids of each text; a word that the texts repeat is looked up once."""
        # Special tokens are told apart by case, all else is not.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        distinct = words.flatten().dictionary_encode()
        spelled = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [self._of_word(word) if ids is None else ids for word, ids in zip(spelled, map(self.young.get, spelled), strict=True)]
        _, offsets, ids = pa.array(found, pa.large_binary()).take(distinct.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        joined = memoryview(ids or b"")
        return [joined[start:end] for start, end in pairwise(bounds)]

    def _of_word(self, word: str) -> bytes:
        lowered = word.lower()
        if lowered.isascii() and lowered.isalpha():
            return self._of_unit(lowered)
        units = UNITS.findall(lowered)
        if "<|" in word or sum(map(len, units)) < len(lowered):
            return self._of_unit(word, whole=True)
        return b"".join(map(self._of_unit, units))

    def _of_unit(self, unit: str, whole: bool = False) -> bytes:
        """Ids of a unit, or of a whole word that only the tokenizer can take apart."""
        ids = self.young.get(unit)
        if ids is None:
            ids = self.old.get(unit)
            if ids is None:
                if whole:
                    found = self.tokenizer.encode(unit, add_special_tokens=False).ids
                else:
                    piece = unit if unit.isascii() else unit.encode().decode("latin-1").translate(VISIBLE)
                    found = [token.id for token in self.model.tokenize(piece)]
                ids = array("I", found).tobytes()
            if len(self.young) > CACHED_WORDS:
                self.young, self.old = {}, self.young
            self.young[unit] = ids
        return ids


class BinTree:
    """Tournament tree over bins of equal capacity; a node holds the most free space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room: the bin, and the free space it had."""
        free, at = self.free, 1
        while at < self.leaves:
            at *= 2
            if free[at] < size:
                at += 1
        had, place = free[at], at - self.leaves
        free[at] -= size
        while at > 1:
            at //= 2
            most = max(free[2 * at], free[2 * at + 1])
            if free[at] == most:
                break
            free[at] = most
        return place, had


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that little text is held as words at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES_AT_ONCE)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


_CACHES: dict[int, WordCache] = {}


def _pieces(tokenizer: str, length: int, end_id: int, with_ids: bool):
    """Batches of (doc_id, text) to batches of pieces of at most ``length`` tokens."""
    end, key = np.array([end_id], "<u4").tobytes(), hash(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CACHES:
            _CACHES[key] = WordCache(tokenizer)
        encode = _CACHES[key].encode
        for batch in small_batches(batches):
            rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for row, encoded in enumerate(encode(pc.fill_null(batch.column("text"), ""))):
                encoded = b"".join([encoded, end])
                total = len(encoded) // 4
                for start in range(0, total, length):
                    piece = encoded[4 * start : 4 * (start + length)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *[pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def _packed(length: int):
    """Batches of pieces to the same with ``sequence_id`` and ``offset``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(group: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal first
            pieces = pa.Table.from_batches(group).combine_chunks().to_batches()[0]
            sizes = pieces.column("length").to_numpy()
            order = np.argsort(-sizes, kind="stable")
            tree, places = BinTree(len(sizes), length), np.empty((len(sizes), 2), np.int64)
            places[order] = [tree.place(size) for size in sizes[order].tolist()]
            sequence, offset = places[:, 0] + first, length - places[:, 1]
            first += int(places[:, 0].max()) + 1
            return pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

        group, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                group.append(batch)
                rows += batch.num_rows
            if rows >= GROUP_PIECES:
                yield packed(group)
                group, rows = [], 0
        if group:
            yield packed(group)

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
    seed: int = 17,
) -> DataFrame:
    """One row per piece of a document, with the sequence it lies in and its offset there.

    A document is its token ids and ``end_id``; longer ones are cut every ``length`` tokens.
    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and, on request, ``ids``.  Null and empty texts are packed as ``end_id`` alone, and
    repeated rows each get their pieces.  The same documents are packed alike in whatever order they
    come.  The tokenizer file must be readable by the driver; it
    must have a byte-level model, ignore case, drop white space, and keep letters, single digits and
    punctuation apart.
    """
    tokenizer = Path(tokenizer_file).read_text()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = rows.mapInArrow(_pieces(tokenizer, length, end_id, with_ids), columns)
    # A repeated task must get the same groups, so the order depends on the pieces alone.
    key = F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32")
    dealt = pieces.withColumn("dealt", key).repartition("dealt").sortWithinPartitions("dealt", "doc_id", "start", "ids_crc32").drop("dealt")
    packed = dealt.mapInArrow(_packed(length), columns + ", sequence_id long, offset long")
    return packed.withColumnRenamed("doc_id", doc_id)

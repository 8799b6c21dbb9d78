"""Token ids in binary files, with constant-time access to single documents by key.

A store is a folder:

* ``ids/part-00000.bin``    token ids of documents in key order, little-endian, nothing else
* ``ids/part-00000.sizes``  the number of ids of each of these documents, as 32-bit numbers
* ``index/block-00000.npz`` a minimal perfect hash of some of the keys, with the places of their ids
* ``store.json``            bytes of an id, and number of index blocks

The hash of a key names its index block, and the block's perfect hash gives each of its keys a slot
of its own.  The slot holds a fingerprint, by which keys that are not in the store are told, and the
key's part and offset.  So a document is found with one block and one read, however large the store.
"""

from __future__ import annotations

import io
import json
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.tables import stored

END_ID = 2
TEXTS_AT_ONCE = 64
CACHED_WORDS = 500_000  # in each of two generations
KEYS_PER_BLOCK = 1 << 15
READ_IDS = 1 << 22  # ids that lie this near to each other are read by one task
WORD_START = re.compile(r"(?=[ \n]\S)")
# A line end if any, Latin letters, and punctuation that cannot start a special token.
SIMPLE_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:;=>?@\[-`{|}~]*)")
# Byte-level vocabularies write each byte as a visible character: most as themselves, the others from 256 on.
HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
VISIBLE = {byte: 256 + i for i, byte in enumerate(HIDDEN)}
SPACE = chr(VISIBLE[32])
PLACE = "part long, row long, copies long, offset long, n_ids long"
PLACES = [column.split()[0] for column in PLACE.split(", ")] + ["start"]


class WordCache:
    """Token ids of texts as bytes, looked up word by word.

    A byte-level tokenizer starts a new piece at the last white space before a visible character,
    and keeps letters apart from punctuation.  So a text's ids are those of its words in turn, each
    with the space or line end before it, and those of a word are its letters' and its tail's.
    Caches live in two generations: a full one is kept until the next is full, too.
    """

    def __init__(self, tokenizer: str, code: str):
        self.tokenizer, self.code = Tokenizer.from_str(tokenizer), code
        self.model = self.tokenizer.model
        self.words: list[dict[str, bytes]] = [{}, {}]
        self.letters: list[dict[str, bytes]] = [{}, {}]
        self.tails: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """A word is cached without the space before it, but with a line end."""
        if len(self.words[0]) > CACHED_WORDS:
            self.words = [{}, self.words[0]]
        get, learn = self.words[0].get, self._learn
        encoded = []
        for text in texts:
            if "<|" in text:  # perhaps a special token, which ends any white space before it
                encoded.append(self._encode(text))
                continue
            head, *words = text.replace("\n", " \n").split(" ")
            found = list(map(get, words))
            if None in found:
                found = [learn(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]
            if None in found:  # white space in a row is one piece, so such a text is split with more care
                head, *words = WORD_START.split(text)
                found = [learn(word.removeprefix(" ")) for word in words]
            encoded.append(b"".join([self._encode(head), *found]))
        return encoded

    def _learn(self, word: str) -> bytes | None:
        """Ids of a word, or nothing if it is or starts with white space that belongs to more."""
        ids = self.words[1].get(word)
        if ids is None:
            parts = SIMPLE_WORD.fullmatch(word)
            if parts:
                ids = self._of_letters(parts[2] if parts[1] else " " + parts[2]) + self._of_tail(parts[3])
                if parts[1]:
                    ids = self._of_tail(parts[1]) + ids
            elif not word.removeprefix("\n") or word.removeprefix("\n")[0].isspace():
                return None
            else:
                ids = self._encode(word if word[0] == "\n" else " " + word)
        self.words[0][word] = ids
        return ids

    def _of_letters(self, letters: str) -> bytes:
        """Ids of letters, with or without a space before them: one piece, which the model can merge alone."""
        young, old = self.letters
        ids = young.get(letters)
        if ids is None:
            ids = old.get(letters)
            if ids is None:
                piece = letters.encode().decode("latin-1").translate(VISIBLE) if not letters.isascii() else letters.replace(" ", SPACE)
                ids = array(self.code, [token.id for token in self.model.tokenize(piece)]).tobytes()
            if len(young) > CACHED_WORDS:
                self.letters = [{}, young]
            self.letters[0][letters] = ids
        return ids

    def _of_tail(self, tail: str) -> bytes:
        if tail not in self.tails:
            ids = self._encode(tail)
            if len(self.tails) > CACHED_WORDS:
                return ids
            self.tails[tail] = ids
        return self.tails[tail]

    def _encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_CACHES: dict[int, WordCache] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with each bit dependent on all bits of the given ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 with about four bits a key.

    Keys hash into a row of bits; those that meet no other key set their bit, and the others go on
    to the next, smaller row.  A key's number is the number of set bits before its own.  A key is
    given by two 64-bit hashes.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mixed(keys[:, 0] + _mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, rows = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = cls.places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            rows.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(rows or [np.zeros(0, "<u8")]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; keys that the hash was not made for get -1 or any number."""
        found, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = self.places(keys[open_], level, size) + start
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[word] + lower)[hit]
            open_, start = open_[~hit], start + size
        return found


def _hashes(key: str) -> list:
    """Two independent hashes of a key, of which the second also serves as its fingerprint."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def _keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows.column(name).to_numpy() for name in ("h1", "h2")]).astype(np.int64).view(np.uint64)


def _write(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    """A file that appears under its name only when it is complete."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/{name}".rpartition("/")[0], recursive=True)
    draft = f"{root}/{name}.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(draft, f"{root}/{name}")


def _write_part(batches: Iterator[pa.RecordBatch], tokenizer: str, dtype: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Write one part of the store; a row for each key tells where its documents lie."""
    part, name, end = TaskContext.get().partitionId(), hash(tokenizer), np.array([end_id], dtype).tobytes()
    if name not in _CACHES:  # it serves all tasks of a worker
        _CACHES[name] = WordCache(tokenizer, np.dtype(dtype).char)
    sizes, firsts = [], []

    def ids() -> Iterator[bytes]:
        for batch in batches:
            hashes = _keys(batch)
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                encoded = _CACHES[name].encode([text or "" for text in batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist()])
                sizes.append(np.array([len(x) // len(end) + 1 for x in encoded], np.int64))
                firsts.append(hashes[at : at + TEXTS_AT_ONCE])
                yield end.join([*encoded, b""])

    _write(folder, f"ids/part-{part:05d}.bin", ids())
    if not sizes:
        return
    size, keys = np.concatenate(sizes), np.concatenate(firsts)
    _write(folder, f"ids/part-{part:05d}.sizes", iter([size.astype("<u4").tobytes()]))
    # Documents with one key lie next to each other and have one place together.
    row = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    columns = [np.full(len(row), part), row, np.diff(np.r_[row, len(size)]), (np.cumsum(size) - size)[row], np.add.reduceat(size, row)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys[row].view(np.int64).T, *columns)], ["h1", "h2", *PLACES[:-1]])


def _write_block(rows: pa.Table, folder: str) -> pa.Table:
    """Write one block of the index: the perfect hash, and by slot the fingerprint and the places."""
    keys, which = np.unique(_keys(rows), axis=0, return_inverse=True)
    index = PerfectHash.of(keys)
    slot = index.numbers(keys)
    fingerprints = np.empty(len(keys), np.uint64)
    fingerprints[slot] = keys[:, 1]
    places = np.column_stack([rows.column(name).to_numpy() for name in PLACES])
    slots = slot[which.ravel()]
    order = np.lexsort((places[:, 0], slots))
    bounds = np.searchsorted(slots[order], np.arange(len(keys) + 1))
    out = io.BytesIO()
    np.savez(out, sizes=index.sizes, bits=index.bits, fingerprints=fingerprints, bounds=bounds, places=places[order])
    _write(folder, f"index/block-{rows.column('block')[0].as_py():05d}.npz", iter([out.getvalue()]))
    return pa.table({"keys": pa.array([len(keys)], pa.int64())})


def write_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    keys_per_block: int = KEYS_PER_BLOCK,
) -> None:
    """Encode texts with a byte-level BPE tokenizer and write them into a new store.

    A document is its ids and ``end_id``.  Documents are in the order of their keys, null first, and
    those with one key in that of their texts' hashes.  Null and empty texts are ``end_id`` alone.
    The tokenizer file must be readable by the driver, and the folder by all executors.
    """
    spark, tokenizer = documents.sparkSession, Path(tokenizer_file).read_text()
    dtype = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    dealt = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select(*_hashes("key"), "text")
    write = partial(_write_part, tokenizer=tokenizer, dtype=dtype, end_id=end_id, folder=folder)
    places = stored(dealt.mapInArrow(write, f"h1 long, h2 long, {PLACE}"), "token_places")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = places.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # one row for each file
    blocks = max(1, -(-places.count() // keys_per_block))
    placed = places.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("offset"))
    grouped = placed.withColumn("block", F.pmod("h1", F.lit(blocks))).groupBy("block")
    grouped.applyInArrow(lambda rows: _write_block(rows, folder), "keys long").agg(F.sum("keys")).collect()
    _write(folder, "store.json", iter([json.dumps({"dtype": dtype, "blocks": blocks}).encode()]))


def _located(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The places of keys, which come sorted by index block."""
    store, root = fs.FileSystem.from_uri(folder)
    current, index, block = None, None, {}
    for batch in batches:
        numbers, keys = batch.column("block").to_numpy(), _keys(batch)
        for start in np.flatnonzero(np.r_[True, np.diff(numbers) != 0][: len(numbers)]).tolist():
            rows = np.arange(start, np.searchsorted(numbers, numbers[start], "right"))
            if numbers[start] != current:
                current, path = numbers[start], f"{root}/index/block-{numbers[start]:05d}.npz"
                block = {}
                if store.get_file_info(path).type != fs.FileType.NotFound:
                    with store.open_input_stream(path, compression=None) as file:
                        block = dict(np.load(io.BytesIO(file.read())))
                    index = PerfectHash(block["sizes"], block["bits"])
            if not block:
                continue
            slot = index.numbers(keys[rows])
            known = (slot >= 0) & (block["fingerprints"][slot] == keys[rows, 1])
            rows, slot = rows[known], slot[known]
            first, last = block["bounds"][slot], block["bounds"][slot + 1]
            which = np.repeat(np.arange(len(rows)), last - first)
            place = first[which] + np.arange(len(which)) - (np.cumsum(last - first) - (last - first))[which]
            columns = [batch.column("key").take(pa.array(rows[which])), *[pa.array(x) for x in block["places"][place].T]]
            yield pa.RecordBatch.from_arrays(columns, ["key", *PLACES])


def _read(batches: Iterator[pa.RecordBatch], folder: str, dtype: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The documents at given places, which come sorted by part and offset."""
    store, root = fs.FileSystem.from_uri(folder)
    part, width, ids_file = None, np.dtype(dtype).itemsize, None
    names = ["key", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    kinds = [pa.int64()] * 3 + [pa.list_(pa.int32())] * with_ids

    def found(batch: pa.RecordBatch, rows: list[int], documents: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([x[i] for x in documents], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows, pa.int64())), *columns], names)

    for batch in batches:
        rows, documents, held = [], [], 0
        for row, place in enumerate(zip(*[batch.column(name).to_pylist() for name in PLACES], strict=True)):
            number, first, copies, offset, n_ids, start = place
            if number != part:
                part, ids_file = number, store.open_input_file(f"{root}/ids/part-{number:05d}.bin")
            lengths = [n_ids]
            if copies > 1:
                with store.open_input_file(f"{root}/ids/part-{number:05d}.sizes") as file:
                    lengths = np.frombuffer(file.read_at(4 * copies, 4 * first), "<u4").tolist()
            for length in lengths:
                ids = np.frombuffer(ids_file.read_at(width * length, width * offset), dtype).astype("<u4")
                rows.append(row)
                documents.append((start, length, zlib.crc32(ids), *[ids.view("<i4")] * with_ids))
                offset, start, held = offset + length, start + length, held + (length if with_ids else 4)
                if held > READ_IDS:
                    yield found(batch, rows, documents)
                    rows, documents, held = [], [], 0
        yield found(batch, rows, documents)


def read_tokens(keys: DataFrame, folder: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The documents of a store whose keys are asked for, each once.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id),
    ``ids_crc32`` of the ids as little-endian 32-bit numbers and, on request, ``ids``.  Keys that the
    store lacks give no row; null is a key like any other.  Keys must have the type they were
    written with.
    """
    spark = keys.sparkSession
    described = json.loads(spark.read.text(f"{folder}/store.json", wholetext=True).first()[0])
    wanted = keys.select(F.col(key).alias("key")).distinct().select("key", *_hashes("key"))
    dealt = wanted.withColumn("block", F.pmod("h1", F.lit(described["blocks"]))).repartition("block").sortWithinPartitions("block")
    kind = wanted.schema["key"].dataType.simpleString()
    places = dealt.mapInArrow(partial(_located, folder=folder), f"key {kind}, {PLACE}, start long")
    near = places.repartition("part", F.floor(F.col("offset") / READ_IDS)).sortWithinPartitions("part", "offset")
    columns = f"key {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return near.mapInArrow(partial(_read, folder=folder, dtype=described["dtype"], with_ids=with_ids), columns).withColumnRenamed("key", key)

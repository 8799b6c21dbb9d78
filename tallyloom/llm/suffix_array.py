"""Removal of long byte strings that occur earlier in the corpus, by suffix sorting.

Suffixes are sorted by bucket-pointer refinement: buckets of equal short prefixes are split by the
buckets in which the suffixes a few bytes further on lie.  Each pass uses the buckets that the
passes before it have made, so the compared depth doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.passages import Rule, kept_units, with_repeats

STRING_BYTES = 100
GRAM = 8  # bytes of a first bucket; they fill one 64-bit number


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text as numbers from 1, so that 0 is free to pad with."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64) + np.uint64(1)


def refined_buckets(units: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Bucket numbers of the suffixes at ``starts``, equal if and only if ``depth`` bytes are.

    Only suffixes in buckets with company are sorted again.
    """
    padded = np.r_[units - np.uint64(1), np.zeros(depth, np.uint64)]
    first = padded[: len(units)].copy()
    for i in range(1, GRAM):
        first = (first << np.uint64(8)) | padded[i : i + len(units)]
    bucket = np.r_[np.unique(first, return_inverse=True)[1], np.zeros(depth, np.int64)]
    known = GRAM
    while known < depth:
        step = min(known, depth - known)
        here = bucket[: len(units)]
        crowded = np.flatnonzero(np.bincount(here)[here] > 1)
        pointer = here[crowded] * np.int64(len(bucket)) + bucket[crowded + step]
        refined = here + 0
        refined[crowded] = len(bucket) + np.unique(pointer, return_inverse=True)[1]
        bucket[: len(units)] = np.unique(refined, return_inverse=True)[1]
        known += step
    return bucket[starts]


REPEATED_STRINGS = Rule(STRING_BYTES, 32, text_bytes, refined_buckets, within_document=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
            content = (text.as_py() or "").encode("utf-8", "surrogatepass")
            keep, spans = kept_units(len(content), repeats.as_py())
            rest = np.frombuffer(content, np.uint8)[keep].tobytes()
            rows.append((len(content), len(content) - len(rest), spans, rest))
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(),) * 3 + (pa.binary(),))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, in another row with the same id that was read
    before, or further ahead in the same text.  Null ids come last.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes, which may cut a character in two.  Null texts count as empty.
    """
    marked = with_repeats(documents, REPEATED_STRINGS, doc_id, text, "repeated_strings")
    kind = marked.schema["doc_id"].dataType.simpleString()
    cut = marked.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("doc_id", doc_id)

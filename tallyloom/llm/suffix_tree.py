"""Removal of word sequences that an earlier document has, by partitioned suffix trees.

Suffixes are split by their first words.  A prefix that too many suffixes share is made longer, so
every group fits in memory.  In a group's tree, the inner nodes at least as deep as the window are
the repeats: the suffixes below such a node share that many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyloom.llm.passages import Rule, kept_units, leaders, with_repeats

WINDOW_WORDS = 13
GROUP_SUFFIXES = 1 << 18


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(text: str | None) -> np.ndarray:
    return np.array(list(map(xxhash.xxh64_intdigest, words_of(text))), np.uint64)


def prefix_groups(units: np.ndarray, starts: np.ndarray, depth: int, limit: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of suffixes (indices into ``starts``) with the length of the prefix they share.

    Groups of one are left out, for they repeat nothing.
    """
    waiting = [(np.arange(len(starts)), 0)]
    while waiting:
        group, shared = waiting.pop()
        if shared == depth or len(group) <= limit:
            yield group, shared
            continue
        word = units[starts[group] + shared]
        order = np.argsort(word, kind="stable")
        cuts = np.flatnonzero(np.diff(word[order])) + 1
        waiting += [(part, shared + 1) for part in np.split(group[order], cuts) if len(part) > 1]


def deep_nodes(units: np.ndarray, starts: np.ndarray, depth: int, limit: int = GROUP_SUFFIXES) -> np.ndarray:
    """The tree node at ``depth`` words that each suffix hangs below, as a number.

    Every subtree is built from its top.  A branch with one suffix is a leaf and is not followed.
    """
    node, free = np.arange(len(starts)), len(starts)
    for below, shared in prefix_groups(units, starts, depth, limit):
        parent = np.zeros(len(below), np.int64)
        for at in range(shared, depth):
            word = units[starts[below] + at]
            order = np.lexsort((word, parent))
            child = leaders(parent[order], word[order])
            inner = np.bincount(child, minlength=len(child))[child] > 1
            below, parent = below[order][inner], child[inner]
        node[below] = free + parent
        free += len(starts)
    return node


REPEATED_PASSAGES = Rule(WINDOW_WORDS, 5, word_hashes, deep_nodes, within_document=False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
            words = words_of(text.as_py())
            keep, _ = kept_units(len(words), repeats.as_py())
            rest = [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]
            rows.append((len(words), len(words) - len(rest), b" ".join(rest)))
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        columns[2] = columns[2].cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word covered by 13 words in a row that a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space.  Null texts have no words.  Rows that share an id are one document, so they
    repeat nothing of each other; rows without an id are one too, after all others.
    """
    marked = with_repeats(documents, REPEATED_PASSAGES, doc_id, text, "repeated_passages")
    kind = marked.schema["doc_id"].dataType.simpleString()
    cut = marked.mapInArrow(_cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("doc_id", doc_id)

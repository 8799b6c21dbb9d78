"""Near-duplicate groups by SimHash fingerprints, searched in BK-trees.

A BK-tree keeps the children of a node by their integer Hamming distance to it.  By the triangle
inequality, whatever lies within a radius of a query hangs on edges whose distance differs from
the query's own by at most that radius, so only those are followed.

Two fingerprints that differ in at most ``d`` bits agree on at least two of ``d + 2`` blocks of
bits.  One shard of trees is kept for every choice of two blocks, and a tree for every value of
them.  A fingerprint is therefore sent only to the trees that can hold a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.tables import stored

BITS = 64
SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once
PAIRS = 1 << 21  # comparisons held in memory at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in more than half of the hashes of all shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    stops = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``documents`` with the 64-bit ``fingerprint`` of the text as a long; zero for no words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return documents.withColumn("fingerprint", fingerprints(F.col(text)))


class BKForest:
    """BK-trees over distinct fingerprints, one per group; values of a group lie side by side."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values.view(np.uint64)  # bit counts of signed numbers ignore the sign
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[starts, len(values)])
        self.roots = np.repeat(starts, sizes)
        self.sizes = np.repeat(sizes, sizes)
        waiting = np.setdiff1d(np.arange(len(values)), starts, assume_unique=True)
        above = self.roots[waiting]
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            edge = above * (BITS + 1) + self.distance(waiting, above)
            new, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(waiting[first])
            above = waiting[first][which]
            stay = above != waiting
            waiting, above = waiting[stay], above[stay]
        order = np.argsort(np.concatenate(edges))
        self.edges, self.children = np.concatenate(edges)[order], np.concatenate(children)[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[a] ^ self.values[b]).astype(np.int64)

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of indices of different values at most ``radius`` apart, in parts of bounded size."""
        queries = np.flatnonzero(self.sizes > 1)
        part = np.cumsum(self.sizes[queries]) // PAIRS
        for query in np.split(queries, np.flatnonzero(np.diff(part)) + 1):
            node = self.roots[query]
            while len(query):
                distance = self.distance(query, node)
                near = (distance <= radius) & (query != node)
                yield query[near], node[near]
                queries_below, nodes_below = [], []
                for step in range(-radius, radius + 1):
                    wanted = distance + step
                    edge = node * (BITS + 1) + wanted
                    at = np.minimum(np.searchsorted(self.edges, edge), max(len(self.edges) - 1, 0))
                    there = (wanted > 0) & (wanted <= BITS) & (self.edges[at] == edge)
                    queries_below.append(query[there])
                    nodes_below.append(self.children[at[there]])
                query, node = np.concatenate(queries_below), np.concatenate(nodes_below)


def local_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For n items, the smallest index that each is linked to, directly or through others."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _tree_links(radius: int):
    """Links from each fingerprint to the first of its local group, for rows sorted by tree."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(tree: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            root = local_roots(len(value), BKForest(value, tree).within(radius)) if len(value) else np.empty(0, int)
            far = np.flatnonzero(root != np.arange(len(value)))
            return pa.RecordBatch.from_arrays([pa.array(value[far]), pa.array(value[root[far]])], ["a", "b"])

        kept = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            new = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("tree", "fingerprint")]
            tree, value = (np.concatenate(x) for x in zip(kept, new, strict=True))
            whole = np.searchsorted(tree, tree[-1]) if len(tree) else 0  # the last tree may go on
            yield links(tree[:whole], value[:whole])
            kept = (tree[whole:], value[whole:])
        yield links(*kept)

    return search


def near_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values at most ``max_distance`` apart.

    Within one tree, a group is linked to its first member instead of pair by pair.
    """
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    value = F.col("fingerprint")
    trees = [
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(a | b)).cast("long")))
        for i, (a, b) in enumerate(combinations(blocks, 2))
    ]
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*trees)).alias("tree"))
    sorted_trees = dealt.repartition("tree").sortWithinPartitions("tree")
    return sorted_trees.mapInArrow(_tree_links(max_distance), "a long, b long").distinct()


def _with_root(firsts: DataFrame, max_distance: int) -> DataFrame:
    """Distinct fingerprints with ``root``, the same for all that are linked."""
    roots = connected_components(near_links(firsts, max_distance)).withColumnRenamed("node", "fingerprint")
    return firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id reachable over links.  Documents without words share the
    fingerprint zero.  Repeated rows are kept; null ids are never chosen as a group's id.
    """
    # Copies of a text collapse to one fingerprint here, before anything is searched.
    marked = with_fingerprint(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words)
    table = stored(marked.select("doc_id", "fingerprint"), "fingerprints")
    firsts = table.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = _with_root(firsts, max_distance)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return table.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_of_each_group(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row of ``documents`` for each group of near copies: the one with the smallest id.

    Among rows with one id, the first that was read stays.  A row without an id stays only if no
    row of its group has one.
    """
    row = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # A row number must not change between the choice and the join.
    table = stored(with_fingerprint(row, "text", shingle_words).drop("text"), "numbered_documents")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    firsts = table.groupBy("fingerprint").agg(F.min(place).alias("first"))
    chosen = _with_root(firsts, max_distance).groupBy("root").agg(F.min("first")["row"].alias("row"))
    return table.join(chosen, "row", "left_semi").select("document.*")

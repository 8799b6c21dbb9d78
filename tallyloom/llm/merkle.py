"""Merkle manifests of datasets: one root digest that vouches for every row, and proofs for rows.

Rows are the leaves of one tree for each value of a column such as ``source``, and the roots of
these trees are the leaves of a last one.  Up to 16 neighbours become the digest of their digests,
level by level.  A manifest lists all nodes as (tree, level, position, digest); tree -1 is the last.

Proofs are made for blocks of neighbouring rows, as an octopus multiproof: a block finds the fewest
nodes that its rows lack, fetches them all at once, works out the nodes above its rows once for all
of them, and then writes down the proof of each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyloom.llm.tables import stored

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK_LEAVES = FAN_OUT**BLOCK_LEVELS
TOP = -1
NODE = "tree long, n_leaves long, level int, position long, digest string"
STEPS = "array<struct<before:string,after:string>>"
ROW_BITS = 33  # of the ids that Spark gives to the rows of a partition


class Manifest(NamedTuple):
    """The rows with their places in the trees, and all nodes."""

    leaves: DataFrame
    nodes: DataFrame


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row in lowercase hex: of each field its byte count, ``:`` and value, or ``-`` for null."""
    texts = [F.col(field).cast("string") if isinstance(field, str) else field.cast("string") for field in fields]
    told = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*told), 256)


def _numbered(rows: DataFrame, order: list[str], number: str) -> DataFrame:
    """``rows`` with a column that counts them from 0 in the given order, nulls first."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn(number, F.monotonically_increasing_id()), "merkle")
    part = F.shiftright(number, ROW_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    # One row for each partition that was written.
    counted = placed.withColumn("part", part).join(F.broadcast(before), "part")
    return counted.withColumn(number, F.col(number) - F.shiftleft("part", ROW_BITS) + F.col("before")).drop("part", "before")


def _parent_digests(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(digests), FAN_OUT)]


def _climb(block: pa.Table) -> pa.Table:
    """The nodes above a block of neighbouring nodes, up to the one that covers the block."""
    block = block.sort_by("position")
    tree, n_leaves, level, position = (block.column(name)[0].as_py() for name in ("tree", "n_leaves", "level", "position"))
    digests, rows = block.column("digest").to_pylist(), []
    for above in range(level + 1, level + BLOCK_LEVELS + 1):
        if n_leaves <= FAN_OUT ** (above - 1):
            break
        digests, position = _parent_digests(digests), position // FAN_OUT
        rows += [(above, position + i, digest) for i, digest in enumerate(digests)]
    levels, positions, found = zip(*rows, strict=True) if rows else ((), (), ())
    columns = [pa.array([x] * len(rows), pa.int64()) for x in (tree, n_leaves)]
    columns += [pa.array(levels, pa.int32()), pa.array(positions, pa.int64()), pa.array(found, pa.string())]
    return pa.table(columns, [column.split()[0] for column in NODE.split(", ")])


def _all_nodes(leaves: DataFrame) -> DataFrame:
    """``leaves`` and all nodes above them, given as nodes of level 0."""
    most, level, nodes, current = leaves.agg(F.max("n_leaves")).first()[0] or 0, 0, leaves, leaves
    while most > FAN_OUT**level:
        block = F.floor(F.col("position") / BLOCK_LEAVES)
        above = stored(current.groupBy("tree", block).applyInArrow(_climb, NODE), "merkle")
        nodes, level = nodes.unionByName(above), level + BLOCK_LEVELS
        current = above.where((F.col("level") == level) & (F.col("n_leaves") > FAN_OUT**level))
    return nodes


def _is_root() -> Column:
    """Whether a node has all leaves of its tree below it, and no node above."""
    spanned = F.pow(F.lit(float(FAN_OUT)), "level")
    return (F.col("n_leaves") <= spanned) & ((F.col("level") == 0) | (F.col("n_leaves") > spanned / FAN_OUT))


def build_manifest(rows: DataFrame, digest: str, tree: str, order: list[str]) -> Manifest:
    """The manifest of rows whose digests are given, with one tree for each value of ``tree``.

    The leaves of a tree follow ``order`` and then their digests; the trees follow their values in
    byte order, and nulls come first in both.  Repeated rows are leaves of their own.  No rows give
    no nodes.  ``leaves`` has the columns of ``rows``, which may not be named like those added:
    ``tree_number``, ``n_trees``, ``position`` and ``n_leaves``.
    """
    counted = _numbered(rows, [tree, *order, digest], "position")
    spans = counted.groupBy(tree).agg(F.min("position").alias("first"), F.count("*").alias("n_leaves"))
    trees = stored(_numbered(spans, ["first"], "tree_number").withColumnRenamed(tree, "value"), "merkle")
    n_trees = F.lit(trees.count()).cast("long")
    placed = counted.join(trees, counted[tree].eqNullSafe(trees["value"])).withColumn("position", F.col("position") - F.col("first"))
    leaves = stored(placed.withColumn("n_trees", n_trees).drop("value", "first"), "merkle")
    lowest = leaves.select(F.col("tree_number").alias("tree"), "n_leaves", F.lit(0).alias("level"), "position", F.col(digest).alias("digest"))
    nodes = _all_nodes(lowest)
    roots = nodes.where(_is_root()).select(
        F.lit(TOP).cast("long").alias("tree"), n_trees.alias("n_leaves"), F.lit(0).alias("level"), F.col("tree").alias("position"), "digest"
    )
    return Manifest(leaves, nodes.unionByName(_all_nodes(roots)))


def _levels(positions: np.ndarray, n_leaves: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each level below the root: the nodes above some leaves, and their missing siblings."""
    level = 0
    while n_leaves > FAN_OUT**level:
        parents = np.unique(positions // FAN_OUT)
        children = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        children = children[children < -(-n_leaves // FAN_OUT**level)]
        yield level, positions, np.setdiff1d(children, positions, assume_unique=True)
        positions, level = parents, level + 1


def _trees_above(rows: pa.Table) -> list[tuple[int, np.ndarray, int]]:
    """The two trees above a block: number, positions of its leaves, and number of all leaves."""
    tree, n_trees, n_leaves = (rows.column(name)[0].as_py() for name in ("tree_number", "n_trees", "n_leaves"))
    return [(tree, np.unique(rows.column("position").to_numpy()), n_leaves), (TOP, np.array([tree]), n_trees)]


def _missing(rows: pa.Table) -> pa.Table:
    """The fewest nodes that are needed beside a block's own leaves."""
    found = [(tree, level, at) for tree, own, size in _trees_above(rows) for level, _, lacking in _levels(own, size) for at in lacking.tolist()]
    block = [rows.column(name)[0].as_py() for name in ("tree_number", "block")]
    columns = list(zip(*[(*block, *node) for node in found], strict=True)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["tree_number", "block", "tree", "level", "position"])


def _expanded(digest: str, rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """A block's rows with their proofs and both roots, given the nodes that were missing."""
    lacking = dict(zip(zip(*[fetched.column(x).to_pylist() for x in ("tree", "level", "position")], strict=True), fetched.column("digest").to_pylist(), strict=True))
    at = rows.column("position").to_numpy()
    own = dict(zip(at.tolist(), rows.column(digest).to_pylist(), strict=True))
    before, after, picks, roots = [], [], [], []
    for tree, positions, n_leaves in _trees_above(rows):
        if tree == TOP:
            own, at = {int(positions[0]): roots[0]}, np.full(len(rows), positions[0])
        for level, positions, others in _levels(positions, n_leaves):
            known = own | {x: lacking[tree, level, x] for x in others.tolist()}
            runs = [(parent, range(parent * FAN_OUT, (parent + 1) * FAN_OUT)) for parent in np.unique(positions // FAN_OUT).tolist()]
            joined = {parent: "".join([known[x] for x in run if x in known]) for parent, run in runs}
            picks.append(np.searchsorted(positions, at) + len(before))
            for x in positions.tolist():
                siblings, cut = joined[x // FAN_OUT], x % FAN_OUT * 64
                before.append(siblings[:cut])
                after.append(siblings[cut + 64 :])
            own, at = {parent: sha256(text.encode()).hexdigest() for parent, text in joined.items()}, at // FAN_OUT
        roots.append(next(iter(own.values())))
    order = np.array(picks, np.int64).reshape(-1, len(rows)).T.ravel()
    steps = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(pa.array(order)) for x in (before, after)], ["before", "after"])
    proofs = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(picks), steps)
    columns = [proofs, *[pa.array([root] * len(rows), pa.string()) for root in roots]]
    names = [name for name in rows.column_names if name != "block"]
    return pa.table([*rows.select(names).columns, *columns], [*names, "proof", "subroot", "root"])


def prove(rows: DataFrame, nodes: DataFrame, digest: str) -> DataFrame:
    """``rows``, some or all leaves of a manifest, with their proofs against its ``nodes``.

    ``proof`` lists, from the leaf up to the root, the digests that stand before and after the
    row's own branch; ``subroot`` is the root of the row's tree and ``root`` that of all.
    """
    blocks = rows.withColumn("block", F.floor(F.col("position") / BLOCK_LEAVES))
    keys = ["tree_number", "block"]
    lacking = blocks.select(*keys, "n_trees", "n_leaves", "position").groupBy(*keys).applyInArrow(_missing, "tree_number long, block long, tree long, level int, position long")
    fetched = lacking.join(nodes.drop("n_leaves"), ["tree", "level", "position"])
    schema = StructType(rows.schema.fields).add("proof", DataType.fromDDL(STEPS)).add("subroot", "string").add("root", "string")
    expand = lambda own, others: _expanded(digest, own, others)
    return blocks.groupBy(*keys).cogroup(fetched.groupBy(*keys)).applyInArrow(expand, schema)


def folded_root(digest: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof; another digest gives another root."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))

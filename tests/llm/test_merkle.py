"""Merkle manifests and proofs against trees that are built in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallyloom.llm import merkle, queries

SCHEMA = "doc_id long, source string, text string, Level string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return digest(*["-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields])


def proofs_of(rows):
    """(row, siblings of each level, root of its tree, root of all) for every row."""
    siblings = defaultdict(list)

    def root(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
            for run in runs:
                for i, (_, below) in enumerate(run):
                    for number in below:
                        siblings[number].append(("".join(x for x, _ in run[:i]), "".join(x for x, _ in run[i + 1 :])))
            nodes = [(digest(*[x for x, _ in run]), [number for _, below in run for number in below]) for run in runs]
        return nodes[0]

    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    sources = sorted({row.source for row in rows}, key=order)
    leaves = sorted((order(row.source), order(row.doc_id), leaf_of(row.doc_id, row.source, row.text), i) for i, row in enumerate(rows))
    subroots = [root([(leaf, [i]) for source, _, leaf, i in leaves if source == order(name)]) for name in sources]
    top, _ = root(subroots)
    return [(rows[i], siblings[i], subroot, top) for subroot, below in subroots for i in below]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "hot", f"text {i}", "x") for i in range(4500)]
    rows += [(i, f"s{i % 19}", "Ä" * (i % 7), None) for i in range(300)]
    rows += [(7, None, None, "x"), (None, None, "", "x"), (None, "hot", "a", "x"), (5, "hot", "text 5", "x"), (1, "", "single", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def with_leaves(documents):
    return documents.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))


def told(rows):
    return Counter((row.doc_id, row.source, row.text, tuple(tuple(step) for step in row.proof), row.subroot, row.root) for row in rows)


def test_proofs(documents):
    expected = Counter((row.doc_id, row.source, row.text, tuple(steps), subroot, top) for row, steps, subroot, top in proofs_of(documents.collect()))
    manifest = merkle.build_manifest(with_leaves(documents), "leaf", "source", ["doc_id"])
    proved = merkle.prove(manifest.leaves, manifest.nodes, "leaf").withColumn("folded", merkle.folded_root("leaf", "proof"))
    rows = proved.collect()
    assert told(rows) == expected
    assert all(row.folded == row.root for row in rows)
    # A few rows alone get the same proofs, with nodes that are all fetched.
    few = merkle.prove(manifest.leaves.where("doc_id % 997 = 3 or doc_id is null"), manifest.nodes, "leaf").collect()
    assert few and told(few) <= told(rows)


def test_audit_finds_what_was_changed(documents):
    # Made-up tampering: one text in seven of the audited copy differs.
    claimed = merkle.row_digest("doc_id", "source", merkle.F.when(merkle.F.col("doc_id") % 7 == 0, "other").otherwise(merkle.F.col("text")))
    audited = queries.manifest_audit(with_leaves(documents).withColumn("claimed", claimed)).collect()
    assert Counter(row.verified for row in audited)[False] == sum(row.doc_id is not None and row.doc_id % 7 == 0 for row in audited)
    proofs = Counter((leaf_of(row.doc_id, row.source, row.text), digest(*[a + b for a, b in steps])) for row, steps, _, _ in proofs_of(documents.collect()))
    assert Counter((row.leaf, row.proof_sha256) for row in audited) == proofs


@pytest.mark.parametrize("rows", [[], [(1, "a", "x", None)]])
def test_hardly_any_rows(spark, rows):
    manifest = merkle.build_manifest(with_leaves(spark.createDataFrame(rows, SCHEMA)), "leaf", "source", ["doc_id"])
    proved = merkle.prove(manifest.leaves, manifest.nodes, "leaf").collect()
    assert [(row.proof, row.subroot, row.root) for row in proved] == [([], leaf_of(*row[:3]), leaf_of(*row[:3])) for row in rows]

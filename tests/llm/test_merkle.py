"""Manifests, proofs and audits against a plain version.  All documents are made up for the tests."""

import tempfile
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, pos string, tree int"


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha("".join(fields))


def climb(nodes, at):
    """The root over ``nodes`` and the siblings of the node ``at``, by the rule itself."""
    siblings = []
    while len(nodes) > 1:
        first = at // 3 * 3
        siblings += [nodes[i] for i in range(first, min(first + 3, len(nodes))) if i != at]
        nodes, at = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


def plain(rows):
    """Leaf, subroot, root and siblings of each row."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([leaf_of(r) for r in groups[s]], 0)[0] for s in names]
    out = []
    for rank, name in enumerate(names):
        leaves = [leaf_of(r) for r in groups[name]]
        root, above = climb(subroots, rank)
        out += [(row[0], leaves[i], subroots[rank], root, "".join(climb(leaves, i)[1] + above))
                for i, row in enumerate(groups[name])]
    return out


def made_up(sizes):
    rows = []
    for source, n in sizes.items():
        first = len(rows)
        rows += [((first + i) * 7 % 1009, source, None if i % 5 else "dé", i, f"é\n{i}" * (i % 4), "x", i)
                 for i in range(n)]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_audit_equals_plain_version(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SPAN", 3 ** levels)
    rows = made_up({None: 1, "": 3, "a": 30, "é": 10, "Z": 4, "long": 82, "=": 1})
    rows += [(None, "a", None, None, None, None, None), (None, "a", None, None, "x", None, None), rows[9], rows[9]]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = merkle.write_manifest(documents, tempfile.mkdtemp() + "/manifest", FIELDS)
    changed = documents.withColumn("text", F.replace("text", F.lit("\n"), F.lit("")))
    for received, altered in ((documents, False), (changed, True)):
        got = merkle.audit(received, manifest, FIELDS).collect()
        found = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in got]
        assert sorted(found, key=str) == sorted(plain(rows), key=str)
        broken = {leaf_of(r) for r in rows if altered and "\n" in (r[4] or "")}
        for r in got:
            assert r.verified == (r.leaf not in broken) == (r.folded_root == r.root)
    part = documents.where("source = 'long' and doc_id % 3 = 0")
    got = merkle.audit(part, manifest, FIELDS).collect()
    assert len(got) == len(rows) and sum(r.verified for r in got) == part.count()
    assert all(r.folded_root is None for r in got if not r.verified)


def test_proofs_of_some_leaves(spark):
    rows = made_up({"a": 50, "b": 9})
    manifest = merkle.write_manifest(spark.createDataFrame(rows, SCHEMA), tempfile.mkdtemp() + "/manifest", FIELDS)
    some = merkle.prove(manifest.leaves.where("key % 4 = 1"), manifest.nodes)
    got = some.select("key", "root", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert 0 < len(got) < len(rows) and all(r.folded == r.root == plain(rows)[0][3] for r in got)


def test_fewest_missing_nodes():
    assert list(merkle.missing({0, 1, 2}, 3)) == []
    assert list(merkle.missing({0, 1}, 10)) == [(0, 2), (1, 1), (1, 2), (2, 1)]
    assert list(merkle.missing({0}, 1)) == []


@pytest.mark.parametrize("rows", [[], [(5, None, None, 3, None, None, None)]])
def test_small_tables(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.write_manifest(documents, tempfile.mkdtemp() + "/manifest", FIELDS)
    got = merkle.audit(documents, manifest, FIELDS).collect()
    assert [(r.leaf, r.root, r.proof, r.verified) for r in got] == [(leaf_of(r), leaf_of(r), [], True) for r in rows]

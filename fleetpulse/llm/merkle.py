"""Merkle manifests: one digest that vouches for every document of a dataset.

Each document is a leaf.  The leaves of a group form a tree, in the order of
their keys, and the roots of all groups form one more tree above them, whose
root stands for the dataset.  Whoever trusts that root can check a document
with its proof: the digests beside its path.

Proofs are made by an octopus multiproof.  A partition of neighbouring leaves
finds the smallest set of nodes that it lacks, fetches each of them once,
derives the inner nodes that its leaves share, and takes the proof of each
leaf from these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.columns import schema_of
from fleetpulse.llm.skew import join_groups
from fleetpulse.plans.numbering import number_rows
from fleetpulse.plans.storage import materialize

#: Neighbours that are hashed into one node.
ARITY = 3
#: Levels that one task builds at once, and the leaves below such a node.
LEVELS = 7
SPAN = ARITY ** LEVELS
#: The tree above all groups.  Names of groups start otherwise.
TOP = "^"

NODES = "tree string, size long, level int, pos long, digest string"
NODE_SCHEMA = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()),
                         ("pos", pa.int64()), ("digest", pa.string())])
PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Manifest(NamedTuple):
    """``leaves`` has one row per document: ``key, leaf``, its ``tree``, its
    ``pos`` among the ``size`` leaves there, and its tree's ``rank`` among ``trees``.
    ``nodes`` has all nodes: ``tree, size, level, pos, digest``; ``size`` is
    the number of nodes on the level."""

    leaves: DataFrame
    nodes: DataFrame


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[str]) -> Column:
    """The digest of a row: of each field its length in bytes and its text, or ``-`` for null."""
    parts = [F.col(f"`{name}`").cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]), 256)


def count_copies(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``key`` by group and digest, so that repeated keys can be told apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("tree", "leaf")))


def tree_name(group: str) -> Column:
    """The name of a group's tree; names are in the order of the groups, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def build_levels(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of the trees over ``leaves``, which has the columns of nodes."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        tree, size, level = rows["tree"][0].as_py(), rows["size"][0].as_py(), rows["level"][0].as_py()
        first, row, out = rows["pos"][0].as_py(), rows["digest"].to_pylist(), []
        for _ in range(LEVELS):
            if size == 1:
                break
            row = [digest("".join(row[i:i + ARITY])) for i in range(0, len(row), ARITY)]
            first, size, level = first // ARITY, -(-size // ARITY), level + 1
            out.extend((tree, size, level, first + i, d) for i, d in enumerate(row))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), NODE_SCHEMA.types)], schema=NODE_SCHEMA)

    nodes, level = leaves, 0
    lowest = leaves.where("size > 1")
    while not lowest.isEmpty():
        built = lowest.groupBy("tree", F.floor(F.col("pos") / SPAN)).applyInArrow(build, NODES)
        level += LEVELS
        built = materialize(built, f"{folder}/level-{level}")
        nodes = nodes.unionByName(built)
        lowest = built.where((F.col("level") == level) & (F.col("size") > 1))
    return nodes


def write_manifest(documents: DataFrame, folder: str, fields: Sequence[str], key: str = "doc_id",
                   group: str = "source") -> Manifest:
    """Build the trees over ``documents`` and store them in the new ``folder``.

    Leaves are ordered by key within their group, groups by name; null comes
    first, and rows that repeat a key are ordered by their digests.  While a
    level has several nodes, each ``ARITY`` consecutive ones form one node of
    the next; the last may have fewer below it, even one.  A lone leaf is its
    group's root.  An empty table gives a manifest without rows.
    """
    rows = documents.select(tree_name(group).alias("tree"), F.col(key).alias("key"), leaf_digest(fields).alias("leaf"))
    rows = number_rows(rows, ["tree", "key", "leaf"], f"{folder}/leaves")
    trees = materialize(rows.groupBy("tree").agg(F.min("seq").alias("first"), F.count("*").alias("size")),
                        f"{folder}/trees")
    ranks = materialize(number_rows(trees, ["tree"], f"{folder}/sorted-trees", "rank")
                        .withColumn("trees", F.lit(trees.count())), f"{folder}/ranks")
    leaves = materialize(join_groups(rows, ranks, "tree", "size")
                         .withColumn("pos", F.col("seq") - F.col("first")).drop("seq", "first"), f"{folder}/placed")
    columns = ["tree", "size", F.lit(0).alias("level"), "pos"]
    nodes = build_levels(leaves.select(*columns, F.col("leaf").alias("digest")), f"{folder}/groups")
    roots = join_groups(nodes.where("size = 1").select("tree", "digest"), ranks.withColumn("one", F.lit(1)), "tree", "one")
    roots = materialize(roots.select(F.lit(TOP).alias("tree"), F.col("trees").alias("size"), F.lit(0).alias("level"),
                                     F.col("rank").alias("pos"), "digest"), f"{folder}/roots")
    return Manifest(leaves, nodes.unionByName(build_levels(roots, f"{folder}/top")))


def missing(held: set[int], size: int) -> Iterator[tuple[int, int]]:
    """The fewest nodes (level and position) that, with the leaves at ``held``, give the root."""
    level = 0
    while size > 1:
        above = {p // ARITY for p in held}
        for parent in above:
            yield from ((level, p) for p in range(parent * ARITY, min(parent * ARITY + ARITY, size)) if p not in held)
        held, size, level = above, -(-size // ARITY), level + 1


def climb(held: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict], str]:
    """The root above the leaves ``held``, and for each level what stands before
    and after each node on their paths."""
    levels = []
    while size > 1:
        above, sides = {}, {}
        for parent in {p // ARITY for p in held}:
            run = range(parent * ARITY, min(parent * ARITY + ARITY, size))
            digests = [held[p] if p in held else fetched[len(levels), p] for p in run]
            above[parent] = digest("".join(digests))
            sides.update((p, {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])})
                         for i, p in enumerate(run) if p in held)
        levels.append(sides)
        held, size = above, -(-size // ARITY)
    return levels, next(iter(held.values()))


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` may be any selection of a manifest's, with further columns.
    The proof lists for each level, from the leaf up to the root, the digests
    ``before`` and ``after`` the node on the leaf's path.
    """
    block = F.floor(F.col("pos") / SPAN).alias("block")
    wanted = "tree string, block long, wanted string, level int, pos long"

    def want(rows: pa.Table) -> pa.Table:
        tree, size, rank, trees = (rows[c][0].as_py() for c in ("tree", "size", "rank", "trees"))
        pos = rows["pos"].to_pylist()
        found = [(tree, *x) for x in missing(set(pos), size)] + [(TOP, *x) for x in missing({rank}, trees)]
        names, levels, at = zip(*found) if found else ((), (), ())
        n = len(found)
        return pa.table({"tree": pa.array([tree] * n, pa.string()), "block": pa.array([pos[0] // SPAN] * n, pa.int64()),
                         "wanted": pa.array(names, pa.string()), "level": pa.array(levels, pa.int32()),
                         "pos": pa.array(at, pa.int64())})

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        size, rank, trees = (rows[c][0].as_py() for c in ("size", "rank", "trees"))
        pos, known = rows["pos"].to_pylist(), ({}, {})
        for r in fetched.to_pylist():
            known[r["wanted"] == TOP][r["level"], r["pos"]] = r["digest"]
        levels, subroot = climb(dict(zip(pos, rows["leaf"].to_pylist())), size, known[0])
        top, root = climb({rank: subroot}, trees, known[1])
        shared = [next(iter(sides.values())) for sides in top]  # one path leads from the subroot to the root
        proofs = [[sides[p // ARITY ** i] for i, sides in enumerate(levels)] + shared for p in pos]
        columns = [pa.array([subroot] * len(pos)), pa.array([root] * len(pos)), pa.array(proofs, PROOF)]
        return pa.Table.from_arrays([*rows.columns, *columns], [*rows.column_names, "subroot", "root", "proof"])

    schema = schema_of(leaves, subroot="string", root="string", proof="array<struct<before:string,after:string>>")
    needs = leaves.groupBy("tree", block).applyInArrow(want, wanted)
    fetched = needs.join(nodes.select(F.col("tree").alias("wanted"), "level", "pos", "digest"), ["wanted", "level", "pos"])
    return (leaves.groupBy("tree", block).cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expand, schema))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give; null for a null leaf."""
    return F.aggregate(proof, leaf, lambda below, side: F.sha2(F.concat(side["before"], below, side["after"]), 256))


def audit(received: DataFrame, manifest: Manifest, fields: Sequence[str], key: str = "doc_id",
          group: str = "source") -> DataFrame:
    """Check the documents ``received`` against the manifest of the originals.

    One row per document of the manifest: ``key, leaf, subroot, root, proof``,
    the ``folded_root`` of what was received, and whether it is ``verified``,
    that is equal to the root.  A document that was not received has no folded
    root and is not verified.  Rows that repeat a key are matched in the order
    of their groups and digests.  Documents that the manifest lacks are left out.
    """
    leaves = count_copies(manifest.leaves)
    found = count_copies(received.select(F.col(key).alias("key"), tree_name(group).alias("tree"),
                                         leaf_digest(fields).alias("leaf")))
    found = found.select(F.col("key").alias("_key"), F.col("copy").alias("_copy"), F.col("leaf").alias("received"))
    both = leaves.join(found, F.col("key").eqNullSafe(F.col("_key")) & (F.col("copy") == F.col("_copy")), "left")
    proved = prove(both.drop("_key", "_copy", "copy"), manifest.nodes)
    folded = fold(F.col("received"), F.col("proof"))
    return (proved.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))

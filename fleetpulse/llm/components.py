"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: rows ``id, component_id``.

    ``links`` holds undirected links in its columns ``a`` and ``b``, both
    integers.  Ids without a link to another id have no row.

    Each step points every id at the neighbour (or itself) that comes first
    in a hashed order and merges the ids that point at the same one, so a
    share of the ids goes in each step, whatever the shape of the graph.
    Steps are written to the shared folder, which cuts the lineage and
    outlives lost executors.
    """
    folder = scratch_dir(links.sparkSession, "components")
    links = materialize(links.select("a", "b").where("a != b").distinct(), f"{folder}/links")
    if links.isEmpty():
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    owners, step = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
        near = materialize(
            first.select("a", F.least("near", _ranked("a"))["id"].alias("to")),
            f"{folder}/near-{step}")
        owners = near if owners is None else materialize(
            owners.join(near.toDF("to", "next"), "to", "left")
            .select("a", F.coalesce("next", "to").alias("to")), f"{folder}/owners-{step}")
        links = materialize(
            links.join(near.toDF("a", "a2"), "a").join(near.toDF("b", "b2"), "b")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .where("a != b").distinct(), f"{folder}/links-{step}")
        step += 1
    smallest = owners.groupBy("to").agg(F.min("a").alias("component_id"))
    return owners.join(smallest, "to").select(F.col("a").alias("id"), "component_id")


def _ranked(name: str) -> Column:
    return F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("id"))

"""Near-duplicate vectors by product quantisation with an exact rerank.

Vectors go to the inverted list of their nearest coarse centroid and are
stored there as codes of their residual, one byte per subspace.  Each vector
then searches its own list and all others that lie nearly as close, ranks the
codes with a table of distances, and confirms what is left by the exact
cosine.  Both codebooks are fitted on a bounded sample; every vector is
indexed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.skew import join_groups
from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Coarse lists, at most; below that, the square root of the vectors.
MAX_LISTS = 1024
#: Entries of each subspace's codebook (one byte) and dimensions per subspace.
CODES, SUBSPACE = 256, 8
#: Vectors of one list that are searched at once, and about as many that search
#: them; longer lists and more searches are cut.
BLOCK = 4096


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        count = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse centroids and one residual codebook per subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = k_means(sample, min(lists, len(sample)))
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        self.cuts = list(range(0, sample.shape[1], SUBSPACE))
        self.books = [k_means(rest[:, c:c + SUBSPACE], min(CODES, len(rest)), 4) for c in self.cuts]

    def encode(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        rest = x - self.coarse[own]
        return np.stack([nearest(rest[:, c:c + SUBSPACE], book)
                         for c, book in zip(self.cuts, self.books)], 1).astype(np.uint8)

    def decode(self, codes: np.ndarray, own: int) -> np.ndarray:
        return np.hstack([b[codes[:, i]] for i, b in enumerate(self.books)]) + self.coarse[own]

    def distances(self, queries: np.ndarray, codes: np.ndarray, own: int) -> np.ndarray:
        """Squared distances from each query to each code of one list, summed
        from a table of the distances to the codebooks' entries."""
        rest = queries - self.coarse[own]
        total = np.zeros((len(queries), len(codes)))
        for i, (c, book) in enumerate(zip(self.cuts, self.books)):
            part = rest[:, c:c + SUBSPACE]
            table = (part ** 2).sum(1)[:, None] - 2 * part @ book.T + (book ** 2).sum(1)
            total += table[:, codes[:, i]]
        return total

    def lists_to_search(self, x: np.ndarray, own: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's position and a list that it searches."""
        to_centre = (self.coarse ** 2).sum(1) - 2 * x @ self.coarse.T
        between = np.sqrt(((self.coarse[:, None] - self.coarse[None]) ** 2).sum(2))
        border = to_centre - to_centre[np.arange(len(x)), own][:, None]
        return np.nonzero(border <= 2 * reach * between[own])


def spanning_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that join what the given ones join, at most one for each id."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[other], "b": ids[label[other]], "n": 0}).astype("int64")


def deal(entries: DataFrame) -> DataFrame:
    """``entries`` with the columns ``block`` and ``part``: the stored vectors of
    each list are cut into blocks and its queries into parts, and each query
    meets each stored vector in one pair of them.  Lists that store nothing are
    left out."""
    blocks = lambda query: F.ceil(F.count(F.when(F.col("query") == query, 1)) / BLOCK).cast("int")
    sizes = entries.groupBy("list").agg(blocks(False).alias("blocks"), blocks(True).alias("parts"))
    entries = entries.join(F.broadcast(sizes.where("blocks > 0 and parts > 0")), "list")  # a row per coarse list
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = entries.where("not query").withColumn("block", own("blocks")).withColumn("part", each("parts"))
    asked = entries.where("query").withColumn("part", own("parts")).withColumn("block", each("blocks"))
    return stored.unionByName(asked).drop("blocks", "parts")


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 least: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is at least ``least``.

    Returns ``key, n_links, component_id, kept``, one row per input row: how
    many other rows are linked with it directly, the smallest key that links
    lead to, and whether that is the row itself.  Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing, nor
    do vectors of different lengths with each other.  Rows without a key are
    returned alone, with a null ``component_id``.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "vector_dedup")
    v = F.col("v")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = (F.col("id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    # Equal vectors are searched once and count as often as they occur.
    distinct = materialize(rows.where(usable).groupBy("v").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), f"{folder}/distinct")
    found = []
    for size in [r[0] for r in distinct.select(F.size("v")).distinct().collect()]:
        found.append(_search(distinct.where(F.size("v") == size), size, least))
    if not found:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = materialize(links, f"{folder}/links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(links.select("a", "b"))
    known = materialize(
        distinct.join(counts, F.col("id") == F.col("a"), "left").drop("a").join(groups, "id", "left")
        .select("v", "copies", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                F.coalesce("component_id", "id").alias("c")), f"{folder}/known")
    judged = join_groups(rows.where(usable), known, "v", "copies")
    alone = rows.where(~F.coalesce(usable, F.lit(False)))
    out = judged.select("id", "n", "c").union(alone.select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_links"), F.col("c").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("c"), F.lit(False)).alias("kept"))


def unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1.  The largest component is made 1 first, so that no norm overflows or vanishes."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _search(distinct: DataFrame, size: int, least: float) -> DataFrame:
    """Rows ``a, b, n``: ``n`` rows found to be linked with ``a`` in one list,
    or, where ``n`` is 0, a link; the links join all that are linked.

    A list is searched if the query lies within ``reach`` of the border between
    the list's cell and the query's own.  That is half the length of the
    longest link, so at least one end of each link finds the other.
    """
    reach = (2 - 2 * least) ** 0.5 / 2 + 1e-3
    spark = distinct.sparkSession
    n = distinct.count()
    picked = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toPandas()["v"]
    sample = unit(np.stack(picked.to_numpy()))
    lists = int(min(MAX_LISTS, max(1, n ** 0.5)))
    quantiser = spark.sparkContext.broadcast(Quantiser(sample, lists))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = quantiser.value
        for frame in frames:
            if not len(frame):
                continue
            x = unit(np.stack(frame["v"].to_numpy()))
            own = nearest(x, q.coarse)
            codes = q.encode(x, own)
            at, to = q.lists_to_search(x, own, reach)
            searched = np.zeros((len(x), len(q.coarse)), bool)
            searched[at, to] = True
            yield pd.DataFrame({"list": own, "query": False, "id": frame["id"], "copies": frame["copies"], "home": own,
                                "v": [r.tobytes() for r in x], "code": [r.tobytes() for r in codes],
                                "searched": [r.tobytes() for r in np.packbits(searched, axis=1)]})
            yield pd.DataFrame({"list": to, "query": True, "id": frame["id"].to_numpy()[at],
                                "copies": frame["copies"].to_numpy()[at], "home": own[at],
                                "v": [x[i].tobytes() for i in at], "code": b"", "searched": b""})

    entries = distinct.mapInPandas(
        index, "list int, query boolean, id long, copies long, home int, v binary, code binary, searched binary")
    entries = materialize(entries, f"{scratch_dir(spark, 'vector_dedup')}/entries")

    def compare(where: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        queries, members = entries[entries["query"]], entries[~entries["query"]]
        none = pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        if not len(queries) or not len(members):
            return none
        q, own = quantiser.value, int(where[0])
        y = np.frombuffer(b"".join(members["v"])).reshape(len(members), size)
        codes = np.frombuffer(b"".join(members["code"]), np.uint8).reshape(len(members), -1)
        error = np.linalg.norm(y - q.decode(codes, own), axis=1)
        furthest = ((2 - 2 * least) ** 0.5 + error + 1e-6) ** 2  # no link lies beyond
        ids, copies = members["id"].to_numpy(), members["copies"].to_numpy()
        searched = np.frombuffer(b"".join(members["searched"]), np.uint8).reshape(len(members), -1)
        searched = np.unpackbits(searched, axis=1).astype(bool)
        unasked = np.zeros(len(members), "int64")  # links that the stored vector does not find itself
        counts, stars = [], [none]
        for first in range(0, len(queries), 512):
            part = queries.iloc[first:first + 512]
            x = np.frombuffer(b"".join(part["v"])).reshape(len(part), size)
            a, b = np.nonzero(q.distances(x, codes, own) <= furthest)
            asker = part["id"].to_numpy()
            linked = (np.einsum("ij,ij->i", x[a], y[b]) >= least) & (asker[a] != ids[b])
            a, b = a[linked], b[linked]
            total = np.bincount(a, copies[b], len(part)).astype("int64")
            counts.append(pd.DataFrame({"a": asker, "b": asker, "n": total})[total > 0])
            missed = ~searched[b, part["home"].to_numpy()[a]]
            np.add.at(unasked, b[missed], part["copies"].to_numpy()[a[missed]])
            stars.append(spanning_links(asker[a], ids[b]))
        counts.append(pd.DataFrame({"a": ids, "b": ids, "n": unasked})[unasked > 0])
        links = pd.concat(stars)
        return pd.concat([*counts, spanning_links(links["a"].to_numpy(), links["b"].to_numpy())])

    return deal(entries).groupBy("list", "block", "part").applyInPandas(compare, "a long, b long, n long")

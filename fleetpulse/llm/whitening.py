"""Whitening of embeddings over their distinct vectors.

Equal vectors are grouped first.  The covariance weighs each distinct vector
by its number of copies or by one, each distinct vector is whitened once, and
the rows take the result of their group.  Sums are exact, and vectors are
centred before they are multiplied, so a mean far from zero costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.skew import join_groups
from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir

#: Vectors that are multiplied at once.
CHUNK = 10_000
LARGEST = 2 ** 63 - 1


def round_down(vectors: DataFrame, vector: str, steps: int) -> DataFrame:
    """``vectors`` with each entry as the whole number of steps of ``1/steps``
    below it.  Rows whose vector is null or holds null, NaN or infinite entries are dropped."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & usable).withColumn(
        vector, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of batches with their ``x`` as a matrix of ``size`` columns; shorter vectors end in zeros."""
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            values, lengths = part["x"].flatten().to_numpy(), part["x"].value_lengths().to_numpy()
            x = np.zeros((part.num_rows, size), values.dtype)
            x[np.arange(size) < lengths[:, None]] = values
            yield part, x


def totals(fit: DataFrame, size: int) -> tuple[int, list]:
    """The sum of the weights, and of the weighted vectors per dimension: exact for whole numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, 0, 0
        for part, x in chunks(batches, size):
            weight = part["weight"].to_numpy()
            n += int(weight.sum())
            if x.dtype == np.int64:  # halves of 32 bits, whose sums fit
                high, low = high + weight @ (x >> 32), low + weight @ (x & 0xFFFFFFFF)
            else:
                low = low + weight @ x
        if n:
            sums = [str((int(h) << 32) + int(l)) for h, l in zip(high, low)] if np.ndim(high) else map(repr, low.tolist())
            yield pa.RecordBatch.from_pydict({"at": list(range(-1, size)), "total": [str(n), *sums]})

    whole = dict(fit.dtypes)["x"] == "array<bigint>"
    rows = (fit.select("x", "weight").mapInArrow(add, "at long, total string")
            .groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)" if whole else "double")).alias("total")).collect())
    found = {r["at"]: r["total"] for r in rows}
    return int(found.get(-1, 0)), [int(found[i]) if whole else found[i] for i in range(size) if i in found]


def covariance(fit: DataFrame, n: int, sums: list) -> np.ndarray:
    """The covariance of ``x`` by ``weight``, with ``n`` as its divisor.

    Each task multiplies its centred vectors and returns one matrix, row by
    row, and Spark adds up the rows of all tasks.
    """
    size, mean = len(sums), np.array([s / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part, x in chunks(batches, size):
            centred = x - mean
            total += (centred * part["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": list(range(size)), "line": [line.tobytes() for line in total]})

    def add(lines: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(lines["line"].to_pylist())).reshape(-1, size).sum(0)
        return pa.table({"at": lines["at"][:1], "line": [total.tobytes()]})

    schema = "at long, line binary"
    lines = fit.select("x", "weight").mapInArrow(multiply, schema).groupBy("at").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["line"] for r in sorted(lines, key=lambda r: r["at"]))).reshape(size, size) / n


def squared_deviation(x: np.ndarray, n: int, sums: list) -> list[int | None]:
    """``sum((n * x - sums) ** 2)`` of each row without rounding; None if it is no 64-bit integer."""
    most = max(map(abs, sums), default=0) + n * int(max(-int(x.min(initial=0)), int(x.max(initial=0))))
    if most ** 2 * len(sums) > LARGEST:
        x = x.astype(object)  # Python integers
    found = ((x * n - np.array(sums, x.dtype)) ** 2).sum(1).tolist()
    return [f if f <= LARGEST else None for f in found]


def whiten(vectors: DataFrame, key: str, vector: str, components: int, by_copies: bool = False) -> DataFrame:
    """Project each vector of whole numbers on the main axes of all, scaled to unit variance.

    One row per row: ``key, n, deviation, whitened, explained, identity_error``.
    The axes are those of the covariance of the ``n`` distinct vectors, each
    counted once, or as often as it occurs with ``by_copies``.  ``whitened``
    and ``explained``, the axes' shares of the variance, are arrays that start
    with the largest.  They hold fewer than ``components`` entries if fewer
    axes have any variance.  ``deviation`` is the squared distance from the
    mean times ``n**2``, exact, or null beyond a 64-bit integer.
    ``identity_error`` is how far the covariance of the whitened vectors is
    from the identity.  Vectors shorter than the longest one end in zeros.
    Rows with a null vector are dropped.
    """
    folder = scratch_dir(vectors.sparkSession, "whiten")
    rows = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("key"), F.col(vector).alias("x"))
    same = F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x"))  # 128 bits stand for a vector in joins
    copies = F.col("copies") if by_copies else F.lit(1).cast("long")
    fit = materialize(rows.groupBy("x").agg(F.count("*").alias("copies"))
                      .select(same.alias("same"), "x", "copies", copies.alias("weight")), f"{folder}/distinct")
    size = fit.agg(F.max(F.size("x"))).first()[0] or 0
    n, sums = totals(fit, size)
    values, axes = np.linalg.eigh(covariance(fit, n, sums)) if n and size else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max(initial=0) * size * np.finfo(float).eps]
    scaled, mean = axes[:, order] / np.sqrt(values[order]), np.array([s / n for s in sums])
    explained = (values[order] / values.sum()).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in chunks(batches, size):
            found = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [part["same"], part["copies"], part["weight"], pa.array(squared_deviation(x, n, sums), pa.int64()),
                 pa.array(list(found), pa.list_(pa.float64()))], ["same", "copies", "weight", "deviation", "x"])

    fields = fit.select("same", "copies", "weight").schema.simpleString()[len("struct<"):-1]
    white = materialize(fit.mapInArrow(project, f"{fields}, deviation:bigint, x:array<double>"), f"{folder}/whitened")
    error = 0.0
    if len(order):
        error = float(np.abs(covariance(white, *totals(white, len(order))) - np.eye(len(order))).max())
    joined = join_groups(rows.select("key", same.alias("same")), white.drop("weight"), "same", "copies")
    return joined.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation",
                         F.col("x").alias("whitened"), F.lit(explained).cast("array<double>").alias("explained"),
                         F.lit(error).alias("identity_error"))

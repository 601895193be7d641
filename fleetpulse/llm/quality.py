"""Quality classifier by importance resampling.

Two generative models over hashed character n-grams are compared: one of
texts labelled as good, one of the whole corpus.  A document's log weight is
that of its least likely passage, so that a few bad words count as much in a
long text as in a short one.  Documents are then sampled by their weights
without replacement: Gumbel noise is added and the top k stay, where k is the
number of documents that score like good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.columns import fold_rows, schema_of, unfold_rows
from fleetpulse.llm.hashing import LOWER, STEP, groups, text_bytes
from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir

#: Bytes of an n-gram, and buckets (a power of two) that n-grams are hashed to.
GRAM, BUCKET_BITS = 5, 20
#: Bytes of a passage.
PASSAGE = 32
#: N-grams added to each count, so that rare ones say little.
PRIOR = 1.0
#: Labelled documents that are learned from, at most.
LABELS = 40_000
#: Share of good documents that may score below the threshold.
LOSS = 0.002


@dataclass
class Model:
    """The log ratio of the two models for each bucket, and the lowest weight
    that still counts as good."""

    ratio: np.ndarray
    least: float = -np.inf


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; 0 where the text ends
    before the n-gram does.  ASCII letters count in lower case."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = LOWER[data]
    eight = np.ndarray((len(data),), "<u8", padded, strides=(1,))
    buckets = ((eight << np.uint64(64 - 8 * GRAM)) * STEP) >> np.uint64(64 - BUCKET_BITS)
    buckets = buckets.astype(np.int32)
    for i in range(1, GRAM):
        last = offsets[1:] - i
        buckets[last[last >= offsets[:-1]]] = 0
    return buckets


def log_weights(ratio: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the smallest sum of log ratios over a passage; 0 for one
    without an n-gram."""
    out = np.zeros(len(offsets) - 1)
    if not len(data):
        return out
    size = np.diff(offsets)
    passages = -(-size // PASSAGE)
    text = np.repeat(np.arange(len(size)), passages)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    sums = np.add.reduceat(ratio[gram_buckets(data, offsets)], offsets[text] + nth * PASSAGE)
    full = size > 0
    first = (np.cumsum(passages) - passages)[full]
    out[full] = np.minimum.reduceat(sums, first)
    return out


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Learn both models.  ``labels`` has a row per judged document with
    ``quality`` (1 for good) and ``toxic`` (0 for harmless).

    The corpus model counts every document.  The other learns from half of at
    most ``LABELS`` labelled documents; the rest of them set the threshold.
    Without a good document every document counts as good.
    """
    judged = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
              .agg((F.coalesce(F.min("quality") == 1, F.lit(False))
                    & F.coalesce(F.max("toxic") == 0, F.lit(False))).alias("good"))
              .orderBy(F.xxhash64("key")).limit(LABELS)
              .select("key", F.when(~F.col("good"), 0).otherwise(F.lit(1) + F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2)))
                      .cast("int").alias("role")))
    source = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(judged), "key", "left").select("text", "role"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            good = batch["role"].fill_null(0).to_numpy(zero_copy_only=False) == 1
            for a, b in groups(offsets):
                part = gram_buckets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                total[0] += np.bincount(part, minlength=total.shape[1])
                if good[a:b].any():
                    mine = np.repeat(good[a:b], np.diff(offsets[a:b + 1]))
                    total[1] += np.bincount(part[mine], minlength=total.shape[1])
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen.astype(np.int32), *total[:, seen])],
                                         ["bucket", "corpus", "target"])

    counts = (source.mapInArrow(count, "bucket int, corpus long, target long").groupBy("bucket")
              .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.zeros((2, 1 << BUCKET_BITS))
    corpus[counts["bucket"]], target[counts["bucket"]] = counts["corpus"], counts["target"]
    corpus[0] = target[0] = 0
    if not target.any():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32))
    expected = corpus * (target.sum() / corpus.sum())
    model = Model(np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32))
    held_out = (documents.join(F.broadcast(judged.where("role = 2").select(F.col("key").alias("_judged"))),
                               F.col(key) == F.col("_judged"), "left_semi"))
    weights = weigh(held_out.select(key, text), model, key, text).select("log_weight").toPandas()["log_weight"]
    if len(weights):
        model.least = float(np.quantile(weights, LOSS))
    return model


def weigh(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with two more columns: ``log_weight`` and ``draw``, the
    log weight with Gumbel noise.  Columns of those names are replaced.  The
    noise depends on the key alone, so a repeated run draws the same."""
    shared = documents.sparkSession.sparkContext.broadcast(model.ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch[text])
            weights = [log_weights(ratio, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                       for a, b in groups(offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *weights]))],
                                             [*batch.schema.names, "log_weight"])

    source = documents.drop("log_weight", "draw")
    return source.mapInArrow(score, schema_of(source, log_weight="double")).withColumn(
        "draw", F.col("log_weight") + gumbel(key))


def gumbel(key: str) -> Column:
    """Gumbel noise drawn from the hash of a key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(7)), 12) + 0.5) / 2.0 ** 52
    return -F.log(-F.log(uniform))


def top_k_cut(draws: DataFrame, k: int, column: str = "draw", bins: int = 4096) -> float:
    """The k-th largest value, found by counting values in ever finer bins."""
    if k <= 0:
        return np.inf
    value = F.col(column)
    low, high = draws.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((value - low) / width), F.lit(bins - 1))
        counts = (draws.where(value.between(low, high)).groupBy(at.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy(F.desc("bin")).collect())
        for row in counts:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def sample(documents: DataFrame, labels: DataFrame, key: str = "doc_id",
           text: str = "text") -> tuple[DataFrame, Model, float]:
    """Judge every document: ``key, log_weight, draw, kept``, one row per row;
    with the model, and the lowest draw that is kept.

    Null and empty texts have the weight 0, which is that of a text as common
    among good documents as in the corpus.  Documents with equal keys and
    texts are kept or rejected together.
    """
    model = fit(documents, labels, key, text)
    drawn = weigh(documents.select(key, text), model, key, text).drop(text)
    drawn = materialize(drawn, f"{scratch_dir(documents.sparkSession, 'quality')}/weights")
    cut = top_k_cut(drawn, drawn.where(F.col("log_weight") >= model.least).count())
    return drawn.withColumn("kept", F.col("draw") >= cut), model, cut


def keep_good(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the sample keeps, with all their columns."""
    _, model, cut = sample(documents, labels, key, text)
    kept = weigh(fold_rows(documents, key, text), model, "key", "text").where(F.col("draw") >= cut)
    return unfold_rows(kept, documents.columns, text)

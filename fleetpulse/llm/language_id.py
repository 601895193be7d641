"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The weights are
trained by follow-the-regularised-leader with elastic-net penalties, which
leaves most of them at zero, and the scores are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.columns import schema_of
from fleetpulse.llm.hashing import STEP

#: N-grams have one to this many characters; they are hashed to buckets.
LONGEST, BUCKET_BITS = 3, 16
#: Texts of each language that the weights are trained on, and languages learned, at most.
SAMPLE, LANGUAGES = 800, 1000
#: Learning rate, its offset, and the elastic net's two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 3
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    """Weights per bucket and language, already multiplied by the bucket's
    inverse document frequency, which is kept to scale a text's features."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    grams = codes + np.uint64(1)
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = (grams[:-1] << np.uint64(21)) | codes[n - 1:]
        if len(grams):
            total += np.bincount((grams * STEP >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                                 minlength=len(total))
    return total


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur and their TF-IDF weights, scaled to length 1."""
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    value = counts[at] * idf[at]
    return at, value / (np.sqrt(value @ value) or 1.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], languages: list[str], idf: np.ndarray) -> Model:
    """Fit the weights on four fifths of the texts and the temperature on the rest."""
    names = sorted(set(languages))
    rows = [(*features(t, idf), names.index(l)) for t, l in zip(texts, languages)]
    held = [r for i, r in enumerate(rows) if i % 5 == 4] or rows
    rows = [r for i, r in enumerate(rows) if i % 5 < 4]
    z, n = np.zeros((2, len(idf), len(names)))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            at, value, label = rows[i]
            w = weights(at)
            error = softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squares
    w = weights(np.arange(len(idf)))
    scores = np.array([value @ w[at] for at, value, _ in held])
    labels = np.array([label for *_, label in held])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return Model(names, idf, w, min(np.geomspace(0.02, 5, 60), key=loss))


def fit(documents: DataFrame, learn: Column, text: str = "text", language: str = "lang") -> Model:
    """Learn from the rows of ``documents`` for which ``learn`` holds and that
    have a text and a language.

    Document frequencies cover all of those rows; the weights are trained on
    about ``SAMPLE`` of them per language.
    """
    rows = documents.where(learn & F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += gram_counts(value.as_py()) > 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    found = (rows.select("text").mapInArrow(frequencies, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    sizes = (rows.groupBy("language").agg(F.count("*").alias("size"))
             .orderBy(F.desc("size"), "language").limit(LANGUAGES))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    frequency = np.zeros(1 << BUCKET_BITS)
    frequency[found["bucket"]] = found["n"]
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    chance = F.shiftrightunsigned(F.xxhash64("text"), 12) / 2.0 ** 52
    picked = (rows.join(F.broadcast(sizes), "language").where(chance * F.col("size") < SAMPLE)
              .select("text", "language").distinct().toPandas())
    if not len(picked):
        return Model([], idf, np.zeros((len(idf), 0)))
    picked = picked.sort_values(["text", "language"]).sample(frac=1, random_state=1)
    return train(picked["text"].tolist(), picked["language"].tolist(), idf)


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the calibrated
    probability of that language.  Columns of those names are replaced.

    Only the text is looked at, all of it.  A text that is null or has no
    letter is ``und`` with the score 0, and so is every text if no language
    was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch[text]:
                value = value.as_py()
                if not m.languages or value is None or not LETTER.search(value):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, x = features(value, m.idf)
                p = softmax(x @ m.weights[at] / m.temperature)
                names.append(m.languages[p.argmax()])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    source = documents.drop("lang_pred", "score")
    return source.mapInArrow(predict, schema_of(source, lang_pred="string", score="double"))

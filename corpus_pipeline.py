"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept.  Results are stored between stages, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, minhash, quality, sentencepiece_codec, suffix_dedup
from fleetpulse.llm.jobs import piece_model
from fleetpulse.plans.storage import materialize, table
from fleetpulse.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    copies = minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages that an earlier document holds, and drop what is left empty."""
    cut = suffix_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.trim("text") != "").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids; its text is what they decode to.

    The stages before it leave a large heap behind, so workers get little memory.
    """
    return sentencepiece_codec.encode_texts(docs, piece_model(), decoded="text", memory=64 << 20)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = scratch_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs

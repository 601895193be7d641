"""Jobs that apply the corpus operators to whole tables of a folder.

Each takes ``(spark, data_dir)`` and reads ``data_dir/<table>.parquet``.
Tokenizer models come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (decontaminate, language_id, merkle, minhash, packing, quality, sentencepiece_codec,
                            suffix_dedup, token_counts, url_filter, vector_dedup, warc, whitening)
from fleetpulse.plans.storage import table
from fleetpulse.session import scratch_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}

DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return vector_dedup.link_vectors(table(spark, data_dir, "embeddings"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_texts(documents, piece_model(), restored="restored")
    return encoded.select("doc_id", "tokens", F.coalesce(F.size("tokens"), F.lit(0)).alias("n_tokens"), "restored")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report on the records read back."""
    folder = scratch_dir(spark, "page_archives")
    index = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return (warc.read_archives(index, folder, payload=False).withColumnRenamed("key", "page_id")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), token_counts.word_pieces(piece_model()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document.  A third of the documents, by
    a checksum of the id, is held out from learning."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.fit(documents, ~held_out & F.col("doc_id").isNotNull())
    predicted = language_id.identify(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance weight of each document and whether it is sampled."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return quality.sample(documents, labels)[0]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return suffix_dedup.removal_report(table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding, rounded down to steps of 1/256."""
    stepped = whitening.round_down(table(spark, data_dir, "embeddings"), "embedding", 256)
    found = whitening.whiten(stepped, "vec_id", "embedding", components=4)
    return found.select("vec_id", F.posexplode("whitened").alias("component", "whitened"), "n", "deviation",
                        "explained", "identity_error").select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "component").alias("explained"), "identity_error")


def audit_documents(originals: DataFrame, received: DataFrame) -> DataFrame:
    """Hold documents against a manifest of the originals: each one's proof,
    as a digest, and whether it is unchanged."""
    folder = scratch_dir(originals.sparkSession, "audit_documents")
    manifest = merkle.write_manifest(originals, folder, DOCUMENT_FIELDS)
    siblings = F.array_join(F.transform("proof", lambda side: F.concat(side["before"], side["after"])), "")
    return (merkle.audit(received, manifest, DOCUMENT_FIELDS)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    "verified"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer, capacity=1024, end=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")

"""Operators on texts against plain versions.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import (decontaminate, language_id, minhash, quality, sentencepiece_codec, suffix_dedup,
                            token_counts)
from fleetpulse.llm.jobs import piece_model

WORDS = ["über", "the", "Cat", "sat", "on", "42", "mats", "naïve", "and", "ran", "so", "far", "away", "日本", "x"]
ODD = [None, "", " ", "\n\t", "word", "!!!", "\0", "😀", "▁", "a" * 5000, "x y z"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def table(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], schema).repartition(3)


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_suffix_dedup_equals_brute_force(spark):
    shared = [prose(s, 20) for s in range(4)]
    rng = random.Random(1)
    texts = [" ".join([prose(100 + i, rng.randrange(12)), rng.choice(shared), prose(200 + i, rng.randrange(12)),
                       rng.choice(shared)[rng.randrange(60):]]) for i in range(60)] + ODD + ["a" * 5000, texts_end()]
    rows = [(None if i == 7 else i // 2 if i > 50 else i, t) for i, t in enumerate(texts)]  # ids repeat, one is missing
    got = suffix_dedup.removal_report(spark.createDataFrame(rows, "doc_id long, text string"))
    raw = [(k, (t or "").encode()) for k, t in rows]
    first = {}
    for k, t in raw:
        for i in range(len(t) - 49 if k is not None else 0):
            first[t[i:i + 50]] = min(k, first.get(t[i:i + 50], k))
    want = []
    for k, t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - 49 if k is not None else 0):
            if first[t[i:i + 50]] < k:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((k, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert sum(w[2] for w in want) > 1000


def texts_end():
    return prose(0, 20)[:50]


def test_removal_keeps_characters_and_columns(spark):
    shared = "é" * 60
    df = spark.createDataFrame([(1, shared, "a", "b"), (2, "xx" + shared[:30] + "yy", None, "c")],
                               "doc_id long, text string, spans string, key string")
    got = suffix_dedup.remove_repeats(df)
    assert got.columns == df.columns
    assert {tuple(r) for r in got.collect()} == {(1, shared, "a", "b"), (2, "xxyy", None, "c")}


def similarity(a, b):
    sides = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (words(a), words(b))]
    return (sides[0] & sides[1]).total() / (sides[0] | sides[1]).total()


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for s in range(25):
        base = prose(s, 150).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 12)[:s % 5]:
            copy = base[:]
            for c in range(changes):
                copy[(c * 31 + s) % 150] = f"new{s}"
            texts.append(" ".join(copy).upper())
    texts += ODD + ["word"]
    got = {r.doc_id: r for r in minhash.near_duplicates(table(spark, texts)).collect()}
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if words(texts[i]) and words(texts[j]) and similarity(texts[i], texts[j]) >= 0.8:
                old, new = group[i], group[j]
                group = [min(old, new) if g in (old, new) else g for g in group]
    assert [got[i].group_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.group_id) for r in got.values())


@pytest.mark.parametrize("block", [minhash.BLOCK, 7])
def test_near_duplicates_among_pages_of_one_template(spark, monkeypatch, block):
    """Pages of about 0.7 similarity share band values; the pairs of 0.8 among them are found."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    template = prose(1, 128).split()
    page = lambda pair, own: [f"pair{pair}word{i}" for i in range(10)] + [f"page{own}word{i}" for i in range(12)]
    texts = [" ".join(template[:60] + page(i % 380, i) + template[60:]) for i in range(400)]
    assert similarity(texts[0], texts[380]) >= 0.8 > 0.72 > similarity(texts[0], texts[1]) > 0.65
    got = {r.doc_id: r.group_id for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: i % 380 for i in range(400)}


def test_sketches_that_differ_in_the_sign_bit_are_alike():
    a = np.array([[5, 9]])
    assert minhash.alike(a, a ^ np.int64(-2**63)).all() and not minhash.alike(a, ~a).any()


def test_token_ids_equal_the_library_and_decode(spark):
    import sentencepiece

    rng = random.Random(2)
    parts = ["  ", "the", "ing", " ", "\n", "\r", "é", "½", "😀", "\0", "1", ".", "er", "aa", " " * 20, "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)] + [t for t in ODD if t != "▁"]
    encoded = sentencepiece_codec.encode_texts(table(spark, texts), piece_model())
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for r in encoded.collect():
        assert r.tokens == (None if r.text is None else library.encode(r.text)), repr(r.text)
    decoded = sentencepiece_codec.decode_tokens(encoded, piece_model())
    assert {r.doc_id: r.text for r in decoded.collect()} == dict(enumerate(texts))


def test_token_ids_of_long_words_equal_the_library():
    import sentencepiece

    rng = random.Random(3)
    texts = ["".join(rng.choices(["the", "ing", "er", "aa", "on", "s", "é", "😀"], [9, 9, 9, 9, 9, 9, 1, 1], k=k))
             for k in range(0, 400, 7)]
    ids = sentencepiece_codec.Encoder(sentencepiece_codec.Pieces(piece_model())).encode(texts)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    assert [np.frombuffer(i, np.int32).tolist() for i in ids] == library.encode(texts)


def test_piece_counts_equal_the_library(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.word_pieces(piece_model())
    vocab = {p: i for i, p in enumerate(["[UNK]", *pieces])}
    library = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10_000))
    library.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [prose(s, 40) + " walking, tokenization! l'été (re-run) 日本語 ͸x" for s in range(20)] + ODD[:8]
    for r in token_counts.count_tokens(table(spark, texts), pieces).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "").ids), texts[r.doc_id]


def test_leaks_equal_brute_force(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 10)), (3, "Only, four words HERE"), (4, None), (5, ""), (1, prose(1, 30)),
             (6, prose(1, 14))]
    texts = [prose(50, 9) + " ; " + prose(1, 30)[:n] + " " + prose(51, 5) for n in range(0, 120, 17)]
    texts += [prose(2, 10).upper() + "--only\tfour words here", "é only four words here",
              "SOME WORDS: ONLY FOUR Words Here AND MORE", *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect():
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found)), texts[r.doc_id]
        assert [x for s in r.spans for x in words(texts[r.doc_id][s.start:s.end])] == [w[i] for i in sorted(hit)]


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    learn = F.col("doc_id") % 2 == 0
    model = language_id.fit(documents, learn)
    got = language_id.identify(documents.where(~learn), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.93 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = {r.text: r for r in language_id.identify(table(spark, ODD), model).collect()}
    assert [t for t, r in odd.items() if r.lang_pred == "und"] and odd[None].score == 0
    assert odd["!!!"].lang_pred == "und" and odd["word"].lang_pred != "und"


def test_quality_rejects_bad_and_keeps_good(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("draw", F.lit("own"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.where("draw != 'own'").isEmpty()
    judged = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").fillna(0, ["kept"])
    rate = {r.good: r.kept for r in judged.groupBy((F.expr("quality = 1 and toxic = 0")).alias("good"))
            .agg(F.avg("kept").alias("kept")).collect()}
    assert rate[True] > 0.95 and rate[False] < 0.5


@pytest.mark.parametrize("k", [1, 3, 500, 1000])
def test_top_k_cut(spark, k):
    df = spark.range(1000).select((F.pmod(F.xxhash64("id"), F.lit(700)) / 7.0).alias("draw"))
    assert quality.top_k_cut(df, k, bins=5) == sorted((r.draw for r in df.collect()), reverse=True)[k - 1]


def test_empty_tables(spark):
    none = table(spark, ODD).where("false")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for result in (suffix_dedup.removal_report(none), suffix_dedup.remove_repeats(none), minhash.near_duplicates(none),
                   sentencepiece_codec.encode_texts(none, piece_model()), decontaminate.find_leaks(none, items),
                   decontaminate.drop_leaks(none, items.where("false")), quality.keep_good(none, labels),
                   token_counts.count_tokens(none, ["a"]),
                   language_id.identify(none, language_id.fit(none.withColumn("lang", F.lit("en")), F.lit(True)))):
        assert result.count() == 0


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert set(result.columns) == {*documents.columns, "tokens"}
    assert 0 < result.count() < documents.count()

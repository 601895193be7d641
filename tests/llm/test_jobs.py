"""Every column of the corpus jobs, against plain versions over stored tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetpulse.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _stored(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").collect()


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_benchmark_leaks(spark, data_dir):
    windows = defaultdict(set)
    for item in _stored(spark, data_dir, "benchmark"):
        words = _words(item.text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[i:i + 10])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    expected = Counter()
    for doc in _stored(spark, data_dir, "documents"):
        words, hit, items = _words(doc.text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc.doc_id, len(words), len(hit), len(items), digest, bool(hit)] += 1
    got = jobs.benchmark_leaks(spark, data_dir).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert Counter(map(tuple, got.collect())) == expected


def test_url_verdicts(spark, data_dir):
    rules = {tuple(rule.split("/", 1)): (rule, verdict) for rule, verdict in jobs.URL_RULES.items()}
    expected = Counter()
    for page in _stored(spark, data_dir, "pages"):
        host, path = "", ""
        if page.url and "://" in page.url:
            host, rest = re.fullmatch(r"([^/?#]*)(.*)", page.url.split("://", 1)[1], re.S).groups()
            host, path = host.translate(LOWER), re.split("[?#]", rest)[0]
        fitting = [found for (domain, start), found in rules.items()
                   if ("." + host).endswith("." + domain) and path.startswith("/" + start)]
        rule, verdict = max(fitting, key=lambda found: len(found[0]), default=(None, None))
        expected[page.page_id, host, path, rule, verdict] += 1
    got = jobs.url_verdicts(spark, data_dir).select("page_id", "host", "path", "rule", "verdict").collect()
    assert all(r.verdict in ("allow", "block") for r in got)
    assert Counter((*r[:4], r.verdict if r.rule else None) for r in got) == expected


def test_page_archives(spark, data_dir):
    pages = [(p.page_id, (p.html or "").encode()) for p in _stored(spark, data_dir, "pages")]
    responses = {}
    for page, payload in pages:
        responses[payload] = max(page, responses.get(payload, page))
    expected = set()
    for page, payload in pages:
        revisit = len(payload) >= 1000 and responses[payload] != page
        expected.add((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                      responses[payload] if revisit else None))
    got = jobs.page_archives(spark, data_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {tuple(r) for r in got} == expected
    if len({page for page, _ in pages}) == len(pages):
        assert len(got) == len(pages)


def test_document_languages(spark, data_dir):
    languages = {d.lang for d in _stored(spark, data_dir, "documents")} | {"und"}
    texts = defaultdict(set)
    for doc in _stored(spark, data_dir, "documents"):
        texts[doc.doc_id].add(doc.text)
    for row in jobs.document_languages(spark, data_dir).collect():
        held_out = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        letters = [any(c.isalpha() for c in text or "") for text in texts[row.doc_id]]
        assert row.held_out == held_out and row.lang_pred in languages and 0 <= row.score <= 1
        assert any((row.lang_pred != "und") == known for known in letters)


def test_vector_groups(spark, data_dir):
    rows = list({r.vec_id: r for r in _stored(spark, data_dir, "embeddings")}.values())
    if len(rows) != spark.read.parquet(f"{data_dir}/embeddings.parquet").count():
        pytest.skip("one id names several vectors here")
    size = max(len(r.embedding or ()) for r in rows)
    usable = [r.embedding is not None and len(r.embedding) == size and None not in r.embedding for r in rows]
    x = np.array([r.embedding if ok else [0] * size for r, ok in zip(rows, usable)], float)
    x[~np.isfinite(x).all(1)] = 0
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    x = np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    group = {r.vec_id: r.vec_id for r in rows}
    for _ in rows:
        before = dict(group)
        for i, j in zip(*np.nonzero(near)):
            group[rows[i].vec_id] = min(group[rows[i].vec_id], group[rows[j].vec_id])
        if group == before:
            break
    expected = {(r.vec_id, int(n), group[r.vec_id], group[r.vec_id] == r.vec_id) for r, n in zip(rows, near.sum(1))}
    got = jobs.vector_groups(spark, data_dir).select("vec_id", "n_links", "component_id", "kept")
    assert {tuple(r) for r in got.collect()} == expected

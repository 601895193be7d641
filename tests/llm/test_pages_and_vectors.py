"""URL rules, WARC archives, vector groups and components against plain versions.
All pages and vectors are made up for the tests."""

import hashlib
import tempfile

import numpy as np
import pytest

from fleetpulse.llm import components, url_filter, vector_dedup, warc
from fleetpulse.llm.skew import likely_in

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}

URLS = [
    ("http://a.Example.COM/en/1?x=/", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://x.www.example.com/en/a#b", "x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("ftp://example.com?q=://b.net/es/", "example.com", "", None, "allow"),
    ("http://b.net/es/\n1", "b.net", "/es/\n1", "net/es/", "block"),
    ("http://b.net/esp", "b.net", "/esp", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("same_digest", [False, True])
def test_url_rules(spark, monkeypatch, same_digest):
    if same_digest:  # the stored strings must tell colliding digests apart
        monkeypatch.setattr(url_filter.xxhash, "xxh3_64_intdigest", lambda key: 7)
        path = tempfile.mkdtemp() + "/rules"
        with open(path, "wb") as out:
            out.write(url_filter.DigestArray.pack({"a": 1, "b": 2}))
        assert (url_filter.DigestArray(path).find([b"b", b"c", b"a"]) >= 0).tolist() == [True, False, True]
        return
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for r in url_filter.judge_urls(pages, RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.page_id][1:], URLS[r.page_id][0]


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/", long), (5, "http://b/ c\r\nX: y", long), (3, None, long), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (None, "u", long), (9, "u", "<p>\r\n\r\n</p>" * 200)]
    folder = tempfile.mkdtemp() + "/archives"
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.key: r for r in warc.read_archives(index, folder).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        payload, r = (html or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        copy = html == long and key in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if copy else ("response", None))
        assert r.payload is None if copy else bytes(r.payload) == payload
    assert got[5].url == "http://b/%20c%0D%0AX:%20y"
    some = warc.read_archives(index.where("key in (4, 9)"), folder, payload=False)
    assert {r.key for r in some.collect()} == {4, 9} and "payload" not in some.columns


def test_ranges_are_merged_only_when_near():
    entry = lambda file, offset, length: {"file": file, "offset": offset, "length": length}
    got = list(warc.coalesce([entry("a", 0, 10), entry("a", 10, 5), entry("a", 10 + warc.GAP * 2, 1), entry("b", 0, 3)]))
    assert [(name, first, size, len(members)) for name, first, size, members in got] == [
        ("a", 0, 15, 2), ("a", 10 + warc.GAP * 2, 1, 1), ("b", 0, 3, 1)]


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 32))
    near = np.repeat(base[:30], 8, axis=0) + rng.normal(size=(240, 32)) * 0.12
    x = np.concatenate([base, near, base[:20] * 3, np.repeat(base[:1], 40, axis=0)])
    rows = [(int(i), [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    while (new := np.where(linked, group, len(x)).min(1).clip(max=group)).tolist() != group.tolist():
        group = new
    found = np.array([got[i].n_links for i in range(len(x))])
    assert found.sum() >= 0.99 * linked.sum() and (found <= linked.sum(1)).all()
    assert np.mean([got[i].component_id == group[i] for i in range(len(x))]) > 0.99
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_links_between_lists_count_for_both_ends(spark):
    angle = np.random.default_rng(5).uniform(0, 2 * np.pi, 400)
    x = np.stack([np.cos(angle), np.sin(angle)] + [np.zeros(400)] * 6, 1)
    x = np.concatenate([x, x[:50]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((x @ x.T >= 0.95).sum(1) - 1).tolist()))


def test_searches_of_one_list_are_cut(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    rows = [(0, False, i) for i in range(120)] + [(0, True, i) for i in range(1000)] + [(1, True, 5), (2, False, 6), (2, True, 6)]
    groups = {}
    for r in vector_dedup.deal(spark.createDataFrame(rows, "list int, query boolean, id long")).collect():
        groups.setdefault((r.list, r.block, r.part), ([], []))[r.query].append(r.id)
    assert max(len(ids) for sides in groups.values() for ids in sides) < 100
    met = sorted((key[0], q, m) for key, (members, queries) in groups.items() for q in queries for m in members)
    assert met == [(0, q, m) for q in range(1000) for m in range(120)] + [(2, 6, 6)]


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (1002, 1000)]
    got = {r.id: r.component_id for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_filter_of_keys(spark):
    keys = spark.range(0, 3000, 3).withColumnRenamed("id", "a")
    rows = spark.range(3000).selectExpr("id as a", "id as more").unionByName(spark.range(9).selectExpr("id as a", "null as more"))
    got = [r.a for r in likely_in(rows, keys, "a").collect()]
    assert set(got) >= set(range(0, 3000, 3)) and len(got) < 1100 and got.count(3) == 2
    assert likely_in(rows, keys.where("a < 0"), "a").count() == 0


def test_links_of_very_small_and_large_vectors(spark):
    """Lengths must not matter, also where a plain norm is 0 or infinite."""
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 16))
    vectors = np.concatenate([base, base + 0.01 * draw.normal(size=base.shape), base])
    scale = np.resize([1.0, 1e-170, 1e200, 1e-320], len(vectors))
    rows = [(i, (v / np.abs(v).max() * s).tolist()) for i, (v, s) in enumerate(zip(vectors, scale))]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.component_id == r.vec_id % 20 for r in got if scale[r.vec_id] != 1e-320)
    assert sum(r.n_links > 0 for r in got) >= 45

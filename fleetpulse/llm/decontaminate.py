"""Benchmark decontamination with one Aho-Corasick automaton.

Windows of ten consecutive words from every benchmark item go into one
automaton.  Each document is normalised and scanned once, and what it finds
is mapped back to words and to characters of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.columns import schema_of

#: Consecutive words of an item that count as leaked when a text holds them.
WINDOW = 10
#: Largest benchmark, in bytes of text, that one automaton is built for.
MAX_BENCHMARK_BYTES = 256 << 20

#: A word of the original text, where ASCII letters may be in upper case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: ASCII letters in lower case; every other ASCII character but digits ends a word.
_NORMAL = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else
                c + 32 if chr(c).isupper() else 32 for c in range(256))


def normalise(text: str | None) -> str:
    """The text's words with one space before, between and after them.

    Each character stands for one UTF-8 byte, which is what the automaton
    compares; without words the result is a single space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split(b" ")
    return b" ".join([b"", *filter(None, words), b""]).decode("latin-1")


def build_automaton(items: Iterable[tuple[int, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """An automaton over the windows of all items.  Each window carries its
    number of words, its length and the ids of the items that hold it."""
    owners: dict[tuple[str, ...], set[int]] = {}
    for item, text in items:
        words = normalise(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i:i + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for words, ids in owners.items():
        key = " ".join(["", *words, ""])
        automaton.add_word(key, (len(words), len(key), sorted(ids)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, set[int]]:
    """The number of words, the positions of the words hit, and the items found."""
    normal = normalise(text)
    n_words = normal.count(" ") - 1
    items: set[int] = set()
    if not len(automaton) or not n_words:
        return n_words, np.zeros(0, int), items
    spaces, edges = None, np.zeros(n_words + 1, int)
    for end, (count, length, ids) in automaton.iter(normal):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
        first = np.searchsorted(spaces, end - length + 1)
        edges[first] += 1
        edges[first + count] -= 1
        items.update(ids)
    return n_words, np.flatnonzero(np.cumsum(edges[:-1]) > 0), items


def original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Characters of the original text from the first to the last word of each run hit."""
    at = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": at[r[0]][0], "end": at[r[-1]][1]} for r in runs if len(r)]


def share_automaton(benchmark: DataFrame, item_key: str, item_text: str, window: int) -> Broadcast:
    """The benchmark's automaton, broadcast after a check of its size."""
    items = benchmark.where(F.col(item_key).isNotNull()).select(
        F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {MAX_BENCHMARK_BYTES}")
    automaton = build_automaton((r["item"], r["words"]) for r in items.collect())
    return benchmark.sparkSession.sparkContext.broadcast(automaton)


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """What each document holds of the benchmark: ``key, n_words, n_hit,
    items, spans``, one row per row of ``documents``.

    A word is a run of digits, ASCII letters (in lower case) and non-ASCII
    characters.  A word is hit if it lies in any window of an item; an item of
    fewer words is one window.  ``items`` holds the ids of the items found,
    and ``spans`` the characters of each run of hit words.  Null and empty
    texts have no words.  Items without an id are not looked for.

    The benchmark goes to every executor; one with more than
    ``MAX_BENCHMARK_BYTES`` of text is refused.
    """
    shared = share_automaton(benchmark, item_key, item_text, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            rows = []
            for value in batch["text"]:
                value = value.as_py()
                n, hit, found = scan(automaton, value)
                spans = original_spans(value, hit) if len(hit) else []
                rows.append((n, len(hit), sorted(found), spans))
            n, hit, found, spans = zip(*rows) if rows else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n, pa.int64()), pa.array(hit, pa.int64()),
                 pa.array(found, pa.list_(pa.int64())), pa.array(spans, span)],
                ["key", "n_words", "n_hit", "items", "spans"])

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(source.dtypes)["key"]
    return source.mapInArrow(
        search, f"key {kind}, n_words long, n_hit long, items array<long>, "
                "spans array<struct<start: int, end: int>>").withColumnRenamed("key", key)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    shared = share_automaton(benchmark, item_key, item_text, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [not len(scan(shared.value, value.as_py())[1]) for value in batch[text]]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(clean, schema_of(documents))

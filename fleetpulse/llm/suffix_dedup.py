"""Removal of passages that an earlier document holds, by prefix-free parsing.

A rolling hash picks a trigger in each window of 50 bytes by its content alone.
The triggers cut the text into phrases that overlap by a window less one byte,
so each window lies in exactly one phrase, that of its trigger.  Phrases with
equal content form one entry of a dictionary: what they hold is repeated as a
whole, however often it occurs.  Only phrases that share a trigger but differ
are compared byte by byte: their suffixes are sorted, which puts equal windows
of the corpus side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.columns import fold_rows, schema_of, unfold_rows
from fleetpulse.llm.hashing import STEP, SpanHash, groups, mix, text_bytes
from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir

#: Bytes of a repeated string, and of the trigger inside it.
WINDOW, TRIGGER = 50, 24
#: Phrases that a task gathers before it passes them on.
GATHERED = 2_000_000
#: Dictionary parts per shuffle partition.
PARTS = 4


def slide(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        x = pick(x[:-done], x[done:])
        done *= 2
    return pick(x[:len(x) - width + done], x[width - done:]) if done < width else x


class Phrases:
    """The phrases of a group of texts: the text that each is in, its trigger's
    hash, 48 bits of its own hash, its first byte, and its number of windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        none = np.zeros(0, np.int64)
        self.text, self.first, self.windows = none, none, none
        self.trigger = self.content = none.astype(np.uint64)
        if len(data) < WINDOW:
            return
        spans = SpanHash(data)
        hashes = spans.windows(TRIGGER)
        lowest = slide(hashes, WINDOW - TRIGGER + 1, np.minimum)
        n = len(lowest)
        inside = np.arange(n) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[:n]
        new = np.ones(n, bool)  # windows follow each other while they have the same trigger at the same place
        new[1:] = (lowest[1:] != lowest[:-1]) | (hashes[:n - 1] == lowest[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, n))
        own = inside[first]
        self.first, self.windows = first[own], windows[own]
        self.text = np.searchsorted(offsets, self.first, "right") - 1
        self.trigger = lowest[self.first]
        self.content = spans(self.first, self.first + self.windows + WINDOW - 1) >> np.uint64(16)


def first_of_groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def narrow(x: np.ndarray) -> bytes:
    """Non-negative integers in the smallest type that holds them."""
    return x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes()


def widen(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"u{len(raw) // n}").astype(np.int64)


def pack_phrases(trigger: np.ndarray, content: np.ndarray, doc: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part of the dictionary; 10 bytes for a phrase and few for its document."""
    part = ((trigger >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((doc, part))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    rows = []
    for rows_of in np.split(order, cuts[1:]) if len(order) else []:
        ids = doc[rows_of]
        rows.append({"part": int(part[rows_of[0]]), "base": int(ids[0]), "steps": narrow(np.diff(ids, prepend=ids[0])),
                     "triggers": trigger[rows_of].astype(np.uint32).tobytes(),
                     "contents": content[rows_of].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()})
    return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("base", pa.int64()), *(
        (c, pa.binary()) for c in ("steps", "triggers", "contents"))]))


def unpack_phrases(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    trigger, content, doc = [], [], []
    for row in table.to_pylist():
        trigger.append(np.frombuffer(row["triggers"], np.uint32))
        n = len(trigger[-1])
        six = np.zeros((n, 8), np.uint8)
        six[:, :6] = np.frombuffer(row["contents"], np.uint8).reshape(n, 6)
        content.append(six.view(np.uint64)[:, 0])
        doc.append(row["base"] + np.cumsum(widen(row["steps"], n)))
    return tuple(map(np.concatenate, (trigger, content, doc)))


VERDICT = pa.schema([("doc", pa.int64()), ("content", pa.int64()), ("whole", pa.bool_())])


def judge_phrases(table: pa.Table) -> pa.Table:
    """What is known of the phrases of one part: those that a smaller document
    holds as a whole, and those to compare with others of the same trigger."""
    trigger, content, doc = unpack_phrases(table)
    order = np.lexsort((doc, content, trigger))
    trigger, content, doc = trigger[order], content[order], doc[order]
    new = first_of_groups(trigger, content)
    entry = np.cumsum(new) - 1
    smallest = doc[new]
    whole = doc > smallest[entry]
    # Dictionary entries of one trigger, if not all are of one document.
    head = np.flatnonzero(first_of_groups(trigger[new]))
    low, high = np.minimum.reduceat(smallest, head), np.maximum.reduceat(smallest, head)
    compare = np.repeat(low < high, np.diff(np.append(head, len(smallest))))
    return pa.table([np.concatenate([doc[whole], smallest[compare]]),
                     np.concatenate([content[whole], content[new][compare]]).view(np.int64),
                     np.arange(whole.sum() + compare.sum()) < whole.sum()], VERDICT)


def pack_texts(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with the text compressed and its hash in ``text_id``, for
    joins that have to move all texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [None if not t.is_valid else squeeze(t.as_buffer()) for t in batch[text]]
            i = batch.schema.get_field_index(text)
            yield batch.set_column(i, text, pa.array(packed, pa.binary()))

    source = documents.withColumn("text_id", F.xxhash64(text))
    return source.mapInArrow(pack, schema_of(source, **{text: "binary"}))


def unpack_text(raw: bytes | None) -> bytes:
    return zstandard.ZstdDecompressor().decompress(raw) if raw else b""


SPAN = "doc long, text_id long, start long, end long, part int, phrase binary"


def merge_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of one document that touch or overlap, as one; sorted input."""
    if not len(doc):
        return np.zeros(0, np.int64), start, end
    lift = (int(end.max()) + 1) * (np.cumsum(np.diff(doc, prepend=doc[0]) != 0))
    reach = np.maximum.accumulate(end + lift)
    new = np.ones(len(doc), bool)
    new[1:] = (start + lift)[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return first, start[first], np.maximum.reduceat(end, first)


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The bytes of each text that are covered by a 50-byte string which also
    starts in a document with a smaller key: ``doc, text_id, spans``.

    Texts are UTF-8 bytes and strings never cross documents.  ``spans`` are
    disjoint runs, ``start`` to before ``end``.  ``text_id`` is the hash of the
    text, for rows that share a key.  Documents without such a byte have no
    row; nor have those without a key, which also repeat nothing.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "repeated_spans")
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def passed_on() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            return pack_phrases(*columns, parts)

        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            doc = batch["doc"].to_numpy()
            for a, b in groups(offsets):
                p = Phrases(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                held.append((p.trigger, p.content, doc[a:b][p.text]))
            if sum(len(h[0]) for h in held) > GATHERED:
                yield passed_on()
        if held:
            yield passed_on()

    packed = rows.mapInArrow(parse, "part int, base long, steps binary, triggers binary, contents binary")
    verdicts = materialize(packed.groupBy("part").applyInArrow(
        judge_phrases, "doc long, content long, whole boolean"), f"{folder}/verdicts")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unpack_text(t) for t in batch["text"].to_pylist()]
            data, offsets = text_bytes(pa.array(texts, pa.large_binary()))
            for a, b in groups(offsets):
                part = data[offsets[a]:offsets[b]]
                p = Phrases(part, offsets[a:b + 1] - offsets[a])
                mine = mix(p.content + p.text.astype(np.uint64) * STEP)
                judged = batch["verdicts"].slice(a, b - a)
                owner = np.repeat(np.arange(b - a), judged.value_lengths().to_numpy())
                content, whole = (judged.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                known = mix(content.view(np.uint64) + owner.astype(np.uint64) * STEP)
                full = np.isin(mine, known[whole])
                begin = offsets[a:b][p.text] - offsets[a]
                first, start, end = merge_runs(p.text[full], (p.first - begin)[full],
                                               (p.first - begin + p.windows + WINDOW - 1)[full])
                which = p.text[full][first]
                compare = np.flatnonzero(np.isin(mine, known[~whole]) & ~full)
                phrase = [part[s:s + n + WINDOW - 1].tobytes() for s, n in zip(p.first[compare], p.windows[compare])]
                to = np.concatenate([which, p.text[compare]])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(a, b - a).take(pa.array(to)), batch["text_id"].slice(a, b - a).take(pa.array(to)),
                     pa.array(np.concatenate([start, (p.first - begin)[compare]])),
                     pa.array(np.concatenate([end, (p.first - begin)[compare]])),
                     pa.array([None] * len(first) + ((p.trigger[compare] >> np.uint64(33)) % np.uint64(parts)).tolist(), pa.int32()),
                     pa.array([None] * len(first) + phrase, pa.binary())],
                    ["doc", "text_id", "start", "end", "part", "phrase"])

    of_doc = verdicts.groupBy("doc").agg(F.collect_list(F.struct("content", "whole")).alias("verdicts"))
    found = materialize(pack_texts(rows, "text").join(of_doc, "doc").mapInArrow(locate, SPAN), f"{folder}/found")
    compared = found.where("phrase is not null").groupBy("part").applyInArrow(
        sort_suffixes, "doc long, text_id long, start long, end long")
    spans = found.where("phrase is null").select("doc", "text_id", "start", "end").union(compared)
    return spans.groupBy("doc", "text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def sort_suffixes(table: pa.Table) -> pa.Table:
    """Sort the windows of all phrases and return those that a smaller document holds."""
    data, offsets = text_bytes(table["phrase"])
    count = np.diff(offsets) - WINDOW + 1
    phrase = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[phrase] + nth
    doc, text_id, start = (table[c].to_numpy() for c in ("doc", "text_id", "start"))
    eight = np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), strides=(1,))
    letters = [eight[at + i].astype(np.uint64) for i in (*range(0, WINDOW - 8, 8), WINDOW - 8)]
    order = np.lexsort((doc[phrase], *letters[::-1]))
    new = first_of_groups(*(x[order] for x in letters))
    owner = doc[phrase][order]
    smallest = owner[new][np.cumsum(new) - 1]
    again = np.sort(order[owner > smallest])
    phrase, begin = phrase[again], start[phrase[again]] + nth[again]
    first, begin, end = merge_runs(phrase, begin, begin + WINDOW)
    return pa.table([doc[phrase[first]], text_id[phrase[first]], begin, end], ["doc", "text_id", "start", "end"])


def cut(raw: bytes, spans: list[dict], whole_characters: bool = False) -> tuple[bytes, int]:
    """The bytes outside the sorted spans, and the number of runs removed.
    ``whole_characters`` keeps the bytes of a character that is partly outside."""
    runs: list[list[int]] = []
    for s in spans:
        if runs and s["start"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], s["end"])
        else:
            runs.append([s["start"], s["end"]])
    kept, at = [], 0
    for start, end in runs:
        if whole_characters:
            while start < end and raw[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(raw) and raw[end] & 0xC0 == 0x80:
                end -= 1
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]), len(runs)


def with_spans(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with packed texts and the spans to remove from them."""
    spans = repeated_spans(documents, key, text).withColumnsRenamed({"doc": "_doc", "text_id": "_text_id"})
    packed = pack_texts(documents, text)
    return packed.join(spans, (F.col(key) == F.col("_doc")) & (F.col("text_id") == F.col("_text_id")),
                       "left").drop("_doc", "_text_id", "text_id")


def removal_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What removing repeated strings leaves of each document: ``key, n_bytes,
    n_removed, n_spans, kept_sha256``, one row per row.  Null texts are empty."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, spans in zip(batch[text].to_pylist(), batch["spans"].to_pylist()):
                raw = unpack_text(packed)
                kept, n = cut(raw, spans or [])
                out.append((len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            columns = zip(*out) if out else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch[key], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    source = with_spans(documents.select(key, text), key, text)
    return source.mapInArrow(report, f"`{key}` {dict(source.dtypes)[key]}, n_bytes long, n_removed long, "
                                     "n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the strings that earlier documents hold.  A
    character of which a part stays is kept whole.  Null texts stay null."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if packed is None else cut(unpack_text(packed), spans or [], True)[0].decode()
                     for packed, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["row"]], ["text", "row"])

    folded = fold_rows(documents, key, text)
    cleaned = with_spans(folded, "key", "text").mapInArrow(remove, schema_of(folded.select("text", "row")))
    return unfold_rows(cleaned, documents.columns, text)

"""Near-duplicate documents by weighted MinHash with darts.

A document is the weighted set of its word shingles.  Darts are thrown at the
region of each shingle, with positions that depend on the shingle alone, and
each coordinate of the signature keeps the dart that landed first.  Two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity.  Throwing about ``k log k`` darts at the whole document
costs far less than hashing every shingle ``k`` times.

Signatures are compared in bands.  Each band sorts the documents by its part of
the signature, so that similar ones become neighbours.  Neighbours are linked
first, which joins most groups with few comparisons.  Then all documents that
share a band's value and are not yet in one group are compared with each other.
Every link is checked on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.hashing import MIX, STEP, groups, mix, occurrences, shingles, text_bytes, word_hashes
from fleetpulse.llm.skew import join_groups, likely_in
from fleetpulse.plans.storage import materialize
from fleetpulse.session import scratch_dir

#: Words of a shingle and the least similarity of near duplicates.
WORDS, LEAST = 5, 0.8
#: Bands of the signature and coordinates of each.
BANDS, ROWS = 24, 6
#: Bits of the sketch that discards unlike neighbours, and the share of equal
#: bits below which they are discarded: 4 standard deviations under what a
#: similarity of ``LEAST`` gives.
SKETCH_BITS, LEAST_EQUAL = 128, 0.79
#: Documents of one band value that a task compares with as many others; more
#: are cut into blocks.
BLOCK = 256


def elements(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text; the copies of one in a text are told apart,
    so each element has the weight 1."""
    found, text = shingles(*word_hashes(data, offsets), words)
    return occurrences(found, text), text


def signatures(element: np.ndarray, text: np.ndarray, n: int, k: int) -> np.ndarray:
    """The signatures, ``n`` by ``k``, of texts with at least one element."""
    empty = np.uint64(2**64 - 1)
    out = np.full(n * k, empty)
    weight = np.bincount(text, minlength=n)
    todo, reach = weight > 0, np.log(k) + 2
    while todo.any():  # texts with a coordinate that no dart has hit are done again, with more darts
        mine = todo[text]
        seed, owner = element[mine], text[mine]
        horizon = reach * k / weight[owner]
        time = np.zeros(len(seed))
        while len(seed):
            seed = mix(seed + STEP)
            time = time - np.log(((seed >> np.uint64(12)) + np.uint64(1)) / 2.0 ** 52)
            landed = time <= horizon
            seed, owner, time, horizon = seed[landed], owner[landed], time[landed], horizon[landed]
            # The order of positive floats is that of their bits, so the smallest is the earliest dart.
            dart = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (seed >> np.uint64(32))
            np.minimum.at(out, owner * k + (seed % np.uint64(k)).astype(np.int64), dart)
        todo &= (out.reshape(n, k) == empty).any(1)
        reach *= 2
    return mix(out.reshape(n, k)).astype(np.uint32)


def sketch(signature: np.ndarray) -> np.ndarray:
    """One bit of each of the first coordinates, as two 64-bit integers."""
    bits = signature[:, :SKETCH_BITS].astype(np.uint8) & 1
    return np.packbits(bits, axis=1).view(np.int64)


def same_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key, class, n_words`` and the signature of each document; ``class``
    is a hash of the words in their order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in groups(offsets):
                part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                words, owner = word_hashes(part, at)
                n_words = np.bincount(owner, minlength=b - a)
                found, text = shingles(words, owner, WORDS)
                signature = signatures(occurrences(found, text), text, b - a, BANDS * ROWS)
                nth = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
                whole = np.zeros((2, b - a), np.uint64)
                for i, salt in enumerate((STEP, MIX)):
                    np.add.at(whole[i], owner, mix(mix(words + nth.astype(np.uint64) * STEP) + salt))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(a, b - a), pa.array([x.tobytes() for x in whole.T]), pa.array(n_words),
                     pa.array([x.tobytes() for x in signature])], ["key", "class", "n_words", "signature"])

    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(sign, "key long, class binary, n_words long, signature binary")


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches, the last axis of ``a`` and ``b``, may be of near duplicates."""
    different = np.bitwise_count((a ^ b).view(np.uint64))  # of a signed integer it counts the absolute value's bits
    return different.sum(-1) <= SKETCH_BITS * (1 - LEAST_EQUAL)


def neighbours(signed: DataFrame) -> DataFrame:
    """Rows ``a, b, value, bits0, bits1`` of two kinds.

    Rows with ``b`` are links between documents that may be near duplicates, at
    most two for each document and band.  These are all links of a band value
    with up to three documents.  Where there may be more, each document ``a``
    also has a row with the ``value`` and its sketch.

    Rows are sorted by a band's coordinates and then by those that follow,
    over ranges of about equal size, so that a band value shared by many
    documents is spread over several tasks.
    """
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(n, -1)
            bits = sketch(signature)
            for band in range(BANDS):
                turned = np.roll(signature, -band * ROWS, axis=1)
                value = np.full(n, band, np.uint64)
                for i in range(ROWS):
                    value = mix(value + turned[:, i])
                after = turned[:, ROWS:ROWS + 4].astype(np.uint64) >> np.uint64(16)
                after = (after << np.arange(48, -1, -16, dtype=np.uint64)).sum(1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(after.view(np.int64)), batch["key"],
                     pa.array(bits[:, 0]), pa.array(bits[:, 1])], ["value", "after", "key", "bits0", "bits1"])

    def linked(table: np.ndarray, opens: bool, closes: bool) -> pa.RecordBatch:
        new = np.ones(len(table), bool)
        new[1:] = table[1:, 0] != table[:-1, 0]
        heads, nth = np.flatnonzero(new), np.cumsum(new) - 1
        crowded = np.diff(heads, append=len(table)) > 3
        # The first and last value of a task may go on in another.
        crowded[0] |= opens
        crowded[-1] |= closes
        at = np.flatnonzero(~new)
        further = at[at - 1 != heads[nth[at]]]
        pairs = np.concatenate([np.stack([at, at - 1], 1), np.stack([further, heads[nth[further]]], 1)])
        a, b = table[pairs[:, 0]], table[pairs[:, 1]]
        like = alike(a[:, 2:], b[:, 2:])
        ends = np.sort(np.stack([a[like, 1], b[like, 1]], 1), axis=1)
        members = table[crowded[nth]]
        links, rest = pa.nulls(len(ends), pa.int64()), pa.nulls(len(members), pa.int64())
        columns = [(ends[:, 0], members[:, 1]), (ends[:, 1], rest), *((links, members[:, i]) for i in (0, 2, 3))]
        return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(x), pa.array(y)]) for x, y in columns],
                                          ["a", "b", "value", "bits0", "bits1"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opens = [], True  # rows since the start of the last value
        for batch in batches:
            table = np.stack([batch[c].to_numpy() for c in ("value", "key", "bits0", "bits1")], 1)
            if not len(table):
                continue
            cut = int(np.argmax(table[:, 0] == table[-1, 0]))
            if cut or (held and held[-1][-1, 0] != table[0, 0]):
                yield linked(np.concatenate([*held, table[:cut]]), opens, False)
                held, opens = [], False
            held.append(table[cut:])
        if held:
            yield linked(np.concatenate(held), opens, True)

    rows = signed.select("key", "signature").mapInArrow(
        bands, "value long, after long, key long, bits0 long, bits1 long")
    order = ["value", "after", "key"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(link, "a long, b long, value long, bits0 long, bits1 long").distinct())


def across_groups(members: DataFrame, groups_of: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links ``a, b`` that join all near duplicates of different groups that
    share a band value.

    ``members`` has the columns ``a, value, bits0, bits1``, ``groups_of`` the
    groups known so far and ``texts`` the columns ``a, text``.  The documents
    of a value are cut into blocks, and each two blocks are compared in a group
    of their own, texts included, so that unlike pairs never become rows.  The
    blocks of the value's largest group aren't compared with each other.
    """
    def compare(where: tuple, rows: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in where[1:])
        block = rows["block"].to_numpy()
        key, group = rows["a"].to_numpy(), rows["group"].to_numpy()
        bits = np.stack([rows["bits0"].to_numpy(), rows["bits1"].to_numpy()], 1)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        like = np.zeros((len(left), len(right)), bool)
        for i, one in enumerate(left):
            like[i] = (group[one] != group[right]) & alike(bits[one], bits[right])
        if low == high:  # each pair once
            like &= key[left][:, None] < key[right]
        found = [np.empty((0, 2), np.int64)]
        if like.any():
            data, offsets = text_bytes(rows["text"].combine_chunks())
            parts = [(a, *elements(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                     for a, b in groups(offsets)]
            owner = np.concatenate([a + t for a, _, t in parts])
            order = np.argsort(owner, kind="stable")
            owner = owner[order]
            element = np.unique(np.concatenate([e for _, e, _ in parts]), return_inverse=True)[1][order]
            size = np.bincount(owner, minlength=len(key))
            start, mine = np.cumsum(size) - size, np.zeros(len(element), bool)
            for i in np.flatnonzero(like.any(1)):
                one, others = left[i], right[like[i]]
                own = element[start[one]:start[one] + size[one]]
                mine[own] = True
                common = np.bincount(owner[mine[element]], minlength=len(key))[others]
                mine[own] = False
                near = others[common >= LEAST * (size[one] + size[others] - common) - 1e-9]
                near = near[np.unique(group[near], return_index=True)[1]]  # one link joins a whole group
                found.append(np.stack([np.full(len(near), key[one]), key[near]], 1))
        ends = np.concatenate(found)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    members = materialize(
        members.join(groups_of.withColumnRenamed("id", "a"), "a", "left")
        .select("a", "value", "bits0", "bits1", F.coalesce("component_id", "a").alias("group")), f"{folder}/members")
    sizes = members.groupBy("value", "group").agg(F.count("*").alias("size"))
    values = materialize(
        sizes.groupBy("value").agg(F.sum("size").alias("n"), F.max("size").alias("most"),
                                   F.max(F.struct("size", "group"))["group"].alias("main"))
        .where("n > most"), f"{folder}/values")
    outside = F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int")
    inside = F.ceil(F.col("most") / BLOCK).cast("int")
    main = F.col("group") == F.col("main")
    own = lambda blocks: F.pmod(F.xxhash64("a"), blocks).cast("int")
    dealt = (join_groups(members, values, "value", "n")
             .withColumn("block", F.when(main, outside + own(inside)).otherwise(own(outside)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(main, outside).otherwise(outside + inside) - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("n", "most", "main", "other").join(texts, "a"))
    return dealt.groupBy("value", "low", "high").applyInArrow(compare, "a long, b long")


def similar(pairs: DataFrame, least: float = LEAST) -> DataFrame:
    """The links of ``pairs`` (``a, b, text_a, text_b``) whose texts have a
    weighted Jaccard similarity of at least ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_bytes(batch[c]) for c in ("text_a", "text_b")]
            keep = np.zeros(batch.num_rows, bool)
            for a, b in groups(sides[0][1] + sides[1][1]):
                parts = [elements(data[at[a]:at[b]], at[a:b + 1] - at[a]) for data, at in sides]
                both = np.sort(np.concatenate([mix(e + t.astype(np.uint64) * STEP) for e, t in parts]))
                size = sum(np.bincount(t, minlength=b - a) for _, t in parts)
                shared = both[1:][both[1:] == both[:-1]]
                mine = mix(parts[0][0] + parts[0][1].astype(np.uint64) * STEP)
                common = np.bincount(parts[0][1][np.isin(mine, shared)], minlength=b - a)
                keep[a:b] = common >= least * (size - common) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates that each document is in: ``key, group_id,
    n_words, kept``, one row per row.

    Documents are near duplicates if their shingles of five words have a
    weighted Jaccard similarity of at least 0.8; groups are closed over such
    links.  ``group_id`` is the smallest key of the group, whose document is
    ``kept``.  A text of fewer than five words is one shingle.  Texts without
    words (null and empty ones too) are each a group of their own, and so are
    rows without a key, whose ``group_id`` is null.  Rows that repeat a key
    are all in one group.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "near_duplicates")
    signed = materialize(same_texts(documents, key, text), f"{folder}/signed")
    usable = F.col("key").isNotNull() & (F.col("n_words") > 0)
    # Documents with the same words form a class, and only its first one is compared.
    classes = materialize(signed.where(usable).groupBy("class").agg(
        F.min("key").alias("first"), F.count("*").alias("copies"),
        F.first("signature").alias("signature")), f"{folder}/classes")
    found = materialize(neighbours(classes.select(F.col("first").alias("key"), "signature")), f"{folder}/neighbours")
    needed = found.select("a").union(found.where("b is not null").select("b")).distinct()
    needed = materialize(needed, f"{folder}/needed")
    texts = likely_in(documents.select(F.col(key).cast("long").alias("a"), F.col(text).alias("text")), needed, "a")
    texts = materialize(texts.join(needed, "a", "left_semi").dropDuplicates(["a"]), f"{folder}/texts")
    pairs = (found.where("b is not null").select("a", "b")
             .join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
    near = materialize(similar(pairs), f"{folder}/near")
    groups_of = components(near)
    more = materialize(across_groups(found.where("b is null").drop("b"), groups_of, texts, folder), f"{folder}/more")
    if not more.isEmpty():
        groups_of = components(near.union(more))
    classes = materialize(
        classes.drop("signature").join(groups_of.withColumnRenamed("id", "first"), "first", "left")
        .select("class", "copies", F.coalesce("component_id", "first").alias("group_id")), f"{folder}/groups")
    judged = join_groups(signed.where(usable).select("key", "class", "n_words"), classes, "class", "copies")
    alone = signed.where(~usable).withColumn("group_id", F.col("key"))
    columns = ["key", "group_id", "n_words"]
    return (judged.select(columns).union(alone.select(columns))
            .withColumn("kept", F.coalesce(F.col("key") == F.col("group_id"), F.lit(True)))
            .withColumnRenamed("key", key))

"""Packing of tokenized documents into training sequences, by harmonic classes.

Class ``k`` holds the pieces that fill a ``k``-th of a sequence, and each of
its sequences takes exactly ``k`` of them.  So a sequence never has to be
searched for, and each task packs its own documents.  Documents may be cut:
what is left of one after its full sequences is cut where the pieces fill
their classes, unless a cut would cost more than it saves.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A document is cut once more only if that saves more than this many padded tokens.
CUT_COST = 16
#: Sequences of a task are numbered from its own multiple of this.
TASK_SEQUENCES = 1 << 33

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteEncoder:
    """Encodes texts as a byte-level BPE tokenizer file does, with faster code.

    Special tokens in a text are taken as such, as the file's own library does.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as source:
            self.spec = source.read()
        spec = json.loads(self.spec)
        levels = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"], levels.get("type"), levels.get("add_prefix_space"), levels.get("use_regex"),
                spec["normalizer"]) != ("BPE", "ByteLevel", False, True, None):
            raise ValueError("not a plain byte-level BPE tokenizer")
        # The vocabulary writes printable bytes as themselves and the others as characters from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row are too many for its split pattern
            return np.array(Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids, np.uint32)


def cutting_plan(capacity: int, cut_cost: float = CUT_COST) -> np.ndarray:
    """For each rest of a document below ``capacity``, the length of the piece
    to cut off next; the rest itself if it stays whole.

    A piece of class ``k`` takes a ``k``-th of a sequence, so what it leaves
    of that is padding.  The plan has the least sum of padding and cuts.
    """
    full = np.unique(capacity // np.arange(1, capacity + 1))  # lengths that fill their class
    spare = capacity / (capacity // full) - full
    cost, plan = np.zeros(capacity), np.arange(capacity)
    for rest in range(1, capacity):
        cost[rest] = capacity / (capacity // rest) - rest
        shorter = full < rest
        if shorter.any():
            cut = spare[shorter] + cost[rest - full[shorter]] + cut_cost
            if cut.min() < cost[rest]:
                cost[rest], plan[rest] = cut.min(), full[shorter][cut.argmin()]
    return plan


class Packer:
    """Packs the pieces of one task.  ``rows`` collects what is done:
    ``document, start, ids, doc_tokens, sequence_id, offset``."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.plan = cutting_plan(capacity).tolist()
        self.open: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, document: object, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while start < total:
            left = total - start
            size = self.capacity if left >= self.capacity else self.plan[left]
            pieces = self.open[self.capacity // size]
            pieces.append((document, start, ids[start:start + size], total))
            start += size
            if len(pieces) == self.capacity // size:
                self.close(pieces)
                pieces.clear()

    def close(self, pieces: list) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.sequence, offset))
            offset += len(piece[2])
        self.sequence += 1

    def finish(self) -> None:
        """Pack the pieces of unfilled sequences one after the other, cutting
        them at the ends of full sequences and then of powers of two."""
        waiting = [piece for pieces in self.open.values() for piece in pieces][::-1]
        left = sum(len(ids) for _, _, ids, _ in waiting)
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            pieces = []
            while room:
                document, start, ids, total = waiting.pop()
                pieces.append((document, start, ids[:room], total))
                if len(ids) > room:
                    waiting.append((document, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self.close(pieces)
            left -= size
        self.open.clear()


def pack(documents: DataFrame, tokenizer_file: str, capacity: int, end: int, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: ``key, start, length, ids, doc_tokens, sequence_id,
    offset``.  Each document ends with the id ``end``, so that a null or empty
    text is this one id.  ``ids`` holds little-endian 32-bit integers.
    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence.  Each row is a document of its own, also if it
    repeats a key or has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ByteEncoder(tokenizer_file))
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, keys = Packer(capacity, TaskContext.get().partitionId() * TASK_SEQUENCES), None

        def done() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            names, start, ids, total, sequence, offset = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, keys), pa.array(start, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(total, pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            keys = batch["key"].type
            for name, content in zip(batch["key"].to_pylist(), batch["text"]):
                ids = shared.value.encode(content.as_py() or "")
                packer.add(name, np.append(ids, end).astype("<u4"))
                if len(packer.rows) > 2000:
                    yield done()
        packer.finish()
        if packer.rows:
            yield done()

    return source.mapInArrow(run, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("key", key)

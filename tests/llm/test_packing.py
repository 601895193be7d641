"""Packing into sequences: every id in one piece, little padding.  All texts are made up for the tests."""

import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import packing

SCHEMA = "doc_id long, text string, length string, key int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def padding(lengths, capacity):
    """Padding of sequences, which those of a power of two don't need."""
    return sum(0 if n & (n - 1) == 0 else capacity - n for n in lengths)


def test_encoder_equals_the_library(tokenizer_file, tokenizer):
    encoder, draw = packing.ByteEncoder(tokenizer_file), random.Random(1)
    texts = ["", "<|endoftext|>a <|endoftext|>", "\0\r\n", " " * 50, "I'll\n\n  we've", "\U0010ffff", " " * 1_200_000 + "x"]
    texts += ["".join(draw.choices(" \n\tab'sdtl1²½é日 　!?<|>", k=draw.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:60]


@pytest.mark.parametrize("capacity", [8, 64])
def test_every_id_is_packed_once(spark, tokenizer_file, tokenizer, capacity):
    draw = random.Random(capacity)
    rows = [(i, " ".join(draw.choices(["a", "to", "Ünder", "\n"], k=draw.choice([0, 1, 5, 60, 400]))), "x", i) for i in range(200)]
    rows += [(7, "a repeated key", None, None), (None, "no key", None, None), (900, None, None, None), (901, "", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = packing.pack(documents, tokenizer_file, capacity, 0).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
    for lengths in sequences.values():
        at = 0
        for offset, length in sorted(lengths):
            assert offset == at
            at += length
        assert at <= capacity
    wanted = defaultdict(list)
    for key, text, _, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        wanted[key, len(ids)] += ids
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in pieces.items()} == {k: sorted(v) for k, v in wanted.items()}
    for (key, total), found in pieces.items():
        if key not in (7, None):
            assert [i for _, ids in sorted(found) for i in ids] == wanted[key, total]
    used = [sum(n for _, n in lengths) for lengths in sequences.values()]
    assert padding(used, capacity) <= 0.03 * sum(used)


def test_classes_take_a_fixed_number():
    packer = packing.Packer(1024, 0)
    for i in range(9):
        packer.add(i, np.arange(341, dtype="<u4"))
    assert [(r[4], r[5]) for r in packer.rows] == [(i // 3, i % 3 * 341) for i in range(9)]


def test_cutting_plan_saves_padding():
    plan = packing.cutting_plan(1024)
    assert plan[512] == 512 and plan[510] == 510 and plan[600] < 600
    assert all(0 < plan[rest] <= rest for rest in range(1, 1024))


def test_empty_table(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file, 64, 0).collect() == []

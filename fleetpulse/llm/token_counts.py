"""Token counts of texts under greedy word-piece splitting.

A word is split into the longest piece that starts it, then the longest
continuation piece, and so on.  The count is found in one pass over the
word's characters: the pieces form a trie, and where no edge goes on, a
failure link leads to the node that the rest of the match stands for, with
the number of pieces that are complete by then.  No piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTINUES = "##"
#: Punctuation marks and ASCII symbols are words of one character.
MARKS = r"\p{P}$+<=>^`|~"
WORDS = regex.compile(rf"[{MARKS}]|[^\s{MARKS}]+")
#: Words whose counts a worker remembers.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces of words.  ``pieces`` are the vocabulary, in which
    pieces that continue a word start with ``##``."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]  # where words start and where they go on
        whole = [False, False]
        for piece in pieces:
            inner = piece.startswith(CONTINUES) and len(piece) > len(CONTINUES)
            node = int(inner)
            for c in piece[len(CONTINUES) if inner else 0:]:
                if c not in self.edges[node]:
                    self.edges[node][c] = len(whole)
                    self.edges.append({})
                    whole.append(False)
                node = self.edges[node][c]
            whole[node] = node > 1
        self.failure = [-1] * len(whole)
        self.popped = [0] * len(whole)
        level = [0, 1]
        while level:  # shorter strings first
            below = []
            for parent in level:
                for c, node in self.edges[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.failure[node], self.popped[node] = 1, 1
                    else:
                        self._link(node, parent, c)
            level = below

    def _link(self, node: int, parent: int, c: str) -> None:
        count, at = self.popped[parent], self.failure[parent]
        while at >= 0 and c not in self.edges[at]:
            count += self.popped[at]
            at = self.failure[at]
        if at >= 0:
            self.failure[node], self.popped[node] = self.edges[at][c], count

    def count(self, word: str) -> int:
        """The number of pieces; 1 if the word can't be split into pieces."""
        edges, failure, popped = self.edges, self.failure, self.popped
        node = total = 0
        for c in word:
            while c not in edges[node]:
                total += popped[node]
                node = failure[node]
                if node < 0:
                    return 1
            node = edges[node][c]
        while node != 1:
            total += popped[node]
            node = failure[node]
            if node < 0:
                return 1
        return total


def word_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece model as a word-piece vocabulary.  Single
    characters may both start and continue words."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = set()
    for i in range(model.vocab_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            piece = model.id_to_piece(i)
            if len(piece) == 1 or not piece.startswith("▁"):
                pieces.add(CONTINUES + piece)
            if len(piece) == 1 or piece.startswith("▁"):
                pieces.add(piece.removeprefix("▁"))
    return sorted(pieces - {""})


def count_tokens(documents: DataFrame, pieces: Iterable[str], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The words and word pieces of each text: ``key, n_words, n_tokens``.

    Words end at white space, and each punctuation mark is a word.  A word
    with a part that no piece fits counts as one token.  Null and empty texts
    have none.  One row comes back for each row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = shared.value, {}
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch["text"]:
                words = WORDS.findall(value.as_py() or "")
                for word in set(words).difference(known):
                    known[word] = counter.count(word)
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["key", "n_words", "n_tokens"])

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(
        tally, f"key {dict(source.dtypes)['key']}, n_words long, n_tokens long").withColumnRenamed("key", key)

"""SentencePiece encoding and decoding of whole columns of text.

The model is a BPE model with byte fallback.  The words that a batch brings
in anew are laid end to end and indexed by a suffix array, in which a binary
search finds every place where a piece occurs.  These places are edges over
the text.  Relaxing them from left to right gives the encoding: each prefix
of a word has exactly one last piece, namely the one whose merges can't be
disturbed by those of the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fleetpulse.llm.columns import schema_of

SPACE = "▁"
#: Stands between words in the index and, as numpy does, pads short strings.
END = "\0"
#: Stands for a NUL character of a text; no valid text holds it.
NUL = "\ud800"
HIGHEST = "\U0010ffff"
#: Characters indexed at once, and edges over them that are held as Python numbers at once.
INDEXED, EDGES = 200_000, 20_000
#: Characters from the start of a word whose edges are relaxed for all words at once.
TOGETHER = 40
#: Bytes of encoded words and their parts that a worker remembers, and pairs of pieces.
MEMORY, PAIRS = 256 << 20, 250_000
#: Bytes that an entry takes besides its characters and ids.
ENTRY_BYTES = 180


class Pieces:
    """A model's vocabulary, with what tells whether two pieces may stand side
    by side in an encoding."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("  a \tﬁ ") != f"{SPACE}{SPACE}{SPACE}a{SPACE}\tﬁ{SPACE}":
            raise ValueError("the model changes texts before it encodes them")
        self.bytes_of: list[bytes] = []
        self.byte_ids, self.ids, self.rank = [0] * 256, {}, {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or not all(c in self.ids for p in self.ids for c in p):
            raise ValueError("not a model whose pieces end at spaces and are made of single characters")
        cut = "".join(c for c in "\n\t" if c not in self.ids)  # never part of a piece
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{cut}]+|{SPACE}+" + (f"|[{cut}]" if cut else ""))
        self.longest = max(map(len, self.ids))
        self.lengths = np.zeros(len(self.bytes_of), int)
        self.lengths[list(self.ids.values())] = [len(p) for p in self.ids]
        halves = {p: self._last_merge(p) for p in self.ids if len(p) > 1}
        self.found = np.array(sorted(p for p in self.ids if len(p) == 1 or halves[p]))
        self.found_until = np.char.ljust(self.found, self.longest, HIGHEST)
        self.found_ids = np.array([self.ids[p] for p in self.found.tolist()])
        self.sides = {self.ids[p]: (self._side(p, halves, 1), self._side(p, halves, 0))
                      for p in self.found.tolist()}
        self.beside: dict[int, bool] = {}
        self.judged, self.fitting = np.full(1 << 19, -1), np.zeros(1 << 19, bool)
        pairs = {p[i:i + 2] for p in self.found.tolist() for i in range(len(p) - 1)}
        self.neighbours = np.array(sorted((ord(a) << 32) + ord(b) for a, b in pairs) + [np.iinfo(np.int64).max])

    def split(self, words: list[str]) -> list[list[str]]:
        """Cut each word between characters that stand side by side in no piece."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        pairs = (codes[:-1] << 32) + codes[1:]
        border = np.ones(len(text) + 1, bool)
        border[1:-1] = self.neighbours[np.searchsorted(self.neighbours, pairs)] != pairs
        ends = np.cumsum([0, *map(len, words)])
        border[ends] = True
        borders = np.flatnonzero(border)
        at = borders.tolist()
        parts = [text[a:b] for a, b in zip(at, at[1:])]
        firsts = np.searchsorted(borders, ends).tolist()
        return [parts[a:b] for a, b in zip(firsts, firsts[1:])]

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that are merged last when ``piece`` is encoded; None
        if it is never encoded as one piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks))
            if ranks[at] == np.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _side(self, piece: str, halves: dict, side: int) -> list[tuple[str, float]]:
        """What stood at one side of a piece while it was merged, each with the
        rank of the merge that took it in."""
        out, until = [], np.inf
        while True:
            out.append((piece, until))
            if len(piece) == 1:
                return out
            piece, until = halves[piece][side], self.rank[piece]

    def fit(self, pair: int) -> bool:
        """Whether two pieces (``left * len(bytes_of) + right``) may stand side
        by side: no merge across the border comes before those inside."""
        left, right = divmod(pair, len(self.bytes_of))
        return not any(
            (rank := self.rank.get(a + b)) is not None and rank < a_until and rank <= b_until
            for a, a_until in self.sides[left][0] for b, b_until in self.sides[right][1])

    def fit_all(self, pairs: np.ndarray) -> np.ndarray:
        """``fit`` of many pairs, most of which were judged before."""
        slots = pairs * 40503 % len(self.judged)
        fits, new = self.fitting[slots], self.judged[slots] != pairs
        if new.any():
            distinct, at = np.unique(pairs[new], return_inverse=True)
            found = np.fromiter(map(self.fit, distinct.tolist()), bool, len(distinct))
            fits[new] = found[at]
            slots, first = np.unique(distinct * 40503 % len(self.judged), return_index=True)
            self.judged[slots], self.fitting[slots] = distinct[first], found[first]
        return fits

    def occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces occur in ``text``: start and id, sorted by start."""
        codes = np.frombuffer((text + END * self.longest).encode("utf-32-le", "surrogatepass"), np.uint32)
        suffixes = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(text)]
        ).view(f"U{self.longest}")[:, 0]
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.found)
        after = np.searchsorted(suffixes, self.found_until, "right")
        count = after - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, piece = order[at], np.repeat(self.found_ids, count)
        by_start = np.argsort(start, kind="stable")
        return start[by_start], piece[by_start]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        text = END + END.join(w.replace(END, NUL) for w in words) + END
        start, piece = self.occurrences(text)
        size = self.lengths[piece]
        # Characters that no piece holds are edges too; nothing merges with them.
        other = np.ones(len(text), bool)
        other[start[size == 1]] = False
        other = np.flatnonzero(other)
        order = np.argsort(np.concatenate([start, other]), kind="stable")
        end = np.concatenate([start + size, other + 1])[order]
        piece = np.concatenate([piece, np.full(len(other), -1)])[order]
        start = np.concatenate([start, other])[order]
        # The piece that ends the prefix so far; -1 for other characters, -2 if not known yet.
        last, n = np.full(len(text) + 1, -2), len(self.bytes_of)
        last[0] = -1
        borders = np.cumsum([0, *(len(w) + 1 for w in words)])
        depth = np.minimum(start - borders[np.searchsorted(borders, start, "right") - 1], TOGETHER).astype(np.uint8)
        by_depth = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth, minlength=TOGETHER + 1))[:-1])
        for edges in by_depth[:TOGETHER]:
            edges = edges[last[end[edges]] == -2]
            left, right = last[start[edges]], piece[edges]
            fits = (left < 0) | (right < 0)
            fits[~fits] = self.fit_all((left * n + right)[~fits])
            last[end[edges[fits]]] = right[fits]
        last, rest, beside, known = last.tolist(), by_depth[TOGETHER], self.beside, self.beside.get
        for first in range(0, len(rest), EDGES):
            some = rest[first:first + EDGES]
            for a, b, right in zip(start[some].tolist(), end[some].tolist(), piece[some].tolist()):
                if last[b] == -2:
                    left = last[a]
                    if left >= 0 <= right:
                        pair = left * n + right
                        fits = known(pair)
                        if fits is None:
                            fits = beside[pair] = self.fit(pair)
                        if not fits:
                            continue
                    last[b] = right
        if len(beside) > PAIRS:
            beside.clear()
        lengths, at, ids, firsts = self.lengths.tolist(), len(text) - 1, [], [0]  # from the last id to the first
        while at > 0:
            right = last[at]
            if right >= 0:
                ids.append(right)
                at -= lengths[right]
                continue
            at -= 1
            if text[at] == END:
                firsts.append(len(ids))
            else:
                c = text[at].replace(NUL, END)
                ids.extend(self.byte_ids[b] for b in reversed(c.encode()))
        raw = np.array(ids[::-1], np.int32).tobytes()
        bounds = [4 * (len(ids) - first) for first in reversed(firsts)]
        return [raw[a:b] for a, b in zip(bounds, bounds[1:])]


class Memory(dict):
    """Encoded texts, forgotten all at once when they take more than ``most`` bytes."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.size = most, 0

    def keep(self, texts: list[str], ids: list[bytes]) -> None:
        self.update(zip(texts, ids))
        self.size += ENTRY_BYTES * len(texts) + sum(map(len, texts)) + sum(map(len, ids))

    def tidy(self) -> None:
        if self.size > self.most:
            self.clear()
            self.size = 0


class Encoder:
    """Encodes texts and remembers the words that it has seen."""

    def __init__(self, pieces: Pieces, memory: int = MEMORY):
        self.pieces, self.known, self.parts = pieces, Memory(memory // 2), Memory(memory // 2)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        split = [self.pieces.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.known.tidy()
        self.parts.tidy()
        words = list(set().union(*split).difference(self.known))
        cut = dict(zip(words, self.pieces.split(words))) if words else {}
        new = sorted(set().union(*cut.values()).difference(self.parts))
        first = size = 0
        for i, part in enumerate(new, 1):
            size += len(part) + 1
            if size > INDEXED or i == len(new):
                self.parts.keep(new[first:i], self.pieces.encode_words(new[first:i]))
                first, size = i, 0
        self.known.keep(list(cut), [b"".join(map(self.parts.__getitem__, parts)) for parts in cut.values()])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def decode_ids(pieces: Pieces, ids: list[int]) -> str:
    """The text of some ids, without the space that encoding puts first."""
    raw = b"".join(map(pieces.bytes_of.__getitem__, ids))
    return raw.decode("utf-8", "replace").removeprefix(" ")


def encode_texts(documents: DataFrame, model_file: str, text: str = "text", tokens: str = "tokens",
                 restored: str | None = None, decoded: str | None = None, memory: int = MEMORY) -> DataFrame:
    """``documents`` with the ids of each text in a new column ``tokens``.

    The ids equal those of the model's own library.  Null gives null and an
    empty text gives no ids.  ``restored`` names one more column, which tells
    whether the ids were found to decode to the text (null for null).
    ``decoded`` names one for the text that they decode to, made in the same
    pass; it may be that of the text.  Columns of these names are replaced.
    With less ``memory``, in bytes, a worker remembers fewer words and encodes
    more of them again.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, memory)
        for batch in batches:
            for first in range(0, max(batch.num_rows, 1), 1000):
                part = batch.slice(first, 1000)
                texts = part[text].to_pylist()
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                column = pa.ListArray.from_arrays(pa.array(ends), values, mask=part[text].is_null())
                columns = dict(zip(part.schema.names, part.columns)) | {tokens: column}
                if restored or decoded:
                    back = [None if t is None else decode_ids(shared.value, np.frombuffer(i, np.int32).tolist())
                            for t, i in zip(texts, ids)]
                    if restored:
                        same = [None if t is None else t == b for t, b in zip(texts, back)]
                        columns[restored] = pa.array(same, pa.bool_())
                    if decoded:
                        columns[decoded] = pa.array(back, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    more = {tokens: "array<int>"} | ({restored: "boolean"} if restored else {}) | ({decoded: "string"} if decoded else {})
    source = documents.drop(*more.keys() - {text})
    return source.mapInArrow(encode, schema_of(source, **more))


def decode_tokens(encoded: DataFrame, model_file: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``encoded`` with the text of each list of ids in a new column ``text``,
    which replaces one of that name.  Null gives null.

    Bytes that form no character give a replacement character.  A ``▁`` of
    the encoded text comes back as a space, because the model has one symbol
    for both.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            texts = [None if not ids.is_valid else decode_ids(pieces, ids.values.to_pylist())
                     for ids in batch[tokens]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    source = encoded.drop(text)
    return source.mapInArrow(decode, schema_of(source, **{text: "string"}))

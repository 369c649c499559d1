"""SentencePiece encoding and decoding: best-scoring cuts of a text into vocabulary pieces.

An Aho-Corasick automaton holds all pieces of a SentencePiece model.  It runs
over a text once; at each position its output links give every piece that ends
there, and each of them may improve the best score of reaching that position
(the Viterbi algorithm).  A character that no piece covers is spelt in byte pieces.

A text is treated as the model does: blanks become the mark ``▁`` and one
mark is put before the text.  Pieces do not continue from letters to other
characters or over the start of a run of marks, so a text is cut there, and a
worker encodes each distinct part once.

Edge cases: null has no ids and decodes to null; the empty text has an empty list of ids.
A literal ``▁`` in a text decodes to a blank, as in the library that made the model.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from countylake.llm.texts import tokenizer_file

MARK = "▁"
#: Added to the lowest score of the vocabulary for each character spelt in bytes.
UNKNOWN_PENALTY = -10.0
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Marks, and the Latin letters or the other characters that follow them.
PART = re.compile(f"{MARK}*(?:[{_LATIN}]+|[^{_LATIN}{MARK}]+)|{MARK}+")


def cuts_hold(pieces: list[str]) -> bool:
    """True if no piece continues over the borders at which ``PART`` cuts a text."""
    return all(PART.fullmatch(piece) for piece in pieces)


class PieceCoder:
    """Encodes and decodes texts with the pieces and scores of one model file."""

    def __init__(self, path: str, remembered: int = 100_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.vocab_size()
        pieces = [model.id_to_piece(k) for k in range(count)]
        self.byte_ids = {int(p[3:5], 16): k for k, p in enumerate(pieces) if model.is_byte(k)}
        self.unknown = model.unk_id()
        ordinary = [k for k in range(count) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self.automaton = ahocorasick.Automaton()
        for k in ordinary:
            self.automaton.add_word(pieces[k], (k, len(pieces[k]), model.get_score(k)))
        self.automaton.make_automaton()
        self.lowest = min(model.get_score(k) for k in ordinary) + UNKNOWN_PENALTY
        self.cuts_hold = cuts_hold([pieces[k] for k in ordinary])
        self.characters = {pieces[k] for k in ordinary if len(pieces[k]) == 1}
        self.text_of = [b""] * count
        for k in ordinary:
            self.text_of[k] = pieces[k].replace(MARK, " ").encode()
        for value, k in self.byte_ids.items():
            self.text_of[k] = bytes([value])
        self.remembered = remembered
        self.parts: dict[str, bytes] = {}

    def best_cut(self, part: str) -> list[int]:
        """The ids of the best-scoring cut; of equal ones, that whose last pieces are longest."""
        unknown = deque(k for k, c in enumerate(part, 1) if c not in self.characters)
        score = [0.0] + [-np.inf] * len(part)
        last = [(-1, 1)] * (len(part) + 1)
        for end, (piece, length, value) in self.automaton.iter(part):
            end += 1
            while unknown and unknown[0] < end:
                self._spell(score, last, unknown.popleft())
            total = score[end - length] + value
            if total > score[end]:
                score[end], last[end] = total, (piece, length)
        for end in unknown:
            self._spell(score, last, end)

        ids: list[int] = []
        at = len(part)
        while at:
            piece, length = last[at]
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(part[at - 1].encode())]
            else:
                ids.append(self.unknown)
            at -= length
        return ids[::-1]

    def _spell(self, score: list[float], last: list[tuple[int, int]], end: int) -> None:
        """Reach ``end`` by its character alone, unless a longer piece does it better."""
        if score[end - 1] + self.lowest > score[end]:
            score[end], last[end] = score[end - 1] + self.lowest, (-1, 1)

    def encode_packed(self, text: str) -> bytes:
        """The ids as packed 32-bit numbers."""
        if not text:
            return b""
        text = MARK + text.replace(" ", MARK)
        found = PART.findall(text) if self.cuts_hold else [text]
        parts = self.parts
        new = set(found).difference(parts)
        if len(parts) + len(new) > self.remembered:
            parts.clear()
            new = set(found)
        for part in new:
            parts[part] = np.array(self.best_cut(part), np.int32).tobytes()
        return b"".join(map(parts.__getitem__, found))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        raw = b"".join(map(self.text_of.__getitem__, ids))
        return raw[raw[:1] == b" " :].decode(errors="replace")


@lru_cache(maxsize=1)
def coder_of(path: str) -> PieceCoder:
    """The coder of a model file, kept while a worker lives."""
    return PieceCoder(path)


def piece_ids(text: str | Column = "text", model: str | None = None) -> Column:
    """The piece ids of a text, as an array of integers."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(model or tokenizer_file("piece_bpe_32k.model"))
        for batch in batches:
            packed = [None if t is None else coder.encode_packed(t) for t in batch.to_pylist()]
            ends = np.cumsum([0] + [len(p or b"") // 4 for p in packed], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(p or b"" for p in packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends), ids, mask=pa.array([p is None for p in packed]))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def piece_text(ids: str | Column, model: str | None = None) -> Column:
    """The text that an array of piece ids stands for."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(model or tokenizer_file("piece_bpe_32k.model"))
        for batch in batches:
            yield pa.array([None if x is None else coder.decode(x) for x in _lists(batch)], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def _lists(batch: pa.ListArray):
    """The lists of an Arrow array one after another, so that only one is held as Python numbers."""
    values, offsets = batch.values.to_numpy(), batch.offsets.to_numpy()
    for k, valid in enumerate(batch.is_valid().to_pylist()):
        yield values[offsets[k] : offsets[k + 1]].tolist() if valid else None

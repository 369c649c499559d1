"""Language identification of mixed-language texts, word by word.

Every language gets a model of its words: how often each hashed run of one to
four bytes occurs in them, and which scripts they use.  A word's script first narrows
the languages that may have written it; each of those scores the word by its runs.
The Viterbi algorithm then labels the words of a text so that the sum of scores,
less a penalty for every switch of language, is largest.  What it labels alike
in a row is a span of one language.

Each model is learnt from about ``max_documents`` different texts of its language
at most, chosen by a hash of the text, so that a rare language is learnt from all
its texts.  Their runs are counted in one aggregation, whose result has a fixed size per language.

Edge cases: a text that is null or has no letter is ``und`` with score 0; equal
sums go to the language that comes first in alphabetical order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.contamination import split_words

UNKNOWN = "und"
BITS = 16
BUCKETS = 1 << BITS
MAX_RUN = 4
MAX_DOCUMENTS = 10_000
#: What a switch of language costs, in units of a word's score (natural logarithms).
SWITCH = 12.0
#: A language writes in a script if at least this share of its words does.
LEAST_SCRIPT_SHARE = 0.002

#: First code point of each range, and the script that it belongs to.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
LATIN = SCRIPTS.index("latin")
_SCRIPT_AT = np.array([SCRIPTS.index(script) for _, script in SCRIPT_RANGES])


def letters_and_script(word: bytes) -> tuple[int, int]:
    """How many letters a word has, and the script of the first."""
    if word.isalpha():  # ASCII letters only
        return len(word), LATIN
    letters = [c for c in word.decode(errors="replace") if c.isalpha()]
    return len(letters), script_of(letters[0]) if letters else 0


def script_of(letter: str) -> int:
    return int(_SCRIPT_AT[np.searchsorted(_STARTS, ord(letter), "right") - 1])


def letter_runs(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the words' places among all bytes and the runs' hash buckets.

    Words are laid out one after another with blanks around them, so that runs
    at a word's ends differ from those within it.  A run that would reach into
    the next word gets the bucket ``BUCKETS``.
    """
    joined = np.frombuffer(b" " + b" ".join(words) + b" " * MAX_RUN, np.uint8).astype(np.uint32)
    size = len(joined) - MAX_RUN
    first = np.append(0, np.cumsum([len(w) + 1 for w in words])[:-1])
    code, inside = np.zeros(size, np.uint32), np.ones(size, bool)
    for length in range(1, MAX_RUN + 1):
        if length > 2:  # a blank may stand first or last, not between
            inside &= joined[length - 2 : length - 2 + size] != 32
        code |= joined[length - 1 : length - 1 + size] << np.uint32(8 * (length - 1))
        mixed = (code + np.uint32(length)) * np.uint32(0x9E3779B1)
        yield first, np.where(inside, mixed >> np.uint32(32 - BITS), BUCKETS).astype(np.int32)


@dataclass
class LanguageModel:
    """``runs``: log probability of each bucket per language; ``scripts``: which scripts each writes in."""

    languages: list[str]
    runs: np.ndarray = field(repr=False)
    scripts: np.ndarray = field(repr=False)

    def score(self, words: list[bytes], letters: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """How much less likely each word is in each language than in the likeliest, as logarithms."""
        known = np.vstack([self.runs, np.zeros((1, len(self.languages)), np.float32)])
        total = np.zeros((len(words), len(self.languages)), np.float32)
        count = np.zeros((len(words), 1), np.float32)
        for first, buckets in letter_runs(words):
            total += np.add.reduceat(known[buckets], first, axis=0)
            count += np.add.reduceat((buckets < BUCKETS).astype(np.float32), first)[:, None]
        scores = total / count * np.minimum(letters, 12)[:, None]
        able = self.scripts[scripts]
        able |= ~able.any(axis=1, keepdims=True)
        scores = np.where(able, scores, scores.min(axis=1, keepdims=True) - SWITCH)
        return scores - scores.max(axis=1, keepdims=True)


def counts(language: str, seen: Counter) -> pa.RecordBatch:
    """How often the words of a language have each letter run, and each script."""
    words, times = list(seen), np.fromiter(seen.values(), np.int64, len(seen))
    table = np.zeros(BUCKETS + 1 + len(SCRIPTS))
    for first, buckets in letter_runs(words):
        table += np.bincount(buckets, np.repeat(times, np.diff(np.append(first, len(buckets)))), len(table))
    table[BUCKETS] = 0
    letters, scripts = np.array([letters_and_script(w) for w in words]).T
    table[BUCKETS + 1 :] = np.bincount(scripts, times * (letters > 0), len(SCRIPTS))
    places = np.flatnonzero(table)
    return pa.RecordBatch.from_pydict(
        {"lang": [language] * len(places), "place": places.astype(np.int32), "n": table[places].astype(np.int64)}
    )


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Learn from the labelled rows of a table; rows without a text or a label teach nothing."""
    rows = labelled.select(F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null"
    )
    shares = rows.groupBy("lang").agg((max_documents / F.approx_count_distinct("text")).alias("share"))
    chosen = (
        rows.join(F.broadcast(shares), "lang")
        .where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < F.col("share") * (1 << 32))
        .select("text", "lang")
        .distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for value, language in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                words[language].update(split_words(value.as_py()))
                if len(words[language]) > 200_000:
                    yield counts(language, words.pop(language))
        for language, seen in words.items():
            if seen:
                yield counts(language, seen)

    counted = (
        chosen.mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + 1 + len(SCRIPTS), len(languages)))
    table[counted["place"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    runs, scripts = table[:BUCKETS] + 0.5, table[BUCKETS + 1 :]
    return LanguageModel(
        languages,
        np.log(runs / runs.sum(axis=0)).astype(np.float32),
        scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1),
    )


def label_words(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best labels of several texts at once, of shape (words, texts).

    ``scores`` has the shape (words, languages, texts).  Shorter texts are filled up with
    words that score 0 in every language; these never make a switch pay.
    """
    words, _, texts = scores.shape
    best = scores[0]
    leader = np.zeros((words, texts), np.int16)  # the best language before a word
    stays = np.ones(scores.shape, bool)  # whether a word's language is that of the word before
    for at in range(1, words):
        leader[at] = best.argmax(axis=0)
        jump = best.max(axis=0) - switch
        np.greater_equal(best, jump, out=stays[at])
        best = np.maximum(best, jump) + scores[at]
    labels = np.zeros((words, texts), np.int16)
    now = best.argmax(axis=0)
    every = np.arange(texts)
    for at in range(words - 1, -1, -1):
        labels[at] = now
        now = np.where(stays[at, now, every], now, leader[at])
    return labels


class Labeller:
    """Labels batches of texts; the scores of distinct words are kept between them."""

    def __init__(self, model: LanguageModel, remembered: int = 400_000):
        self.model = model
        self.remembered = remembered
        self.places: dict[bytes, int] = {}
        self.scores = np.zeros((1, len(model.languages)), np.float32)
        self.letters = np.zeros(1, np.int64)

    def _add(self, words: list[bytes]) -> None:
        """Score new words; those without letters share place 0."""
        letters, scripts = np.array([letters_and_script(w) for w in words]).T
        places = np.where(letters > 0, len(self.scores) + np.cumsum(letters > 0) - 1, 0)
        self.places.update(zip(words, places.tolist(), strict=True))
        scored = self.model.score(words, letters, scripts)
        self.scores = np.concatenate([self.scores, scored[letters > 0]])
        self.letters = np.concatenate([self.letters, letters[letters > 0]])

    def __call__(self, texts: list[bytes | None]) -> list[tuple[str, float, list[dict]]]:
        split = [split_words(text) for text in texts]
        if len(self.places) > self.remembered:
            self.places, self.scores, self.letters = {}, self.scores[:1], self.letters[:1]
        new = set().union(*split).difference(self.places)
        if new:
            self._add(list(new))
        words = [np.fromiter(map(self.places.__getitem__, w), np.int32, len(w)) for w in split]
        words = [w[w > 0] for w in words]
        out: list = [(UNKNOWN, 0.0, [])] * len(texts)
        order = [k for k in np.argsort([len(w) for w in words], kind="stable") if len(words[k])]
        while order:
            # texts of like length together, as many as keep the score table small
            longest = len(words[order[-1]])
            group = order[-max(1, min(1000, 400_000 // longest)) :]
            del order[-len(group) :]
            places = np.zeros((longest, len(group)), np.int32)
            for column, k in enumerate(group):
                places[: len(words[k]), column] = words[k]
            labels = label_words(np.ascontiguousarray(self.scores[places].transpose(0, 2, 1)))
            for column, k in enumerate(group):
                out[k] = self._result(labels[: len(words[k]), column], self.letters[words[k]])
        return out

    def _result(self, labels: np.ndarray, letters: np.ndarray) -> tuple[str, float, list[dict]]:
        names = self.model.languages
        if (labels == labels[0]).all():
            return names[labels[0]], 1.0, [{"lang": names[labels[0]], "start": 0, "end": len(labels)}]
        shares = np.bincount(labels, letters, len(names)) / letters.sum()
        starts = np.append(0, np.flatnonzero(np.diff(labels)) + 1)
        ends = np.append(starts[1:], len(labels))
        spans = [
            {"lang": names[labels[s]], "start": int(s), "end": int(e)}
            for s, e in zip(starts, ends, strict=True)
        ]
        return names[int(shares.argmax())], float(shares.max()), spans


def languages(text: str | Column, model: LanguageModel, texts_at_once: int = 1000) -> Column:
    """A struct for each text: ``lang``, ``score`` and ``spans``.

    ``lang`` has the largest share of the letters, ``score`` is that share,
    and ``spans`` are the labelled runs, as positions among the words that have letters.
    """
    kind = pa.struct([
        ("lang", pa.string()), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
    ])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        label = Labeller(model) if model.languages else lambda texts: [(UNKNOWN, 0.0, [])] * len(texts)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), texts_at_once):
                rows += label(batch[at : at + texts_at_once].to_pylist())
            yield pa.array([{"lang": lang, "score": score, "spans": spans} for lang, score, spans in rows], kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    ddl = "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>"
    return F.arrow_udf(run, ddl).asNondeterministic()(F.col(text).cast("binary") if isinstance(text, str) else text)

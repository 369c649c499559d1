"""Secret scans: credentials by their form, random strings by how badly they tokenise.

Three patterns find assigned secrets, cloud access keys and long hexadecimal
strings.  Any other long run of token characters is cut at words that separators join to
it, as in the path of a URL, and what lies between them is cut into tokens of a byte-level BPE
vocabulary: natural words and code identifiers need few tokens, while keys and
passwords drawn at random get barely more than one character per token.  Strings
with the form of a known digest, a UUID, a number or an identifier made of
ordinary words are left out before that test.

Edge cases: null is the empty text; offsets count code points; a random string
that overlaps a span of another kind is not reported twice.
"""

from __future__ import annotations

import base64
import itertools
import re

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import per_text, tokenizer_file

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 12, 18, 16, 20

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: MD5, SHA-1, SHA-2 digests and UUIDs name things; they open nothing.
DIGEST_OR_UUID = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
)
#: Numbers, and words joined by - _ / + = or by capitals, perhaps with a number at a word's end.
#: Separators are taken whole, so that a long run of them is read once.
IDENTIFIER = re.compile(r"[-_/+=]*+(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|[A-Za-z])?[0-9]*(?:[-_/+=]++|$)|[A-Z]?[a-z]{3,}(?=[A-Z]))+")
SEPARATORS = re.compile(r"[-_/+=]+")
PADDING = re.compile(r"={1,2}(?![A-Za-z0-9=])")
#: A digest or UUID that stands between separators.
NAMED = re.compile(rf"(?<![0-9A-Za-z]){DIGEST_OR_UUID.pattern}(?![0-9A-Za-z])")
#: Shorter words do not end a random string, since base64 has separators of its own; longer ones do in any case.
LEAST_WORD, SURE_WORD = 4, 8
#: Characters per token below which a string counts as random.
LEAST_EFFICIENCY = 1.9

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _kept(alphabet: str) -> bytes:
    """A table that leaves the characters of ``alphabet`` and blanks all other bytes."""
    return bytes(b if chr(b) in alphabet and b < 0x80 else 0x20 for b in range(256))


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_HEX_ONLY = _kept(_DIGITS + "abcdef")
_TOKEN_ONLY = _kept(_DIGITS + _LOWER + _LOWER.upper() + "+/_=-")


def load_ranks(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(candidate: str, encoding: tiktoken.Encoding, least: float = LEAST_EFFICIENCY) -> bool:
    if DIGEST_OR_UUID.fullmatch(candidate) or IDENTIFIER.fullmatch(candidate):
        return False
    return len(candidate) < least * len(encoding.encode_ordinary(candidate))


def _is_word(part: str, encoding: tiktoken.Encoding, least: float) -> bool:
    if len(part) < LEAST_WORD:
        return False
    ordinary = IDENTIFIER.fullmatch(part) is not None
    if len(part) >= SURE_WORD and ordinary:
        return True
    return (ordinary or len(part) >= SURE_WORD) and len(part) >= least * len(encoding.encode_ordinary(part))


def random_parts(run: str, encoding: tiktoken.Encoding, least: float = LEAST_EFFICIENCY) -> list[tuple[int, int]]:
    """(start, end) of the random strings in a run of token characters, without the words joined to them."""
    found, start, end, at = [], None, 0, 0
    for separator in [*SEPARATORS.finditer(run), None]:
        stop = separator.start() if separator else len(run)
        word = _is_word(run[at:stop], encoding, least)
        if not word and stop > at:
            start, end = at if start is None else start, stop
        if start is not None and (word or separator is None):
            if padding := PADDING.match(run, end):
                end = padding.end()
            if end - start >= LEAST_RANDOM and is_random(run[start:end], encoding, least):
                found.append((start, end))
            start = None
        at = separator.end() if separator else stop
    return found or ([(0, len(run))] if is_random(run, encoding, least) else [])


def find_secrets(text: str, encoding: tiktoken.Encoding, least: float = LEAST_EFFICIENCY) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then by the order of ``KINDS``."""
    raw = text.encode()
    found = []
    # each pattern is slow next to a look at whether it can match at all
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if max(map(len, raw.translate(_HEX_ONLY).split()), default=0) >= LEAST_HEX:
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if max(map(len, raw.translate(_TOKEN_ONLY).split()), default=0) >= LEAST_RANDOM:
        known, first = sorted(found), 0
        for m in CANDIDATE.finditer(text):
            while first < len(known) and known[first][1] <= m.start():
                first += 1
            taken = [(s, e) for s, e, _ in itertools.takewhile(lambda span: span[0] < m.end(), known[first:])]
            taken += [(m.start() + n.start(), m.start() + n.end()) for n in NAMED.finditer(m[0])]
            at = m.start()
            for s, e in [*sorted(taken), (m.end(), m.end())]:
                if s - at >= LEAST_RANDOM:
                    found += [(at + a, at + b, "random") for a, b in random_parts(text[at:s], encoding, least)]
                at = max(at, e)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _redacted(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            parts += [text[at : max(at, start)], mask if start >= at else ""]
            at = end
    return "".join([*parts, text[at:]])


def secrets(text: str | Column = "text", vocabulary: str | None = None, least: float = LEAST_EFFICIENCY) -> Column:
    """An array of ``(start, end, kind)``, one for each secret in a text."""

    def start():
        encoding = load_ranks(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
        return lambda value: (
            [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(value or "", encoding, least)],
        )

    return per_text({"spans": "array<struct<start:int,end:int,kind:string>>"}, start)(text)["spans"]


def redact(documents: DataFrame, text: str = "text", mask: str = "[secret]", vocabulary: str | None = None) -> DataFrame:
    """Replace every secret in the column ``text`` by ``mask``; all else stays as it is."""

    def start():
        encoding = load_ranks(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))

        def of(value: str | None):
            return (value if value is None else _redacted(value, find_secrets(value, encoding), mask),)

        return of

    return documents.withColumn(text, per_text({"clean": "string"}, start)(text)["clean"])


def span_list(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )

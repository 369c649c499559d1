"""Benchmark decontamination: find benchmark passages inside training documents.

Every run of 13 consecutive words of a benchmark item is a *window* (an item of
fewer words is one window as a whole).  All windows are searched at once with
the Wu-Manber method, on words instead of characters: a shift table, keyed by
the last two words of the current position, tells how far the search may jump
without passing over a match (12 words, for most text); where it may not jump,
the last four words select a bucket of windows, and direct comparison confirms
each occurrence.

Edge cases: a null or word-free text has no words and no hits; a null or
word-free benchmark item has no windows; an item without an id marks words as
hit but cannot be named.  Repeated items and repeated windows count once.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import per_text

WINDOW = 13
BLOCK = 2  # words that key the shift table
SUFFIX = 4  # words that key the buckets
#: Benchmark text that one searcher holds; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8_000_000

#: ASCII letters in lower case, digits and every byte of a non-ASCII character belong to words.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: ASCII letters in lower case, digits, and all non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Finds all windows of one length in a list of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(BLOCK, length)
        self.suffix = min(SUFFIX, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.longest), length - end)
            self.buckets[window[-self.suffix :]].append((list(window), items))

    def find(self, words: list[bytes]):
        """Yield (first word, items) of every occurrence."""
        length, block, suffix, shift, longest = (
            self.length, self.block, self.suffix, self.shift, self.longest,
        )
        end = length
        while end <= len(words):
            jump = shift.get(tuple(words[end - block : end]), longest)
            if jump:
                end += jump
                continue
            for window, items in self.buckets.get(tuple(words[end - suffix : end]), ()):
                if words[end - length : end] == window:
                    yield end - length, items
            end += 1


def searchers(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One searcher for each window length that occurs in ``items`` (id, text)."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[start : start + length])].add(item_id)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _overlaps(items: list[tuple[str | None, bytes | None]], window: int):
    def start():
        every = searchers(items, window)

        def of(text: bytes | None):
            words = split_words(text)
            found, spans = set(), []
            for search in every:
                for first, ids in search.find(words):
                    found |= ids
                    last = first + search.length
                    if spans and spans[-1]["start"] <= first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], last)
                    else:
                        spans.append({"start": first, "end": last})
            return len(words), sorted(found - {None}), spans

        return of

    return per_text(
        {"n_words": "long", "items": "array<string>", "spans": "array<struct<start:int,end:int>>"}, start
    )


def _covered(spans: Column) -> Column:
    """How many words lie inside at least one of the spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(so_far["reach"], span["start"]))
        return F.struct(
            (so_far["n"] + new).alias("n"), F.greatest(so_far["reach"], span["end"]).alias("reach")
        )

    return F.aggregate(F.array_sort(spans), zero, add, lambda total: total["n"])


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the column ``overlap`` to ``documents``.

    ``overlap`` holds ``n_words``, ``n_hit`` (words inside any occurring
    window), ``items`` (ids of the items with occurring windows, as sorted
    strings) and ``spans`` (the occurrences, as word positions).  The work is one pass
    over the documents without a shuffle.  The benchmark is held in the tasks in blocks of at
    most about ``block_bytes`` of text, so its size may exceed what one task can hold.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")
    ).where("text is not null")
    size = items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = []
    for n in range(blocks):
        rows = [(r["id"], bytes(r["text"])) for r in items.where(block == n).distinct().toLocalIterator()]
        found.append(_overlaps(rows, window)(F.col(text).cast("binary")))
    names = [f"_overlap_{n}" for n in range(blocks)]
    searched = documents.withColumns(dict(zip(names, found, strict=True)))
    spans = F.concat(*(F.col(n)["spans"] for n in names))
    return searched.withColumn(
        "overlap",
        F.struct(
            F.col(names[0])["n_words"].alias("n_words"),
            _covered(spans).alias("n_hit"),
            F.array_sort(F.array_distinct(F.concat(*(F.col(n)["items"] for n in names)))).alias("items"),
            spans.alias("spans"),
        ),
    ).drop(*names)


def is_contaminated(overlap: Column) -> Column:
    """True if at least a twentieth of a document's words (and at least one) are benchmark passages."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])

"""Token counts with a digest cache: each distinct text is tokenised once, ever.

The cache is a table of ``(version, digest, tokens)``: the digest of the
tokenizer's file, the digest of the text as the tokenizer sees it, and the
count.  A run joins its texts to the cache, encodes one copy of each text that
is missing, and appends those counts.  Every run appends a folder of its own, so runs
may overlap; a count that two runs add twice is the same count.

Edge cases: null counts as the empty text, which has no tokens; repeated rows each get their count.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.pieces import MARK, PART, cuts_hold
from countylake.llm.texts import per_text, tokenizer_file

CACHE_SCHEMA = "version string, digest binary, tokens long"


def file_version(path: str) -> str:
    """A digest of the tokenizer's file: another file never shares counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class PieceCounter:
    """Counts the tokens of a text as the SentencePiece library encodes it.

    Byte pairs are merged only into pieces of the vocabulary.  Where no piece
    crosses a border between two parts of a text, no merge does, and the counts of
    the parts add up; a worker encodes each distinct part once.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        pieces = [
            self.model.id_to_piece(k) for k in range(self.model.vocab_size()) if not any(of(k) for of in special)
        ]
        unchanged = self.model.normalize(" a  b ") == "▁▁a▁▁b▁"
        self.splits = unchanged and cuts_hold(pieces)
        # a mark that encoding puts first, and a line feed; no piece joins either to what follows
        self.lead = self.model.encode("\n")
        self.remembered = remembered
        self.parts: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if not self.splits or not text:
            return len(self.model.encode(text))
        found = PART.findall(MARK + text.replace(" ", MARK))
        parts = self.parts
        new = [part for part in set(found) if part not in parts]
        if new:
            if len(parts) + len(new) > self.remembered:
                parts.clear()
                new = list(set(found))
            lines = [part for part in new if "\n" not in part]
            if lines:
                self._count(lines)
            for part in new:
                if "\n" in part:
                    parts[part] = len(self.model.encode("\n" + part)) - len(self.lead)
        return sum(map(parts.__getitem__, found))


    def _count(self, new: list[str]) -> None:
        """Encode parts without line feeds in one go, a line each, and count the tokens of every line."""
        ids = np.array(self.model.encode("\n" + "\n".join(new)), np.int32)
        breaks = np.append(np.flatnonzero(ids == self.lead[-1]), len(ids))
        self.parts.update(zip(new, (np.diff(breaks) - 1).tolist(), strict=True))


@lru_cache(maxsize=1)
def counter_of(path: str) -> PieceCounter:
    """The counter of a model file, kept while a worker lives."""
    return PieceCounter(path)


def read_cache(documents: DataFrame, cache: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer: digest, tokens."""
    spark = documents.sparkSession
    try:
        rows = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("version") == version).groupBy("digest").agg(F.max("tokens").alias("tokens"))


def count_tokens(documents: DataFrame, cache: str, text: str | Column = "text", model: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to ``documents``, and the counts of unseen texts to the folder ``cache``."""
    version = file_version(model or tokenizer_file("piece_bpe_32k.model"))
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))

    def start():
        count = counter_of(model or tokenizer_file("piece_bpe_32k.model"))
        return lambda value: (count(value),)

    known = read_cache(documents, cache, version)
    missing = (
        documents.select(digest.alias("digest"), text.alias("text"))
        .join(known, "digest", "left_anti")
        .groupBy("digest")
        .agg(F.any_value("text").alias("text"))
    )
    counted = missing.select(
        F.lit(version).alias("version"), "digest", per_text({"n": "long"}, start)("text")["n"].alias("tokens")
    )
    counted.write.parquet(f"{cache.rstrip('/')}/{uuid.uuid4().hex}")
    counts = read_cache(documents, cache, version).select(F.col("digest").alias("_digest"), F.col("tokens").alias("n_tokens"))
    return documents.withColumn("_digest", digest).join(counts, "_digest", "left").drop("_digest")

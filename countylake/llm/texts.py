"""Helpers that every text operator of this package shares.

* :func:`per_text` turns a Python function of one text into a column
  expression.  Spark sends texts to the tasks in Arrow batches and whatever is
  costly to load (a vocabulary, a model) is built once per task.
* :func:`new_folder` and :func:`stored` keep intermediate tables in the shared
  folder named by ``spark.checkpoint.dir``, so an executor that is lost takes
  no part of them with it.
* :class:`WordHashes` gives each distinct word a 64-bit hash and remembers it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def arrow_type(ddl: str) -> pa.DataType:
    """The Arrow type of a column type; arrays of flat structs are understood too."""
    if ddl.startswith("array<struct<"):
        fields = [f.split(":") for f in ddl[len("array<struct<") : -2].split(",")]
        return pa.list_(pa.struct([(name, ARROW_TYPES[kind]) for name, kind in fields]))
    return ARROW_TYPES[ddl]


def per_text(fields: dict[str, str], start: Callable[[], Callable]):
    """A column function: one struct of ``fields`` for each text.

    ``start()`` runs once per task and returns the function that maps one text
    (``str``, ``bytes`` or None, as the column is) to a tuple of field values.
    The expression is marked as not repeatable so that Spark never computes it
    a second time for a filter on its result.
    """
    types = [arrow_type(kind) for kind in fields.values()]
    names = list(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = start()
        for batch in batches:
            rows = [of(value.as_py()) for value in batch]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    ddl = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    return F.arrow_udf(run, f"struct<{ddl}>").asNondeterministic()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables that later runs of an application may read again."""
    return checkpoint_dir(spark).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that no other run uses, on shared storage."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: later steps reread it, not its history."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordHashes(dict):
    """Word -> 64-bit hash, computed once; forgotten when ``limit`` words are held."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a murmur-style finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))

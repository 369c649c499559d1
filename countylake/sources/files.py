"""Landed files on storage: whole-file reads, and CSV reads with detected types.

* ``read_landed_folder`` reads every file under a folder (or a name prefix) as
  one row ``(file_name, workflow_id, fetched_at, body)``, the shape of the
  ``landed_files`` table, so the load jobs run on files as they land.  A file is known by
  its path below the folder: files of one name in two sub-folders are two files.
* ``read_csv_autodetect`` reads a headed CSV and gives each column the narrowest type that fits all its values.
  Columns are named from the raw header: characters outside letters, digits and ``_``
  become ``_``, and a repeated name gets its 0-based position as suffix (the
  second ``x`` at position 26 becomes ``x_26``).  Spark's own renaming of
  repeated headers differs, so names come from the header itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.sources.csv_text import typed_value


def path_below(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's path below ``folder``, from the URL that Spark knows it by."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()
    start = len(re.sub(r"^[^:/]+:/*", "", full)) + 2
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, r"^[^:/]+:/*", ""), F.lit(start), F.length(plain))


def as_landed(spark: SparkSession, folder: str, files: DataFrame, workflow_id: str) -> DataFrame:
    """Whole-file text rows in the shape of ``landed_files``."""
    return files.select(
        path_below(spark, folder, F.col("_metadata.file_path")).alias("file_name"),
        F.lit(workflow_id).alias("workflow_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_landed_folder(
    spark: SparkSession, path: str, workflow_id: str, name_glob: str | None = None
) -> DataFrame:
    """One row per file below ``path``: its path there, workflow, modification time and text."""
    reader = spark.read.option("wholetext", True).option("recursiveFileLookup", True)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return as_landed(spark, path, reader.text(path), workflow_id)


def safe_names(header: list[str]) -> list[str]:
    """SQL-safe column names; a repeated name gets its position as suffix."""
    cleaned = [re.sub(r"[^0-9A-Za-z_]", "_", h.strip()) or f"_c{i}" for i, h in enumerate(header)]
    seen: dict[str, int] = {}
    out = []
    for i, name in enumerate(cleaned):
        key = name.lower()
        out.append(name if key not in seen else f"{name}_{i}")
        seen[key] = i
    return out


def detected_types(rows: DataFrame) -> list[str]:
    """For each text column, the first of bigint, double and date that fits all its values, else string."""
    kinds = ("bigint", "double", "date")
    counts = [
        F.struct(F.count(c).alias("values"), *[F.count(typed_value(F.col(c), kind)).alias(kind) for kind in kinds]).alias(f"c{k}")
        for k, c in enumerate(f"`{name}`" for name in rows.columns)
    ]
    found = rows.agg(*counts).first()
    return [next((k for k in kinds if column["values"] and column[k] == column["values"]), "string") for column in found]


def read_csv_autodetect(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with detected types.  Quoted text is kept as it is, line breaks and outer blanks included; an empty field is null."""
    options = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    first = spark.read.options(**options).csv(path).first()
    if first is None:
        return spark.createDataFrame([], "value string")
    names = safe_names([name or "" for name in first])
    schema = ", ".join(f"`{name}` string" for name in names)
    rows = spark.read.options(**options, header=True, enforceSchema=True).schema(schema).csv(path)
    return rows.select(*[typed_value(F.col(f"`{n}`"), t).alias(n) for n, t in zip(names, detected_types(rows), strict=True)])

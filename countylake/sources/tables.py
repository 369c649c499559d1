"""Scans of the landing tables, one Parquet table per name under a folder.

Only the columns a job selects are read: the scans are plain
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landing tables this package reads.
LANDING_TABLES = (
    "county_shapes",
    "adjacency_rows",
    "case_reports",
    "death_counts",
    "care_facilities",
    "care_sheet_rows",
    "landed_files",
    "ingest_messages",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def split_source(path: str) -> tuple[str, str | None]:
    """Folder and file filter for a streaming read of ``path``.

    A streaming file source watches a folder.  A table written by Spark is a
    folder of part files and is watched as is; a table kept as one local file
    is watched through its parent folder, filtered to that file name.
    """
    local = path.split("://", 1)[-1] if path.startswith("file://") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return path, None


class Tables:
    """Lazy accessors for the landing tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

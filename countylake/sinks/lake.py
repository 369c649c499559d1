"""The lake: Parquet tables under one root folder, registered in the catalog.

A table is made of *units* of loading: a file, a snapshot, a month, or the whole table.  Each write
goes to a folder of its own, ``<table>/load=<time>-<id>/unit=<name>``, and counts once Spark has
marked it with ``_SUCCESS``.  Of each unit, the newest complete write counts.  So a repeated load replaces itself, two
overlapping loads of one file store it once, and a job that stops, or reads a table while it is replaced, does no harm.
The files or messages that one load brings can be very many.  They share one folder, a *pack*, whose rows
name their unit in the column ``unit_name``; so a table has as many folders as it had loads.
Replaced folders stay on storage until whoever runs the lake removes them.

* ``overwrite``      -- replace a table's contents, if asked after a check against a declared schema
* ``append``         -- add rows; the stored schema is checked first, since a
                        Parquet append accepts a conflicting type and only a later
                        read fails
* ``append_new``     -- add the units (files, messages) that are not stored yet
* ``replace_units`` -- add units (days, say), each in place of what is stored of it
* ``overwrite_partitions`` -- replace the partitions that a frame holds

Every table is also an external table in a catalog database of the lake, with
optional table properties (labels such as ``derived-table``).  A table of packs is a view there, over
the external table ``<table>_files``.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# one registration at a time: a session's catalog is shared by its threads
_REGISTERING = threading.RLock()

# how the names of folders that hold many units begin
PACK = "unit=pack-"


class SchemaMismatch(ValueError):
    """A frame's columns or types differ from the table it is written to."""


def _type_name(t) -> str:
    # partition values are read back with inferred types, so an integer
    # partition column may return narrower than it was written
    name = t.simpleString()
    return "integral" if name in ("tinyint", "smallint", "int", "bigint") else name


def _same_fields(a: StructType, b: StructType) -> bool:
    return [(f.name, _type_name(f.dataType)) for f in a.fields] == [
        (f.name, _type_name(f.dataType)) for f in b.fields
    ]


def conforming(df: DataFrame, table: str, declared: StructType) -> DataFrame:
    """``df`` if it has the declared columns and types; a null in a required column fails the write."""
    if [(f.name, f.dataType) for f in df.schema] != [(f.name, f.dataType) for f in declared]:
        raise SchemaMismatch(f"{table}: declared {declared.simpleString()} but got {df.schema.simpleString()}")
    return df.select(*[
        F.col(f.name)
        if f.nullable
        else F.coalesce(F.col(f.name), F.raise_error(F.lit(f"{table}: {f.name} is required")).cast(f.dataType)).alias(f.name)
        for f in declared
    ])


class Lake:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        slug = re.sub(r"[^0-9A-Za-z]+", "_", self.root.split("/")[-1]).strip("_").lower()
        self.database = database or f"countylake_{slug}"

    # -- locations -------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _names(self, path: str) -> list[str]:
        """What lies in a folder, in order of name; nothing if there is no such folder."""
        jvm = self.spark.sparkContext._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        fs = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []

    def folders(self, table: str) -> dict[str, str]:
        """The folder of each unit's newest complete write, below the table's."""
        found = {}
        for load in self._names(self.path(table)):  # names begin with the time
            if not load.startswith("load="):
                continue
            inside = self._names(f"{self.path(table)}/{load}")
            for unit in inside:
                if unit.startswith("unit=") and (
                    "_SUCCESS" in inside or "_SUCCESS" in self._names(f"{self.path(table)}/{load}/{unit}")
                ):
                    found[unit] = f"{load}/{unit}"
        return found

    def _leaves(self, table: str) -> list[str]:
        """The folders that hold the files of the table, further partitions included."""
        leaves = []
        for unit in self.folders(table).values():
            level = [unit]
            # all folders of a level are partitioned alike, so the first tells whether there is another level
            while any("=" in name for name in self._names(f"{self.path(table)}/{level[0]}")):
                level = [f"{folder}/{name}" for folder in level for name in self._names(f"{self.path(table)}/{folder}") if "=" in name]
            leaves += level
        return leaves

    # -- reads -----------------------------------------------------------
    def exists(self, table: str) -> bool:
        return bool(self.folders(table))

    def units(self, table: str) -> DataFrame:
        """The names of the stored units, without reading their rows' other columns."""
        single, packs = self._by_kind(table)
        names = self.spark.createDataFrame([(unquote(folder.split("/unit=", 1)[1]),) for folder in single], "unit string")
        return names.union(self._files(table, packs).select("unit_name").distinct()) if packs else names

    def _by_kind(self, table: str) -> tuple[list[str], list[str]]:
        """The folders of single units, and the packs."""
        folders = self.folders(table)
        packs = [folder for unit, folder in folders.items() if unit.startswith(PACK)]
        return [folder for unit, folder in folders.items() if not unit.startswith(PACK)], packs

    def _files(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.path(table)).parquet(*[f"{self.path(table)}/{folder}" for folder in folders])

    def read(self, table: str) -> DataFrame:
        single, packs = self._by_kind(table)
        parts = [self._files(table, single)] if single or not packs else []
        if packs:
            parts.append(_newest_units(self._files(table, packs)) if len(packs) > 1 else self._files(table, packs))
        return reduce(DataFrame.unionByName, [part.drop("load", "unit", "unit_name") for part in parts])

    def read_back(self, schema: StructType, table: str, partition_by: list[str] | None) -> DataFrame:
        """Read back a table just written, even when it holds no rows yet."""
        if self.exists(table):
            return self.read(table)
        parts = partition_by or []
        fields = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
        return self.spark.createDataFrame([], StructType(fields))

    # -- catalog ---------------------------------------------------------
    def register(self, table: str, properties: dict[str, str] | None = None) -> DataFrame | None:
        """Make the catalog's table show exactly the current folders, and return its rows.

        A table that was never written has no schema yet; a later write registers it.
        """
        with _REGISTERING:
            folders = self._leaves(table)
            if not folders:
                return None
            spark, packed = self.spark, any(f"/{PACK}" in folder for folder in folders)
            name = self.qualified(f"{table}_files" if packed else table)
            keys = [part.split("=", 1)[0] for part in folders[0].split("/")]
            rows = stored = self.read(table)
            if packed:
                stored = stored.withColumn("unit_name", F.lit(""))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
            if spark.catalog.tableExists(name) and set(spark.table(name).drop("load", "unit").dtypes) != set(stored.dtypes):
                spark.sql(f"DROP TABLE {name}")  # an external table: this drops no files
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `load` string, `unit` string) USING parquet "
                f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{self.path(table)}'"
            )
            known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}

            def specs(which: set[str]) -> list[str]:
                pairs = ([part.split("=", 1) for part in folder.split("/")] for folder in sorted(which))
                return [f"PARTITION ({', '.join(f'`{k}` = {_quoted(unquote(v))}' for k, v in pair)})" for pair in pairs]

            gone, new = specs(known - set(folders)), specs(set(folders) - known)
            for start in range(0, len(gone), 500):
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(gone[start : start + 500])}")
            for start in range(0, len(new), 500):
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new[start : start + 500])}")
            if properties:
                props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
                spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
            spark.sql(f"REFRESH TABLE {name}")
            if packed:
                self._show_newest(table, name, [f"`{c}`" for c in stored.drop("unit_name").columns])
            return rows

    def _show_newest(self, table: str, files: str, columns: list[str]) -> None:
        """Let the catalog show a table of packs as :meth:`read` does."""
        view = self.qualified(table)
        if self.spark.catalog.tableExists(view) and self.spark.catalog.getTable(view).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {view}")  # an external table: this drops no files
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {files} LEFT ANTI JOIN (
              SELECT unit_name, load FROM (SELECT DISTINCT unit_name, load FROM {files})
              JOIN (SELECT unit_name, max(load) AS newest FROM {files} GROUP BY unit_name) USING (unit_name)
              WHERE load < newest) USING (unit_name, load)""")

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    # -- writes ----------------------------------------------------------
    def check_schema(self, df: DataFrame, table: str) -> None:
        if self.exists(table):
            stored = self.read(table).schema
            ordered = StructType(sorted(stored.fields, key=lambda f: f.name))
            incoming = StructType(sorted(df.schema.fields, key=lambda f: f.name))
            if not _same_fields(ordered, incoming):
                raise SchemaMismatch(
                    f"{table}: stored {stored.simpleString()} but got {df.schema.simpleString()}"
                )

    def _new_load(self, table: str) -> str:
        now = dt.datetime.now(dt.timezone.utc)
        return f"{self.path(table)}/load={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"

    def _write_whole(self, df: DataFrame, table: str, unit: str, partition_by: list[str] | None) -> None:
        """Write all rows, or none, as one unit."""
        df.write.partitionBy(*(partition_by or [])).parquet(f"{self._new_load(table)}/unit={unit}")

    def _write_units(self, df: DataFrame, table: str, partition_by: list[str] | None) -> None:
        """Write rows by the units that their column ``unit`` names."""
        df.write.partitionBy("unit", *(partition_by or [])).parquet(self._new_load(table))

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        properties: dict[str, str] | None = None,
        declared: StructType | None = None,
    ) -> DataFrame:
        if declared is not None:
            df = conforming(df, table, declared)
        self._write_whole(df, table, "all", None)
        self.register(table, properties)
        return self.read(table)

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        self.check_schema(df, table)
        self._write_whole(df, table, uuid.uuid4().hex, partition_by)
        self.register(table)
        return self.read(table)

    def append_new(
        self,
        df: DataFrame,
        table: str,
        key: list[str],
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Append the rows of units not stored yet; ``key`` names a unit, which one call brings completely."""
        self.check_schema(df, table)
        named = df.withColumn("unit_name", _unit_name(key))
        if self.exists(table):
            named = named.join(self.units(table).withColumnRenamed("unit", "unit_name"), "unit_name", "left_anti")
        pack = f"{PACK}{uuid.uuid4().hex}".split("=", 1)[1]
        self._write_units(named.withColumn("unit", F.lit(pack)), table, partition_by)
        # a table of many partitions takes long to list, so it is listed once
        stored = self.register(table)
        return self.read_back(df.schema, table, partition_by) if stored is None else stored

    def replace_units(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Replace the units present in ``df``, which ``key`` names; all of them share one folder, however many they are."""
        self.check_schema(df, table)
        pack = f"{PACK}{uuid.uuid4().hex}".split("=", 1)[1]
        self._write_units(df.withColumns({"unit_name": _unit_name(key), "unit": F.lit(pack)}), table, None)
        self.register(table)
        return self.read_back(df.schema, table, None)

    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df``."""
        self.check_schema(df, table)
        # each partition's rows meet in few tasks, so that it gets few files
        gathered = df.hint("rebalance", *partition_by)
        self._write_units(gathered.withColumn("unit", _unit_name(partition_by)), table, partition_by)
        self.register(table)
        return self.read_back(df.schema, table, partition_by)


def _newest_units(rows: DataFrame) -> DataFrame:
    """The rows of packs without units that a later pack holds again: replaced ones, and those of loads that overlapped."""
    loads = F.sort_array(F.collect_list("load"))
    replaced = (
        rows.select("unit_name", "load").distinct().groupBy("unit_name").agg(loads.alias("loads")).where(F.size("loads") > 1)
        .select("unit_name", F.explode(F.slice("loads", 1, F.size("loads") - 1)).alias("load"))
    )
    return rows.join(F.broadcast(replaced), ["unit_name", "load"], "left_anti")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unit_name(columns: list[str]):
    """The values that name a unit, as one text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def lake_for(spark: SparkSession, source_dir: str) -> Lake:
    from countylake.config import dataset_lake

    return Lake(spark, dataset_lake(spark, source_dir))


def quarantine(lake: Lake, rejected: DataFrame, table: str) -> DataFrame:
    """Keep a list of rejected inputs, with their reasons, beside a table."""
    return lake.overwrite(rejected.withColumn("reported_at", F.current_timestamp()), table)

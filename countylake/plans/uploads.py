"""The joined deaths-and-facilities table, rebuilt from two uploaded CSV files.

Both files are read and compared with the tables that they are to replace before anything is
written: a file that lacks a column stops the job and leaves all tables as they were.  A column
whose type has changed is reported in ``upload_type_changes``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.plans import enrich
from countylake.sinks.lake import Lake, SchemaMismatch
from countylake.sources.files import read_csv_autodetect


def changed_types(lake: Lake, table: str, upload: DataFrame) -> list[tuple[str, str, str, str]]:
    """``table, column, old type, new type`` of each changed column; a missing column is an error."""
    old = dict(lake.read(table).dtypes) if lake.exists(table) else {}
    new = dict(upload.dtypes)
    if missing := sorted(set(old) - set(new)):
        raise SchemaMismatch(f"{table}: the uploaded file lacks {', '.join(missing)}")
    return [(table, name, old[name], kind) for name, kind in new.items() if old.get(name, kind) != kind]


def summary(lake: Lake, table: str, links: bool = False) -> DataFrame:
    """One row on a stored table: its rows, and its column types and nulls or else its links to facilities."""
    rows = lake.read(table)
    nulls = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in rows.columns), F.lit(0))
    types = F.array(*[F.lit(f"{name} {kind}") for name, kind in rows.dtypes])
    return rows.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        (F.lit(None) if links else types).cast("array<string>").alias("column_types"),
        (F.lit(None) if links else nulls).cast("bigint").alias("null_cells"),
        (F.coalesce(F.sum("ucf_count"), F.lit(0)) if links else F.lit(None)).cast("bigint").alias("facility_links"),
    )


def rebuild_from_uploads(spark: SparkSession, lake: Lake, deaths_csv: str, facilities_csv: str, shapes: DataFrame) -> DataFrame:
    """Replace ``cdc_pdccr`` and ``ucf`` with two CSV files, derive ``pdccr_ucf_joined``, and describe all three."""
    uploads = {"cdc_pdccr": read_csv_autodetect(spark, deaths_csv), "ucf": read_csv_autodetect(spark, facilities_csv)}
    changes = [change for table, upload in uploads.items() for change in changed_types(lake, table, upload)]
    for table, upload in uploads.items():
        lake.overwrite(upload, table)
    lake.overwrite(
        spark.createDataFrame(changes, "table_name string, column_name string, old_type string, new_type string"), "upload_type_changes"
    )
    joined = enrich.county_deaths_with_facilities_frame(lake.read("cdc_pdccr"), shapes, lake.read("ucf"), fixed=False)
    lake.overwrite(joined, "pdccr_ucf_joined", properties=enrich.DERIVED_LABEL)
    parts = [summary(lake, "cdc_pdccr"), summary(lake, "ucf"), summary(lake, "pdccr_ucf_joined", links=True)]
    return reduce(DataFrame.unionByName, parts)

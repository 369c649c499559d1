"""Data-quality audits across sources: county keys and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.functions.fips import FIPS_PATTERN, pad_fips
from countylake.sources.landed import file_status
from countylake.sources.tables import Tables

# (table, column, kind): integer codes are padded, text codes compared as is.
KEY_SOURCES = (
    ("case_reports", "fips", "int"),
    ("death_counts", "fips_code", "int"),
    ("care_facilities", "fips", "int"),
    ("adjacency_rows", "fipscounty", "text"),
    ("adjacency_rows", "fipsneighbor", "text"),
)


def fips_key_audit_frame(tables: dict[str, DataFrame], shapes: DataFrame) -> DataFrame:
    """Rows per source and key status: null_key, malformed, unknown or known.

    Each source is first reduced to one row per distinct code (map-side
    combined), so the membership join sees at most one row per code and
    source.  The boundary codes are unique 5-digit strings, at most 100,000,
    so that side is broadcast.
    """
    parts = []
    for table, column, kind in KEY_SOURCES:
        c = F.col(column)
        if kind == "int":
            well = c.between(1, 99999)
            code = F.when(well, pad_fips(c))
        else:
            well = c.rlike(FIPS_PATTERN)
            code = F.when(well, c)
        status = F.when(c.isNull(), "null_key").when(~well, "malformed")
        parts.append(
            tables[table]
            .select(
                F.lit(f"{table}.{column}").alias("source"),
                code.alias("code"),
                status.alias("status"),
            )
            .groupBy("source", "code", "status")
            .agg(F.count("*").alias("rows"))
        )
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    known = F.broadcast(
        shapes.where(F.col("county_fips_code").rlike(FIPS_PATTERN))
        .select(F.col("county_fips_code").alias("code"), F.lit(True).alias("_known"))
        .distinct()
    )
    resolved = counted.join(known, "code", "left").select(
        "source",
        F.coalesce(
            F.col("status"), F.when(F.col("_known"), "known").otherwise("unknown")
        ).alias("status"),
        "rows",
    )
    return resolved.groupBy("source", "status").agg(F.sum("rows").alias("rows"))


def ingestion_audit_frame(landed: DataFrame) -> DataFrame:
    status = file_status(landed)
    digest = landed.select(
        "file_name", F.sha2(F.col("body"), 256).alias("_digest"), "fetched_at"
    )
    first = digest.groupBy("_digest").agg(F.min(F.struct("fetched_at", "file_name")).alias("_first"))
    dup = digest.join(first, "_digest").select(
        "file_name",
        (F.col("_first.file_name") != F.col("file_name")).alias("_duplicate"),
    )
    per_file = status.join(dup, "file_name")
    valid = F.col("status") == "valid"
    return per_file.groupBy("workflow_id").agg(
        F.count("*").alias("files"),
        F.count(F.when(valid, 1)).alias("valid_files"),
        F.coalesce(F.sum(F.when(valid, F.col("data_rows"))), F.lit(0)).cast("bigint").alias("data_rows"),
        F.count(F.when(F.col("_duplicate"), 1)).alias("duplicate_bodies"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def fips_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    tables = {name: getattr(t, name) for name in {s[0] for s in KEY_SOURCES}}
    return fips_key_audit_frame(tables, t.county_shapes)


def ingestion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingestion_audit_frame(Tables(spark, source_dir).landed_files)


# Reference SQL (DuckDB) over the landing tables.
FIPS_KEY_AUDIT_SQL = """
WITH k AS (
  SELECT 'case_reports.fips' AS source, fips AS i, NULL::VARCHAR AS t FROM case_reports
  UNION ALL SELECT 'death_counts.fips_code', fips_code, NULL FROM death_counts
  UNION ALL SELECT 'care_facilities.fips', fips, NULL FROM care_facilities
  UNION ALL SELECT 'adjacency_rows.fipscounty', NULL, fipscounty FROM adjacency_rows
  UNION ALL SELECT 'adjacency_rows.fipsneighbor', NULL, fipsneighbor FROM adjacency_rows),
c AS (
  SELECT source,
    CASE WHEN source IN ('adjacency_rows.fipscounty', 'adjacency_rows.fipsneighbor') THEN
      CASE WHEN t IS NULL THEN 'null_key'
           WHEN NOT regexp_full_match(t, '[0-9]{5}') THEN 'malformed'
           WHEN t IN (SELECT county_fips_code FROM county_shapes) THEN 'known'
           ELSE 'unknown' END
    ELSE
      CASE WHEN i IS NULL THEN 'null_key'
           WHEN i < 1 OR i > 99999 THEN 'malformed'
           WHEN lpad(CAST(i AS VARCHAR), 5, '0') IN (SELECT county_fips_code FROM county_shapes) THEN 'known'
           ELSE 'unknown' END
    END AS status
  FROM k)
SELECT source, status, count(*) AS rows FROM c GROUP BY source, status
"""

"""Streaming loads of daily county case files.

* ``stream_daily_case_files`` -- append each landed file's rows exactly once to
  the cases history table, partitioned by landing hour.
* ``stream_case_upsert``      -- merge each micro-batch into the current case
  series table (landed last wins), partition by partition.
* ``stream_state_daily_totals`` -- per state and date, totals over its counties, each
  counted once, emitted once the date is final under a lateness limit.

The source is a folder (or file) of Parquet case reports; files are picked up
in arrival order, ``max_files`` at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import stream_checkpoint
from countylake.plans.cases import current_table, merge_into_current
from countylake.plans.loads import DAILY_CASE_COLUMNS
from countylake.functions.timeparts import hour_instant, hour_number, utc_date
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import split_source, table_path

HISTORY_TABLE = "daily_case_files"
TOTALS_TABLE = "state_daily_totals_final"
#: Apart from the table of the batch upsert, so that neither merge can undo the other's.
STREAMED_SERIES = "case_series_streamed"


def read_parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one file) in arrival order."""
    schema = spark.read.parquet(path).schema
    folder, only = split_source(path)
    reader = spark.readStream.schema(schema)
    if only:
        reader = reader.option("pathGlobFilter", only)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


read_case_stream = read_parquet_stream


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# exactly-once append of landed files


def case_file_rows(reports: DataFrame) -> DataFrame:
    return reports.select(
        "source_file",
        *[F.col(name) for name, _ in DAILY_CASE_COLUMNS],
        hour_number(F.col("landed_at")).alias("landing_hour_no"),
        "landed_part",
    )


def append_case_files(lake: Lake, batch: DataFrame) -> None:
    """Append the batch's parts that the table does not hold yet.

    A micro-batch always brings whole Parquet parts, while the rows of one
    ``source_file`` may lie in several of them; so the part is what is loaded once.
    """
    lake.append_new(case_file_rows(batch), HISTORY_TABLE, key=["landed_part"], partition_by=["landing_hour_no"])


def stream_daily_case_files_from(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    stream = read_case_stream(spark, source, max_files).withColumn("landed_part", F.col("_metadata.file_path"))
    writer = stream.writeStream.foreachBatch(lambda batch, _id: append_case_files(lake, batch))
    _run(writer, checkpoint)
    return lake.read(HISTORY_TABLE).select(
        "source_file",
        *[n for n, _ in DAILY_CASE_COLUMNS],
        hour_instant(F.col("landing_hour_no")).alias("landing_hour"),
    )


def stream_daily_case_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_daily_case_files_from(
        spark,
        table_path(source_dir, "case_reports"),
        lake_for(spark, source_dir),
        stream_checkpoint(spark, source_dir, "daily_case_files"),
    )


# ---------------------------------------------------------------------------
# merge into the current series


def stream_case_upsert_from(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    stream = read_case_stream(spark, source, max_files)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: merge_into_current(lake, batch, STREAMED_SERIES))
    _run(writer, checkpoint)
    return current_table(lake, STREAMED_SERIES).drop("source_file")


def stream_case_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_case_upsert_from(
        spark,
        table_path(source_dir, "case_reports"),
        lake_for(spark, source_dir),
        stream_checkpoint(spark, source_dir, "case_upsert"),
    )


# ---------------------------------------------------------------------------
# state totals of reports, final once late data can no longer arrive


def state_report_totals(stream: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Per state and report date: rows received, reporting counties and their cases.

    A county that reported a date several times counts with the report that landed last
    (ties: most cases).  The event time is the report date (midnight UTC).  A date is emitted once
    the watermark (latest date seen minus ``lateness``) has passed it; rows for
    a date that arrive later than that are dropped from the totals.
    """
    event = F.timestamp_seconds(F.unix_date(F.col("date")).cast("bigint") * 86400)
    return (
        stream.withColumn("event_time", event)
        .withWatermark("event_time", lateness)
        .groupBy("state", "county", "fips", "event_time")
        .agg(F.count("*").alias("reports"), F.max(F.struct("landed_at", "cases")).alias("last"))
        .groupBy("state", "event_time")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("counties_reporting"),
            F.sum("last.cases").alias("cases_reported"),
            F.max("last.landed_at").alias("last_landed_at"),
        )
        .select(
            "state",
            utc_date(F.col("event_time")).alias("date"),
            "reports",
            "counties_reporting",
            "cases_reported",
            "last_landed_at",
        )
    )


def append_totals(lake: Lake, batch: DataFrame) -> None:
    """Append the totals that are not stored yet; a micro-batch that is repeated adds nothing."""
    if lake.exists(TOTALS_TABLE):
        batch = batch.join(lake.read(TOTALS_TABLE).select("state", "date"), ["state", "date"], "left_anti").select(*batch.columns)
    lake.append(batch, TOTALS_TABLE)


def stream_state_daily_totals_from(
    spark: SparkSession,
    source: str,
    lake: Lake,
    checkpoint: str,
    lateness: str = "14 days",
    max_files: int | None = None,
) -> DataFrame:
    stream = read_case_stream(spark, source, max_files)
    totals = state_report_totals(stream, lateness)
    writer = totals.writeStream.outputMode("append").foreachBatch(lambda batch, _id: append_totals(lake, batch))
    _run(writer, checkpoint)
    if not lake.exists(TOTALS_TABLE):
        # no date is final yet: an empty result with the same columns
        return state_report_totals(spark.read.parquet(source).limit(0), lateness)
    return lake.read(TOTALS_TABLE)


def stream_state_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_state_daily_totals_from(
        spark,
        table_path(source_dir, "case_reports"),
        lake_for(spark, source_dir),
        stream_checkpoint(spark, source_dir, "state_daily_totals"),
    )

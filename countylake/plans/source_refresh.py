"""A refresh from source files: fetch them, land them, and load what has landed.

``refresh_sources`` fetches every file of a list and lands its bytes unchanged, then writes one completion for
each landed file.  Loads are started by those completions alone: ``load_completed`` reads
them as a stream and runs the load of each file's workflow on the landed bytes.  So a
file that lands is loaded even if the job that fetched it stops right afterwards.

A load takes all files of its workflow that one run has landed, since yearly files of a snapshot and workbooks of a release
are accepted or rejected together.  Its rows form one unit of the target table, so a load that runs
twice stores them once, while a new run adds its own.  ``load_status`` says what became of each file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir
from countylake.functions.timeparts import hour_number
from countylake.plans import acquire, loads
from countylake.sinks.lake import Lake
from countylake.sources import csv_text, workbooks
from countylake.sources.values_json import cell

COMPLETIONS, STATUS = "file_completions", "load_status"
Parsed = tuple[DataFrame, DataFrame]


def adjacency_rows(landed: DataFrame) -> Parsed:
    """The neighbour list of every county, in the order of its lines in the file."""
    cut = csv_text.is_cut_off(F.col("body"))
    edges = csv_text.explode_records(landed.where(~cut), ["file_name"], ["fipscounty", "fipsneighbor"]).select(
        "file_name", "row_no", *[F.nullif(cell(name), F.lit("")).alias(name) for name in ("fipscounty", "fipsneighbor")]
    )
    lists = edges.where("fipscounty is not null").groupBy("file_name", F.col("fipscounty").alias("county_geoid")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("row_no", "fipsneighbor"))), lambda e: e["fipsneighbor"]).alias("neighbor_geoids")
    )
    return lists.select("county_geoid", "neighbor_geoids", "file_name"), landed.where(cut).select("file_name")


def daily_case_rows(landed: DataFrame) -> Parsed:
    rows, rejected = csv_text.declared_rows(landed, loads.DAILY_CASE_COLUMNS, ["file_name", "fetched_at"])
    names = [name for name, _ in loads.DAILY_CASE_COLUMNS]
    return rows.select(*names, "file_name", hour_number(F.col("fetched_at")).alias("landing_hour_no")), rejected


def primary_care_rows(landed: DataFrame) -> Parsed:
    """Rows of the workbooks of complete releases."""
    checkpoint_dir(landed.sparkSession)
    # each workbook is decoded once, though the release's check and its rows both read it
    sheets = workbooks.workbook_rows(landed.select(F.col("file_name").alias("path"), "content")).checkpoint(eager=True)
    rows, incomplete = loads.primary_care_rows(sheets)
    refused = landed.select("file_name", loads.release_of(F.col("file_name")).alias("release")).join(incomplete, "release").select("file_name")
    return rows.select(*loads.PRIMARY_CARE_COLUMNS, F.col("workbook").alias("file_name")), refused


def _as_stored(load: tuple[str, list[str]], parse: Callable[[DataFrame], Parsed]) -> tuple[str, Callable[[DataFrame], Parsed]]:
    table, columns = load

    def read(landed: DataFrame) -> Parsed:
        rows, rejected = parse(landed)
        return rows.select(*columns), rejected

    return table, read


#: The target table of each workflow, and what turns its landed files into rows (with ``file_name``) and rejected files.
LOADS: dict[str, tuple[str, Callable[[DataFrame], Parsed]]] = {
    "STATE_NAMES": _as_stored(loads.STATE_NAMES_LOAD, loads.state_name_rows),
    "COUNTY_NAMES": _as_stored(loads.COUNTY_NAMES_LOAD, loads.county_name_rows),
    "POPULATION_BY_RACE": _as_stored(loads.POPULATION_LOAD, loads.population_rows),
    "HOUSEHOLD_INCOME": _as_stored(loads.INCOME_LOAD, loads.income_rows),
    "CDC_COVID_DEATHS": _as_stored(loads.COVID_DEATHS_LOAD, loads.covid_death_rows),
    "COUNTY_ADJACENCY": ("county_adjacency", adjacency_rows),
    "DAILY_CASES": ("daily_cases", daily_case_rows),
    "PRIMARY_CARE_ACCESS": ("primary_care_access", primary_care_rows),
}


def fetch_and_land(lake: Lake, sources: DataFrame, run_id: str, tasks: int) -> None:
    """Fetch ``workflow_id, source_file, url`` rows; land what arrives, then complete it."""
    manifest = sources.select(
        F.lit(None).cast("bigint").alias("message_id"),
        "workflow_id",
        F.col("workflow_id").alias("gcs_bucket"),
        F.col("source_file").alias("dest_file"),
        F.array("url").alias("candidate_urls"),
        F.create_map().cast("map<string,string>").alias("params"),
    )
    acquire.land(lake, acquire.fetch_manifest(manifest, tasks=tasks), run_id)
    landed = lake.read("landing").where(F.col("run_id") == run_id)
    done = landed.select("run_id", "workflow_id", landed_name(), F.current_timestamp().alias("completed_at"))
    lake.append_new(done, COMPLETIONS, ["run_id"])


def landed_name() -> Column:
    """The source file's own name, without the run and workflow that its landing name begins with."""
    return F.regexp_replace("file_name", r"^[^/]*/[^/]*/", "").alias("file_name")


def load_run(lake: Lake, run_id: str, workflows: list[str]) -> None:
    """Load what one run has landed for some workflows, and note what became of each file."""
    for workflow in workflows:
        table, parse = LOADS[workflow]
        landed = loads.spread_files(
            lake.read("landing").where((F.col("run_id") == run_id) & (F.col("workflow_id") == workflow)).select(
                landed_name(), "workflow_id", "fetched_at", "content", F.col("content").cast("string").alias("body")
            )
        )
        rows, rejected = parse(landed)
        stamped = rows.withColumn("ingestion_time", loads.load_instant(None)).withColumn("run_id", F.lit(run_id))
        hours = ["landing_hour_no"] if "landing_hour_no" in rows.columns else None
        stored = lake.append_new(stamped, table, ["run_id"], hours)
        gained = stored.where(F.col("run_id") == run_id).groupBy("file_name").agg(F.count("*").alias("row_count"))
        bad = rejected.select("file_name").distinct().withColumn("status", F.lit("rejected"))
        status = landed.select("file_name").join(gained, "file_name", "left").join(bad, "file_name", "left").select(
            F.lit(run_id).alias("run_id"),
            F.lit(workflow).alias("workflow_id"),
            F.col("file_name").alias("source_file"),
            F.coalesce("status", F.lit("loaded")).alias("status"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
        lake.append_new(status, STATUS, ["run_id", "workflow_id"])


def load_completed(lake: Lake, checkpoint: str) -> None:
    """Run the loads of all completions that no earlier call has seen."""
    spark = lake.spark

    def start_loads(batch: DataFrame, _: int) -> None:
        asked = batch.where(F.col("workflow_id").isin(*LOADS)).groupBy("run_id").agg(F.sort_array(F.collect_set("workflow_id")).alias("w"))
        for run_id, workflows in sorted(asked.collect()):  # a row for each run since the last call
            load_run(lake, run_id, workflows)

    schema = "workflow_id string, file_name string, completed_at timestamp, run_id string"
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(lake.path(COMPLETIONS))
    query = stream.writeStream.foreachBatch(start_loads).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def refresh_sources(lake: Lake, sources: DataFrame, checkpoint: str, tasks: int = 16) -> DataFrame:
    """Fetch, land, complete and load the listed files; one row for each says what became of it.

    A file that could not be fetched has the status ``not_fetched``.
    """
    run_id = acquire.run_id()
    fetch_and_land(lake, sources, run_id, tasks)
    load_completed(lake, checkpoint)
    status = lake.read(STATUS).where(F.col("run_id") == run_id).drop("run_id")
    return sources.select("workflow_id", "source_file").join(status, ["workflow_id", "source_file"], "left").select(
        "workflow_id", "source_file", F.coalesce("status", F.lit("not_fetched")).alias("status"), F.coalesce("row_count", F.lit(0)).alias("row_count")
    )

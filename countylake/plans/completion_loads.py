"""Loads started by completion messages.

A completion message names a workflow whose files have landed.  Each delivery
tries to load the workflow's newest landing of that time; a message whose load
was refused is delivered again and tried again, and one that was loaded is never
loaded twice.

The loaded tables stand apart from those of the file loads, since here a
landing is appended once for every message that asks for it.  ``load_log`` keeps every try.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir, parallelism
from countylake.plans import loads
from countylake.plans import messages as msg
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import Tables

NO_LOAD = [workflow for workflow, table in msg.TARGET_TABLES.items() if table is None]


def landing_rows(
    t: Tables, workflows: Collection[str] = msg.TARGET_TABLES, landed: DataFrame | None = None
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per workflow, the rows to load with their ``snapshot``, and the refused snapshots.

    ``landed`` replaces the landed files, for callers that need only some landings.
    """
    landed = t.landed_files if landed is None else landed
    found = {}
    for workflow, ((_, columns), parse) in loads.FILE_LOADS.items():
        if workflow not in workflows:
            continue
        rows, rejected = parse(landed)
        snapshot = loads.snapshot_of(F.col("file_name")).alias("snapshot")
        found[workflow] = rows.select(snapshot, *columns), rejected.select(snapshot)
    if "COUNTY_ADJACENCY" in workflows:
        lists = loads.adjacency_lists(t.adjacency_rows).select(F.lit("county_adjacency").alias("snapshot"), "*")
        found["COUNTY_ADJACENCY"] = lists, lists.select("snapshot").where("false")
    if "PRIMARY_CARE_ACCESS" in workflows:
        rows, rejected = loads.primary_care_rows(t.care_sheet_rows)
        release = F.col("release").alias("snapshot")
        found["PRIMARY_CARE_ACCESS"] = rows.select(release, *loads.PRIMARY_CARE_COLUMNS), rejected.select(release)
    return found


def landing_times(landed: DataFrame) -> DataFrame:
    """``workflow_id, snapshot, completed_at`` of the landed files, whose bodies are not read."""
    return landed.groupBy("workflow_id", loads.snapshot_of(F.col("file_name")).alias("snapshot")).agg(
        F.max("fetched_at").alias("completed_at")
    )


def newest_landings(landed: DataFrame, at: Column) -> DataFrame:
    """The files of each workflow's newest landing that was complete at one time: what every load tried then finds."""
    complete = landing_times(landed).where(F.col("completed_at") <= at)
    newest = complete.groupBy("workflow_id").agg(F.max(F.struct("completed_at", "snapshot"))["snapshot"].alias("_snapshot"))
    named = landed.withColumn("_snapshot", loads.snapshot_of(F.col("file_name")))
    return named.join(F.broadcast(newest), ["workflow_id", "_snapshot"], "left_semi").select(*landed.columns)


def landings_frame(landed: DataFrame, found: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``workflow_id, snapshot, completed_at, rejected, row_count`` of every landing.

    Landings that were complete before any message have no ``completed_at``.
    """
    times = landing_times(landed)
    parts = [times.select("snapshot", F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("bad"), "workflow_id").where("false")]
    for workflow, (rows, rejected) in found.items():
        parts.append(rows.groupBy("snapshot").agg(F.count("*").alias("n"), F.lit(False).alias("bad")).withColumn("workflow_id", F.lit(workflow)))
        parts.append(rejected.select("snapshot", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("bad"), F.lit(workflow).alias("workflow_id")))
    known = reduce(DataFrame.unionByName, parts).groupBy("workflow_id", "snapshot").agg(
        F.sum("n").alias("n"), F.bool_or("bad").alias("bad")
    )
    return times.join(known, ["workflow_id", "snapshot"], "full").select(
        "workflow_id",
        "snapshot",
        "completed_at",
        F.coalesce("bad", F.lit(False)).alias("rejected"),
        F.coalesce("n", F.lit(0)).alias("row_count"),
    )


def load_tries_frame(messages: DataFrame, landings: DataFrame) -> DataFrame:
    """What each delivery of a valid load message finds, whether or not it is still needed.

    There is one landing per workflow and fetch, so a workflow's landings fit into one list.
    """
    choices = landings.groupBy("workflow_id").agg(
        F.collect_list(F.struct("completed_at", "snapshot", "rejected", "row_count")).alias("landings")
    )
    deliveries = msg.decode_load_frame(messages.distinct(), keep=["body"]).where("reject_reason is null")

    def usable(landing):
        in_time = landing["completed_at"].isNull() | (landing["completed_at"] <= F.col("received_at"))
        named = (F.col("workflow_id") != "PRIMARY_CARE_ACCESS") | landing["snapshot"].startswith(F.col("fileprefix"))
        return in_time & named

    tries = deliveries.join(choices, "workflow_id", "left").withColumn(
        "landing", F.array_max(F.filter("landings", usable))
    )
    status = (
        F.when(~F.coalesce(F.col("workflow_id").isin(*msg.TARGET_TABLES), F.lit(False)), "unknown_id")
        .when(F.col("workflow_id").isin(*NO_LOAD), "no_load")
        .when(F.col("landing").isNull(), "no_landing")
        .when(F.col("landing.rejected"), "rejected")
        .otherwise("loaded")
    )
    return tries.withColumn("status", status).select(
        "message_id",
        F.col("received_at").alias("tried_at"),
        "body",
        "workflow_id",
        "status",
        *[F.when(F.col("status") == "loaded", F.col(f"landing.{c}")).alias(c) for c in ("snapshot", "row_count")],
    )


def needed_tries(tries: DataFrame) -> DataFrame:
    """The tries of each message up to the first that ends it."""
    at = F.struct("tried_at", "body")
    ends = tries.where(F.col("status").isin("loaded", "no_load")).groupBy("message_id").agg(F.min(at).alias("end"))
    return tries.join(ends, "message_id", "left").where(F.col("end").isNull() | (at <= F.col("end"))).drop("end")


def last_tries(tries: DataFrame) -> DataFrame:
    fields = ["tried_at", "body", "workflow_id", "status", "snapshot", "row_count"]
    return tries.groupBy("message_id").agg(F.count("*").alias("tries"), F.max(F.struct(*fields)).alias("last")).select(
        "message_id", "last.workflow_id", "last.status", "tries", "last.tried_at", "last.snapshot", "last.row_count"
    )


def rows_asked_for(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of each landing once for every message in ``asked`` that loads it, with that message's columns.

    A landing's rows are parsed, and spread over tasks, before they multiply: many messages can ask for one landing.
    Tasks hold the asked messages' ids and landings, never their bodies.
    """
    wanted = rows.join(F.broadcast(asked.select("snapshot").distinct()), "snapshot", "left_semi")
    return wanted.repartition(parallelism(rows.sparkSession)).join(F.broadcast(asked), "snapshot")


def completion_lake(spark: SparkSession, source_dir: str) -> Lake:
    """Where the tables of these loads are kept."""
    lake = lake_for(spark, source_dir)
    return Lake(spark, lake.path("completion_loads"), f"{lake.database}_completion_loads")


def run_completion_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load of every completion message once; one row per message with its last try."""
    t = Tables(spark, source_dir)
    lake = completion_lake(spark, source_dir)
    checkpoint_dir(spark)
    found = landing_rows(t)
    tries = needed_tries(load_tries_frame(t.ingest_messages, landings_frame(t.landed_files, found))).checkpoint(eager=True)

    new = tries
    if lake.exists("load_log"):
        new = tries.join(lake.read("load_log"), ["message_id", "tried_at", "body"], "left_anti")
    due = new.where("status = 'loaded'").select("message_id", "workflow_id", "snapshot")
    for (workflow,) in due.select("workflow_id").distinct().collect():  # one of the known workflows each
        rows, _ = found[workflow]
        asked = due.where(F.col("workflow_id") == workflow).select("message_id", "snapshot")
        stamped = rows_asked_for(rows, asked).withColumn("ingestion_time", loads.load_instant(None))
        lake.append_new(stamped, msg.TARGET_TABLES[workflow], key=["message_id"])
    # written last: a run that stops before this tries again, and stored messages are skipped
    if not new.isEmpty():
        lake.append(new, "load_log")
    return last_tries(tries)

"""The weekly refresh and the retry of failed loads.

``weekly_refresh_run`` runs the six scheduled workflows end to end: accepted
requests, fetch on the cluster, land, complete, then load every landed file
(earlier landings and this run's) into the history tables, appending a
snapshot for each new file.

``retry_failed_loads`` reads the load deliveries: a delivery that was
delivered again failed (the subscription redelivers a refused load after a
backoff of at least 30 seconds).  Loads that failed and are due again are
tried again on what has landed by now.  Their rows go to tables below ``retried_loads``, by the day on
which the loads first failed; a rerun replaces the days that it holds, so it never duplicates a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir
from countylake.plans import acquire, completion_loads, loads
from countylake.plans import messages as msg
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import Tables

RETRY_BACKOFF_SECONDS = 30


def _landed_with_new(spark: SparkSession, landed: DataFrame, lake) -> DataFrame:
    """The given landed files plus this lake's own landings, as text bodies."""
    if not lake.exists("landing"):
        return landed
    new = lake.read("landing").select(
        "file_name", "workflow_id", "fetched_at", F.col("content").cast("string").alias("body")
    )
    return landed.select("file_name", "workflow_id", "fetched_at", "body").unionByName(new)


def weekly_refresh_run(spark: SparkSession, source_dir: str, tasks: int = 16) -> DataFrame:
    t = Tables(spark, source_dir)
    lake = lake_for(spark, source_dir)
    requests = msg.stored_requests(t.ingest_messages).where(
        F.col("workflow_id").isin(*acquire.SCHEDULED_WORKFLOWS)
    )
    manifest = acquire.single_url_fetches(requests, acquire.SCHEDULED_WORKFLOWS).unionByName(
        acquire.workbook_manifest(requests, t.landed_files)
    )
    this_run = acquire.run_id()
    acquire.land(lake, acquire.fetch_manifest(manifest, tasks=tasks), this_run)
    # the log has each file's status, so the manifest needs no second expansion
    fetched = lake.read("fetch_log").where(F.col("run_id") == this_run)
    done = acquire.completions(fetched, requests)

    landed = _landed_with_new(spark, t.landed_files, lake)
    census = ("STATE_NAMES", "COUNTY_NAMES", "POPULATION_BY_RACE", "HOUSEHOLD_INCOME")
    loaded = {workflow: loads.load_files(lake, landed, workflow) for workflow in census} | {
        "COUNTY_ADJACENCY": loads.load_county_adjacency(spark, source_dir),
        "PRIMARY_CARE_ACCESS": loads.load_primary_care_access(spark, source_dir),
    }
    history = None
    for workflow, table in loaded.items():
        part = table.agg(
            F.count("*").alias("history_rows"),
            F.countDistinct("ingestion_time").alias("snapshots"),
        ).select(F.lit(workflow).alias("workflow_id"), "history_rows", "snapshots")
        history = part if history is None else history.unionByName(part)

    fetch_stats = fetched.groupBy("workflow_id").agg(
        F.countDistinct("message_id").alias("requests"),
        F.count("*").alias("files_requested"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("files_landed"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("files_failed"),
    )
    done_stats = done.groupBy("workflow_id").agg(F.count("*").alias("completions"))
    report = (
        history.join(fetch_stats, "workflow_id", "left")
        .join(done_stats, "workflow_id", "left")
        .select(
            "workflow_id",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
              ("requests", "files_requested", "files_landed", "files_failed", "completions")],
            "history_rows",
            "snapshots",
            F.lit(this_run).alias("run_id"),
        )
    )
    return lake.append(report, "refresh_runs").where(F.col("run_id") == this_run)


def failed_load_attempts(messages: DataFrame) -> DataFrame:
    """Load deliveries that failed: those of a message delivered again later.

    The last delivery of each message id is an aggregate joined back, so a
    message delivered very many times is never gathered into one task.
    """
    routed = msg.route_frame(messages).where(F.col("subscription") == msg.LOAD)
    last = routed.groupBy("message_id").agg(F.max("received_at").alias("last_delivery"))
    return routed.join(last, "message_id").withColumn(
        "failed", F.col("received_at") < F.col("last_delivery")
    )


def retry_failed_loads(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Loads that failed and are due again; rerun each, replacing its earlier rerun."""
    t = Tables(spark, source_dir)
    lake = lake_for(spark, source_dir)
    attempts = failed_load_attempts(t.ingest_messages)
    failed = attempts.where("failed").groupBy("message_id", "workflow_id", "target_table", "locator").agg(
        F.count("*").alias("failed_attempts"),
        F.min("received_at").alias("first_failed_at"),
        F.max("received_at").alias("last_failed_at"),
    )
    # "now" is the given instant, or the time of the latest load delivery
    if as_of is None:
        now = t.ingest_messages.where(F.col("subscription") == msg.LOAD).agg(F.max("received_at")).scalar()
    else:
        now = F.lit(as_of).cast("timestamp")
    due = failed.withColumn("as_of", now)
    due = due.withColumn(
        "due_at", F.col("last_failed_at") + F.expr(f"INTERVAL {RETRY_BACKOFF_SECONDS} SECONDS")
    ).where(F.col("due_at") <= F.col("as_of"))
    checkpoint_dir(spark)
    due = due.checkpoint(eager=True)

    # what each load finds when it is tried again now
    asked_for = {row.workflow_id for row in due.select("workflow_id").distinct().collect()}  # one of the known workflows each
    # all of them are tried at one time, so older landings need no parsing
    landed = completion_loads.newest_landings(t.landed_files, now)
    found = completion_loads.landing_rows(t, asked_for, landed)
    again = (
        t.ingest_messages.where(F.col("subscription") == msg.LOAD).drop("received_at")
        .join(due.select("message_id", F.col("as_of").alias("received_at")), "message_id")
    )
    tries = completion_loads.load_tries_frame(again, completion_loads.landings_frame(landed, found))
    results = completion_loads.last_tries(tries).select(
        "message_id", F.col("status").alias("rerun_status"), "snapshot", F.coalesce("row_count", F.lit(0)).alias("data_rows")
    )
    rerun = (
        due.drop("as_of", "last_failed_at").join(results, "message_id")
        .withColumns({"rerun_at": F.current_timestamp(), "failed_on": F.to_date("first_failed_at")})
        .checkpoint(eager=True)
    )
    retried = Lake(spark, lake.path("retried_loads"), f"{lake.database}_retried_loads")
    loaded = rerun.where("rerun_status = 'loaded'").select("message_id", "workflow_id", "snapshot", "failed_on")
    for (workflow,) in loaded.select("workflow_id").distinct().collect():
        asked = loaded.where(F.col("workflow_id") == workflow).drop("workflow_id")
        rows = completion_loads.rows_asked_for(found[workflow][0], asked).withColumn("ingestion_time", loads.load_instant(None))
        retried.replace_units(rows, msg.TARGET_TABLES[workflow], ["failed_on"])
    # written last, so that a run that stops before this is repeated
    return lake.replace_units(rerun, "load_reruns", ["failed_on"]).select(*rerun.columns)

"""Acquisition: fetch source files on the cluster and land them unchanged.

A fetch manifest has one row per destination file with an ordered list of
candidate URLs and query parameters.  ``fetch_manifest`` runs the requests in
``mapInPandas`` tasks (the only Python in the hot path: an HTTP GET is not a
column expression), trying candidates in order and keeping the first response
without error.  The number of fetch tasks is capped so a remote server sees a
bounded number of concurrent requests.

Fetch results are checkpointed once, so the side effect (the GET) is not
repeated when the results are used twice; successful bodies are appended to the
lake's ``landing`` table under their destination name, and a status row per
file is kept in ``fetch_log``.  A request whose files all landed emits one
completion record carrying its fields, which starts the matching load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from countylake.config import checkpoint_dir
from countylake.plans import messages as msg
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import Tables

MANIFEST_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("workflow_id", StringType()),
        StructField("gcs_bucket", StringType()),
        StructField("dest_file", StringType()),
        StructField("candidate_urls", ArrayType(StringType())),
        StructField("params", MapType(StringType(), StringType())),
    ]
)

FETCH_SCHEMA = StructType(
    MANIFEST_SCHEMA.fields
    + [
        StructField("url_used", StringType()),
        StructField("attempts", IntegerType()),
        StructField("status", StringType()),
        StructField("http_status", IntegerType()),
        StructField("content", BinaryType()),
        StructField("n_bytes", LongType()),
        StructField("error", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Workflows fetched as one file from the request's own URL.
SINGLE_FILE_WORKFLOWS = ("COUNTY_ADJACENCY", "CDC_COVID_DEATHS", "URGENT_CARE_FACILITIES")
# Workflows the weekly schedule refreshes.
SCHEDULED_WORKFLOWS = (
    "STATE_NAMES",
    "COUNTY_NAMES",
    "POPULATION_BY_RACE",
    "HOUSEHOLD_INCOME",
    "COUNTY_ADJACENCY",
    "PRIMARY_CARE_ACCESS",
)


def _fetcher(timeout_s: float):
    """A mapInPandas function: GET each row's candidate URLs in order."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import socket
        import urllib.error
        import urllib.parse
        import urllib.request

        unreachable: set[str] = set()

        def get(url: str, params) -> tuple[int | None, bytes]:
            if params and urllib.parse.urlsplit(url).scheme in ("http", "https"):
                sep = "&" if "?" in url else "?"
                url = url + sep + urllib.parse.urlencode(sorted(dict(params).items()), safe=",:*")
            host = urllib.parse.urlsplit(url).netloc
            if host and host in unreachable:
                raise urllib.error.URLError("host unreachable earlier in this task")
            try:
                with urllib.request.urlopen(urllib.parse.quote(url, safe=":/?&=,*%"), timeout=timeout_s) as r:
                    return getattr(r, "status", None), r.read()
            except urllib.error.URLError as e:
                if isinstance(getattr(e, "reason", None), socket.gaierror) and host:
                    unreachable.add(host)
                raise

        for pdf in batches:
            for row in pdf.to_dict("records"):
                urls = list(row["candidate_urls"]) if row["candidate_urls"] is not None else []
                result = dict(row)
                result.update(url_used=None, attempts=0, status="no_url", http_status=None,
                              content=None, n_bytes=None, error=None)
                for url in urls:
                    result["attempts"] += 1
                    try:
                        status, body = get(url, row["params"])
                    except urllib.error.HTTPError as e:
                        result.update(status="http_error", http_status=e.code, error=str(e))
                        continue
                    except Exception as e:  # any fetch error moves on to the next candidate
                        result.update(status="error", error=f"{type(e).__name__}: {e}")
                        continue
                    result.update(url_used=url, status="ok", http_status=status, content=body,
                                  n_bytes=len(body), error=None)
                    break
                result["fetched_at"] = pd.Timestamp.now(tz="UTC")
                yield pd.DataFrame([result], columns=[f.name for f in FETCH_SCHEMA.fields])  # no task holds two bodies

    return fetch


def fetch_manifest(manifest: DataFrame, tasks: int = 16, timeout_s: float = 30.0) -> DataFrame:
    """Run the fetches of a manifest; checkpointed so each GET runs once.

    Rows that ask for the same thing share one GET, and each of them gets its result.
    """
    spark = manifest.sparkSession
    checkpoint_dir(spark)
    # maps have no equality, so a request is known by its text
    request = F.sha2(F.to_json(F.struct("candidate_urls", F.array_sort(F.map_entries("params")).alias("params"))), 256)
    asked = manifest.select(*[f.name for f in MANIFEST_SCHEMA.fields]).withColumn("_request", request)
    first = asked.groupBy("_request").agg(F.any_value(F.struct(*MANIFEST_SCHEMA.fieldNames())).alias("row"))
    once = first.select("row.*").repartition(tasks).mapInPandas(_fetcher(timeout_s), FETCH_SCHEMA).checkpoint(eager=True)
    answers = [f.name for f in FETCH_SCHEMA.fields if f.name not in MANIFEST_SCHEMA.fieldNames()]
    return asked.join(once.select(request.alias("_request"), *answers), "_request").select(*FETCH_SCHEMA.fieldNames())


def single_url_manifest(messages: DataFrame, workflows: tuple[str, ...] | None = None) -> DataFrame:
    """Census, yearly income and single-file requests as one manifest."""
    return single_url_fetches(msg.accepted_requests(messages), workflows)


def single_url_fetches(requests: DataFrame, workflows: tuple[str, ...] | None = None) -> DataFrame:
    census = msg.census_fetches(requests).select(
        "message_id", "workflow_id", "gcs_bucket", "dest_file",
        F.array("url").alias("candidate_urls"), "params",
    )
    yearly = msg.yearly_fetches(requests).select(
        "message_id", F.lit("HOUSEHOLD_INCOME").alias("workflow_id"), "gcs_bucket", "dest_file",
        F.array("url").alias("candidate_urls"), "params",
    )
    singles = requests.where(F.col("workflow_id").isin(*SINGLE_FILE_WORKFLOWS)).select(
        "message_id", "workflow_id", "gcs_bucket", F.col("filename").alias("dest_file"),
        F.array("url").alias("candidate_urls"),
        F.create_map().cast("map<string,string>").alias("params"),
    )
    manifest = census.unionByName(yearly).unionByName(singles).withColumn(
        "candidate_urls", F.filter("candidate_urls", lambda u: u.isNotNull())
    )
    if workflows is not None:
        manifest = manifest.where(F.col("workflow_id").isin(*workflows))
    return manifest


def workbook_manifest(requests: DataFrame, landed: DataFrame) -> DataFrame:
    return msg.workbook_fetches(requests, landed).select(
        "message_id",
        F.lit("PRIMARY_CARE_ACCESS").alias("workflow_id"),
        "gcs_bucket",
        "dest_file",
        "candidate_urls",
        F.create_map().cast("map<string,string>").alias("params"),
    )


def land(lake: Lake, fetched: DataFrame, run_id: str) -> None:
    """Append successful bodies to ``landing`` and every status to ``fetch_log``.

    If several requests of a run name one destination, the body of the latest request stays.
    """
    ok = fetched.where(F.col("status") == "ok").select(
        F.concat_ws("/", F.lit(run_id), F.col("gcs_bucket"), F.col("dest_file")).alias("file_name"),
        "workflow_id",
        "fetched_at",
        "content",
        F.col("message_id").alias("request_id"),
    )
    columns = ok.columns
    latest = ok.groupBy("file_name").agg(F.max("request_id").alias("last"))
    ok = ok.join(latest, "file_name").where(F.col("request_id").eqNullSafe(F.col("last"))).dropDuplicates(["file_name"]).select(*columns)
    lake.append_new(ok.withColumn("run_id", F.lit(run_id)), "landing", key=["run_id"])
    lake.append(fetched.drop("content").withColumn("run_id", F.lit(run_id)), "fetch_log")


def status_rows(fetched: DataFrame) -> DataFrame:
    return fetched.select(
        "message_id", "workflow_id", "dest_file", "url_used", "attempts", "status",
        "http_status", "n_bytes", "error", "fetched_at",
    )


def completions(fetched: DataFrame, requests: DataFrame) -> DataFrame:
    """One completion per request whose files all landed, with its fields."""
    per_request = fetched.groupBy("message_id").agg(
        F.count("*").alias("files"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("landed"),
        F.max("fetched_at").alias("completed_at"),
    )
    done = per_request.where((F.col("files") > 0) & (F.col("files") == F.col("landed")))
    fields = ["workflow_id", "gcs_bucket", "url", "filename", "fileprefix"]
    attrs = F.map_filter(
        F.create_map(*[x for f in fields for x in (F.lit("id" if f == "workflow_id" else f), F.col(f))]),
        lambda k, v: v.isNotNull(),
    )
    return requests.join(done, "message_id").select(
        "message_id", "workflow_id", attrs.alias("attributes"), "files", "completed_at"
    )


def run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


# ---------------------------------------------------------------------------
# jobs


def fetch_to_landing(spark: SparkSession, source_dir: str, tasks: int = 16) -> DataFrame:
    """Fetch every single-URL request and land the bytes; a status per file."""
    messages = Tables(spark, source_dir).ingest_messages
    fetched = fetch_manifest(single_url_fetches(msg.stored_requests(messages)), tasks=tasks)
    land(lake_for(spark, source_dir), fetched, run_id())
    return status_rows(fetched)


def fetch_first_success(spark: SparkSession, source_dir: str, tasks: int = 16) -> DataFrame:
    """Fetch each state workbook from its first working candidate URL."""
    t = Tables(spark, source_dir)
    fetched = fetch_manifest(workbook_manifest(msg.stored_requests(t.ingest_messages), t.landed_files), tasks=tasks)
    land(lake_for(spark, source_dir), fetched, run_id())
    return status_rows(fetched)


def emit_completions(spark: SparkSession, source_dir: str, tasks: int = 16) -> DataFrame:
    """Fetch every request's files, then emit completions for fully landed ones."""
    t = Tables(spark, source_dir)
    requests = msg.stored_requests(t.ingest_messages)
    manifest = single_url_fetches(requests).unionByName(workbook_manifest(requests, t.landed_files))
    fetched = fetch_manifest(manifest, tasks=tasks)
    lake = lake_for(spark, source_dir)
    land(lake, fetched, run_id())
    done = completions(fetched, requests)
    lake.append(done, "completions")
    return done

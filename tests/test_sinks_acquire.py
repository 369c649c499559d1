"""Lake writes (history, replace, schema checks) and fetching from file:// URLs."""

import base64
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countylake.plans import acquire, loads
from countylake.sinks.lake import Lake, lake_for, SchemaMismatch


def _lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))


def test_append_new_is_idempotent_per_key(spark):
    lake = _lake(spark)
    df = spark.createDataFrame([("a.json", 1), ("a.json", 2), ("b.json", 3)], "file_name string, v long")
    lake.append_new(df, "t", key=["file_name"])
    lake.append_new(df, "t", key=["file_name"])
    assert lake.read("t").count() == 3
    more = spark.createDataFrame([("c.json", 4)], "file_name string, v long")
    assert lake.append_new(more, "t", key=["file_name"]).count() == 4


def test_append_refuses_a_changed_schema(spark):
    lake = _lake(spark)
    lake.append(spark.createDataFrame([("x", 1)], "a string, b long"), "t")
    with pytest.raises(SchemaMismatch):
        lake.append(spark.createDataFrame([("x", "1")], "a string, b string"), "t")
    with pytest.raises(SchemaMismatch):
        lake.append(spark.createDataFrame([("x", 1, 2)], "a string, b long, c long"), "t")


def test_overwrite_replaces_and_labels(spark):
    lake = _lake(spark)
    df = spark.createDataFrame([(1,), (2,)], "v long")
    lake.overwrite(df, "d", properties={"derived-table": "yes"})
    lake.overwrite(df, "d", properties={"derived-table": "yes"})
    assert lake.read("d").count() == 2
    assert lake.properties("d")["derived-table"] == "yes"


def test_two_loads_keep_history_and_replay_adds_nothing(spark):
    # made-up landed files for the test
    body = json.dumps([["NAME", "state"], ["Alder", "01"], ["Birch", "02"]])
    landed = spark.createDataFrame(
        [("s1/state_names.json", "STATE_NAMES", body), ("s2/state_names.json", "STATE_NAMES", body),
         ("s3/state_names.json", "STATE_NAMES", body[:-3])],
        "file_name string, workflow_id string, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    lake = _lake(spark)
    rows, rejected = loads.state_name_rows(landed)
    cols = ["state_fips_code", "state_name", "file_name"]
    first = loads.append_history(lake, rows, rejected, "state_names", cols, None)
    assert first.count() == 4
    assert first.select("file_name", "ingestion_time").distinct().count() == 2
    again = loads.append_history(lake, rows, rejected, "state_names", cols, None)
    assert again.count() == 4
    assert [r["file_name"] for r in lake.read("state_names_rejected").collect()] == ["s3/state_names.json"]


def test_fetch_tries_candidates_in_order(spark):
    work = tempfile.mkdtemp(prefix="fetch-", dir="/tmp")
    good = os.path.join(work, "good.json")
    with open(good, "w") as fh:
        fh.write('[["NAME","state"],["Alder","01"]]')
    manifest = spark.createDataFrame(
        [
            (1, "STATE_NAMES", "b", "first.json", [f"file://{good}", f"file://{work}/missing"], {}),
            (2, "STATE_NAMES", "b", "second.json", [f"file://{work}/missing", f"file://{good}"], {}),
            (3, "STATE_NAMES", "b", "none.json", [f"file://{work}/missing", f"file://{work}/gone"], {}),
        ],
        acquire.MANIFEST_SCHEMA,
    )
    fetched = {r["dest_file"]: r for r in acquire.fetch_manifest(manifest, tasks=2).collect()}
    assert fetched["first.json"]["status"] == "ok" and fetched["first.json"]["attempts"] == 1
    assert fetched["second.json"]["status"] == "ok" and fetched["second.json"]["attempts"] == 2
    assert fetched["second.json"]["content"] == open(good, "rb").read()
    assert fetched["none.json"]["status"] == "error" and fetched["none.json"]["content"] is None
    lake = _lake(spark)
    acquire.land(lake, acquire.fetch_manifest(manifest, tasks=2), "run1")
    assert sorted(r["file_name"] for r in lake.read("landing").collect()) == ["run1/b/first.json", "run1/b/second.json"]


def test_completion_only_when_every_file_landed(spark):
    work = tempfile.mkdtemp(prefix="fetch-", dir="/tmp")
    good = os.path.join(work, "good.json")
    with open(good, "w") as fh:
        fh.write("[]")
    # made-up acquire requests for the test
    payload = base64.b64encode(json.dumps({"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "x.json",
                                           "url": f"file://{good}"}).encode()).decode()
    bad = base64.b64encode(json.dumps({"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "y.json",
                                       "url": f"file://{work}/missing"}).encode()).decode()
    messages = spark.createDataFrame(
        [(1, "data-ingest", json.dumps({"message": {"data": payload}})),
         (2, "data-ingest", json.dumps({"message": {"data": bad}}))],
        "message_id long, subscription string, body string",
    ).withColumn("received_at", F.current_timestamp())
    fetched = acquire.fetch_manifest(acquire.single_url_manifest(messages), tasks=2)
    from countylake.plans import messages as msg

    done = acquire.completions(fetched, msg.accepted_requests(messages)).collect()
    assert [r["message_id"] for r in done] == [1]
    assert done[0]["attributes"]["filename"] == "x.json" and done[0]["attributes"]["id"] == "STATE_NAMES"


def test_file_loads_parse_only_unseen_files(spark):
    # made-up landed files for the test
    good = json.dumps([["NAME", "state"], ["Alder", "01"]])
    landed = spark.createDataFrame(
        [("s1/state_names.json", "STATE_NAMES", good), ("s2/state_names.json", "STATE_NAMES", "[[\"NAME\"")],
        "file_name string, workflow_id string, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    lake = _lake(spark)
    first = loads.run_file_load(lake, landed, loads.STATE_NAMES_LOAD, loads.state_name_rows)
    assert first.count() == 1
    assert loads.unseen_files(lake, landed, "state_names").count() == 0
    more = landed.unionByName(
        spark.createDataFrame([("s3/state_names.json", "STATE_NAMES", good)], "file_name string, workflow_id string, body string")
        .withColumn("fetched_at", F.current_timestamp())
    )
    assert [r["file_name"] for r in loads.unseen_files(lake, more, "state_names").collect()] == ["s3/state_names.json"]
    again = loads.run_file_load(lake, more, loads.STATE_NAMES_LOAD, loads.state_name_rows)
    assert again.count() == 2
    assert lake.read("state_names_rejected").count() == 1


def test_retry_reruns_replace_rather_than_duplicate(spark):
    import datetime as dt

    from countylake.plans import refresh

    work = tempfile.mkdtemp(prefix="retry-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    # made-up deliveries for the test: message 1 delivered three times, message 2 once
    body = json.dumps({"message": {"attributes": {"id": "STATE_NAMES", "gcs_bucket": "b", "filename": "state_names.json"}}})
    spark.createDataFrame(
        [(1, t0, "data-loaded", body), (1, t0 + dt.timedelta(seconds=40), "data-loaded", body),
         (1, t0 + dt.timedelta(seconds=90), "data-loaded", body), (2, t0, "data-loaded", body)],
        "message_id long, received_at timestamp, subscription string, body string",
    ).write.parquet(os.path.join(src, "ingest_messages.parquet"))
    spark.createDataFrame(
        [("s/state_names.json", "STATE_NAMES", t0, json.dumps([["NAME", "state"], ["Alder", "01"]]))],
        "file_name string, workflow_id string, fetched_at timestamp, body string",
    ).write.parquet(os.path.join(src, "landed_files.parquet"))
    first = refresh.retry_failed_loads(spark, src).collect()
    assert [(r["message_id"], r["failed_attempts"], r["rerun_status"]) for r in first] == [(1, 2, "loaded")]
    again = refresh.retry_failed_loads(spark, src).collect()
    lake = lake_for(spark, src)
    stored = Lake(spark, lake.path("retried_loads"), "retried").read("state_names").collect()
    assert [(r["message_id"], r["state_name"]) for r in stored] == [(1, "Alder")]
    assert len(again) == 1

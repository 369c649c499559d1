"""Loads started by completion messages.  All messages here are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from countylake.plans import completion_loads as jobs


def _at(hour):
    return dt.datetime(2021, 1, 1, hour, tzinfo=dt.timezone.utc)


def _body(workflow, **fields):
    return json.dumps({"message": {"attributes": {"id": workflow, "gcs_bucket": "b", **fields}}})


def test_messages_are_tried_until_one_try_ends_them(spark):
    landings = spark.createDataFrame(
        [
            ("STATE_NAMES", "s1", _at(2), True, 5),
            ("STATE_NAMES", "s2", _at(4), False, 7),
            ("STATE_NAMES", "s3", _at(4), False, 8),
            ("PRIMARY_CARE_ACCESS", "care-2020", None, False, 3),
            ("PRIMARY_CARE_ACCESS", "rank-2021", None, False, 4),
        ],
        "workflow_id string, snapshot string, completed_at timestamp, rejected boolean, row_count long",
    )
    names, care = _body("STATE_NAMES"), _body("PRIMARY_CARE_ACCESS", fileprefix="care")
    rows = [
        (1, 1, names), (1, 3, names), (1, 3, names), (1, 5, names), (1, 6, names),
        (2, 1, care),
        (3, 9, _body("PRIMARY_CARE_ACCESS")),
        (4, 1, _body("URGENT_CARE_FACILITIES")), (4, 2, names),
        (5, 1, _body("other")), (5, 2, _body("other")),
        (6, 1, "{}"),
    ]
    messages = spark.createDataFrame(
        [(i, _at(hour), "data-loaded", body) for i, hour, body in rows],
        "message_id long, received_at timestamp, subscription string, body string",
    )
    got = jobs.last_tries(jobs.needed_tries(jobs.load_tries_frame(messages, landings)))
    assert {r["message_id"]: (r["status"], r["tries"], r["snapshot"], r["row_count"]) for r in got.collect()} == {
        1: ("loaded", 3, "s3", 8),
        2: ("loaded", 1, "care-2020", 3),
        3: ("no_landing", 1, None, None),
        4: ("no_load", 1, None, None),
        5: ("unknown_id", 2, None, None),
    }


def test_rows_of_one_landing_multiply_in_several_tasks(spark):
    rows = spark.range(0, 40, 1, 1).selectExpr("if(id < 32, 's1', 's2') AS snapshot", "id AS a")
    asked = spark.createDataFrame([(7, "s1"), (8, "s1"), (9, "s3")], "message_id long, snapshot string")
    got = jobs.rows_asked_for(rows, asked).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.message_id, r.a) for r in got) == [(i, a) for i in (7, 8) for a in range(32)]
    assert len({r.task for r in got}) > 1


@pytest.mark.parametrize("name", ["sf0.001"])
def test_a_rerun_adds_no_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    first = {r["message_id"]: r for r in jobs.run_completion_loads(spark, folder).collect()}
    lake = jobs.completion_lake(spark, folder)

    def stored():
        tables = {t for t in jobs.msg.TARGET_TABLES.values() if t and lake.exists(t)}
        return {(r[0], t): r[1] for t in tables for r in lake.read(t).groupBy("message_id").count().collect()}

    before, log = stored(), lake.read("load_log").count()
    assert before == {
        (i, jobs.msg.TARGET_TABLES[r["workflow_id"]]): r["row_count"] for i, r in first.items() if r["row_count"]
    }
    assert log == sum(r["tries"] for r in first.values())
    again = {r["message_id"]: r for r in jobs.run_completion_loads(spark, folder).collect()}
    assert again == first and stored() == before and lake.read("load_log").count() == log


def test_only_the_newest_complete_landing_is_left(spark):
    files = [("a/1", 1), ("a/2", 2), ("b/1", 3), ("b/2", 9), ("0/1", 2)]
    landed = spark.createDataFrame([(name, "HOUSEHOLD_INCOME", _at(hour)) for name, hour in files], "file_name string, workflow_id string, fetched_at timestamp")
    left = jobs.newest_landings(landed, F.lit(_at(5)))
    assert sorted(r.file_name for r in left.collect()) == ["a/1", "a/2"]

"""Storage and source rules on small hand-made cases."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from countylake.functions.fips import cut_fips, pad_fips
from countylake.functions.timeparts import hour_instant, hour_number
from countylake.plans import loads
from countylake.plans.messages import decode_acquire_frame
from countylake.sinks.lake import Lake
from countylake.sources.values_json import parse_values
from countylake.streaming import case_files


def new_lake(spark, scratch):
    return Lake(spark, tempfile.mkdtemp(prefix="lake", dir=scratch))


def test_a_load_counts_only_once_it_is_complete(spark, scratch):
    lake = new_lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(1,)], "a long"), "t")
    # a job that stops while it writes leaves files, but no mark of success
    for stopped in (lake._new_load("t"), f"{lake._new_load('t')}/unit=all"):
        os.makedirs(f"{stopped}/unit=all" if "unit=" not in stopped else stopped)
    assert [r.a for r in lake.read("t").collect()] == [1]
    lake.overwrite(spark.createDataFrame([], "a long"), "t")
    assert lake.read("t").count() == 0


def test_overlapping_loads_store_a_file_once(spark, scratch):
    """Each load looks for known files before any of the others has written."""
    lake = new_lake(spark, scratch)
    files = spark.createDataFrame([("s/1", 1), ("s/1", 1), ("it's 2%.csv", 2)], "file_name string, a long")
    together = Barrier(3)

    class Waiting(Lake):
        def _write_units(self, *args):
            together.wait(60)
            super()._write_units(*args)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: Waiting(spark, lake.root).append_new(files, "t", ["file_name"]), range(3)))
    assert sorted(r.a for r in lake.read("t").collect()) == [1, 1, 2]
    assert sorted(r.a for r in spark.table(lake.qualified("t")).select("a").collect()) == [1, 1, 2]


def test_a_load_of_many_files_makes_one_folder(spark, scratch):
    lake = new_lake(spark, scratch)

    def files(n):
        return spark.range(n).select(F.concat(F.lit("s/"), "id").alias("file_name"), F.col("id").alias("a"))

    for n, folders in ((200, 1), (200, 1), (203, 2)):
        assert lake.append_new(files(n), "t", ["file_name"]).count() == n
        assert len(lake.folders("t")) == folders
        assert lake.units("t").count() == spark.table(lake.qualified("t")).count() == n


def test_appends_that_overlap_are_all_kept(spark, scratch):
    lake = new_lake(spark, scratch)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: Lake(spark, lake.root).append(spark.range(k, k + 1), "numbers"), range(8)))
    assert sorted(r.id for r in lake.read("numbers").collect()) == list(range(8))


def test_the_catalog_shows_the_published_rows(spark, scratch):
    lake = new_lake(spark, scratch)
    lake.overwrite_partitions(spark.createDataFrame([(1, 5), (2, 6)], "a long, p int"), "t", ["p"])
    lake.overwrite_partitions(spark.createDataFrame([(3, 6), (4, 6), (5, 7)], "a long, p int"), "t", ["p"])
    assert sorted(r.a for r in lake.read("t").collect()) == [1, 3, 4, 5]
    assert sorted(r.a for r in spark.table(lake.qualified("t")).select("a").collect()) == [1, 3, 4, 5]


def test_a_file_split_over_two_parts_is_streamed_whole(spark, scratch, sf0001):
    reports = spark.read.parquet(os.path.join(sf0001, "case_reports.parquet")).limit(40)
    one = reports.withColumn("source_file", F.lit("one.csv"))
    folder = tempfile.mkdtemp(prefix="landing", dir=scratch)
    one.limit(15).coalesce(1).write.mode("append").parquet(folder)
    one.limit(25).coalesce(1).write.mode("append").parquet(folder)
    lake = new_lake(spark, scratch)
    for progress in ("first", "lost"):  # the second run has lost its progress and replays all
        got = case_files.stream_daily_case_files_from(spark, folder, lake, f"{lake.root}/{progress}", max_files=1)
        assert got.count() == 40


def test_hours_do_not_depend_on_the_session_time_zone(spark, scratch):
    # the hour between these two is repeated when New York leaves summer time
    landed = [dt.datetime(2021, 11, 7, h, 30, tzinfo=dt.timezone.utc) for h in (5, 6)]
    lake = new_lake(spark, scratch)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(x,) for x in landed], "landed_at timestamp")
        lake.append(rows.select("landed_at", hour_number(F.col("landed_at")).alias("h")), "t", ["h"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = lake.read("t").select(F.unix_seconds(hour_instant(F.col("h"))).alias("s")).collect()
    assert sorted(r.s for r in got) == [int(x.timestamp()) - 1800 for x in landed]


@pytest.mark.parametrize(
    "body, rows",
    [
        ('[["a"],["1"]]', 2), (' [["a"], [null]] \n', 2), ("[]", 0),
        ('[["a"],["1"]] junk', None), ('[["a"],null]', None), ("[['a']]", None), ('[["a"]],[["b"]]', None),
        ('[["a"],["1"', None), ('{"a": 1}', None), (None, None),
    ],
)
def test_a_file_is_one_whole_json_array_of_arrays(spark, body, rows):
    got = spark.createDataFrame([(body,)], "body string").select(parse_values(F.col("body")).alias("v")).first().v
    assert (None if got is None else len(got)) == rows


def test_a_request_with_text_behind_its_json_is_rejected(spark):
    import base64

    def reason(data: str) -> str:
        body = '{"message": {"data": "%s"}}' % base64.b64encode(data.encode()).decode()
        row = (1, dt.datetime(2021, 1, 1), "data-ingest", body)
        frame = spark.createDataFrame([row], "message_id long, received_at timestamp, subscription string, body string")
        return decode_acquire_frame(frame).first().reject_reason

    good = '{"id": "STATE_NAMES", "gcs_bucket": "b"}'
    assert reason(good) is None
    assert reason(good + " junk") == "bad_json"
    assert reason(good + "," + good) == "bad_json"


def test_only_the_legacy_key_cuts_long_codes(spark):
    row = spark.range(1).select(pad_fips(F.lit(123456)).alias("a"), cut_fips(F.lit(123456)).alias("b"), pad_fips(F.lit(1001)).alias("c")).first()
    assert tuple(row) == ("123456", "12345", "01001")


def test_a_good_file_that_follows_a_bad_one_of_its_unit_brings_the_unit_back(spark, scratch):
    lake = new_lake(spark, scratch)
    files = spark.createDataFrame([("s1/a",), ("s1/b",), ("s2/a",)], "file_name string")
    lake.append(files.where("file_name in ('s1/a', 's2/a')"), "t_rejected")
    unit = F.substring_index("file_name", "/", 1)
    assert [r.file_name for r in loads.unseen_files(lake, files, "t").collect()] == ["s1/b"]
    assert sorted(r.file_name for r in loads.unseen_files(lake, files, "t", unit).collect()) == ["s1/a", "s1/b"]


def test_files_are_parsed_after_they_are_spread(spark, sf0001, capsys):
    landed = spark.read.parquet(f"{sf0001}/landed_files.parquet")
    for parse in (loads.state_name_rows, loads.population_rows):
        for part in parse(landed):
            part.explain()
            before, after = capsys.readouterr().out.split("Exchange", 1)
            assert "from_json" in before and "from_json" not in after


def test_replaced_units_share_a_folder_and_keep_the_other_units(spark, scratch):
    lake = new_lake(spark, scratch)
    lake.replace_units(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "day long, v string"), "t", ["day"])
    assert len(lake.folders("t")) == 1
    stored = lake.replace_units(spark.createDataFrame([(1, "d")], "day long, v string"), "t", ["day"])
    rows = [(1, "d"), (2, "c")]
    assert sorted(map(tuple, stored.collect())) == rows == sorted(map(tuple, spark.table(lake.qualified("t")).collect()))


def test_case_reports_are_not_sorted_by_file_to_drop_refused_ones(spark, sf0001, capsys):
    reports = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large to be sent to every task
        loads.daily_case_rows(reports)[0].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan

"""Streaming jobs: files arrive in several runs; the result equals the batch job."""

import os
import tempfile

from pyspark.sql import functions as F

from countylake.plans.cases import current_series
from countylake.sinks.lake import Lake
from countylake.streaming import case_files, messages as stream_messages


def _land(spark, reports, folder, files):
    """Write each group of source files as one landed Parquet file."""
    for i, group in enumerate(files):
        part = reports.where(F.col("source_file").isin(group))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_stage_{i}"))
        staged = os.path.join(folder, f"_stage_{i}")
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged, name), os.path.join(folder, f"batch_{i:03d}.parquet"))


def _groups(reports, n):
    names = [r[0] for r in reports.select("source_file").distinct().orderBy("source_file").collect()]
    size = max(1, len(names) // n)
    return [names[i : i + size] for i in range(0, len(names), size)]


def _sorted(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_case_upsert_survives_restarts_and_replays(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    groups = _groups(reports, 6)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    lake = Lake(spark, os.path.join(work, "lake"))
    ckpt = os.path.join(work, "ckpt")
    # first run sees half of the files, the second run the rest
    _land(spark, reports, landing, groups[: len(groups) // 2])
    case_files.stream_case_upsert_from(spark, landing, lake, ckpt, max_files=1)
    more = os.path.join(work, "more")
    os.makedirs(more)
    _land(spark, reports, more, groups[len(groups) // 2 :])
    for name in sorted(os.listdir(more)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(more, name), os.path.join(landing, "late_" + name))
    got = case_files.stream_case_upsert_from(spark, landing, lake, ckpt, max_files=2)
    want = current_series(reports).drop("source_file")
    assert _sorted(got.select(*want.columns)) == _sorted(want)
    # a replay with no new files changes nothing
    again = case_files.stream_case_upsert_from(spark, landing, lake, ckpt)
    assert _sorted(again.select(*want.columns)) == _sorted(want)


def test_daily_case_files_load_each_file_once(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, reports, landing, _groups(reports, 4))
    lake = Lake(spark, os.path.join(work, "lake"))
    ckpt = os.path.join(work, "ckpt")
    got = case_files.stream_daily_case_files_from(spark, landing, lake, ckpt, max_files=1)
    assert got.count() == reports.count()
    # a fresh checkpoint replays every file; the table must not grow
    again = case_files.stream_daily_case_files_from(spark, landing, lake, os.path.join(work, "ckpt2"))
    assert again.count() == reports.count()
    assert _sorted(again.drop("landing_hour")) == _sorted(reports.select(*again.drop("landing_hour").columns))


def test_messages_once_counts_redeliveries(spark, sf0001):
    msgs = spark.read.parquet(f"{sf0001}/ingest_messages.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lake = Lake(spark, os.path.join(work, "lake"))
    got = stream_messages.load_once_per_message_from(
        spark, f"{sf0001}/ingest_messages.parquet", lake, os.path.join(work, "ckpt")
    )
    want = msgs.groupBy("message_id").agg(
        F.count("*").alias("deliveries"), F.min("received_at").alias("first_received_at")
    )
    assert _sorted(got.select("message_id", "deliveries", "first_received_at")) == _sorted(
        want.select("message_id", "deliveries", "first_received_at")
    )


def test_state_totals_emit_only_final_dates(spark, sf0001):
    import datetime as dt

    reports = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(spark, reports, landing, _groups(reports, 5))
    lake = Lake(spark, os.path.join(work, "lake"))
    got = case_files.stream_state_daily_totals_from(
        spark, landing, lake, os.path.join(work, "ckpt"), lateness="14 days", max_files=1
    ).collect()
    assert got
    latest = reports.agg(F.max("date")).first()[0]
    assert all(r["date"] <= latest - dt.timedelta(days=14) for r in got)
    keys = [(r["state"], r["date"]) for r in got]
    assert len(keys) == len(set(keys))
    batch = {
        (r["state"], r["date"]): r["n"]
        for r in reports.groupBy("state", "date").agg(F.count("*").alias("n")).collect()
    }
    # late rows past the lateness limit are dropped, never double counted
    assert all(r["reports"] <= batch[(r["state"], r["date"])] for r in got)


def test_state_totals_count_revised_reports_once(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # made-up reports for the test: Alder is revised and repeated, Birch has no code
    rows = [("2021-01-01", "Alder", 1, 5, 1), ("2021-01-01", "Alder", 1, 9, 2), ("2021-01-01", "Alder", 1, 9, 2), ("2021-01-01", "Birch", None, 4, 1),
            ("2021-03-01", "Alder", 1, 50, 9)]
    reports = spark.createDataFrame(rows, "day string, county string, fips long, cases long, hour int").selectExpr(
        "to_date(day) AS date", "county", "'Ohio' AS state", "fips", "cases", "timestamp_seconds(hour * 3600) AS landed_at"
    )
    reports.write.parquet(f"{work}/landing")
    got = case_files.stream_state_daily_totals_from(spark, f"{work}/landing", Lake(spark, f"{work}/lake"), f"{work}/ckpt").collect()
    assert [(r["reports"], r["counties_reporting"], r["cases_reported"]) for r in got] == [(4, 2, 13)]


def test_messages_once_survive_a_replay_from_scratch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lake = Lake(spark, os.path.join(work, "lake"))
    source = f"{sf0001}/ingest_messages.parquet"
    first = _sorted(stream_messages.load_once_per_message_from(spark, source, lake, os.path.join(work, "a")))
    # a lost checkpoint replays every delivery; ids are replaced, never duplicated
    again = _sorted(stream_messages.load_once_per_message_from(spark, source, lake, os.path.join(work, "b")))
    assert first == again

"""Jobs that read real files: typed CSV scans, uploads, the stream of death files, and the refresh."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from test_workbooks import write_xlsx

from countylake.plans import source_refresh, uploads
from countylake.sinks.lake import Lake, SchemaMismatch
from countylake.sources.csv_text import declared_rows
from countylake.sources.files import read_csv_autodetect, read_landed_folder
from countylake.streaming import death_files


@pytest.fixture
def folder(scratch):
    return tempfile.mkdtemp(prefix="files-", dir=scratch)


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_one_bad_value_rejects_its_whole_file(spark):
    # made-up files for the test
    bodies = {
        "good": 'B C,n,day,extra\n"x, ""y""",-5,2021-02-28,1\n,NA,,2\n',
        "cut": "B C,n,day\nx,1,2021-02-28",
        "no day": "B C,n\nx,1\n",
        "short": "B C,n,day\nx,1\n",
        "number": "B C,n,day\nx,1,2021-02-28\nx,1.5,2021-02-28\n",
        "large": "B C,n,day\nx,99999999999999999999,2021-02-28\n",
        "date": "B C,n,day\nx,1,2021-02-30\n",
        "header only": "B C,n,day\n",
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    rows, rejected = declared_rows(files, [("b_c", "string"), ("n", "bigint"), ("day", "date")], ["file_name"])
    assert sorted((r.row_no, r.b_c, r.n, str(r.day)) for r in rows.collect()) == [(1, 'x, "y"', -5, "2021-02-28"), (2, None, None, "None")]
    assert {r.file_name: r.reject_reason for r in rejected.collect()} == {
        "cut": "cut_off", "no day": "missing_column", "short": "wrong_number_of_fields",
        "number": "value_does_not_fit_type", "large": "value_does_not_fit_type", "date": "value_does_not_fit_type",
    }


def test_files_of_one_name_in_two_folders_are_two_files(spark, folder):
    for name in ("this week/a+b.json", "last%20week/a+b.json", "top.json"):
        put(folder, name, name)
    got = {r.file_name: r.body for r in read_landed_folder(spark, folder, "STATE_NAMES").collect()}
    assert got == {name: name for name in ("this week/a+b.json", "last%20week/a+b.json", "top.json")}


def test_detected_types_keep_texts_as_they_are(spark, folder):
    path = put(folder, "u.csv", 'id,zip,x,x,day,text,none\n1,01234,1.5,1e3,2021-01-02," a ""b"",\nc ",\n-2,5,2,,2021-01-03,7,\n')
    rows = read_csv_autodetect(spark, path)
    assert rows.dtypes == [("id", "bigint"), ("zip", "bigint"), ("x", "double"), ("x_3", "double"), ("day", "date"), ("text", "string"), ("none", "string")]
    assert rows.select("zip", "x_3", "text", "none").collect()[0] == (1234, 1000.0, ' a "b",\nc ', None)


def test_an_upload_without_a_needed_column_changes_nothing(spark, scratch, folder, sf0001):
    lake = Lake(spark, tempfile.mkdtemp(dir=scratch))
    lake.overwrite(spark.createDataFrame([(1, "a")], "fips_code long, state string"), "cdc_pdccr")
    deaths, facilities = put(folder, "d.csv", "fips_code\n5\n"), put(folder, "f.csv", "id\n1\n")
    with pytest.raises(SchemaMismatch, match="lacks state"):
        uploads.rebuild_from_uploads(spark, lake, deaths, facilities, spark.read.parquet(f"{sf0001}/county_shapes.parquet"))
    assert lake.read("cdc_pdccr").count() == 1 and not lake.exists("ucf")


HEADER = "Data as of,FIPS Code,Total deaths,COVID-19 Deaths,Non-Hispanic White,Non-Hispanic Black,Hispanic\n"


def test_each_death_file_counts_once_across_restarts(spark, scratch, folder):
    lake, progress = Lake(spark, tempfile.mkdtemp(dir=scratch)), tempfile.mkdtemp(dir=scratch)
    put(folder, "b/deaths.csv", HEADER + "03/01/2021,1001,9,3,1,1,1\n03/01/2021,1003,5,,,,\n03/01/2021,,5,1,1,1,1\n")
    put(folder, "bad/deaths.csv", HEADER + "13/45/2021,1001,99,9,9,9,9\n")
    death_files.stream_current_deaths(spark, folder, lake, progress)
    # older news arrives late, equal news from a folder of a smaller name, and newer news for one county
    put(folder, "c/deaths.csv", HEADER + "02/01/2021,1001,50,5,5,5,5\n")
    put(folder, "a/deaths.csv", HEADER + "03/01/2021,1001,50,5,5,5,5\n04/01/2021,1003,6,NA,,,\n")
    for again in (progress, tempfile.mkdtemp(dir=scratch)):  # the second stream has lost its progress
        got = death_files.stream_current_deaths(spark, folder, lake, again, max_files=1)
        assert sorted((r.fips_code, str(r.data_as_of), r.total_deaths, r.covid_19_deaths, r.file_name) for r in got.collect()) == [
            (1001, "2021-03-01", 9, 3, "b/deaths.csv"), (1003, "2021-04-01", 6, None, "a/deaths.csv"),
        ]
    rejected = lake.read(f"{death_files.CURRENT_TABLE}_rejected").collect()
    assert [tuple(r) for r in rejected] == [("bad/deaths.csv", "value_does_not_fit_type")]


def test_refresh_loads_what_it_fetched_and_appends_again(spark, scratch, folder):
    put(folder, "s1/state_names.json", '[["NAME","state"],["Alder","01"],["Birch","02"]]')
    put(folder, "s2/state_names.json", '[["NAME","state"')
    put(folder, "edges.csv", 'fipscounty,fipsneighbor\n01001,01003\n,01001\n01001,01001\n')
    put(folder, "cases.csv", "date,county,state,fips,cases,deaths,confirmed_cases,confirmed_deaths,probable_cases,probable_deaths\n2021-01-01,Oak,Alder,1001,5,,,,,\n")
    for name in ("r1-Alder", "r1-Birch", "r2-Alder"):  # the second release lacks a state
        row = ["01001", "Alder", "Oak", *[None] * 105, "3", "1.5", "9:1"]
        write_xlsx(f"{folder}/{name}.xlsx", {"Introduction": [(1, ["x"])], "Ranked Measure Data": [(3, ["FIPS"]), (4, row)]})
    files = {
        "s1/state_names.json": "STATE_NAMES", "s2/state_names.json": "STATE_NAMES", "edges.csv": "COUNTY_ADJACENCY", "cases.csv": "DAILY_CASES",
        "r1-Alder.xlsx": "PRIMARY_CARE_ACCESS", "r1-Birch.xlsx": "PRIMARY_CARE_ACCESS", "r2-Alder.xlsx": "PRIMARY_CARE_ACCESS", "gone.csv": "DAILY_CASES",
    }
    sources = spark.createDataFrame([(w, n, f"file://{folder}/{n}") for n, w in files.items()], "workflow_id string, source_file string, url string")
    lake, progress = Lake(spark, tempfile.mkdtemp(dir=scratch)), tempfile.mkdtemp(dir=scratch)
    expected = {
        "s1/state_names.json": ("loaded", 2), "s2/state_names.json": ("rejected", 0), "edges.csv": ("loaded", 1), "cases.csv": ("loaded", 1),
        "r1-Alder.xlsx": ("loaded", 1), "r1-Birch.xlsx": ("loaded", 1), "r2-Alder.xlsx": ("rejected", 0), "gone.csv": ("not_fetched", 0),
    }
    for runs in (1, 2):
        got = source_refresh.refresh_sources(lake, sources, progress, tasks=2)
        assert {r.source_file: (r.status, r.row_count) for r in got.collect()} == expected
        assert lake.read("state_names").count() == 2 * runs
    assert lake.read("county_adjacency").first().neighbor_geoids == ["01003", "01001"]
    landed = lake.read("landing").where(F.col("file_name").endswith("edges.csv")).first()
    assert bytes(landed.content) == open(f"{folder}/edges.csv", "rb").read()
    # a load that runs once more, as after a lost checkpoint, adds nothing
    source_refresh.load_completed(lake, tempfile.mkdtemp(dir=scratch))
    assert lake.read("state_names").count() == 4 and lake.read("load_status").count() == 14


def test_equal_requests_share_one_fetch_and_a_name_gets_one_body(spark, scratch, folder):
    from countylake.plans import acquire

    put(folder, "a.json", "a")
    put(folder, "b.json", "b")
    requests = [(k, "STATE_NAMES", "bucket", "same.json", [f"file://{folder}/{'a' if k < 3 else 'b'}.json"], {}) for k in range(5)]
    fetched = acquire.fetch_manifest(spark.createDataFrame(requests, acquire.MANIFEST_SCHEMA), tasks=2)
    got = fetched.collect()
    assert len(got) == 5 and len({r.fetched_at for r in got}) == 2
    lake = Lake(spark, tempfile.mkdtemp(dir=scratch))
    acquire.land(lake, fetched, "run")
    assert [(r.request_id, bytes(r.content)) for r in lake.read("landing").collect()] == [(4, b"b")]


def test_a_csv_body_is_cut_into_lines_once(spark, capsys):
    # a made-up file for the test
    files = spark.createDataFrame([("f", "a,b\n1,2\n")], "file_name string, body string")
    rows, _ = declared_rows(files, [("a", "bigint"), ("b", "bigint")], ["file_name"])
    rows.explain()
    assert capsys.readouterr().out.count("split(body") == 1

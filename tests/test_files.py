"""Reading landed files from storage: whole-file text and CSV with inferred names."""

import os
import tempfile

import pyarrow.parquet as pq

from countylake.plans import loads
from countylake.sources.files import read_csv_autodetect, read_landed_folder, safe_names


def test_safe_names_suffix_repeats_with_position():
    header = ["id", "name"] + [f"c{i}" for i in range(2, 26)] + ["x", "y", "x", "y", "COVID-19 Deaths"]
    names = safe_names(header)
    assert names[26:30] == ["x", "y", "x_28", "y_29"]
    assert names[30] == "COVID_19_Deaths"


def test_landed_folder_loads_like_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    files = [
        r for r in pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
        if r["workflow_id"] == "COUNTY_NAMES"
    ]
    out = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for r in files:
        with open(os.path.join(out, r["file_name"].replace("/", "_")), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    landed = read_landed_folder(spark, out, "COUNTY_NAMES", name_glob="*.json")
    assert landed.count() == len(files)
    from_folder, rejected = loads.county_name_rows(landed)
    from_table, _ = loads.county_name_rows(spark.read.parquet(os.path.join(folder, "landed_files.parquet")))
    assert sorted(tuple(r)[:3] for r in from_folder.select("county_name", "state_fips_code", "county_fips_code").collect()) == sorted(
        tuple(r) for r in from_table.select("county_name", "state_fips_code", "county_fips_code").collect()
    )


def test_csv_autodetect_round_trip(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facilities = spark.read.parquet(os.path.join(folder, "care_facilities.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "ucf")
    facilities.coalesce(1).write.option("header", True).option("escape", '"').csv(out)
    back = read_csv_autodetect(spark, out)
    assert back.columns == facilities.columns
    assert back.count() == facilities.count()
    assert dict(back.dtypes)["id"] in ("int", "bigint") and dict(back.dtypes)["x_26"] == "double"

"""County profiles and comparisons against plain-Python computations and hand-made cases."""

import os
from collections import defaultdict
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countylake.plans import cases, census, deaths, loads, profiles
from countylake.sinks.lake import Lake, SchemaMismatch
from countylake.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def population(spark, folder):
    return {r["fips"]: r for r in census.current_population(spark, folder).collect()}


def _rate(count, people):
    return count * 100000 / people if people > 0 else None


def test_a_declared_schema_guards_the_first_write(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    declared = StructType.fromDDL("code string not null, n bigint")
    with pytest.raises(SchemaMismatch):
        lake.overwrite(spark.createDataFrame([("a", 1)], "code string, n int"), "t", declared=declared)
    with pytest.raises(PySparkException, match="code is required"):
        lake.overwrite(spark.createDataFrame([("a", 1), (None, 2)], "code string, n bigint"), "t", declared=declared)
    assert not lake.exists("t")
    rows = lake.overwrite(spark.createDataFrame([("a", None)], "code string, n bigint"), "t", declared=declared)
    assert [tuple(r) for r in rows.collect()] == [("a", None)]


def test_death_disparities(spark, folder, population):
    landed = Tables(spark, folder).landed_files
    rows = loads.covid_death_rows(landed)[0].collect()
    newest = max((r["fetched_at"], r["file_name"]) for r in rows)
    kept = {tuple(r)[:-3] for r in rows if (r["fetched_at"], r["file_name"]) == newest}
    names = [name for name, _ in loads.COVID_DEATH_COLUMNS]
    died, where = defaultdict(int), defaultdict(set)
    for row in (dict(zip(names, r)) for r in kept):
        code = f"{row['fips_code'] or 0:05}"
        if code in population and None not in [row[column] for _, column, _ in profiles.DEATH_GROUPS]:
            for group, column, _ in profiles.DEATH_GROUPS:
                for state in (code[:2], "ALL"):
                    died[state, group] += row[column]
                    where[state, group].add(code)
    people = {name: column for name, _, column in profiles.DEATH_GROUPS}
    got = {(r["state_fips_code"], r["race_ethnicity"]): r for r in profiles.covid_death_disparities(spark, folder).collect()}
    assert got.keys() == died.keys()
    for (state, group), r in got.items():
        total = sum(population[c][people[group]] for c in where[state, group])
        assert (r["counties"], r["deaths"], r["population"]) == (len(where[state, group]), died[state, group], total)
        assert r["deaths_per_100k"] == pytest.approx(_rate(r["deaths"], total))
        white = got[state, "white"]["deaths_per_100k"]
        assert r["ratio_to_white"] == (pytest.approx(r["deaths_per_100k"] / white) if white else None)


def test_hotspots(spark, folder, population):
    rates = defaultdict(lambda: defaultdict(int))
    for r in cases.weekly_new_cases(Tables(spark, folder).case_reports).collect():
        rates[r["week_start"]][f"{r['fips']:05}"] += r["weekly_new_cases"]
    near = defaultdict(set)
    for r in pq.read_table(os.path.join(folder, "adjacency_rows.parquet")).to_pylist():
        near[r["fipscounty"]].add(r["fipsneighbor"])
    expected = {}
    for week, counts in rates.items():
        x = {c: _rate(n, population[c]["pop_total"]) for c, n in counts.items() if c in population}
        x = {c: v for c, v in x.items() if v is not None}
        n, m, s = len(x), fmean(x.values()), pstdev(x.values())
        for c in x:
            around = [x[o] for o in near[c] | {c} if o in x]
            k = len(around)
            divisor = s * ((n * k - k * k) / (n - 1)) ** 0.5 if n > 1 else 0
            expected[week, c] = (x[c], k, (sum(around) - k * m) / divisor if divisor else None)
    got = {(r["week_start"], r["fips"]): r for r in profiles.weekly_case_hotspots(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (x, k, z) in expected.items():
        r = got[key]
        assert r["new_cases_per_100k"] == pytest.approx(x) and r["neighborhood"] == k
        assert r["z_score"] == (None if z is None else pytest.approx(z, abs=1e-6))
        assert r["spot"] == ("hot" if (r["z_score"] or 0) >= 1.96 else "cold" if (r["z_score"] or 0) <= -1.96 else "none")


def test_ranking_measures(spark):
    sheet = loads.RANKING_SHEET
    rows = [
        ("a.xlsx", sheet, 3, ["FIPS", "State", "County", "Deaths", "", "Ratio"]),
        ("a.xlsx", sheet, 4, ["01000", "A", None, " 12.5 ", "-3", "2,200:1", "7"]),
        ("a.xlsx", sheet, 5, ["01001", "A", "B", None, "", "1."]),
        ("a.xlsx", sheet, 6, ["Note", "A", "B", "5"]),
        ("a.xlsx", sheet, 7, ["01003"]),
        ("a.xlsx", "Other", 4, ["01001", "A", "B", "5"]),
        ("b.xlsx", sheet, 4, ["01001", "A", "B", "5"]),
    ]
    given = spark.createDataFrame(rows, "workbook string, sheet string, row_no int, cells array<string>")
    got = census.ranked_measures_frame(given).orderBy("workbook", "row_no", F.col("position")).collect()
    assert [tuple(r) for r in got] == [
        ("a.xlsx", 4, 3, "01000", "Deaths", " 12.5 ", 12.5),
        ("a.xlsx", 4, 4, "01000", None, "-3", -3.0),
        ("a.xlsx", 4, 5, "01000", "Ratio", "2,200:1", None),
        ("a.xlsx", 4, 6, "01000", None, "7", 7.0),
        ("a.xlsx", 5, 5, "01001", "Ratio", "1.", None),
        ("b.xlsx", 4, 3, "01001", None, "5", 5.0),
    ]

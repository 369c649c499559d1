"""Rates, audits and approximate jobs against plain-Python computations."""

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from countylake.plans import audits, cases, census, deaths
from test_loads_census import accepted, current_population

INCOME = ["COUNTY", "GEOCAT", "GEOID", "SAEMHI_LB90", "SAEMHI_MOE", "SAEMHI_PT", "SAEMHI_UB90", "SAEPOVALL_LB90",
          "SAEPOVALL_MOE", "SAEPOVALL_PT", "SAEPOVALL_UB90", "SAEPOVRTALL_LB90", "SAEPOVRTALL_MOE", "SAEPOVRTALL_PT",
          "SAEPOVRTALL_UB90", "SAEPOVU_ALL", "STABREV", "STATE", "YEAR"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def pad(v):
    return None if v is None else str(v).zfill(5)[:5]


def unique_weeks(folder):
    best = {}
    for r in _rows(folder, "death_counts"):
        k = (r["fips_code"], r["start_week"])
        cov = r["covid_19_deaths"]
        cand = (r["data_as_of"], r["total_deaths"], cov is not None, cov if cov is not None else 0)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_deaths_per_100k(spark, folder):
    pop = current_population(folder)
    want = {}
    for (code, week), r in unique_weeks(folder).items():
        fips = pad(code)
        if fips in pop and pop[fips] > 0:
            p = pop[fips]
            cov, tot = r["covid_19_deaths"], r["total_deaths"]
            want[(fips, week)] = (p, cov, tot, None if cov is None else cov * 1e5 / p, tot * 1e5 / p)
    got = {
        (r["fips"], r["start_week"]): (r["population"], r["covid_19_deaths"], r["total_deaths"], r["covid_per_100k"], r["all_cause_per_100k"])
        for r in deaths.deaths_per_100k(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:3] == w[:3] and close(g[3], w[3]) and close(g[4], w[4])


def latest_income(folder):
    files = {}
    for f in _rows(folder, "landed_files"):
        if f["workflow_id"] != "HOUSEHOLD_INCOME":
            continue
        snap = f["file_name"].split("/", 1)[0]
        try:
            v = json.loads(f["body"])
            ok = isinstance(v, list) and len(v) >= 1 and all(isinstance(x, list) for x in v)
        except ValueError:
            ok = False
        files.setdefault(snap, []).append((f, v if ok else None))
    best = {}
    for snap, fs in files.items():
        if any(v is None for _, v in fs):
            continue
        for f, v in fs:
            hdr = v[0]
            for row in v[1:]:
                cell = {n: (row[hdr.index(n)] if n in hdr and hdr.index(n) < len(row) else None) for n in INCOME}
                if cell["GEOID"] is None:
                    continue
                year = int(cell["YEAR"]) if cell["YEAR"] not in (None, "") else None
                cand = (year is not None, year or 0, f["fetched_at"], f["file_name"])
                if cell["GEOID"] not in best or cand > best[cell["GEOID"]][0]:
                    best[cell["GEOID"]] = (cand, cell)
    return {k: v[1] for k, v in best.items()}


def test_poverty_vs_covid_deaths(spark, folder):
    pop = current_population(folder)
    inc = latest_income(folder)
    sums = defaultdict(lambda: [0, 0])
    for (code, week), r in unique_weeks(folder).items():
        fips = pad(code)
        if fips is None:
            continue
        if r["covid_19_deaths"] is None:
            sums[fips][1] += 1
        else:
            sums[fips][0] += r["covid_19_deaths"]
    want = {}
    for fips, p in pop.items():
        if p > 0 and fips in inc:
            c, s = sums.get(fips, [0, 0])
            want[fips] = (p, c, s, c * 1e5 / p)
    got = {r["fips"]: (r["population"], r["covid_deaths"], r["suppressed_weeks"], r["covid_per_100k"])
           for r in deaths.poverty_vs_covid_deaths(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3] and close(got[k][3], want[k][3])


def test_approx_counties_within_tolerance(spark, folder):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in _rows(folder, "case_reports"):
        rows[r["date"]] += 1
        if r["fips"] is not None:
            exact[r["date"]].add(r["fips"])
    for g in cases.approx_counties_reporting(spark, folder).collect():
        n = len(exact[g["date"]])
        assert g["rows"] == rows[g["date"]]
        assert abs(g["counties"] - n) <= (5 if n < 100 else 0.05 * n)


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    values = defaultdict(list)
    for r in cases.daily_new_cases(spark, folder).collect():
        if r["new_cases"] is not None:
            values[r["state"]].append(r["new_cases"])
    for g in cases.approx_new_case_quantiles(spark, folder).collect():
        v = sorted(values[g["state"]])
        n = len(v)
        assert g["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, g["p50"]), (0.9, g["p90"])):
            target = math.ceil(q * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert got in v[lo - 1 : hi], (g["state"], q, got)


def test_export_json_parses_back(spark, folder):
    rows = _rows(folder, "case_reports")
    got = [json.loads(r["json"]) for r in cases.export_cases_json(spark, folder).collect()]
    assert len(got) == len(rows)
    first = got[0]
    assert list(first) == list(rows[0].keys())
    want = sorted(
        json.dumps([r["source_file"], r["landed_at"].strftime("%Y-%m-%d %H:%M:%S.%f UTC"), r["date"].isoformat(),
                    r["county"], r["state"], r["fips"], r["cases"], r["deaths"], r["confirmed_cases"],
                    r["confirmed_deaths"], r["probable_cases"], r["probable_deaths"]])
        for r in rows
    )
    assert sorted(json.dumps(list(g.values())) for g in got) == want


def test_ingestion_audit(spark, folder):
    from test_loads_census import values

    files = _rows(folder, "landed_files")
    got = {r["workflow_id"]: r for r in audits.ingestion_audit(spark, folder).collect()}
    first = {}
    for f in sorted(files, key=lambda f: (f["fetched_at"], f["file_name"])):
        first.setdefault(f["body"], f["file_name"])
    by = defaultdict(list)
    for f in files:
        by[f["workflow_id"]].append(f)
    for wf, fs in by.items():
        valid, rows = 0, 0
        for f in fs:
            if wf == "CDC_COVID_DEATHS":
                ok = f["body"].endswith("\n") and f["body"].count("\n") > 1
                n = f["body"].count("\n") - 1
            else:
                v = values(f["body"])
                ok = v is not None and len(v) > 1
                n = len(v) - 1 if v else 0
            if ok:
                valid += 1
                rows += n
        g = got[wf]
        assert (g["files"], g["valid_files"], g["data_rows"]) == (len(fs), valid, rows)
        assert g["duplicate_bodies"] == sum(1 for f in fs if first[f["body"]] != f["file_name"])
        assert g["last_fetched_at"].replace(tzinfo=None) == max(f["fetched_at"] for f in fs).replace(tzinfo=None)

"""Loads and census jobs against a plain-Python reading of the landed files."""

import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from countylake.plans import census, deaths, loads
from countylake.plans.accepted import ParsedFiles
from countylake.sources.landed import file_status
from countylake.sources.tables import Tables

POP = [
    ("DP05_0070E", "pop_total"), ("DP05_0071E", "pop_his_or_lat"), ("DP05_0077E", "pop_whi_only_nonhis"),
    ("DP05_0078E", "pop_bla_only_nonhis"), ("DP05_0080E", "pop_asi_only_nonhis"),
    ("DP05_0079E", "pop_other__ame_ind__ala_nat_only_nonhis"), ("DP05_0081E", "pop_other__nat_haw__pac_isl_only_nonhis"),
    ("DP05_0082E", "pop_other__other_race_only_nonhis"), ("DP05_0083E", "pop_other__two_or_more_races_nonhis"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def landed(folder):
    return pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()


def values(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(r, list) for r in v):
        return None
    return [[None if c is None else (c if isinstance(c, str) else json.dumps(c)) for c in r] for r in v]


def accepted(folder, workflow, names, check=None):
    out = {}
    for f in landed(folder):
        if f["workflow_id"] != workflow:
            continue
        v = values(f["body"])
        if not v or set(v[0]) != set(names):
            continue
        idx = {n: v[0].index(n) for n in names}
        rows = [{n: (r[i] if i < len(r) else None) for n, i in idx.items()} for r in v[1:]]
        if check and not all(check(r) for r in rows):
            continue
        out[f["file_name"]] = (f["fetched_at"], rows)
    return out


def _int_ok(r):
    return all(r[s] is not None and re.fullmatch(r"-?[0-9]+", r[s]) for s, _ in POP)


def test_file_status(spark, folder):
    got = {r["file_name"]: r for r in file_status(spark.read.parquet(f"{folder}/landed_files.parquet")).collect()}
    for f in landed(folder):
        g = got[f["file_name"]]
        if f["workflow_id"] == "CDC_COVID_DEATHS":
            pieces = f["body"].split("\n")
            lines = pieces[:-1] if f["body"].endswith("\n") else pieces
            want = "cut_off" if not f["body"].endswith("\n") else ("header_only" if len(lines) == 1 else "valid")
            assert g["status"] == want and g["data_rows"] == len(lines) - 1
        else:
            v = values(f["body"])
            want = "unparsable" if v is None else ("header_only" if len(v) == 1 else "valid")
            assert g["status"] == want, f["file_name"]
            if v is not None:
                assert g["data_rows"] == len(v) - 1 and list(g["header"]) == v[0]


def test_load_state_names(spark, folder):
    want = accepted(folder, "STATE_NAMES", ["NAME", "state"])
    rows, _ = loads.state_name_rows(spark.read.parquet(f"{folder}/landed_files.parquet"))
    got = sorted((r["file_name"], r["state_fips_code"] or "", r["state_name"] or "") for r in rows.collect())
    exp = sorted((fn, r["state"] or "", r["NAME"] or "") for fn, (_, rs) in want.items() for r in rs)
    assert got == exp


def test_load_population(spark, folder):
    want = accepted(folder, "POPULATION_BY_RACE", [s for s, _ in POP] + ["state", "county"], _int_ok)
    rows, rejected = loads.population_rows(spark.read.parquet(f"{folder}/landed_files.parquet"))
    got = sorted(tuple(r[d] for _, d in POP) + (r["pop_other"], r["state_fips_code"], r["county_fips_code"], r["file_name"]) for r in rows.collect())
    exp = []
    for fn, (_, rs) in want.items():
        for r in rs:
            counts = [int(r[s]) for s, _ in POP]
            exp.append(tuple(counts) + (sum(counts[5:]), r["state"], r["county"], fn))
    assert got == sorted(exp)


def current_population(folder):
    want = accepted(folder, "POPULATION_BY_RACE", [s for s, _ in POP] + ["state", "county"], _int_ok)
    best = {}
    for fn, (ts, rs) in want.items():
        for r in rs:
            if r["state"] is None or r["county"] is None:
                continue
            key = r["state"] + r["county"]
            cand = (ts, fn, int(r["DP05_0070E"]))
            if key not in best or cand > best[key][0]:
                best[key] = (cand, r)
    return {k: v[0][2] for k, v in best.items()}


def test_current_population(spark, folder):
    want = current_population(folder)
    got = {r["fips"]: r["pop_total"] for r in census.current_population(spark, folder).collect()}
    assert got == want


def test_latest_county_names_and_changes(spark, folder):
    want = accepted(folder, "COUNTY_NAMES", ["NAME", "state", "county"])
    best = {}
    for fn, (ts, rs) in want.items():
        for r in rs:
            if r["state"] is None or r["county"] is None:
                continue
            k = (r["state"], r["county"])
            cand = (ts, fn, r["NAME"] or "")
            if k not in best or cand > best[k]:
                best[k] = cand
    got = {(r["state_fips_code"], r["county_fips_code"]): (r["county_name"] or "", r["file_name"])
           for r in census.latest_county_names_frame(ParsedFiles(spark.read.parquet(f"{folder}/landed_files.parquet"))).collect()}
    assert got == {k: (v[2], v[1]) for k, v in best.items()}

    order = sorted(want.items(), key=lambda kv: (kv[1][0], kv[0]))
    exp = set()
    for (pfn, (_, prow)), (fn, (_, row)) in zip(order, order[1:]):
        def names(rs):
            d = {}
            for r in rs:
                if r["state"] is not None and r["county"] is not None:
                    k = (r["state"], r["county"])
                    d[k] = max(d.get(k, r["NAME"]), r["NAME"], key=lambda x: (x is not None, x or ""))
            return d
        old, new = names(prow), names(row)
        for k in old.keys() | new.keys():
            if k not in old:
                exp.add((fn, pfn, *k, "added"))
            elif k not in new:
                exp.add((fn, pfn, *k, "removed"))
            elif old[k] != new[k]:
                exp.add((fn, pfn, *k, "renamed"))
    got_changes = {
        (r["file_name"], r["previous_file"], r["state_fips_code"], r["county_fips_code"], r["change"])
        for r in census.county_name_changes(spark, folder).collect()
    }
    assert got_changes == exp


def test_population_changes(spark, folder):
    want = accepted(folder, "POPULATION_BY_RACE", [s for s, _ in POP] + ["state", "county"], _int_ok)
    order = sorted(want.items(), key=lambda kv: (kv[1][0], kv[0]))
    exp = set()
    for (pfn, (_, prow)), (fn, (_, row)) in zip(order, order[1:]):
        def totals(rs):
            d = defaultdict(lambda: None)
            for r in rs:
                if r["state"] is not None and r["county"] is not None:
                    k = r["state"] + r["county"]
                    v = int(r["DP05_0070E"])
                    d[k] = v if d[k] is None else max(d[k], v)
            return dict(d)
        old, new = totals(prow), totals(row)
        for k in old.keys() | new.keys():
            if k not in old:
                exp.add((fn, pfn, k, "added", None, new[k]))
            elif k not in new:
                exp.add((fn, pfn, k, "removed", old[k], None))
            elif old[k] != new[k]:
                exp.add((fn, pfn, k, "changed", old[k], new[k]))
    got = {
        (r["file_name"], r["previous_file"], r["fips"], r["change"], r["old_total"], r["new_total"])
        for r in census.population_changes(spark, folder).collect()
    }
    assert got == exp


def test_load_covid_deaths(spark, folder):
    import csv
    import io

    want = []
    for f in landed(folder):
        if f["workflow_id"] != "CDC_COVID_DEATHS" or not f["body"].endswith("\n"):
            continue
        lines = f["body"].split("\n")[:-1]
        header = [h.replace(" ", "_").replace("-", "_").lower() for h in next(csv.reader([lines[0]]))]
        for line in lines[1:]:
            cells = next(csv.reader([line])) if line else [""]
            rec = dict(zip(header, cells))

            def val(name, integer):
                v = rec.get(name)
                if v is None or v == "" or v == "NA":
                    return None
                if integer:
                    return int(v) if re.fullmatch(r"-?\d+", v.strip()) else None
                return v

            want.append((
                val("data_as_of", False), val("fips_code", True), val("county_name", False),
                val("covid_19_deaths", True), val("footnote", False), f["file_name"],
            ))
    rows, rejected = loads.covid_death_rows(spark.read.parquet(f"{folder}/landed_files.parquet"))
    got = [
        (r["data_as_of"], r["fips_code"], r["county_name"], r["covid_19_deaths"], r["footnote"], r["file_name"])
        for r in rows.collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_load_household_income(spark, folder):
    snaps = defaultdict(list)
    for f in landed(folder):
        if f["workflow_id"] == "HOUSEHOLD_INCOME":
            snaps[f["file_name"].split("/", 1)[0]].append(f)
    want = []
    for fs in snaps.values():
        parsed = [(f, values(f["body"])) for f in fs]
        if any(v is None or len(v) < 1 for _, v in parsed):
            continue
        for f, v in parsed:
            h = v[0]
            for row in v[1:]:
                cell = {n: (row[h.index(n)] if n in h and h.index(n) < len(row) else None) for n in ("GEOID", "SAEMHI_PT", "STATE", "YEAR")}
                mhi = cell["SAEMHI_PT"]
                want.append((cell["GEOID"], int(mhi) if mhi not in (None, "") and re.fullmatch(r"-?\d+", mhi) else None,
                             cell["STATE"] if cell["STATE"] != "" else None,
                             int(cell["YEAR"]) if cell["YEAR"] not in (None, "") else None, f["file_name"]))
    rows, _ = loads.income_rows(spark.read.parquet(f"{folder}/landed_files.parquet"))
    got = [(r["GEOID"], r["SAEMHI_PT"], r["STATE"], r["YEAR"], r["file_name"]) for r in rows.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert "time" not in rows.columns and "state" not in rows.columns and "STATE" in rows.columns


def test_rates_parse_no_file_twice(spark, sf0001):
    first = deaths.deaths_per_100k(spark, sf0001)
    again = deaths.deaths_per_100k(spark, sf0001)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "landed_files" in plan and "from_json" not in plan and "body" not in plan
    parsed = deaths.deaths_per_100k_frame(Tables(spark, sf0001).death_counts, ParsedFiles(Tables(spark, sf0001).landed_files))
    assert first.count() and not again.exceptAll(parsed).count() and not parsed.exceptAll(again).count()

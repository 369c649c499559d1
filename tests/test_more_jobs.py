"""More jobs against plain-Python computations: fits, workbooks, names, routing."""

import os
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from countylake.plans import census, deaths, loads, messages
from countylake.plans.accepted import ParsedFiles
from test_loads_census import accepted
from test_messages import expected_acquire, expected_load
from test_rates_audits import latest_income


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_regression_matches_numpy(spark, folder):
    data = [
        (r["covid_per_100k"], r["poverty_rate"], r["median_income"])
        for r in deaths.poverty_vs_covid_deaths(spark, folder).collect()
        if None not in (r["covid_per_100k"], r["poverty_rate"], r["median_income"])
    ]
    got = {r["term"]: r for r in deaths.death_rate_regression(spark, folder).collect()}
    assert set(got) == {"intercept", "poverty_rate", "median_income_k"}
    if len(data) < 3:
        assert all(r["coefficient"] is None for r in got.values())
        return
    y = np.array([d[0] for d in data])
    x = np.column_stack([np.ones(len(data)), [d[1] for d in data], [d[2] / 1000 for d in data]])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for term, c in zip(("intercept", "poverty_rate", "median_income_k"), coef):
        assert np.isclose(got[term]["coefficient"], c, rtol=1e-6, atol=1e-6)
        assert got[term]["n"] == len(data) and np.isclose(got[term]["r2"], r2, rtol=1e-6, atol=1e-9)


def _release(book):
    return book.rsplit("-", 1)[0], book.rsplit("-", 1)[1][: -len(".xlsx")] if book.endswith(".xlsx") else book.rsplit("-", 1)[1]


def test_release_completeness_and_primary_care(spark, folder):
    rows = _rows(folder, "care_sheet_rows")
    books = {r["workbook"] for r in rows}
    states = {_release(b)[1] for b in books}
    by_release = defaultdict(set)
    for b in books:
        by_release[_release(b)[0]].add(b)
    got = {r["release"]: r for r in census.release_completeness(spark, folder).collect()}
    complete = set()
    for rel, bs in by_release.items():
        missing = sorted(states - {_release(b)[1] for b in bs})
        assert got[rel]["workbooks"] == len(bs) and list(got[rel]["missing_states"]) == missing
        if not missing:
            complete.add(rel)
    want = []
    for r in rows:
        if r["sheet"] == "Ranked Measure Data" and r["row_no"] >= 4 and _release(r["workbook"])[0] in complete:
            c = list(r["cells"])

            def at(i):
                v = c[i] if i < len(c) else None
                return None if v == "" else v

            want.append((at(0), at(1), at(2), r["workbook"]))
    out, _ = loads.primary_care_rows(spark.read.parquet(f"{folder}/care_sheet_rows.parquet"))
    assert sorted(want, key=str) == sorted(
        ((r["county_fips_code"], r["state_name"], r["county_name"], r["workbook"]) for r in out.collect()), key=str
    )
    best = {}
    for code, st, name, book in want:
        if code and re.fullmatch(r"[0-9]{5}", code) and not code.endswith("000") and name is not None:
            cand = (_release(book)[0], book)
            if code not in best or cand > best[code][0]:
                best[code] = (cand, name)
    latest = {r["county_fips_code"]: r["county_name"] for r in census.primary_care_latest(spark, folder).collect()}
    assert latest == {k: v[1] for k, v in best.items()}


def test_county_name_mismatch(spark, folder):
    names = accepted(folder, "COUNTY_NAMES", ["NAME", "state", "county"])
    best = {}
    for fn, (ts, rs) in names.items():
        for r in rs:
            if r["state"] is None or r["county"] is None:
                continue
            k = r["state"] + r["county"]
            cand = (ts, fn, r["NAME"] or "")
            if k not in best or cand > best[k][0]:
                best[k] = (cand, r["NAME"])
    census_names = {k: (None if v[1] is None else v[1].split(", ", 1)[0]) for k, v in best.items()}
    shapes = {r["county_fips_code"]: r["lsad_name"] for r in _rows(folder, "county_shapes")}

    def fold(s):
        return None if s is None else s.strip().lower()

    want = set()
    for code in shapes.keys() | census_names.keys():
        a, b = shapes.get(code), census_names.get(code)
        if code not in shapes or code not in census_names or fold(a) != fold(b):
            want.add((code, a, b))
    got = {(r["county_fips_code"], r["shape_name"], r["census_name"]) for r in census.county_name_mismatch(spark, folder).collect()}
    assert got == want


def test_routing_and_audit(spark, folder):
    msgs = _rows(folder, "ingest_messages")
    targets = messages.TARGET_TABLES
    want_routes = set()
    audit = defaultdict(lambda: [0, 0])
    first = {}
    for m in msgs:
        first[m["message_id"]] = min(first.get(m["message_id"], m["received_at"]), m["received_at"])
    for m in msgs:
        reason, fields = (expected_acquire if m["subscription"] == "data-ingest" else expected_load)(m["body"])
        wf = fields.get("id")
        if reason is None:
            known = wf in targets
            if not known:
                reason = "unknown_id"
            else:
                loc = fields.get("fileprefix") if wf == "PRIMARY_CARE_ACCESS" else fields.get("filename")
                want_routes.add((m["message_id"], m["subscription"], wf, targets[wf], loc))
        key = (m["received_at"].date(), m["subscription"], wf, reason)
        audit[key][0] += 1
        audit[key][1] += m["received_at"] > first[m["message_id"]]
    got_routes = {
        (r["message_id"], r["subscription"], r["workflow_id"], r["target_table"], r["locator"])
        for r in messages.route_requests(spark, folder).collect()
        if r["reject_reason"] is None
    }
    assert got_routes == want_routes
    got_audit = {
        (r["day"], r["subscription"], r["workflow_id"], r["reason"]): [r["deliveries"], r["redeliveries"]]
        for r in messages.message_audit(spark, folder).collect()
    }
    assert got_audit == dict(audit)


def test_income_year_over_year(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = _rows(folder, "landed_files")
    snaps = defaultdict(list)
    for f in rows:
        if f["workflow_id"] == "HOUSEHOLD_INCOME":
            snaps[f["file_name"].split("/", 1)[0]].append(f)
    import json

    best = {}
    for fs in snaps.values():
        parsed = []
        for f in fs:
            try:
                v = json.loads(f["body"])
            except ValueError:
                v = None
            if not (isinstance(v, list) and v and all(isinstance(x, list) for x in v)):
                parsed = None
                break
            parsed.append((f, v))
        for f, v in parsed or []:
            h = v[0]
            for row in v[1:]:
                cell = {n: row[h.index(n)] if n in h and h.index(n) < len(row) else None for n in ("GEOID", "YEAR", "SAEMHI_PT", "SAEPOVRTALL_PT")}
                if cell["GEOID"] is None or cell["YEAR"] in (None, ""):
                    continue
                inc = int(cell["SAEMHI_PT"]) if cell["SAEMHI_PT"] not in (None, "") and re.fullmatch(r"-?\d+", cell["SAEMHI_PT"]) else None
                rate = float(cell["SAEPOVRTALL_PT"]) if cell["SAEPOVRTALL_PT"] not in (None, "") else None
                k = (cell["GEOID"], int(cell["YEAR"]))
                cand = (f["fetched_at"], f["file_name"], inc is not None, inc or 0)
                if k not in best or cand > best[k][0]:
                    best[k] = (cand, inc, rate)
    series = defaultdict(list)
    for (g, y), (_, inc, rate) in best.items():
        series[g].append((y, inc, rate))
    want = {}
    for g, ys in series.items():
        ys.sort()
        for (py, pinc, prate), (y, inc, rate) in zip(ys, ys[1:]):
            want[(g, y)] = (py, None if inc is None or pinc is None else inc - pinc,
                            None if rate is None or prate is None else round(rate - prate, 9))
    got = {
        (r["GEOID"], r["YEAR"]): (r["prev_year"], r["income_change"],
                                   None if r["poverty_rate_change"] is None else round(r["poverty_rate_change"], 9))
        for r in census.income_year_over_year(spark, folder).collect()
    }
    assert got == want


def test_facility_access_by_state(spark, folder):
    from test_loads_census import current_population
    from countylake.plans import comparisons

    pop = current_population(folder)
    own = {str(f["fips"]).zfill(5)[:5] for f in _rows(folder, "care_facilities") if f["fips"] is not None}
    near = {
        r["fipscounty"] for r in _rows(folder, "adjacency_rows")
        if r["fipscounty"] and r["fipsneighbor"] and r["fipscounty"] != r["fipsneighbor"] and r["fipsneighbor"] in own
    }
    want = defaultdict(lambda: [0, 0, 0, 0])
    for s in _rows(folder, "county_shapes"):
        p = pop.get(s["county_fips_code"]) or 0
        w = want[s["state_fips_code"]]
        w[0] += 1
        w[1] += p
        w[2] += p if s["county_fips_code"] in own else 0
        w[3] += p if s["county_fips_code"] in own or s["county_fips_code"] in near else 0
    got = {
        r["state_fips_code"]: [r["counties"], r["population"], r["population_with_facility"], r["population_with_or_next_to_facility"]]
        for r in comparisons.facility_access_by_state(spark, folder).collect()
    }
    assert got == dict(want)


def test_approx_income_quantiles_within_rank_tolerance(spark):
    import math

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    values = defaultdict(list)
    for r in census.income_by_year(ParsedFiles(spark.read.parquet(f"{folder}/landed_files.parquet"))).collect():
        if r["SAEMHI_PT"] is not None:
            values[r["YEAR"]].append(r["SAEMHI_PT"])
    got = census.approx_income_quantiles(spark, folder).collect()
    assert {g["YEAR"] for g in got} == set(values)
    for g in got:
        v = sorted(values[g["YEAR"]])
        n = len(v)
        assert g["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, x in ((0.25, g["q1"]), (0.5, g["q2"]), (0.75, g["q3"])):
            target = math.ceil(q * n)
            assert x in v[max(1, target - tol) - 1 : min(n, target + tol)], (g["YEAR"], q, x)


def test_state_population_mix(spark, folder):
    from test_loads_census import POP, _int_ok

    files = accepted(folder, "POPULATION_BY_RACE", [s for s, _ in POP] + ["state", "county"], _int_ok)
    best = {}
    for fn, (ts, rs) in files.items():
        for r in rs:
            if r["state"] is None or r["county"] is None:
                continue
            k = r["state"] + r["county"]
            cand = (ts, fn, int(r["DP05_0070E"]))
            if k not in best or cand > best[k][0]:
                best[k] = (cand, r)
    sums = defaultdict(lambda: [0, 0, 0])
    for k, (_, r) in best.items():
        s = sums[k[:2]]
        s[0] += 1
        s[1] += int(r["DP05_0070E"])
        s[2] += sum(int(r[c]) for c in ("DP05_0079E", "DP05_0081E", "DP05_0082E", "DP05_0083E"))
    got = {
        r["state_fips_code"]: [r["counties"], r["pop_total"], r["pop_other"]]
        for r in census.state_population_mix(spark, folder).collect()
    }
    assert got == {k: v for k, v in sums.items()}


def test_fanout_manifests(spark, folder):
    accepted_ids = {}
    for m in sorted(_rows(folder, "ingest_messages"), key=lambda m: m["received_at"]):
        if m["subscription"] != "data-ingest":
            continue
        reason, fields = expected_acquire(m["body"])
        if reason is None:
            accepted_ids.setdefault(m["message_id"], fields)
    states = set()
    for fn, (_, rs) in accepted(folder, "STATE_NAMES", ["NAME", "state"]).items():
        states |= {r["NAME"] for r in rs if r["NAME"] is not None}
    want = {
        (mid, s) for mid, f in accepted_ids.items() if f.get("id") == "PRIMARY_CARE_ACCESS" for s in states
    }
    rows = messages.state_fanout_manifest(spark, folder).collect()
    assert {(r["message_id"], r["state_name"]) for r in rows} == want
    for r in rows:
        prefix = accepted_ids[r["message_id"]].get("fileprefix")
        assert r["dest_file"] == (None if prefix is None else f"{prefix}-{r['state_name']}.xlsx")
        assert len(r["candidate_urls"]) == 2 and all(r["state_name"] in u for u in r["candidate_urls"])
    census_rows = {r["message_id"]: r for r in messages.census_request_manifest(spark, folder).collect()}
    assert set(census_rows) == {
        mid for mid, f in accepted_ids.items() if f.get("id") in ("STATE_NAMES", "COUNTY_NAMES", "POPULATION_BY_RACE")
    }
    for mid, r in census_rows.items():
        params = dict(r["params"])
        assert params["for"] == ("state:*" if r["workflow_id"] == "STATE_NAMES" else "county:*")
        assert r["dest_file"] == accepted_ids[mid].get("filename") and r["url"] == accepted_ids[mid].get("url")

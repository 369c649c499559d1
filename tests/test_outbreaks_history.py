"""Outbreaks, county history and matched counties against plain-Python versions on made-up rows."""

import datetime as dt
import math
import random
from statistics import fmean, pstdev

from countylake.plans import census, outbreaks, profiles

START = dt.date(2021, 1, 3)


def test_outbreaks_equal_a_plain_search(spark):
    rng = random.Random(4)
    codes = [f"010{k:02}" for k in range(30)]
    edges = [(codes[k], codes[k + 1]) for k in range(0, 29, 2)] + [(codes[5], codes[20]), (codes[5], codes[20]), (codes[3], codes[3]), (None, codes[1])]
    hot = {(START + dt.timedelta(7 * w), c): rng.randrange(50) for w in range(9) for c in codes if rng.random() < 0.3}
    near = {*edges, *[(b, a) for a, b in edges], *[(c, c) for c in codes]}
    left, expected = set(hot), set()
    while left:
        group, queue = set(), [min(left)]
        while queue:
            at = queue.pop()
            if at in left:
                left.remove(at)
                group.add(at)
                queue += [o for o in left if abs((o[0] - at[0]).days) <= 7 and (o[1], at[1]) in near]
        weeks = [w for w, _ in group]
        peak = max(sorted(set(weeks)), key=weeks.count)
        expected.add((*min(group), max(weeks), len({c for _, c in group}), len(group), peak, weeks.count(peak), sum(hot[x] for x in group)))
    rows = spark.createDataFrame([(*k, n) for k, n in hot.items()], "week_start date, fips string, new_cases long")
    adjacency = spark.createDataFrame(edges, "fipscounty string, fipsneighbor string")
    assert {tuple(r) for r in outbreaks.outbreaks_of(rows, adjacency).collect()} == expected
    assert outbreaks.outbreaks_of(rows.limit(0), adjacency).count() == 0


class Snapshots:
    """Accepted files given as ``{workflow: {(day, file): {county: value}}}``."""

    def __init__(self, spark, given):
        self.spark, self.given = spark, given

    def files(self, workflow):
        rows = [(name, dt.datetime(2021, 1, day)) for day, name in self.given[workflow]]
        return self.spark.createDataFrame(rows, "file_name string, fetched_at timestamp")

    def rows(self, workflow):
        column = "county_name string" if workflow == "COUNTY_NAMES" else "pop_total long"
        rows = [("01", c, v, name, dt.datetime(2021, 1, day)) for (day, name), values in self.given[workflow].items() for c, v in values.items()]
        return self.spark.createDataFrame([*rows, ("01", None, None, "a", None)], f"state_fips_code string, county_fips_code string, {column}, file_name string, fetched_at timestamp")


def test_history_has_a_period_for_each_change(spark):
    given = {
        "COUNTY_NAMES": {
            (1, "a"): {"001": "Alder", "003": "Birch"}, (2, "b"): {"001": "Alder", "003": None}, (3, "c"): {},
            (4, "d"): {"001": "Other"}, (4, "e"): {"001": "Alder"},  # of two files fetched together, e counts
        },
        "POPULATION_BY_RACE": {(2, "p"): {"001": 10, "005": 7}, (5, "q"): {"001": 10, "005": 8}},
    }
    got = census.county_history_periods_frame(Snapshots(spark, given)).orderBy("fips", "valid_from").collect()
    assert [(r.fips, r.valid_from.day, r.valid_to and r.valid_to.day, r.county_name, r.population) for r in got] == [
        ("01001", 1, 2, "Alder", None), ("01001", 2, 3, "Alder", 10), ("01001", 3, 4, None, 10), ("01001", 4, None, "Alder", 10),
        ("01003", 1, 2, "Birch", None),
        ("01005", 2, 5, None, 7), ("01005", 5, None, None, 8),
    ]


def test_matches_are_the_nearest_counties_with_care(spark):
    rng = random.Random(9)
    rows = [(f"{k:05}", rng.randrange(3), float(k), rng.randrange(1, 9), 0.5, rng.random(), 100 * rng.randrange(5), rng.random()) for k in range(80)]
    odd = [("90001", 0, 1.0, 0, 0.5, 0.5, 100, 0.5), ("90002", 2, 1.0, None, 0.5, 0.5, 100, 0.5), ("90003", 0, 1.0, 5, None, 0.5, 100, 0.5)]
    schema = "county_fips_code string, facilities long, deaths_per_100k double, population long, share_black double, share_hispanic double, median_income long, poverty_rate double"
    traits = {r[0]: [r[5], r[6], r[7], math.log(r[3])] for r in rows}  # share_black is the same everywhere
    scales = [(fmean(c), pstdev(c)) for c in zip(*traits.values())]
    scaled = {k: [(x - m) / s for x, (m, s) in zip(v, scales)] for k, v in traits.items()}
    frame = spark.createDataFrame(rows + odd, schema)
    got = {r.county_fips_code: r for r in profiles.matched_access_frame(frame).collect()}
    assert set(got) == {r[0] for r in rows if r[1] == 0}
    for code, row in got.items():
        distance, match = min((math.dist(scaled[code], scaled[r[0]]), r[0]) for r in rows if r[1])
        assert row.match_fips_code == match and math.isclose(row.distance, distance, abs_tol=1e-9)
        assert row.difference == float(code) - float(match)
    assert profiles.matched_access_frame(frame.where("facilities = 0")).count() == 0

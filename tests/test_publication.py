"""Published death counts: hidden ones cannot be worked out from what is shown.  All counts are made up for the test."""

import os

from countylake.plans.publication import publish_death_counts
from countylake.sinks.lake import Lake

SCHEMA = "fips_code long, non_hispanic_white long, non_hispanic_black long, hispanic long"


def test_hidden_counts_stay_hidden(spark, scratch):
    rows = [
        (1001, 5, 5, 0), (1003, 30, 6, None), (1005, 12, 40, 0), (1007, 12, None, 0),
        (2001, 3, 9, 10), (2003, 0, None, 10),
    ]
    lake = Lake(spark, os.path.join(scratch, "publication"))
    got = publish_death_counts(spark.createDataFrame(rows, SCHEMA), lake)
    found = {(r.fips, r.race_ethnicity): (r.deaths, r.status) for r in got.where("state_fips_code = '01'").collect()}
    assert found == {
        ("01001", "white"): (None, "small"), ("01003", "white"): (30, "shown"), ("01005", "white"): (None, "protecting"),
        ("01007", "white"): (12, "shown"), ("ALL", "white"): (59, "shown"),
        ("01001", "black"): (None, "small"), ("01003", "black"): (None, "small"), ("01005", "black"): (40, "shown"),
        ("01007", "black"): (None, "missing"), ("ALL", "black"): (51, "shown"),
        ("01001", "hispanic"): (0, "shown"), ("01003", "hispanic"): (None, "missing"), ("01005", "hispanic"): (0, "shown"),
        ("01007", "hispanic"): (0, "shown"), ("ALL", "hispanic"): (0, "shown"),
    }
    totals = {r.race_ethnicity: (r.deaths, r.status) for r in got.where("state_fips_code = '02' and fips = 'ALL'").collect()}
    assert totals == {"white": (None, "protecting"), "black": (None, "protecting"), "hispanic": (20, "shown")}
    assert lake.read("published_death_counts").count() == got.count() == 24
    assert publish_death_counts(spark.createDataFrame([], SCHEMA), lake).count() == 0

"""Models: held-out accuracy of the death forecast; consistency of the clusters."""

import os

from pyspark.sql import functions as F

from countylake.plans import models
from countylake.plans.accepted import ParsedFiles
from countylake.sources.tables import Tables


def test_forecast_beats_naive_and_mean_on_held_out_weeks(spark, sf001):
    t = Tables(spark, sf001)
    feats = models.forecast_features(t.death_counts, t.case_reports, ParsedFiles(t.landed_files)).where(
        F.col("label").isNotNull()
    ).cache()
    weeks = sorted(r[0] for r in feats.select("week").distinct().collect())
    cutoff = weeks[int(len(weeks) * 0.8)]
    train = feats.where(F.col("week") < cutoff)
    held_out = feats.where(F.col("week") >= cutoff)
    model = models.fit_forecast(train)
    mean = train.agg(F.avg("label")).first()[0]
    err = model.transform(held_out).agg(
        F.sqrt(F.avg((F.col("label") - F.greatest(F.col("prediction"), F.lit(0.0))) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("label") - F.col("prior_deaths")) ** 2)).alias("naive"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("mean"),
        F.count("*").alias("n"),
    ).first()
    feats.unpersist()
    assert err["n"] > 100
    assert err["model"] < err["naive"] and err["model"] < err["mean"]


def test_forecast_gives_one_non_negative_row_per_county(spark, sf001):
    out = models.forecast_weekly_deaths(spark, sf001)
    rows = out.collect()
    assert len(rows) == len({r["fips"] for r in rows}) > 0
    assert all(r["predicted_covid_deaths"] >= 0 for r in rows)


def test_clusters_are_consistent(spark, sf001):
    out = models.county_profile_clusters(spark, sf001)
    rows = out.collect()
    sizes = {}
    for r in rows:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)
    assert len(rows) == len({r["fips"] for r in rows})
    assert 1 < len(sizes) <= 6

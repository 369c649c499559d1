"""Outbreaks: hot counties that touch in the same or the next week, followed from start to end.

A county-week is hot if the county and its neighbours have significantly more new cases per
resident than the country (see ``plans.profiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir
from countylake.operators.graph import connected_components
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.profiles import county_week_cases, weekly_case_hotspots_frame
from countylake.sources.tables import Tables


def touching(hot: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``src, dst``: hot county-weeks whose counties are equal or adjacent, in the same or the next week.

    A county-week is named by its date and code, so names sort by week, then by code.
    """
    pairs = adjacency.select("fipscounty", "fipsneighbor").dropna()
    near = pairs.union(pairs.select("fipsneighbor", "fipscounty")).distinct().toDF("fips", "other")
    own = hot.select("fips", "week_start", "name", F.col("fips").alias("other"))
    around = own.union(hot.join(near, "fips").select("fips", "week_start", "name", "other"))
    weeks = F.explode(F.array("week_start", F.date_add("week_start", 7)))
    return around.select(F.col("name").alias("src"), F.col("other").alias("fips"), weeks.alias("week_start")).join(
        hot.select("fips", "week_start", F.col("name").alias("dst")), ["fips", "week_start"]
    ).where("src <> dst").select("src", "dst").distinct()


def outbreaks_of(hot: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Outbreaks of hot county-weeks, given as ``week_start, fips, new_cases``."""
    hot = hot.withColumn("name", F.concat_ws(" ", "week_start", "fips"))
    found = connected_components(touching(hot, adjacency), hot.select(F.col("name").alias("node")))
    members = hot.join(found.withColumnRenamed("node", "name"), "name")
    weekly = members.groupBy("component", "week_start").agg(F.count("*").alias("n"), F.sum("new_cases").alias("cases"))
    course = weekly.groupBy("component").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.sum("n").alias("county_weeks"),
        F.min(F.struct((-F.col("n")).alias("fewer"), "week_start")).alias("peak"),
        F.sum("cases").alias("new_cases"),
    )
    spread = members.groupBy("component").agg(F.countDistinct("fips").alias("counties"))
    return course.join(spread, "component").select(
        "first_week",
        F.substring_index("component", " ", -1).alias("first_fips"),
        "last_week",
        "counties",
        "county_weeks",
        F.col("peak.week_start").alias("peak_week"),
        (-F.col("peak.fewer")).alias("peak_counties"),
        "new_cases",
    )


def outbreak_episodes_frame(reports: DataFrame, adjacency: DataFrame, accepted: ParsedFiles) -> DataFrame:
    hot = weekly_case_hotspots_frame(reports, adjacency, accepted).where("spot = 'hot'").select("week_start", "fips")
    return outbreaks_of(hot.join(county_week_cases(reports), ["week_start", "fips"]).checkpoint(eager=True), adjacency)


def outbreak_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per outbreak: where and when it began, how far it spread, and how many cases it had."""
    checkpoint_dir(spark)
    t = Tables(spark, source_dir)
    return outbreak_episodes_frame(t.case_reports, t.adjacency_rows, LoadedFiles(spark, source_dir))

"""Comparisons across kinds of places: settlement type and facility access.

* ``case_growth_by_urban_rural`` -- weekly new cases per 100,000 residents by
  the urban-rural class of the county, to compare epidemic growth across
  settlement types.
* ``facility_access_by_state`` -- share of each state's residents living in a
  county with an urgent-care facility, or next to one.

Both combine the current tables of the other jobs with joins and aggregates;
every county-level side is keyed by a 5-digit code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.functions.fips import pad_fips
from countylake.operators.latest import latest_by
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.adjacency import clean_edges
from countylake.plans.cases import daily_new_cases_frame
from countylake.plans.census import county_population
from countylake.plans.deaths import current_weekly_deaths_frame
from countylake.plans.facilities import facility_counts
from countylake.sources.tables import Tables


def county_urban_rural(deaths: DataFrame) -> DataFrame:
    """``fips, urban_rural_code`` from each county's latest weekly row."""
    current = current_weekly_deaths_frame(deaths).where(F.col("fips_code") != 99999)
    return latest_by(
        current.withColumn("fips", pad_fips("fips_code")),
        ["fips"],
        ["start_week", "data_as_of"],
        ["urban_rural_code"],
    )


def case_growth_by_urban_rural_frame(
    reports: DataFrame, deaths: DataFrame, accepted: ParsedFiles
) -> DataFrame:
    daily = daily_new_cases_frame(reports).where(
        F.col("fips").isNotNull() & F.col("new_cases").isNotNull()
    )
    weekly = daily.groupBy(
        pad_fips("fips").alias("fips"),
        F.date_sub("date", (F.dayofweek("date") - 1).cast("int")).alias("week_start"),
    ).agg(F.sum("new_cases").alias("new_cases"))
    counties = county_urban_rural(deaths).join(
        county_population(accepted).where(F.col("population") > 0), "fips"
    )
    joined = weekly.join(counties, "fips")
    return joined.groupBy("urban_rural_code", "week_start").agg(
        F.countDistinct("fips").alias("counties"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("population").alias("population"),
    ).select(
        "urban_rural_code",
        "week_start",
        "counties",
        "new_cases",
        "population",
        (F.col("new_cases") * F.lit(100000.0) / F.col("population")).alias("new_cases_per_100k"),
    )


def facility_access_by_state_frame(
    rows: DataFrame, facilities: DataFrame, shapes: DataFrame, accepted: ParsedFiles
) -> DataFrame:
    has = facility_counts(facilities).select("county_fips_code", F.lit(True).alias("_own"))
    near = (
        clean_edges(rows)
        .join(has.withColumnRenamed("county_fips_code", "dst"), "dst")
        .select(F.col("src").alias("county_fips_code"))
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    population = county_population(accepted).withColumnRenamed("fips", "county_fips_code")
    counties = (
        shapes.select("county_fips_code", "state_fips_code")
        .join(population, "county_fips_code", "left")
        .join(has, "county_fips_code", "left")
        .join(near, "county_fips_code", "left")
    )
    own = F.coalesce(F.col("_own"), F.lit(False))
    reach = own | F.coalesce(F.col("_near"), F.lit(False))
    pop = F.coalesce(F.col("population"), F.lit(0))
    sums = counties.groupBy("state_fips_code").agg(
        F.count("*").alias("counties"),
        F.sum(pop).alias("population"),
        F.sum(F.when(own, pop).otherwise(0)).alias("population_with_facility"),
        F.sum(F.when(reach, pop).otherwise(0)).alias("population_with_or_next_to_facility"),
    )
    return sums.select(
        "state_fips_code",
        "counties",
        "population",
        "population_with_facility",
        "population_with_or_next_to_facility",
        F.when(F.col("population") > 0, F.col("population_with_facility") / F.col("population")).alias(
            "share_with_facility"
        ),
        F.when(
            F.col("population") > 0, F.col("population_with_or_next_to_facility") / F.col("population")
        ).alias("share_with_or_next_to_facility"),
    )


def case_growth_by_urban_rural(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return case_growth_by_urban_rural_frame(t.case_reports, t.death_counts, LoadedFiles(spark, source_dir))


def facility_access_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return facility_access_by_state_frame(
        t.adjacency_rows, t.care_facilities, t.county_shapes, LoadedFiles(spark, source_dir)
    )

"""Counties side by side: the wide profile table, death rates by group, case hotspots.

* ``county_health_profile`` -- population, income, care, cases and deaths of every
  county in one row, stored as the table that dashboards read.
* ``covid_death_disparities`` -- COVID death rates of three racial and ethnic groups,
  per state and overall, each against the rate of white residents.
* ``weekly_case_hotspots`` -- counties whose neighbourhood has significantly more or
  fewer new cases per resident than the country in that week.

County sides are reduced to one row per code before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from countylake.config import parallelism
from countylake.functions.fips import pad_fips
from countylake.operators.latest import latest_by
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.adjacency import clean_edges
from countylake.plans.cases import SERIES, current_counts, weekly_new_cases
from countylake.plans.census import (
    county_population,
    current_population_frame,
    income_by_year,
    primary_care_latest_frame,
)
from countylake.plans.deaths import current_weekly_deaths_frame
from countylake.plans.facilities import facility_counts
from countylake.plans.loads import COVID_DEATH_COLUMNS
from countylake.sinks.lake import lake_for
from countylake.sources.tables import Tables

PROFILE_TABLE = "county_health_profile"
PROFILE_SCHEMA = StructType([
    StructField("county_fips_code", StringType(), nullable=False),
    StructField("lsad_name", StringType(), nullable=False),
    StructField("population", LongType()),
    StructField("share_black", DoubleType()),
    StructField("share_hispanic", DoubleType()),
    StructField("income_year", LongType()),
    StructField("median_income", LongType()),
    StructField("poverty_rate", DoubleType()),
    StructField("residents_per_physician", LongType()),
    StructField("facilities", LongType()),
    StructField("cases", LongType()),
    StructField("covid_deaths", LongType()),
    StructField("cases_per_100k", DoubleType()),
    StructField("deaths_per_100k", DoubleType()),
])

#: Groups whose deaths are compared: name, deaths column, population column.
DEATH_GROUPS = (
    ("white", "non_hispanic_white", "pop_whi_only_nonhis"),
    ("black", "non_hispanic_black", "pop_bla_only_nonhis"),
    ("hispanic", "hispanic", "pop_his_or_lat"),
)
ALL_STATES = "ALL"

#: A z-score this far from 0 has a probability of 5 per cent if cases are spread by chance.
SIGNIFICANT = 1.96


def _share(part: Column, population: Column) -> Column:
    return F.when(population > 0, part / population)


def _per_100k(count: Column, population: Column) -> Column:
    return _share(count * F.lit(100000.0), population)


def county_health_profile_frame(
    shapes: DataFrame,
    accepted: ParsedFiles,
    sheet_rows: DataFrame,
    facilities: DataFrame,
    reports: DataFrame,
    deaths: DataFrame,
) -> DataFrame:
    """One row per county boundary; what a source does not know is null."""
    key = "county_fips_code"
    population = current_population_frame(accepted).select(
        F.col("fips").alias(key),
        F.col("pop_total").alias("population"),
        _share(F.col("pop_bla_only_nonhis"), F.col("pop_total")).alias("share_black"),
        _share(F.col("pop_his_or_lat"), F.col("pop_total")).alias("share_hispanic"),
    )
    income = latest_by(
        income_by_year(accepted), ["GEOID"], ["YEAR"], ["YEAR", "SAEMHI_PT", "SAEPOVRTALL_PT"]
    ).select(
        F.col("GEOID").alias(key),
        F.col("YEAR").alias("income_year"),
        F.col("SAEMHI_PT").alias("median_income"),
        F.col("SAEPOVRTALL_PT").alias("poverty_rate"),
    )
    last_reports = current_counts(reports.where("fips is not null")).groupBy(*SERIES).agg(
        F.max(F.struct("date", "cases")).alias("last")
    )
    cases = last_reports.groupBy(pad_fips("fips").alias(key)).agg(F.sum("last.cases").alias("cases"))
    covid = current_weekly_deaths_frame(deaths).groupBy(pad_fips("fips_code").alias(key)).agg(
        F.sum("covid_19_deaths").alias("covid_deaths")
    )
    care = primary_care_latest_frame(sheet_rows).select(key, "residents_per_physician")
    wide = shapes.select(key, "lsad_name")
    for side in (population, income, care, facility_counts(facilities), cases, covid):
        wide = wide.join(side, key, "left")
    return (
        wide.fillna(0, ["facilities", "covid_deaths"])
        .withColumn("cases_per_100k", _per_100k(F.col("cases"), F.col("population")))
        .withColumn("deaths_per_100k", _per_100k(F.col("covid_deaths"), F.col("population")))
        .select(*PROFILE_SCHEMA.names)
    )


def covid_death_disparities_frame(accepted: ParsedFiles) -> DataFrame:
    """Rates from the newest complete deaths file that has data rows."""
    every = accepted.rows("CDC_COVID_DEATHS")
    file = F.struct("fetched_at", "file_name")
    rows = every.join(every.agg(F.max(file).alias("newest")), file == F.col("newest"), "left_semi")
    counted = rows.select(*[name for name, _ in COVID_DEATH_COLUMNS]).distinct()
    for _, deaths, _ in DEATH_GROUPS:
        counted = counted.where(F.col(deaths).isNotNull())
    counties = (
        counted.groupBy(pad_fips("fips_code").alias("fips"))
        .agg(*[F.sum(deaths).alias(deaths) for _, deaths, _ in DEATH_GROUPS])
        .join(current_population_frame(accepted), "fips")
    )
    groups = F.array(*[
        F.struct(F.lit(name).alias("race_ethnicity"), F.col(deaths).alias("deaths"), F.col(people).alias("population"))
        for name, deaths, people in DEATH_GROUPS
    ])
    sums = (
        counties.select(F.substring("fips", 1, 2).alias("state"), F.inline(groups))
        .select(F.explode(F.array("state", F.lit(ALL_STATES))).alias("state_fips_code"), "race_ethnicity", "deaths", "population")
        .groupBy("state_fips_code", "race_ethnicity")
        .agg(F.count("*").alias("counties"), F.sum("deaths").alias("deaths"), F.sum("population").alias("population"))
        .withColumn("deaths_per_100k", _per_100k(F.col("deaths"), F.col("population")))
    )
    # three rows in each window
    white = F.max(F.when(F.col("race_ethnicity") == "white", F.col("deaths_per_100k"))).over(
        Window.partitionBy("state_fips_code")
    )
    return sums.withColumn("ratio_to_white", F.when(white != 0, F.col("deaths_per_100k") / white))


def county_week_cases(reports: DataFrame) -> DataFrame:
    """``week_start, fips, new_cases``: new cases of every county code and week."""
    return weekly_new_cases(reports).groupBy("week_start", pad_fips("fips").alias("fips")).agg(
        F.sum("weekly_new_cases").alias("new_cases")
    )


def weekly_case_hotspots_frame(reports: DataFrame, adjacency: DataFrame, accepted: ParsedFiles) -> DataFrame:
    """The Getis-Ord Gi* statistic of every county and week that has a case rate."""
    values = (
        county_week_cases(reports)
        .join(county_population(accepted).where("population > 0"), "fips")
        .select("week_start", "fips", _per_100k(F.col("new_cases"), F.col("population")).alias("x"))
    )
    country = values.groupBy("week_start").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("m"),
        # equal values deviate by exactly 0, whatever rounding makes of their mean
        F.when(F.min("x") == F.max("x"), 0.0).otherwise(F.stddev_pop("x")).alias("s"),
    )
    around = (
        clean_edges(adjacency)
        .join(values.withColumnRenamed("fips", "dst"), "dst")
        .groupBy("week_start", F.col("src").alias("fips"))
        .agg(F.count("*").alias("others"), F.sum("x").alias("others_sum"))
    )
    n, k = F.col("n"), F.col("neighborhood")
    divisor = F.col("s") * F.sqrt(F.when(n > 1, (n * k - k * k) / (n - 1)))
    z = F.when(divisor != 0, (F.col("t") - k * F.col("m")) / divisor)
    return (
        values.join(around, ["week_start", "fips"], "left")
        .join(country, "week_start")
        .withColumn("neighborhood", 1 + F.coalesce("others", F.lit(0)))
        .withColumn("t", F.col("x") + F.coalesce("others_sum", F.lit(0.0)))
        .withColumn("z_score", z)
        .select(
            "week_start",
            "fips",
            F.col("x").alias("new_cases_per_100k"),
            "neighborhood",
            "z_score",
            F.when(F.col("z_score") >= SIGNIFICANT, "hot")
            .when(F.col("z_score") <= -SIGNIFICANT, "cold")
            .otherwise("none")
            .alias("spot"),
        )
    )


def matched_access_frame(profile: DataFrame) -> DataFrame:
    """Each county without urgent care beside the most similar one that has it.

    County codes have five digits, so all counties with a facility fit into one list.
    """
    traits = ["share_black", "share_hispanic", "median_income", "poverty_rate", "log_population"]
    given = profile.where("population > 0").withColumn("log_population", F.log("population")).dropna(subset=traits)
    spread = given.agg(*[
        F.struct(F.avg(c).alias("mean"), F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias("deviation")).alias(c) for c in traits
    ])
    scales = spread.select(F.struct(*traits)).scalar()
    # a trait that is the same everywhere has no deviation, and tells no counties apart
    scaled = given.withColumn("scales", scales).select(
        "county_fips_code", "facilities", "deaths_per_100k",
        F.array(*[F.coalesce((F.col(c) - F.col(f"scales.{c}.mean")) / F.col(f"scales.{c}.deviation"), F.lit(0.0)) for c in traits]).alias("traits"),
    )
    served = scaled.where("facilities > 0").agg(F.collect_list(F.struct("county_fips_code", "traits", "deaths_per_100k"))).scalar()

    def compared(other):
        squares = F.zip_with("traits", other["traits"], lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
        return F.struct(distance.alias("distance"), other["county_fips_code"].alias("code"), other["deaths_per_100k"].alias("rate"))

    # few rows with much to compute each: every core gets a share
    seeking = scaled.where("facilities = 0").repartition(parallelism(profile.sparkSession), "county_fips_code")
    matched = seeking.withColumn("served", served).withColumn("match", F.array_min(F.transform("served", compared)))
    return matched.where("match is not null").select(
        "county_fips_code",
        F.col("match.code").alias("match_fips_code"),
        "match.distance",
        "deaths_per_100k",
        F.col("match.rate").alias("match_deaths_per_100k"),
        (F.col("deaths_per_100k") - F.col("match.rate")).alias("difference"),
    )


# ---------------------------------------------------------------------------
# jobs


def county_health_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored profile table; a missing code or name stops the write."""
    t = Tables(spark, source_dir)
    profile = county_health_profile_frame(
        t.county_shapes, LoadedFiles(spark, source_dir), t.care_sheet_rows, t.care_facilities, t.case_reports, t.death_counts
    )
    return lake_for(spark, source_dir).overwrite(profile, PROFILE_TABLE, declared=PROFILE_SCHEMA)


def matched_access_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """COVID death rates without and with urgent care nearby, between counties of like population."""
    return matched_access_frame(county_health_profile(spark, source_dir))


def covid_death_disparities(spark: SparkSession, source_dir: str) -> DataFrame:
    return covid_death_disparities_frame(LoadedFiles(spark, source_dir))


def weekly_case_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return weekly_case_hotspots_frame(t.case_reports, t.adjacency_rows, LoadedFiles(spark, source_dir))

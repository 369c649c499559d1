"""Models over county tables, fitted with Spark ML on the cluster.

* ``forecast_weekly_deaths`` -- next week's COVID deaths per county from its
  recent weekly deaths, its case trend and its demographics (linear model).
* ``county_profile_clusters`` -- k-means groups of counties with a similar
  demographic mix, income and poverty rate.

Features are built with DataFrame joins and windows; ``VectorAssembler`` and
the estimators run distributed, and only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir
from countylake.functions.fips import pad_fips
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.cases import daily_new_cases_frame
from countylake.plans.census import current_population_frame, latest_income
from countylake.plans.deaths import current_weekly_deaths_frame
from countylake.sources.tables import Tables

# A suppressed weekly count is between 1 and 9; the midpoint stands in for it.
SUPPRESSED_STAND_IN = 5.0
FORECAST_FEATURES = (
    "prior_deaths",
    "has_prior",
    "cases_per_100k_1",
    "cases_per_100k_2",
    "poverty_rate",
    "share_whi",
)


def _sunday_week(d):
    """The Sunday that starts the (epidemiological) week of a date."""
    return F.date_sub(d, (F.dayofweek(d) - 1).cast("int"))


def _weekly_case_rates(reports: DataFrame, population: DataFrame) -> DataFrame:
    """New cases per 100,000 per county and Sunday-based week, from the daily series."""
    cases = (
        daily_new_cases_frame(reports)
        .where(F.col("fips").isNotNull() & F.col("new_cases").isNotNull())
        .groupBy(pad_fips("fips").alias("fips"), _sunday_week(F.col("date")).alias("week"))
        .agg(F.sum("new_cases").alias("week_cases"))
    )
    return cases.join(population.select("fips", "population"), "fips").select(
        "fips", "week", (F.col("week_cases") * F.lit(100000.0) / F.col("population")).alias("rate")
    )


def forecast_features(deaths: DataFrame, reports: DataFrame, accepted: ParsedFiles) -> DataFrame:
    """One row per county and target week: what was known before that week.

    Rows for reported weeks carry the reported deaths as ``label`` (training);
    each county also gets a row for the week after its last report, with a null
    label (the forecast).  Case rates come from the dense daily series; the
    prior death count is the latest earlier report, whatever the gap.
    """
    weekly = (
        current_weekly_deaths_frame(deaths)
        .where(F.col("fips_code") != 99999)
        .select(
            pad_fips("fips_code").alias("fips"),
            F.col("start_week").alias("week"),
            F.coalesce(F.col("covid_19_deaths").cast("double"), F.lit(SUPPRESSED_STAND_IN)).alias("deaths"),
        )
    )
    w = Window.partitionBy("fips").orderBy("week")
    reported = weekly.select(
        "fips",
        "week",
        F.col("deaths").alias("label"),
        F.lag("deaths").over(w).alias("prior_deaths"),
        F.row_number().over(Window.partitionBy("fips").orderBy(F.col("week").desc())).alias("_recent"),
    )
    upcoming = reported.where(F.col("_recent") == 1).select(
        "fips",
        F.date_add("week", 7).alias("week"),
        F.lit(None).cast("double").alias("label"),
        F.col("label").alias("prior_deaths"),
    )
    targets = reported.drop("_recent").unionByName(upcoming)
    population = current_population_frame(accepted).where(F.col("pop_total") > 0).select(
        "fips",
        F.col("pop_total").alias("population"),
        (F.col("pop_whi_only_nonhis") / F.col("pop_total")).alias("share_whi"),
    )
    income = latest_income(accepted).select(
        F.col("GEOID").alias("fips"), F.col("SAEPOVRTALL_PT").alias("poverty_rate")
    )
    rates = _weekly_case_rates(reports, population)
    one_back = rates.select("fips", F.date_add("week", 7).alias("week"), F.col("rate").alias("cases_per_100k_1"))
    two_back = rates.select("fips", F.date_add("week", 14).alias("week"), F.col("rate").alias("cases_per_100k_2"))
    return (
        targets.join(population, "fips")
        .join(income, "fips", "left")
        .join(one_back, ["fips", "week"], "left")
        .join(two_back, ["fips", "week"], "left")
        .select(
            "fips",
            "week",
            "label",
            F.coalesce(F.col("prior_deaths"), F.lit(0.0)).alias("prior_deaths"),
            F.col("prior_deaths").isNotNull().cast("double").alias("has_prior"),
            F.coalesce(F.col("cases_per_100k_1"), F.lit(0.0)).alias("cases_per_100k_1"),
            F.coalesce(F.col("cases_per_100k_2"), F.lit(0.0)).alias("cases_per_100k_2"),
            F.coalesce(F.col("poverty_rate"), F.lit(0.0)).alias("poverty_rate"),
            "share_whi",
        )
    )


def fit_forecast(train: DataFrame):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def forecast_weekly_deaths_frame(deaths: DataFrame, reports: DataFrame, accepted: ParsedFiles) -> DataFrame:
    checkpoint_dir(deaths.sparkSession)
    # the features feed both the fit and the forecast: computed once
    features = forecast_features(deaths, reports, accepted).checkpoint(eager=True)
    model = fit_forecast(features.where(F.col("label").isNotNull()))
    summary = model.stages[-1].summary
    upcoming = features.where(F.col("label").isNull())
    return model.transform(upcoming).select(
        "fips",
        F.col("week").alias("forecast_week_start"),
        F.col("prior_deaths").alias("last_week_deaths"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_covid_deaths"),
        F.lit(float(summary.rootMeanSquaredError)).alias("train_rmse"),
        F.lit(float(summary.r2)).alias("train_r2"),
    )


CLUSTER_FEATURES = (
    "share_his_or_lat",
    "share_whi",
    "share_bla",
    "share_asi",
    "share_other",
    "median_income",
    "poverty_rate",
)


def county_profiles(accepted: ParsedFiles) -> DataFrame:
    pop = current_population_frame(accepted).where(F.col("pop_total") > 0)
    income = latest_income(accepted).select(
        F.col("GEOID").alias("fips"),
        F.col("SAEMHI_PT").cast("double").alias("median_income"),
        F.col("SAEPOVRTALL_PT").alias("poverty_rate"),
    )
    shares = pop.select(
        "fips",
        (F.col("pop_his_or_lat") / F.col("pop_total")).alias("share_his_or_lat"),
        (F.col("pop_whi_only_nonhis") / F.col("pop_total")).alias("share_whi"),
        (F.col("pop_bla_only_nonhis") / F.col("pop_total")).alias("share_bla"),
        (F.col("pop_asi_only_nonhis") / F.col("pop_total")).alias("share_asi"),
        (F.col("pop_other") / F.col("pop_total")).alias("share_other"),
    )
    return shares.join(income, "fips").dropna(subset=list(CLUSTER_FEATURES))


def county_profile_clusters_frame(accepted: ParsedFiles, k: int = 6, seed: int = 7) -> DataFrame:
    profiles = county_profiles(accepted)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    assigned = model.transform(profiles).select("fips", F.col("cluster").cast("int"), *CLUSTER_FEATURES)
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return assigned.join(sizes, "cluster").select("fips", "cluster", "cluster_size", *CLUSTER_FEATURES)


def forecast_weekly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return forecast_weekly_deaths_frame(t.death_counts, t.case_reports, LoadedFiles(spark, source_dir))


def county_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_profile_clusters_frame(LoadedFiles(spark, source_dir))

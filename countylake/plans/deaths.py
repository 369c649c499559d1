"""Weekly county death counts: current rows, state totals, rates and checks.

The death-count source repeats rows and re-issues weeks.  The *current* row of
a county and week is the one with the latest ``data_as_of``; ties go to the
greatest total deaths, then the greatest COVID deaths (a suppressed, null value
lowest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.functions.fips import pad_fips
from countylake.operators.latest import latest_by
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.cases import CURRENT_SERIES_SQL, current_counts
from countylake.plans.census import county_population, latest_income
from countylake.sources.tables import Tables

DEATH_COLUMNS = (
    "data_as_of",
    "start_week",
    "end_week",
    "state",
    "county_name",
    "fips_code",
    "urban_rural_code",
    "covid_19_deaths",
    "total_deaths",
    "footnote",
)


def _winner_order() -> list[Column]:
    return [
        F.col("data_as_of"),
        F.col("total_deaths"),
        F.col("covid_19_deaths").isNotNull(),
        F.col("covid_19_deaths"),
    ]


def unique_weekly_deaths(deaths: DataFrame) -> DataFrame:
    """One row per (fips_code, start_week), with ``copies`` of that key."""
    keep = [c for c in DEATH_COLUMNS if c not in ("fips_code", "start_week")]
    order = _winner_order()
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in keep]
    return (
        deaths.groupBy("fips_code", "start_week")
        .agg(F.max(F.struct(*fields)).alias("_w"), F.count("*").alias("copies"))
        .select(
            *[F.col(c) if c in ("fips_code", "start_week") else F.col(f"_w.{c}").alias(c) for c in DEATH_COLUMNS],
            "copies",
        )
    )


def current_weekly_deaths_frame(deaths: DataFrame) -> DataFrame:
    return unique_weekly_deaths(deaths.where(F.col("fips_code").isNotNull()))


def state_weekly_deaths_frame(deaths: DataFrame) -> DataFrame:
    current = current_weekly_deaths_frame(deaths).where(F.col("fips_code") != 99999)
    sums = current.groupBy("state", "start_week").agg(
        F.count("*").alias("counties"),
        F.coalesce(F.sum("covid_19_deaths"), F.lit(0)).alias("covid_19_deaths"),
        F.count(F.when(F.col("covid_19_deaths").isNull(), 1)).alias("suppressed"),
        F.sum("total_deaths").alias("total_deaths"),
    )
    return sums.select(
        "state",
        "start_week",
        "counties",
        "covid_19_deaths",
        "suppressed",
        (F.col("suppressed") / F.col("counties")).alias("suppressed_share"),
        "total_deaths",
    )


def _per_100k(count: Column, population: Column) -> Column:
    return count * F.lit(100000.0) / population


def deaths_per_100k_frame(deaths: DataFrame, accepted: ParsedFiles) -> DataFrame:
    weekly = unique_weekly_deaths(deaths).withColumn("fips", pad_fips("fips_code"))
    population = county_population(accepted).where(F.col("population") > 0)
    return weekly.join(population, "fips").select(
        "fips",
        "start_week",
        "population",
        "covid_19_deaths",
        "total_deaths",
        _per_100k(F.col("covid_19_deaths"), F.col("population")).alias("covid_per_100k"),
        _per_100k(F.col("total_deaths"), F.col("population")).alias("all_cause_per_100k"),
    )


def poverty_vs_covid_deaths_frame(deaths: DataFrame, accepted: ParsedFiles) -> DataFrame:
    weekly = unique_weekly_deaths(deaths).withColumn("fips", pad_fips("fips_code"))
    per_county = weekly.where(F.col("fips").isNotNull()).groupBy("fips").agg(
        F.coalesce(F.sum("covid_19_deaths"), F.lit(0)).alias("covid_deaths"),
        F.count(F.when(F.col("covid_19_deaths").isNull(), 1)).alias("suppressed_weeks"),
    )
    population = county_population(accepted).where(F.col("population") > 0)
    income = latest_income(accepted).select(
        F.col("GEOID").alias("fips"),
        F.col("YEAR").alias("income_year"),
        F.col("SAEPOVRTALL_PT").alias("poverty_rate"),
        F.col("SAEMHI_PT").alias("median_income"),
    )
    joined = population.join(income, "fips").join(per_county, "fips", "left")
    covid = F.coalesce(F.col("covid_deaths"), F.lit(0))
    return joined.select(
        "fips",
        "population",
        "income_year",
        "poverty_rate",
        "median_income",
        covid.alias("covid_deaths"),
        F.coalesce(F.col("suppressed_weeks"), F.lit(0)).alias("suppressed_weeks"),
        _per_100k(covid, F.col("population")).alias("covid_per_100k"),
    )


def reconcile_weekly_deaths_frame(deaths: DataFrame, reports: DataFrame) -> DataFrame:
    weekly = current_weekly_deaths_frame(deaths)
    daily = (
        current_counts(reports)
        .where(F.col("fips").isNotNull())
        .groupBy("fips", "date")
        .agg(
            F.when(F.count("deaths") == F.count("*"), F.sum("deaths")).alias("deaths"),
        )
    )
    codes = daily.select(F.col("fips").alias("fips_code")).distinct()
    at_end = daily.select(
        F.col("fips").alias("fips_code"),
        F.col("date").alias("end_week"),
        F.col("deaths").alias("_end"),
    )
    before_start = daily.select(
        F.col("fips").alias("fips_code"),
        F.date_add("date", 1).alias("start_week"),
        F.col("deaths").alias("_start"),
    )
    matched = (
        weekly.join(codes, "fips_code", "left_semi")
        .join(at_end, ["fips_code", "end_week"], "left")
        .join(before_start, ["fips_code", "start_week"], "left")
    )
    series_deaths = F.col("_end") - F.col("_start")
    return matched.select(
        "fips_code",
        "start_week",
        F.col("covid_19_deaths").alias("reported"),
        series_deaths.alias("series_deaths"),
        (series_deaths - F.col("covid_19_deaths")).alias("difference"),
    )


def death_rate_regression_frame(deaths: DataFrame, accepted: ParsedFiles) -> DataFrame:
    """Least squares of deaths per 100k on poverty rate and income (thousands).

    The fit is closed form on centred sums, all computed by one aggregate, so
    the data never leaves the executors; the driver only sees the plan.
    """
    data = poverty_vs_covid_deaths_frame(deaths, accepted).where(
        F.col("covid_per_100k").isNotNull()
        & F.col("poverty_rate").isNotNull()
        & F.col("median_income").isNotNull()
    ).select(
        F.col("covid_per_100k").alias("y"),
        F.col("poverty_rate").cast("double").alias("x1"),
        (F.col("median_income") / F.lit(1000.0)).alias("x2"),
    )
    s = data.agg(
        F.count("*").alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("c11"),
        F.covar_pop("x2", "x2").alias("c22"),
        F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"),
        F.var_pop("y").alias("cyy"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    scale = F.col("c11") * F.col("c22")
    solvable = (F.col("n") >= 3) & (F.abs(det) > F.lit(1e-12) * scale) & (scale > 0)
    b1 = F.when(solvable, (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det)
    b2 = F.when(solvable, (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det)
    b0 = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    ss_res = F.col("cyy") - b1 * F.col("c1y") - b2 * F.col("c2y")
    r2 = F.when(F.col("cyy") > 0, F.lit(1.0) - ss_res / F.col("cyy"))
    fit = s.select("n", b0.alias("b0"), b1.alias("b1"), b2.alias("b2"), r2.alias("r2"))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("coefficient")),
        F.struct(F.lit("poverty_rate").alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit("median_income_k").alias("term"), F.col("b2").alias("coefficient")),
    )
    return fit.select(F.inline(terms), "n", F.when(F.col("b1").isNotNull(), F.col("r2")).alias("r2"))


# ---------------------------------------------------------------------------
# jobs


def current_weekly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_weekly_deaths_frame(Tables(spark, source_dir).death_counts)


def state_weekly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_weekly_deaths_frame(Tables(spark, source_dir).death_counts)


def deaths_per_100k(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return deaths_per_100k_frame(t.death_counts, LoadedFiles(spark, source_dir))


def poverty_vs_covid_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return poverty_vs_covid_deaths_frame(t.death_counts, LoadedFiles(spark, source_dir))


def reconcile_weekly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reconcile_weekly_deaths_frame(t.death_counts, t.case_reports)


def death_rate_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return death_rate_regression_frame(t.death_counts, LoadedFiles(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``death_counts``.

UNIQUE_WEEKLY_DEATHS_SQL = """
SELECT data_as_of, start_week, end_week, state, county_name, fips_code, urban_rural_code,
       covid_19_deaths, total_deaths, footnote, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY fips_code, start_week) AS copies,
         row_number() OVER (PARTITION BY fips_code, start_week
           ORDER BY data_as_of DESC, total_deaths DESC NULLS LAST, covid_19_deaths DESC NULLS LAST,
                    end_week DESC NULLS LAST, state DESC NULLS LAST, county_name DESC NULLS LAST,
                    urban_rural_code DESC NULLS LAST, footnote DESC NULLS LAST) AS rn
  FROM death_counts WHERE fips_code IS NOT NULL)
WHERE rn = 1
"""

STATE_WEEKLY_DEATHS_SQL = f"""
WITH cur AS ({UNIQUE_WEEKLY_DEATHS_SQL})
SELECT state, start_week, count(*) AS counties,
       CAST(coalesce(sum(covid_19_deaths), 0) AS BIGINT) AS covid_19_deaths,
       count(*) FILTER (WHERE covid_19_deaths IS NULL) AS suppressed,
       count(*) FILTER (WHERE covid_19_deaths IS NULL) / count(*) AS suppressed_share,
       CAST(sum(total_deaths) AS BIGINT) AS total_deaths
FROM cur WHERE fips_code <> 99999
GROUP BY state, start_week
"""

RECONCILE_WEEKLY_DEATHS_SQL = f"""
WITH weekly AS ({UNIQUE_WEEKLY_DEATHS_SQL}),
cur AS ({CURRENT_SERIES_SQL}),
daily AS (
  SELECT fips, date,
         CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS deaths
  FROM cur WHERE fips IS NOT NULL GROUP BY fips, date)
SELECT w.fips_code, w.start_week, w.covid_19_deaths AS reported,
       CAST(e.deaths - s.deaths AS BIGINT) AS series_deaths,
       CAST(e.deaths - s.deaths - w.covid_19_deaths AS BIGINT) AS difference
FROM weekly w
LEFT JOIN daily e ON e.fips = w.fips_code AND e.date = w.end_week
LEFT JOIN daily s ON s.fips = w.fips_code AND s.date = w.start_week - INTERVAL 1 DAY
WHERE w.fips_code IN (SELECT fips FROM daily)
"""

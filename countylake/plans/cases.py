"""Daily county case series: merging landed reports and the trends built on them.

Every landed daily-cases file repeats recent days, often with revised values,
and a few rows are late.  The *current series* keeps, for each series (state,
county, code; a null code is its own key) and date, the row landed last; among
rows landed together the greatest cases, then the greatest deaths (null
lowest), then the greatest file name.

The winner is one ``max`` over a struct whose field order is the tie-break
order.  It is a declarative aggregate, so Spark combines map-side before the
shuffle and a busy county never lands whole on one task.  The trend jobs then
use windows partitioned by series and ordered by date; a series holds one row
per day, so window partitions stay small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylake.functions.timeparts import day_number, utc_date, utc_text, week_start
from countylake.config import checkpoint_dir
from countylake.operators.latest import latest_by
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import Tables

SERIES = ("state", "county", "fips")
VALUE_COLUMNS = (
    "cases",
    "deaths",
    "confirmed_cases",
    "confirmed_deaths",
    "probable_cases",
    "probable_deaths",
)


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def _days_window(start: int, end: int) -> Window:
    return Window.partitionBy(*SERIES).orderBy(day_number(F.col("date"))).rangeBetween(start, end)


def latest_row_key() -> Column:
    """Struct whose ordering is the 'landed last wins' order of report rows."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("cases").alias("cases"),
        F.col("deaths").isNotNull().alias("has_deaths"),
        F.col("deaths").alias("deaths"),
        F.col("source_file").alias("source_file"),
        *[F.col(c).alias(c) for c in VALUE_COLUMNS if c not in ("cases", "deaths")],
    )


def current_series(reports: DataFrame) -> DataFrame:
    """One row per series and date: the report row landed last.

    The aggregate combines repeated reports before they are shuffled, and its
    keys spread over series and dates, so the number of counties does not limit
    how many tasks share the raw rows.  Windows that follow shuffle one row per county and day.
    """
    best = (
        reports.groupBy(*SERIES, "date")
        .agg(F.max(latest_row_key()).alias("w"))
    )
    return best.select(
        *SERIES,
        "date",
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("w.source_file").alias("source_file"),
        F.col("w.landed_at").alias("landed_at"),
    )


def current_counts(reports: DataFrame) -> DataFrame:
    """Cases and deaths of the current series, for jobs that need no other column.

    Rows that are equal in landing time, cases and deaths need no further tie-break here.  The aggregate sorts
    each task's reports.  They are dealt out by county and day first, so a task's share has the size of a shuffle
    partition; the tasks that read files would sort as much as a file split holds.
    """
    order = F.struct("landed_at", "cases", F.col("deaths").isNotNull().alias("has_deaths"), "deaths")
    dealt = reports.select(*SERIES, "date", order.alias("report")).repartition(*SERIES, "date")
    best = dealt.groupBy(*SERIES, "date").agg(F.max("report").alias("w"))
    return best.select(*SERIES, "date", "w.cases", "w.deaths")


def with_new_cases(series: DataFrame) -> DataFrame:
    w = _series_window()
    return (
        series.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("previous_cases", F.lag("cases").over(w))
        .withColumn("previous_deaths", F.lag("deaths").over(w))
        .withColumn("new_cases", F.col("cases") - F.col("previous_cases"))
        .withColumn("new_deaths", F.col("deaths") - F.col("previous_deaths"))
    )


def daily_new_cases_frame(reports: DataFrame) -> DataFrame:
    return with_new_cases(current_counts(reports)).select(
        *SERIES, "date", "prev_date", "cases", "new_cases", "new_deaths"
    )


def rolling_7day_frame(reports: DataFrame) -> DataFrame:
    daily = daily_new_cases_frame(reports)
    w = _days_window(-6, 0)
    total = F.coalesce(F.sum("new_cases").over(w), F.lit(0)).cast("bigint")
    return daily.select(
        *SERIES,
        "date",
        total.alias("new_cases_7d"),
        (total / F.lit(7.0)).alias("avg_new_cases_7d"),
        F.count("new_cases").over(w).cast("int").alias("days_in_window"),
    )


def state_daily_totals_frame(reports: DataFrame) -> DataFrame:
    return (
        current_counts(reports)
        .groupBy("state", "date")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.count("*").alias("series_reporting"),
        )
    )


def cumulative_regressions_frame(reports: DataFrame) -> DataFrame:
    return (
        with_new_cases(current_counts(reports))
        .where(F.col("prev_date").isNotNull() & (F.col("cases") < F.col("previous_cases")))
        .select(
            *SERIES,
            "date",
            "prev_date",
            "previous_cases",
            "cases",
            (F.col("previous_cases") - F.col("cases")).alias("drop"),
        )
    )


def weekly_new_cases(reports: DataFrame) -> DataFrame:
    """New cases of each series with a code per Monday-based week, where any are known."""
    daily = daily_new_cases_frame(reports).where(F.col("fips").isNotNull())
    return (
        daily.groupBy(week_start(F.col("date")).alias("week_start"), *SERIES)
        .agg(F.sum("new_cases").alias("weekly_new_cases"))
        .where(F.col("weekly_new_cases").isNotNull())
    )


def top_counties_weekly_frame(reports: DataFrame, top: int = 10) -> DataFrame:
    """Per Monday-based week, the ``top`` series with the most new cases."""
    weekly = weekly_new_cases(reports)
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(
            F.col("weekly_new_cases").desc(), "fips", "state", "county"
        )
    )
    return (
        weekly.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("week_start", F.col("rank").cast("int"), *SERIES, "weekly_new_cases")
    )


def case_spike_flags_frame(reports: DataFrame, min_days: int = 14) -> DataFrame:
    """Days whose new cases exceed the prior 28-day mean by three standard deviations."""
    daily = daily_new_cases_frame(reports)
    w = _days_window(-28, -1)
    flagged = daily.select(
        *SERIES,
        "date",
        "new_cases",
        F.avg("new_cases").over(w).alias("baseline_mean"),
        F.stddev_pop("new_cases").over(w).alias("baseline_sd"),
        F.count("new_cases").over(w).cast("int").alias("baseline_days"),
    )
    return flagged.where(
        (F.col("baseline_days") >= min_days)
        & F.col("new_cases").isNotNull()
        & (F.col("new_cases") > F.col("baseline_mean") + 3 * F.col("baseline_sd"))
    )


def approx_counties_reporting_frame(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting counties per date by HyperLogLog++, rows exact."""
    return reports.groupBy("date").agg(
        F.approx_count_distinct("fips", rsd).cast("bigint").alias("counties"),
        F.count("*").alias("rows"),
    )


def approx_new_case_quantiles_frame(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per state."""
    values = daily_new_cases_frame(reports).where(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9], accuracy)
    return (
        values.groupBy("state")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("state", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def case_fatality_by_state_frame(reports: DataFrame) -> DataFrame:
    series = current_counts(reports)
    last = series.groupBy(*SERIES).agg(
        F.max(F.struct("date", "cases", "deaths")).alias("last")
    )
    totals = last.groupBy("state").agg(
        F.count("*").alias("series"),
        F.sum("last.cases").alias("total_cases"),
        F.coalesce(F.sum("last.deaths"), F.lit(0)).alias("total_deaths"),
    )
    return totals.select(
        "state",
        "series",
        "total_cases",
        "total_deaths",
        F.when(F.col("total_cases") != 0, F.col("total_deaths") / F.col("total_cases")).alias(
            "fatality"
        ),
    )


def case_revisions_frame(reports: DataFrame) -> DataFrame:
    """Per county-day report statistics, two of them exact distinct counts.

    A county-day is reported only a few times, so the reports are partitioned
    by county-day once and both distinct counts are computed within tasks,
    instead of one shuffle per distinct column.
    """
    last = latest_row_key()
    return (
        reports.repartition(*SERIES, "date")
        .groupBy(*SERIES, "date")
        .agg(
            F.count("*").alias("reports"),
            F.countDistinct("source_file").alias("files"),
            F.countDistinct(F.struct("cases", "deaths")).alias("distinct_values"),
            F.min(F.struct("landed_at", "cases")).alias("_first"),
            F.max(last).alias("_last"),
        )
        .select(
            *SERIES,
            "date",
            "reports",
            "files",
            "distinct_values",
            F.col("_first.cases").alias("first_cases"),
            F.col("_last.cases").alias("last_cases"),
            (F.col("distinct_values") > 1).alias("revised"),
        )
    )


def late_case_rows_frame(reports: DataFrame, late_after_days: int = 14) -> DataFrame:
    delay = F.datediff(utc_date(F.col("landed_at")), F.col("date"))
    return (
        reports.select("source_file", "landed_at", delay.alias("delay"))
        .groupBy("source_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.sum(F.when(F.col("delay") > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.count("*").alias("total_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .where(F.col("late_rows") > 0)
    )


def export_cases_json_frame(reports: DataFrame) -> DataFrame:
    """Each report row as one compact JSON object, nulls kept, UTC time text."""
    fields = [
        utc_text(F.col(c)).alias(c) if c == "landed_at" else F.col(c)
        for c in reports.columns
    ]
    return reports.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )


# ---------------------------------------------------------------------------
# the stored current series: an upsert, shared by the batch and streaming jobs

CURRENT_TABLE = "case_series_current"


def _month(col):
    return F.trunc(col, "month")


def merge_into_current(lake: Lake, reports: DataFrame, table: str = CURRENT_TABLE) -> None:
    """Upsert report rows into the current-series table.

    The table is partitioned by month of the report date.  Only the months the
    batch touches are read back, merged (landed last wins) and replaced with a
    dynamic partition overwrite, so a merge costs the touched months, not the
    whole table.  Merging the same rows twice leaves the table unchanged.
    """
    spark = lake.spark
    incoming = reports.select(
        *SERIES, "date", *VALUE_COLUMNS, "source_file", "landed_at"
    ).withColumn("month", _month(F.col("date")))
    reads_table = lake.exists(table)
    if reads_table:
        months = [r["month"] for r in incoming.select("month").distinct().collect()]
        if not months:
            return
        existing = lake.read(table).where(F.col("month").isin(months))
        incoming = existing.select(*incoming.columns).unionByName(incoming)
    keep = [*VALUE_COLUMNS, "source_file", "landed_at", "month"]
    merged = latest_by(
        incoming,
        [*SERIES, "date"],
        [
            F.col("landed_at"),
            F.col("cases"),
            F.col("deaths").isNotNull(),
            F.col("deaths"),
            F.col("source_file"),
            *[F.col(c) for c in VALUE_COLUMNS if c not in ("cases", "deaths")],
        ],
        keep,
    )
    if reads_table:
        # the merge reads the partitions it replaces: materialise it first
        checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
    lake.overwrite_partitions(merged, table, ["month"])


def current_table(lake: Lake, table: str = CURRENT_TABLE) -> DataFrame:
    return lake.read(table).select(*SERIES, "date", *VALUE_COLUMNS, "source_file", "landed_at")



# ---------------------------------------------------------------------------
# jobs over a source folder


def _reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return Tables(spark, source_dir).case_reports


def latest_case_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every landed report into the current series table and return it."""
    lake = lake_for(spark, source_dir)
    merge_into_current(lake, _reports(spark, source_dir))
    return current_table(lake)


def daily_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_new_cases_frame(_reports(spark, source_dir))


def rolling_7day_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_frame(_reports(spark, source_dir))


def state_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_daily_totals_frame(_reports(spark, source_dir))


def cumulative_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_regressions_frame(_reports(spark, source_dir))


def top_counties_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_counties_weekly_frame(_reports(spark, source_dir))


def case_spike_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_spike_flags_frame(_reports(spark, source_dir))


def approx_counties_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_counties_reporting_frame(_reports(spark, source_dir))


def approx_new_case_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_new_case_quantiles_frame(_reports(spark, source_dir))


def case_fatality_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_fatality_by_state_frame(_reports(spark, source_dir))


def case_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_revisions_frame(_reports(spark, source_dir))


def late_case_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_case_rows_frame(_reports(spark, source_dir))


def export_cases_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_cases_json_frame(_reports(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above, over a view
# ``case_reports``; used by the tests to check the DataFrame plans.

CURRENT_SERIES_SQL = """
SELECT state, county, fips, date, cases, deaths, confirmed_cases, confirmed_deaths,
       probable_cases, probable_deaths, source_file, landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY state, county, fips, date
      ORDER BY landed_at DESC, cases DESC, deaths DESC NULLS LAST, source_file DESC,
               confirmed_cases DESC NULLS LAST, confirmed_deaths DESC NULLS LAST,
               probable_cases DESC NULLS LAST, probable_deaths DESC NULLS LAST) AS rn
  FROM case_reports)
WHERE rn = 1
"""

DAILY_NEW_CASES_SQL = f"""
WITH cur AS ({CURRENT_SERIES_SQL}),
d AS (
  SELECT state, county, fips, date, cases, deaths,
         lag(date) OVER w AS prev_date, lag(cases) OVER w AS pc, lag(deaths) OVER w AS pd
  FROM cur WINDOW w AS (PARTITION BY state, county, fips ORDER BY date))
SELECT state, county, fips, date, prev_date, cases,
       cases - pc AS new_cases, deaths - pd AS new_deaths
FROM d
"""

ROLLING_7DAY_CASES_SQL = f"""
WITH d AS ({DAILY_NEW_CASES_SQL})
SELECT state, county, fips, date,
       CAST(coalesce(sum(new_cases) OVER w, 0) AS BIGINT) AS new_cases_7d,
       coalesce(sum(new_cases) OVER w, 0) / 7.0 AS avg_new_cases_7d,
       CAST(count(new_cases) OVER w AS INTEGER) AS days_in_window
FROM d
WINDOW w AS (PARTITION BY state, county, fips ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

STATE_DAILY_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_SERIES_SQL})
SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       count(*) AS series_reporting
FROM cur GROUP BY state, date
"""

CUMULATIVE_REGRESSIONS_SQL = f"""
WITH cur AS ({CURRENT_SERIES_SQL}),
d AS (
  SELECT state, county, fips, date, cases,
         lag(date) OVER w AS prev_date, lag(cases) OVER w AS previous_cases
  FROM cur WINDOW w AS (PARTITION BY state, county, fips ORDER BY date))
SELECT state, county, fips, date, prev_date, previous_cases, cases,
       previous_cases - cases AS "drop"
FROM d WHERE prev_date IS NOT NULL AND cases < previous_cases
"""

TOP_COUNTIES_WEEKLY_SQL = f"""
WITH d AS ({DAILY_NEW_CASES_SQL}),
w AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, state, county, fips,
         CAST(sum(new_cases) AS BIGINT) AS weekly_new_cases, count(new_cases) AS n
  FROM d WHERE fips IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY week_start
      ORDER BY weekly_new_cases DESC, fips, state, county) AS rank
  FROM w WHERE n > 0)
SELECT week_start, CAST(rank AS INTEGER) AS rank, state, county, fips, weekly_new_cases
FROM r WHERE rank <= 10
"""

CASE_SPIKE_FLAGS_SQL = f"""
WITH d AS ({DAILY_NEW_CASES_SQL}),
b AS (
  SELECT state, county, fips, date, new_cases,
         avg(new_cases) OVER w AS baseline_mean,
         stddev_pop(new_cases) OVER w AS baseline_sd,
         CAST(count(new_cases) OVER w AS INTEGER) AS baseline_days
  FROM d
  WINDOW w AS (PARTITION BY state, county, fips ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT * FROM b
WHERE baseline_days >= 14 AND new_cases IS NOT NULL
  AND new_cases > baseline_mean + 3 * baseline_sd
"""

CASE_FATALITY_BY_STATE_SQL = f"""
WITH cur AS ({CURRENT_SERIES_SQL}),
last AS (
  SELECT state, cases, deaths FROM (
    SELECT *, row_number() OVER (PARTITION BY state, county, fips ORDER BY date DESC) AS rn
    FROM cur) WHERE rn = 1)
SELECT state, count(*) AS series, CAST(sum(cases) AS BIGINT) AS total_cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       CASE WHEN sum(cases) <> 0 THEN coalesce(sum(deaths), 0) / sum(cases) END AS fatality
FROM last GROUP BY state
"""

CASE_REVISIONS_SQL = """
SELECT state, county, fips, date,
       count(*) AS reports,
       count(DISTINCT source_file) AS files,
       count(DISTINCT CAST(cases AS VARCHAR) || '|' || coalesce(CAST(deaths AS VARCHAR), 'null'))
         AS distinct_values,
       first(cases ORDER BY landed_at, cases) AS first_cases,
       first(cases ORDER BY landed_at DESC, cases DESC, deaths DESC NULLS LAST) AS last_cases,
       count(DISTINCT CAST(cases AS VARCHAR) || '|' || coalesce(CAST(deaths AS VARCHAR), 'null')) > 1
         AS revised
FROM case_reports
GROUP BY state, county, fips, date
"""

LATE_CASE_ROWS_SQL = """
WITH r AS (
  SELECT source_file, landed_at,
         CAST(timezone('UTC', landed_at) AS DATE) - date AS delay
  FROM case_reports)
SELECT source_file, max(landed_at) AS landed_at,
       CAST(sum(CASE WHEN delay > 14 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       count(*) AS total_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY source_file
HAVING sum(CASE WHEN delay > 14 THEN 1 ELSE 0 END) > 0
"""

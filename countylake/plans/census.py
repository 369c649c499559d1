"""Census-derived county tables: current names and populations, their changes,
income trends and primary-care supply.

All jobs work on the rows that the load jobs accept (see ``plans.accepted``) of the files in the
landing table, so they never depend on how often a load ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir
from countylake.functions.fips import county_code
from countylake.operators.latest import file_sequence, latest_by, snapshot_diff
from countylake.plans.accepted import LoadedFiles, ParsedFiles
from countylake.plans.loads import (
    RANKING_SHEET,
    primary_care_rows,
    release_states,
)
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import Tables

POPULATION_MIX = (
    "pop_total",
    "pop_his_or_lat",
    "pop_whi_only_nonhis",
    "pop_bla_only_nonhis",
    "pop_asi_only_nonhis",
    "pop_other",
)


# ---------------------------------------------------------------------------
# population


def current_population_frame(accepted: ParsedFiles) -> DataFrame:
    rows = accepted.rows("POPULATION_BY_RACE")
    keyed = rows.withColumn("fips", county_code("state_fips_code", "county_fips_code")).where(
        F.col("fips").isNotNull()
    )
    return latest_by(
        keyed,
        ["fips"],
        ["fetched_at", "file_name", "pop_total"],
        [*POPULATION_MIX, "file_name"],
    ).select("fips", *POPULATION_MIX, "file_name")


def county_population(accepted: ParsedFiles) -> DataFrame:
    """``fips, population``: total population of each county from current rows."""
    return current_population_frame(accepted).select("fips", F.col("pop_total").alias("population"))


def state_population_mix_frame(accepted: ParsedFiles) -> DataFrame:
    current = current_population_frame(accepted)
    sums = current.groupBy(F.substring("fips", 1, 2).alias("state_fips_code")).agg(
        F.count("*").alias("counties"), *[F.sum(c).alias(c) for c in POPULATION_MIX]
    )

    def share(c: str):
        return F.when(F.col("pop_total") != 0, F.col(c) / F.col("pop_total"))

    return sums.select(
        "state_fips_code",
        "counties",
        *POPULATION_MIX,
        share("pop_his_or_lat").alias("share_his_or_lat"),
        share("pop_whi_only_nonhis").alias("share_whi"),
        share("pop_bla_only_nonhis").alias("share_bla"),
        share("pop_asi_only_nonhis").alias("share_asi"),
        share("pop_other").alias("share_other"),
    )


def population_changes_frame(accepted: ParsedFiles) -> DataFrame:
    rows, files = accepted.rows("POPULATION_BY_RACE"), accepted.files("POPULATION_BY_RACE")
    values = (
        rows.withColumn("fips", county_code("state_fips_code", "county_fips_code"))
        .where(F.col("fips").isNotNull())
        .groupBy("file_name", "fips")
        .agg(F.max("pop_total").alias("total"))
    )
    diff = snapshot_diff(values, file_sequence(files), ["fips"], "total")
    change = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .when(F.col("old_value") != F.col("new_value"), "changed")
    )
    return diff.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "file_name",
        "previous_file",
        "fips",
        "change",
        F.col("old_value").alias("old_total"),
        F.col("new_value").alias("new_total"),
        (F.col("new_value") - F.col("old_value")).alias("delta"),
    )


# ---------------------------------------------------------------------------
# county names


def latest_county_names_frame(accepted: ParsedFiles) -> DataFrame:
    rows = accepted.rows("COUNTY_NAMES")
    present = rows.where(F.col("state_fips_code").isNotNull() & F.col("county_fips_code").isNotNull())
    return latest_by(
        present,
        ["state_fips_code", "county_fips_code"],
        ["fetched_at", "file_name", "county_name"],
        ["county_name", "file_name", "fetched_at"],
    ).select(
        "state_fips_code",
        "county_fips_code",
        "county_name",
        "file_name",
        F.col("fetched_at").alias("as_of"),
    )


def county_name_changes_frame(accepted: ParsedFiles) -> DataFrame:
    rows, files = accepted.rows("COUNTY_NAMES"), accepted.files("COUNTY_NAMES")
    values = (
        rows.where(F.col("state_fips_code").isNotNull() & F.col("county_fips_code").isNotNull())
        .groupBy("file_name", "state_fips_code", "county_fips_code")
        .agg(F.max("county_name").alias("name"))
    )
    diff = snapshot_diff(
        values, file_sequence(files), ["state_fips_code", "county_fips_code"], "name"
    )
    # a present county can carry a null name, so presence is tracked apart from the value
    return _name_change_rows(diff, values, files)


def _name_change_rows(diff: DataFrame, values: DataFrame, files: DataFrame) -> DataFrame:
    seq = file_sequence(files).where(F.col("previous_file").isNotNull())
    keys = ["state_fips_code", "county_fips_code"]
    in_new = values.select("file_name", *keys, F.lit(True).alias("_in_new"))
    in_old = values.join(
        seq.select(F.col("file_name").alias("_next"), F.col("previous_file").alias("file_name")),
        "file_name",
    ).select(F.col("_next").alias("file_name"), *keys, F.lit(True).alias("_in_old"))
    marked = diff.join(in_new, ["file_name", *keys], "left").join(in_old, ["file_name", *keys], "left")
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "renamed")
    )
    return marked.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "file_name",
        "previous_file",
        *keys,
        "change",
        F.col("old_value").alias("old_name"),
        F.col("new_value").alias("new_name"),
    )


def _fold(name):
    """Trim Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def county_name_mismatch_frame(shapes: DataFrame, accepted: ParsedFiles) -> DataFrame:
    census = latest_county_names_frame(accepted).select(
        county_code("state_fips_code", "county_fips_code").alias("county_fips_code"),
        F.substring_index("county_name", ", ", 1).alias("census_name"),
        F.lit(True).alias("_in_census"),
    )
    shape = shapes.select(
        "county_fips_code", F.col("lsad_name").alias("shape_name"), F.lit(True).alias("_in_shapes")
    )
    both = shape.join(census, "county_fips_code", "full_outer")
    differs = (
        F.col("_in_shapes").isNull()
        | F.col("_in_census").isNull()
        | ~_fold(F.col("shape_name")).eqNullSafe(_fold(F.col("census_name")))
    )
    return both.where(differs).select("county_fips_code", "shape_name", "census_name")


# ---------------------------------------------------------------------------
# names and populations through time


def _snapshot_values(accepted: ParsedFiles, workflow: str, column: str, name: str) -> DataFrame:
    """``fips, at, <name>``: what a county has from ``at`` on, as an array of one value.

    Every file that lists a county sets its value; the next file's time takes it back, unless that file sets it again.
    """
    # of files fetched together the last name counts; the window sees one row per file
    files = accepted.files(workflow).groupBy("fetched_at").agg(F.max("file_name").alias("file_name"))
    files = files.withColumn("next_at", F.lead("fetched_at").over(Window.orderBy("fetched_at")))
    values = (
        accepted.rows(workflow).drop("fetched_at")
        .withColumn("fips", F.concat("state_fips_code", "county_fips_code")).where("fips is not null")
        .groupBy("file_name", "fips").agg(F.max(column).alias("value")).join(files, "file_name")
    )
    changes = F.array(
        F.struct(F.col("fetched_at").alias("at"), "value"), F.struct(F.col("next_at").alias("at"), F.lit(None).alias("value"))
    )
    return (
        values.select("fips", F.inline(changes)).where("at is not null")
        .groupBy("fips", "at").agg(F.array(F.max("value")).alias(name))
    )


def county_history_periods_frame(accepted: ParsedFiles) -> DataFrame:
    """One row per county and period in which neither its name nor its population changes."""
    names = _snapshot_values(accepted, "COUNTY_NAMES", "county_name", "name")
    populations = _snapshot_values(accepted, "POPULATION_BY_RACE", "pop_total", "people")
    through_time = Window.partitionBy("fips").orderBy("at")

    def known(column: str):
        return F.get(F.last(column, ignorenulls=True).over(through_time), F.lit(0))

    states = names.join(populations, ["fips", "at"], "full").select(
        "fips", "at", known("name").alias("county_name"), known("people").alias("population")
    )

    def changes(column: str):
        return ~F.col(column).eqNullSafe(F.lag(column).over(through_time))

    return (
        states.withColumn("changed", changes("county_name") | changes("population")).where("changed")
        .withColumn("valid_to", F.lead("at").over(through_time))
        .where("county_name is not null or population is not null")
        .select("fips", F.col("at").alias("valid_from"), "valid_to", "county_name", "population")
    )


# ---------------------------------------------------------------------------
# income


def income_by_year(accepted: ParsedFiles) -> DataFrame:
    """One income row per GEOID and YEAR: the latest fetched copy."""
    rows = accepted.rows("HOUSEHOLD_INCOME")
    present = rows.where(F.col("GEOID").isNotNull() & F.col("YEAR").isNotNull())
    return latest_by(
        present,
        ["GEOID", "YEAR"],
        ["fetched_at", "file_name", "SAEMHI_PT"],
        ["SAEMHI_PT", "SAEPOVRTALL_PT", "file_name"],
    )


def income_year_over_year_frame(accepted: ParsedFiles) -> DataFrame:
    yearly = income_by_year(accepted)
    w = Window.partitionBy("GEOID").orderBy("YEAR")
    return (
        yearly.select(
            "GEOID",
            "YEAR",
            F.lag("YEAR").over(w).alias("prev_year"),
            (F.col("SAEMHI_PT") - F.lag("SAEMHI_PT").over(w)).alias("income_change"),
            (F.col("SAEPOVRTALL_PT") - F.lag("SAEPOVRTALL_PT").over(w)).alias("poverty_rate_change"),
        ).where(F.col("prev_year").isNotNull())
    )


def approx_income_quantiles_frame(accepted: ParsedFiles, accuracy: int = 10000) -> DataFrame:
    values = income_by_year(accepted).where(F.col("SAEMHI_PT").isNotNull())
    q = F.percentile_approx("SAEMHI_PT", [0.25, 0.5, 0.75], accuracy)
    return (
        values.groupBy("YEAR")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "YEAR",
            "n",
            F.get("_q", 0).alias("q1"),
            F.get("_q", 1).alias("q2"),
            F.get("_q", 2).alias("q3"),
        )
    )


def latest_income(accepted: ParsedFiles) -> DataFrame:
    """Per GEOID, the row of its greatest YEAR (ties: latest fetch, greatest file)."""
    rows = accepted.rows("HOUSEHOLD_INCOME")
    present = rows.where(F.col("GEOID").isNotNull())
    return latest_by(
        present,
        ["GEOID"],
        ["YEAR", "fetched_at", "file_name"],
        ["YEAR", "SAEMHI_PT", "SAEPOVRTALL_PT"],
    )


# ---------------------------------------------------------------------------
# primary care workbooks


def primary_care_latest_frame(sheet_rows: DataFrame) -> DataFrame:
    rows, _ = primary_care_rows(sheet_rows)
    counties = rows.where(
        F.col("county_fips_code").rlike(r"^[0-9]{5}$")
        & ~F.col("county_fips_code").endswith("000")
        & F.col("county_name").isNotNull()
    )
    latest = latest_by(
        counties,
        ["county_fips_code"],
        ["release", "workbook", "row_no"],
        [
            "state_name",
            "county_name",
            "num_primary_care_physicians",
            "primary_care_physicians_rate",
            "primary_care_physicians_ratio",
            "release",
        ],
    )
    ratio = F.col("primary_care_physicians_ratio")
    residents = F.when(
        ratio.rlike(r"^[0-9,]+:1$"),
        F.regexp_replace(F.substring_index(ratio, ":", 1), ",", "").try_cast("bigint"),
    )
    return latest.select(
        "county_fips_code",
        "state_name",
        "county_name",
        F.col("num_primary_care_physicians").alias("physicians"),
        F.col("primary_care_physicians_rate").alias("rate"),
        residents.alias("residents_per_physician"),
        "release",
    )


def ranked_measures_frame(sheet_rows: DataFrame) -> DataFrame:
    """Every filled measure cell of the ranking sheets as one row, under its header's name."""
    sheet = sheet_rows.where(F.col("sheet") == RANKING_SHEET)
    header = sheet.where("row_no = 3").select("workbook", F.col("cells").alias("header"))
    counties = sheet.where((F.col("row_no") >= 4) & F.get("cells", F.lit(0)).rlike(r"^[0-9]{5}\z"))
    first = 3  # the code, the state and the county stand before the measures
    cells = counties.select(
        "workbook",
        "row_no",
        F.get("cells", F.lit(0)).alias("county_fips_code"),
        F.posexplode(F.slice("cells", first + 1, F.greatest(F.size("cells") - first, F.lit(0)))).alias("at", "value_text"),
    ).where("value_text <> ''")
    position = F.col("at") + first
    measure = F.get("header", position)
    number = F.trim("value_text")
    return cells.join(header, "workbook", "left").select(
        "workbook",
        "row_no",
        position.alias("position"),
        "county_fips_code",
        F.when(measure != "", measure).alias("measure"),
        "value_text",
        F.when(number.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), number.try_cast("double")).alias("value"),
    )


# ---------------------------------------------------------------------------
# jobs


def current_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_population_frame(LoadedFiles(spark, source_dir))


def state_population_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_population_mix_frame(LoadedFiles(spark, source_dir))


def population_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return population_changes_frame(LoadedFiles(spark, source_dir))


def upsert_current(
    lake: Lake, table: str, incoming: DataFrame, key: list[str], order: list[str]
) -> DataFrame:
    """Merge rows into a current-state table: per key, the greatest ``order`` wins.

    The merged result is checkpointed before it replaces the table, so the
    overwrite never reads the files it is replacing.
    """
    merged = incoming
    if lake.exists(table):
        merged = lake.read(table).select(*incoming.columns).unionByName(incoming)
    keep = [c for c in incoming.columns if c not in key]
    winners = latest_by(merged, key, order, keep).select(*incoming.columns)
    checkpoint_dir(lake.spark)
    return lake.overwrite(winners.checkpoint(eager=True), table)


def latest_county_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current county names, merged into the ``county_names_current`` table."""
    latest = latest_county_names_frame(LoadedFiles(spark, source_dir))
    return upsert_current(
        lake_for(spark, source_dir),
        "county_names_current",
        latest,
        ["state_fips_code", "county_fips_code"],
        ["as_of", "file_name", "county_name"],
    )


def county_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_name_changes_frame(LoadedFiles(spark, source_dir))


def county_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return county_name_mismatch_frame(t.county_shapes, LoadedFiles(spark, source_dir))


def county_history_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every county was called, and how many people it had, at any time."""
    return county_history_periods_frame(LoadedFiles(spark, source_dir))


def income_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return income_year_over_year_frame(LoadedFiles(spark, source_dir))


def approx_income_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_income_quantiles_frame(LoadedFiles(spark, source_dir))


def primary_care_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_care_latest_frame(Tables(spark, source_dir).care_sheet_rows)


def ranked_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_measures_frame(Tables(spark, source_dir).care_sheet_rows)


def release_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return release_states(Tables(spark, source_dir).care_sheet_rows)


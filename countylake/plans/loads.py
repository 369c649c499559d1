"""Load jobs: landed source files into timestamped history tables.

Each load reads the landed files of one workflow, checks them, reshapes the
accepted ones to the table's declared columns and appends them with an
``ingestion_time``: one instant per load, shared by all rows it writes.
Rejected files are written to a ``<table>_rejected`` list with their reason.

Loads are idempotent per file: a file already stored in the history table is
never appended again, so replaying a load adds nothing, while a newly landed
file (even with the same content) adds a new snapshot.

All parsing happens on the executors, one file body per row; the driver only
plans the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import parallelism
from countylake.functions.timeparts import hour_instant, hour_number
from countylake.sinks.lake import Lake, lake_for, quarantine
from countylake.sources import csv_text
from countylake.sources.tables import Tables
from countylake.sources.values_json import (
    cell,
    explode_rows,
    header_is,
    with_values,
)

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def load_instant(clock: Clock | None) -> Column:
    return F.lit((clock or utc_now)()).cast("timestamp")


# Census population columns, in table order: (source header, table column).
POPULATION_COUNTS = (
    ("DP05_0070E", "pop_total"),
    ("DP05_0071E", "pop_his_or_lat"),
    ("DP05_0077E", "pop_whi_only_nonhis"),
    ("DP05_0078E", "pop_bla_only_nonhis"),
    ("DP05_0080E", "pop_asi_only_nonhis"),
    ("DP05_0079E", "pop_other__ame_ind__ala_nat_only_nonhis"),
    ("DP05_0081E", "pop_other__nat_haw__pac_isl_only_nonhis"),
    ("DP05_0082E", "pop_other__other_race_only_nonhis"),
    ("DP05_0083E", "pop_other__two_or_more_races_nonhis"),
)
POPULATION_OTHER = tuple(col for _, col in POPULATION_COUNTS if col.startswith("pop_other__"))

# Income and poverty estimate fields with their table types.
INCOME_FIELDS = (
    ("COUNTY", "string"),
    ("GEOCAT", "string"),
    ("GEOID", "string"),
    ("SAEMHI_LB90", "bigint"),
    ("SAEMHI_MOE", "bigint"),
    ("SAEMHI_PT", "bigint"),
    ("SAEMHI_UB90", "bigint"),
    ("SAEPOVALL_LB90", "bigint"),
    ("SAEPOVALL_MOE", "bigint"),
    ("SAEPOVALL_PT", "bigint"),
    ("SAEPOVALL_UB90", "bigint"),
    ("SAEPOVRTALL_LB90", "double"),
    ("SAEPOVRTALL_MOE", "double"),
    ("SAEPOVRTALL_PT", "double"),
    ("SAEPOVRTALL_UB90", "double"),
    ("SAEPOVU_ALL", "bigint"),
    ("STABREV", "string"),
    ("STATE", "string"),
    ("YEAR", "bigint"),
)
# Request parameters the census API echoes back as columns; not data.
ECHOED_REQUEST_COLUMNS = ("time", "state", "county")

# County COVID deaths CSV columns (normalised names) with their table types.
COVID_DEATH_COLUMNS = (
    ("data_as_of", "string"),
    ("fips_code", "bigint"),
    ("county_name", "string"),
    ("state", "string"),
    ("urban_rural_code", "string"),
    ("total_deaths", "bigint"),
    ("covid_19_deaths", "bigint"),
    ("non_hispanic_white", "bigint"),
    ("non_hispanic_black", "bigint"),
    ("hispanic", "bigint"),
    ("footnote", "string"),
)

# Declared columns of a landed daily county cases file.
DAILY_CASE_COLUMNS = (
    ("date", "date"),
    ("county", "string"),
    ("state", "string"),
    ("fips", "bigint"),
    ("cases", "bigint"),
    ("deaths", "bigint"),
    ("confirmed_cases", "bigint"),
    ("confirmed_deaths", "bigint"),
    ("probable_cases", "bigint"),
    ("probable_deaths", "bigint"),
)

INTEGER_TEXT = r"^-?[0-9]+$"


def spread_files(files: DataFrame, key: str = "file_name") -> DataFrame:
    """Spread whole-file rows over the cluster before CPU-heavy parsing.

    A landing table holds few, large rows (one per file), so a scan can hand
    many files to one task.  Hash-partitioning by file name across the
    default parallelism lets each file body be parsed by its own task.
    """
    return files.repartition(parallelism(files.sparkSession), key)


def landed_of(landed: DataFrame, workflow: str) -> DataFrame:
    return spread_files(landed.where(F.col("workflow_id") == workflow))


# ---------------------------------------------------------------------------
# values-JSON loads: state names, county names, population by race


def _json_files(landed: DataFrame, workflow: str) -> DataFrame:
    return with_values(
        landed_of(landed, workflow).select("file_name", "fetched_at", "body")
    ).drop("body")


def named_rows(
    landed: DataFrame,
    workflow: str,
    header: Sequence[str] | None,
    columns: Sequence[tuple[str, str]],
    *,
    file_check: Callable[[Column], Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected files of a values-JSON workflow.

    ``columns`` maps a header name to a table column.  A file is accepted when
    it parses, its header is exactly ``header`` (when given) and ``file_check``
    (a predicate over the ``values`` array) holds.
    """
    files = _json_files(landed, workflow)
    ok_header = header_is(F.col("header"), header) if header is not None else F.lit(True)
    reason = F.when(F.col("values").isNull() | (F.size("values") < 1), "unparsable").when(
        ~ok_header, "bad_header"
    )
    if file_check is not None:
        reason = reason.when(~file_check(F.col("values")), "bad_value")
    checked = files.withColumn("reject_reason", reason)
    accepted = checked.where(F.col("reject_reason").isNull())
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(
        "file_name", F.lit(workflow).alias("workflow_id"), "reject_reason"
    )
    rows = explode_rows(accepted, ["file_name", "fetched_at"], [src for src, _ in columns]).select(
        *[cell(src).alias(dst) for src, dst in columns], "file_name", "fetched_at", "row_no"
    )
    return rows, rejected


def state_name_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return named_rows(
        landed,
        "STATE_NAMES",
        ["NAME", "state"],
        [("state", "state_fips_code"), ("NAME", "state_name")],
    )


def county_name_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return named_rows(
        landed,
        "COUNTY_NAMES",
        ["NAME", "state", "county"],
        [("NAME", "county_name"), ("state", "state_fips_code"), ("county", "county_fips_code")],
    )


def _counts_are_integers(values: Column) -> Column:
    """Every count cell of every data row is an optional minus and digits.

    The count positions ride in the fold's accumulator, so the header lookup
    runs once per file rather than once per row.
    """
    header = F.get(values, 0)
    positions = F.array(*[F.array_position(header, src) for src, _ in POPULATION_COUNTS])
    data = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))

    def fold(acc: Column, row: Column) -> Column:
        good = F.forall(
            acc["positions"],
            lambda p: F.coalesce(
                F.get(row, (p - 1).cast("int")).rlike(INTEGER_TEXT)
                & F.get(row, (p - 1).cast("int")).try_cast("bigint").isNotNull(),
                F.lit(False),
            ),
        )
        return F.struct(acc["positions"].alias("positions"), (acc["ok"] & good).alias("ok"))

    zero = F.struct(positions.alias("positions"), F.lit(True).alias("ok"))
    return F.aggregate(data, zero, fold, lambda acc: acc["ok"])


def population_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = [(src, dst) for src, dst in POPULATION_COUNTS] + [
        ("state", "state_fips_code"),
        ("county", "county_fips_code"),
    ]
    rows, rejected = named_rows(
        landed, "POPULATION_BY_RACE", None, cols, file_check=_counts_are_integers
    )
    typed = rows.select(
        *[F.col(dst).cast("bigint").alias(dst) for _, dst in POPULATION_COUNTS],
        sum((F.col(c).cast("bigint") for c in POPULATION_OTHER[1:]), F.col(POPULATION_OTHER[0]).cast("bigint")).alias(
            "pop_other"
        ),
        "state_fips_code",
        "county_fips_code",
        "file_name",
        "fetched_at",
        "row_no",
    )
    return typed, rejected


# ---------------------------------------------------------------------------
# household income: one load per snapshot of yearly files


def snapshot_of(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


def _typed_cell(text: Column, type_name: str) -> Column:
    """An empty cell is null; a number that does not parse is null."""
    present = text.isNotNull() & (text != "")
    if type_name == "string":
        return F.when(present, text)
    return F.when(present, text.try_cast(type_name))


def income_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of accepted snapshots, unioned by header name, echoed columns dropped."""
    files = _json_files(landed, "HOUSEHOLD_INCOME").withColumn(
        "snapshot", snapshot_of(F.col("file_name"))
    )
    bad_file = F.col("values").isNull() | (F.size("values") < 1)
    per_snapshot = files.groupBy("snapshot").agg(
        F.sum(F.when(bad_file, 1).otherwise(0)).alias("bad_files"),
        F.count("*").alias("files"),
    )
    good = per_snapshot.where(F.col("bad_files") == 0).select("snapshot")
    rejected = (
        files.join(per_snapshot.where(F.col("bad_files") > 0), "snapshot")
        .select(
            "file_name",
            F.lit("HOUSEHOLD_INCOME").alias("workflow_id"),
            F.when(bad_file, "unparsable").otherwise("snapshot_has_unparsable_file").alias("reject_reason"),
        )
    )
    accepted = files.join(good, "snapshot", "left_semi")
    rows = explode_rows(accepted, ["file_name", "fetched_at", "snapshot"], [name for name, _ in INCOME_FIELDS]).select(
        *[_typed_cell(cell(name), t).alias(name) for name, t in INCOME_FIELDS],
        "file_name",
        "fetched_at",
        "snapshot",
        "row_no",
    )
    return rows, rejected


# ---------------------------------------------------------------------------
# county COVID deaths CSV


def covid_death_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    files = landed_of(landed, "CDC_COVID_DEATHS").select("file_name", "fetched_at", "body")
    cut = csv_text.is_cut_off(F.col("body"))
    rejected = files.where(cut).select(
        "file_name", F.lit("CDC_COVID_DEATHS").alias("workflow_id"), F.lit("cut_off").alias("reject_reason")
    )
    records = csv_text.explode_records(
        files.where(~cut), ["file_name", "fetched_at"], [name for name, _ in COVID_DEATH_COLUMNS], csv_text.normalize_name
    )

    def value(name: str, type_name: str) -> Column:
        text = cell(name)
        text = F.when(text != "NA", text)
        return _typed_cell(text, type_name)

    rows = records.select(
        *[value(name, t).alias(name) for name, t in COVID_DEATH_COLUMNS],
        "file_name",
        "fetched_at",
        "row_no",
    )
    return rows, rejected


# ---------------------------------------------------------------------------
# jobs


def unseen_files(lake: Lake, landed: DataFrame, table: str, unit: Column | None = None) -> DataFrame:
    """Landed files neither stored in ``table`` nor listed as rejected or as without rows.

    Files that are judged together share a ``unit``: one unseen file then brings all files of its unit.

    The filter works on file names before any body is parsed, so a load run
    parses only newly landed files, however long the landing history grows.
    """
    # files are the units of the history table: their names are known without reading its other columns
    unseen = landed
    if lake.exists(table):
        unseen = unseen.join(lake.units(table).withColumnRenamed("unit", "file_name"), "file_name", "left_anti")
    for name in (f"{table}_rejected", f"{table}_empty"):
        if lake.exists(name):
            unseen = unseen.join(lake.read(name).select("file_name"), "file_name", "left_anti")
    if unit is None:
        return unseen
    open_units = unseen.select(unit.alias("_unit")).distinct()
    return landed.withColumn("_unit", unit).join(open_units, "_unit", "left_semi").drop("_unit")


def append_history(
    lake: Lake,
    rows: DataFrame,
    rejected: DataFrame,
    table: str,
    columns: Sequence[str],
    clock: Clock | None,
    key: Sequence[str] = ("file_name",),
) -> DataFrame:
    """List rejected files once, append accepted rows of files not stored yet."""
    listed = rejected.withColumn("reported_at", F.current_timestamp())
    lake.append_new(listed, f"{table}_rejected", key=["file_name"])
    stamped = rows.select(*columns, load_instant(clock).alias("ingestion_time"))
    stored = lake.append_new(stamped, table, key=list(key))
    return stored.select(*columns, "ingestion_time")


# (history table, columns, parser) of each values-JSON and CSV load
STATE_NAMES_LOAD = ("state_names", ["state_fips_code", "state_name", "file_name"])
COUNTY_NAMES_LOAD = (
    "county_names",
    ["county_name", "state_fips_code", "county_fips_code", "file_name"],
)
POPULATION_LOAD = (
    "population_by_race",
    [dst for _, dst in POPULATION_COUNTS] + ["pop_other", "state_fips_code", "county_fips_code", "file_name"],
)
INCOME_LOAD = (
    "SAIPE_household_income_poverty_estimates",
    [name for name, _ in INCOME_FIELDS] + ["file_name"],
)
COVID_DEATHS_LOAD = ("covid_deaths", [name for name, _ in COVID_DEATH_COLUMNS] + ["file_name"])


#: What each workflow's files are loaded into, and what parses them into rows and rejected files.
FILE_LOADS = {
    "STATE_NAMES": (STATE_NAMES_LOAD, state_name_rows),
    "COUNTY_NAMES": (COUNTY_NAMES_LOAD, county_name_rows),
    "POPULATION_BY_RACE": (POPULATION_LOAD, population_rows),
    "HOUSEHOLD_INCOME": (INCOME_LOAD, income_rows),
    "CDC_COVID_DEATHS": (COVID_DEATHS_LOAD, covid_death_rows),
}


def run_file_load(
    lake: Lake,
    landed: DataFrame,
    load: tuple[str, list[str]],
    parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    clock: Clock | None = None,
    unit: Column | None = None,
) -> DataFrame:
    """Parse the unseen landed files of one load and append them to its history.

    Accepted rows are appended first.  Only the files still unseen afterwards
    (rejected ones, and accepted files without data rows) are parsed again to
    list the rejected ones with their reason, so each new file body is parsed
    about once.  The rest is listed as empty, and a run without new files parses nothing.
    """
    table, columns = load
    new = unseen_files(lake, landed, table, unit)
    rows, _ = parse(new)
    stamped = rows.select(*columns, load_instant(clock).alias("ingestion_time"))
    if not new.isEmpty():
        lake.append_new(stamped, table, key=["file_name"])
        left = unseen_files(lake, landed, table, unit)
        if not left.isEmpty():
            _, rejected = parse(left)
            lake.append_new(rejected.withColumn("reported_at", F.current_timestamp()), f"{table}_rejected", key=["file_name"])
            lake.append_new(unseen_files(lake, landed, table).select("file_name").distinct(), f"{table}_empty", key=["file_name"])
    return lake.read_back(stamped.schema, table, None).select(*columns, "ingestion_time")


def load_files(lake: Lake, landed: DataFrame, workflow: str, clock: Clock | None = None) -> DataFrame:
    """Load the new files of one workflow; returns its history.  Income files are judged by snapshot."""
    load, parse = FILE_LOADS[workflow]
    unit = snapshot_of(F.col("file_name")) if workflow == "HOUSEHOLD_INCOME" else None
    return run_file_load(lake, landed.where(F.col("workflow_id") == workflow), load, parse, clock, unit)


def load_state_names(spark: SparkSession, source_dir: str, clock: Clock | None = None) -> DataFrame:
    """Append every accepted state-names file to the ``state_names`` history."""
    return load_files(lake_for(spark, source_dir), Tables(spark, source_dir).landed_files, "STATE_NAMES", clock)


def load_county_names(spark: SparkSession, source_dir: str, clock: Clock | None = None) -> DataFrame:
    """Append every accepted county-names file to the ``county_names`` history."""
    return load_files(lake_for(spark, source_dir), Tables(spark, source_dir).landed_files, "COUNTY_NAMES", clock)


def load_population_by_race(
    spark: SparkSession, source_dir: str, clock: Clock | None = None
) -> DataFrame:
    """Cast, total and rename census population counts; append per accepted file."""
    return load_files(lake_for(spark, source_dir), Tables(spark, source_dir).landed_files, "POPULATION_BY_RACE", clock)


def load_household_income(
    spark: SparkSession, source_dir: str, clock: Clock | None = None
) -> DataFrame:
    """Append each accepted snapshot of yearly income files as one load."""
    return load_files(lake_for(spark, source_dir), Tables(spark, source_dir).landed_files, "HOUSEHOLD_INCOME", clock)


def load_covid_deaths(spark: SparkSession, source_dir: str, clock: Clock | None = None) -> DataFrame:
    """Append each complete county COVID deaths CSV with normalised column names."""
    return load_files(lake_for(spark, source_dir), Tables(spark, source_dir).landed_files, "CDC_COVID_DEATHS", clock)


# ---------------------------------------------------------------------------
# county adjacency


def adjacency_lists(rows: DataFrame) -> DataFrame:
    """One neighbour list per county, in table row order, repeats and self-edges kept."""
    ordered = rows.select(
        "fipscounty",
        "fipsneighbor",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).where(F.col("fipscounty").isNotNull())
    return ordered.groupBy(F.col("fipscounty").alias("county_geoid")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_file", "_row", "fipsneighbor"))),
            lambda s: s["fipsneighbor"],
        ).alias("neighbor_geoids")
    )


def load_county_adjacency(
    spark: SparkSession, source_dir: str, clock: Clock | None = None
) -> DataFrame:
    """Append this load's neighbour lists to the ``county_adjacency`` history.

    Returns the lists written by this load.
    """
    lake = lake_for(spark, source_dir)
    instant = load_instant(clock)
    lists = adjacency_lists(Tables(spark, source_dir).adjacency_rows).withColumn(
        "ingestion_time", instant
    )
    stored = lake.append(lists, "county_adjacency")
    return stored.where(F.col("ingestion_time") == instant)


# ---------------------------------------------------------------------------
# primary care workbooks

RANKING_SHEET = "Ranked Measure Data"


def release_of(workbook: Column) -> Column:
    return F.regexp_extract(workbook, r"^(.*)-[^-]*$", 1)


def state_of(workbook: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(workbook, r"^.*-([^-]*)$", 1), r"\.xlsx$", "")


def release_states(sheet_rows: DataFrame) -> DataFrame:
    """``release, workbooks, missing_states, complete`` per release.

    Expected states are every state part seen in any release; the list is one
    scalar subquery, bounded by the number of states.
    """
    books = sheet_rows.select(
        release_of(F.col("workbook")).alias("release"),
        "workbook",
        state_of(F.col("workbook")).alias("state"),
    ).distinct()
    expected = books.agg(F.sort_array(F.collect_set("state"))).scalar()
    per_release = books.groupBy("release").agg(
        F.countDistinct("workbook").alias("workbooks"),
        F.collect_set("state").alias("_have"),
    )
    missing = F.sort_array(F.array_except(expected, F.col("_have")))
    return per_release.select(
        "release",
        "workbooks",
        missing.alias("missing_states"),
        (F.size(missing) == 0).alias("complete"),
    )


def primary_care_rows(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    releases = release_states(sheet_rows)
    complete = releases.where("complete").select("release")
    rejected = releases.where(~F.col("complete")).select(
        "release", "missing_states", F.lit("missing_workbooks").alias("reject_reason")
    )

    def text_at(i: int) -> Column:
        v = F.get(F.col("cells"), i)
        return F.when(v != "", v)

    data = (
        sheet_rows.where((F.col("sheet") == RANKING_SHEET) & (F.col("row_no") >= 4))
        .withColumn("release", release_of(F.col("workbook")))
        .join(complete, "release", "left_semi")
    )
    rows = data.select(
        text_at(0).alias("county_fips_code"),
        text_at(1).alias("state_name"),
        text_at(2).alias("county_name"),
        text_at(108).try_cast("double").alias("num_primary_care_physicians"),
        text_at(109).try_cast("double").alias("primary_care_physicians_rate"),
        text_at(110).alias("primary_care_physicians_ratio"),
        "workbook",
        "release",
        "row_no",
    )
    return rows, rejected


PRIMARY_CARE_COLUMNS = (
    "county_fips_code",
    "state_name",
    "county_name",
    "num_primary_care_physicians",
    "primary_care_physicians_rate",
    "primary_care_physicians_ratio",
    "workbook",
)


def load_primary_care_access(
    spark: SparkSession, source_dir: str, clock: Clock | None = None
) -> DataFrame:
    """Append every complete workbook release once; report incomplete releases."""
    lake = lake_for(spark, source_dir)
    rows, rejected = primary_care_rows(Tables(spark, source_dir).care_sheet_rows)
    quarantine(lake, rejected, "primary_care_access_rejected")
    stamped = rows.select(*PRIMARY_CARE_COLUMNS, load_instant(clock).alias("ingestion_time"))
    stored = lake.append_new(stamped, "primary_care_access", key=["workbook"])
    return stored.select(*PRIMARY_CARE_COLUMNS, "ingestion_time")


# ---------------------------------------------------------------------------
# daily county cases, partitioned by landing hour


def daily_case_rows(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check each landed file against the declared ten columns.

    A value that does not fit its declared type rejects its whole file.
    """
    fits = [
        F.col(name).isNull() | F.col(name).try_cast(type_name).isNotNull()
        for name, type_name in DAILY_CASE_COLUMNS
    ]
    all_fit = fits[0]
    for f in fits[1:]:
        all_fit = all_fit & f
    checked = reports.withColumn("_fits", all_fit)
    per_file = checked.groupBy("source_file").agg(F.bool_and("_fits").alias("_ok"))
    rejected = per_file.where(~F.col("_ok")).select(
        "source_file", F.lit("value_does_not_fit_type").alias("reject_reason")
    )
    # few files are refused, so their names go to every task and the reports stay where they are
    accepted = reports.where(F.col("source_file").isNotNull()).join(
        F.broadcast(rejected.select("source_file")), "source_file", "left_anti"
    )
    rows = accepted.select(
        "source_file",
        *[F.col(name).try_cast(t).alias(name) for name, t in DAILY_CASE_COLUMNS],
        hour_number(F.col("landed_at")).alias("landing_hour_no"),
    )
    return rows, rejected


def load_daily_cases_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each accepted daily cases file once, partitioned by landing hour."""
    lake = lake_for(spark, source_dir)
    reports = Tables(spark, source_dir).case_reports
    if lake.exists("daily_cases"):
        # only files not loaded yet are checked and appended
        loaded = lake.read("daily_cases").select("source_file").distinct()
        reports = reports.join(loaded, "source_file", "left_anti")
    rows, rejected = daily_case_rows(reports)
    quarantine(lake, rejected, "daily_cases_rejected")
    # an hour's rows meet in few tasks, so that it gets few files
    gathered = rows.hint("rebalance", "landing_hour_no")
    stored = lake.append_new(gathered, "daily_cases", key=["source_file"], partition_by=["landing_hour_no"])
    return stored.select(*[n for n, _ in DAILY_CASE_COLUMNS], hour_instant(F.col("landing_hour_no")).alias("landing_hour"))

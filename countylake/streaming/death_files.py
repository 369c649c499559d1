"""The current death record of each county, kept up to date from CSV files dropped into a folder.

The folder is a stream of whole files.  Each file is checked against the declared columns: one that does not
fit is listed in ``<table>_rejected`` and changes nothing.  The rows of the others are merged into the current
table, in which the greatest row of each county stays.  Merging a file twice changes nothing either, so a stream that
stopped may read its last files again.  The table has one row for each county code, so a merge replaces it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.sinks.lake import Lake
from countylake.sources import csv_text
from countylake.sources.files import as_landed

CURRENT_TABLE = "current_county_deaths"
COLUMNS = (
    ("fips_code", "bigint"),
    ("data_as_of", "us_date"),
    ("total_deaths", "bigint"),
    ("covid_19_deaths", "bigint"),
    ("non_hispanic_white", "bigint"),
    ("non_hispanic_black", "bigint"),
    ("hispanic", "bigint"),
)
#: The greatest row of a county stays, compared column by column in this order; null is least.
ORDER = ("data_as_of", "file_name", "total_deaths", "covid_19_deaths", "non_hispanic_white", "non_hispanic_black", "hispanic")


def current_rows(rows: DataFrame) -> DataFrame:
    """The greatest row of each county."""
    best = rows.where("fips_code is not null").groupBy("fips_code").agg(F.max(F.struct(*ORDER)).alias("best")).select("fips_code", "best.*")
    return best.select(*[name for name, _ in COLUMNS], "file_name")


def merge_files(lake: Lake, files: DataFrame) -> None:
    """Merge whole files into the current table, and list those that do not fit."""
    rows, rejected = csv_text.declared_rows(files, COLUMNS, ["file_name"])
    lake.append_new(rejected, f"{CURRENT_TABLE}_rejected", ["file_name"])
    new = rows.select(*[name for name, _ in COLUMNS], "file_name")
    if lake.exists(CURRENT_TABLE):
        new = new.unionByName(lake.read(CURRENT_TABLE))
    lake.overwrite(current_rows(new), CURRENT_TABLE)


def stream_current_deaths(spark: SparkSession, folder: str, lake: Lake, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Merge all files that the stream has not seen yet; returns the current table."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = as_landed(spark, folder, reader.load(folder), "CDC_COVID_DEATHS")
    query = (
        files.writeStream.foreachBatch(lambda batch, _: merge_files(lake, batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not lake.exists(CURRENT_TABLE):
        merge_files(lake, spark.createDataFrame([], "file_name string, body string"))
    return lake.read(CURRENT_TABLE)

"""Job: check every landed file and keep a quarantine list of the bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.sinks.lake import lake_for, quarantine
from countylake.sources.landed import file_status
from countylake.sources.tables import Tables


def validate_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse status, header and data row count of every landed file.

    Files that are not ``valid`` are written to the ``landed_files_quarantine``
    list so the loads can skip them.
    """
    status = file_status(Tables(spark, source_dir).landed_files).drop("fetched_at")
    quarantine(
        lake_for(spark, source_dir),
        status.where(F.col("status") != "valid").select("file_name", "workflow_id", "status"),
        "landed_files_quarantine",
    )
    return status

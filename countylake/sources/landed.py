"""Checks of landed source files before they are loaded.

Every landed file gets a parse status, its header and its data row count:

* values-JSON files: ``unparsable`` unless the body is a JSON array whose
  elements are all arrays; ``header_only`` with one element; else ``valid``.
* CSV files (county COVID deaths): ``cut_off`` when the body does not end in a
  newline; ``header_only`` with one line; else ``valid``.  Header and row count
  are still given for a cut-off file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylake.sources.csv_text import body_lines, is_cut_off, split_fields
from countylake.sources.values_json import JSON_WORKFLOWS, parse_values

CSV_WORKFLOWS = ("CDC_COVID_DEATHS",)


def file_status(landed: DataFrame) -> DataFrame:
    """``file_name, workflow_id, status, header, data_rows`` per landed file."""
    is_json = F.col("workflow_id").isin(*JSON_WORKFLOWS)
    is_csv = F.col("workflow_id").isin(*CSV_WORKFLOWS)
    values = parse_values(F.col("body"))
    lines = body_lines(F.col("body"))
    parsed = landed.select(
        "file_name",
        "workflow_id",
        "fetched_at",
        F.when(is_json, values).alias("_values"),
        F.when(is_csv, lines).alias("_lines"),
        F.when(is_csv, is_cut_off(F.col("body"))).alias("_cut"),
    )
    json_status = (
        F.when(F.col("_values").isNull(), "unparsable")
        .when(F.size("_values") == 1, "header_only")
        .otherwise("valid")
    )
    csv_status = (
        F.when(F.col("_cut"), "cut_off")
        .when(F.size("_lines") == 1, "header_only")
        .otherwise("valid")
    )
    return parsed.select(
        "file_name",
        "workflow_id",
        "fetched_at",
        F.when(is_json, json_status).when(is_csv, csv_status).otherwise("unsupported").alias("status"),
        F.when(is_json, F.get(F.col("_values"), 0))
        .when(is_csv, split_fields(F.get(F.col("_lines"), 0)))
        .alias("header"),
        F.when(is_json & F.col("_values").isNotNull(), F.size("_values") - 1)
        .when(is_csv, F.size("_lines") - 1)
        .cast("bigint")
        .alias("data_rows"),
    )

"""The accepted rows of landed files, for jobs that derive county tables from them.

:class:`LoadedFiles` reads them from the history tables and first loads the files that are
not stored there yet, so every file is parsed once, however many jobs need its rows.
:class:`ParsedFiles` parses the files of a given table each time and stores nothing.
Both return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.plans.loads import FILE_LOADS, load_files
from countylake.sinks.lake import lake_for
from countylake.sources.tables import Tables


class ParsedFiles:
    def __init__(self, landed: DataFrame):
        self.landed = landed

    def of(self, workflow: str) -> DataFrame:
        """``file_name, fetched_at`` of a workflow's landed files; a name that landed again has its last time."""
        files = self.landed.where(F.col("workflow_id") == workflow)
        return files.groupBy("file_name").agg(F.max("fetched_at").alias("fetched_at"))

    def rows(self, workflow: str) -> DataFrame:
        """The table columns of the workflow's load, with ``file_name`` and ``fetched_at``."""
        (_, columns), parse = FILE_LOADS[workflow]
        return parse(self.landed)[0].select(*columns, "fetched_at")

    def rejected(self, workflow: str) -> DataFrame:
        return FILE_LOADS[workflow][1](self.landed)[1].select("file_name")

    def files(self, workflow: str) -> DataFrame:
        """``file_name, fetched_at`` of the accepted files, those without data rows included."""
        return self.of(workflow).join(self.rejected(workflow), "file_name", "left_anti")


class LoadedFiles(ParsedFiles):
    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(Tables(spark, source_dir).landed_files)
        self.lake = lake_for(spark, source_dir)

    def rows(self, workflow: str) -> DataFrame:
        history = load_files(self.lake, self.landed, workflow).drop("ingestion_time")
        return history.join(self.of(workflow), "file_name")

    def rejected(self, workflow: str) -> DataFrame:
        load_files(self.lake, self.landed, workflow)
        table = f"{FILE_LOADS[workflow][0][0]}_rejected"
        return self.lake.read(table).select("file_name") if self.lake.exists(table) else self.of(workflow).select("file_name").limit(0)

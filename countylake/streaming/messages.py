"""Streaming de-duplication of delivered messages.

A subscription delivers at least once, so the same ``message_id`` can arrive
several times.  ``load_once_per_message`` keeps one row per message id: the
body of its earliest delivery, the first delivery time and the number of
deliveries.  The per-id aggregate lives in the stream's checkpointed state;
each micro-batch's updated ids replace their rows in the output table, so a
replayed batch or a restart never duplicates a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir, stream_checkpoint
from countylake.sinks.lake import Lake, lake_for
from countylake.sources.tables import table_path
from countylake.streaming.case_files import read_parquet_stream

ONCE_TABLE = "messages_once"
ID_BUCKETS = 64


def first_deliveries(stream: DataFrame) -> DataFrame:
    return stream.groupBy("message_id").agg(
        F.min(F.struct("received_at", "subscription", "body")).alias("_first"),
        F.count("*").alias("deliveries"),
    ).select(
        "message_id",
        F.col("_first.subscription").alias("subscription"),
        F.col("_first.body").alias("body"),
        F.col("_first.received_at").alias("first_received_at"),
        "deliveries",
    )


def replace_ids(lake: Lake, updates: DataFrame) -> None:
    """Replace the rows of the updated message ids, bucket by bucket."""
    spark = lake.spark
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(ID_BUCKETS)).cast("int")
    updates = updates.withColumn("id_bucket", bucket)
    if lake.exists(ONCE_TABLE):
        touched = [r["id_bucket"] for r in updates.select("id_bucket").distinct().collect()]
        if not touched:
            return
        kept = (
            lake.read(ONCE_TABLE)
            .where(F.col("id_bucket").isin(touched))
            .join(updates.select("message_id"), "message_id", "left_anti")
        )
        updates = kept.select(*updates.columns).unionByName(updates)
    checkpoint_dir(spark)
    lake.overwrite_partitions(updates.checkpoint(eager=True), ONCE_TABLE, ["id_bucket"])


def load_once_per_message_from(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    stream = read_parquet_stream(spark, source, max_files)
    query = (
        first_deliveries(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: replace_ids(lake, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return lake.read(ONCE_TABLE).select(
        "message_id", "subscription", "body", "first_received_at", "deliveries"
    )


def load_once_per_message(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_once_per_message_from(
        spark,
        table_path(source_dir, "ingest_messages"),
        lake_for(spark, source_dir),
        stream_checkpoint(spark, source_dir, "messages_once"),
    )

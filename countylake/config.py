"""Where the lake lives and how a session is built.

Every job that stores a table writes under a *lake*: a folder on shared storage
(HDFS, an object store, or a local folder in tests).  The root comes from the
session setting ``spark.countylake.lake.root``; when it is unset, the lake sits under
Spark's own ``spark.sql.warehouse.dir``.  Each source folder gets its own lake
below the root, so loading two datasets never mixes their tables.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster names
in ``spark.checkpoint.dir``; only when that is unset does the lake provide one.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.countylake.lake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "countylake")


def dataset_slug(source_dir: str) -> str:
    """A short, stable, filesystem- and catalog-safe name for a source folder."""
    tail = re.sub(r"[^0-9A-Za-z]+", "_", source_dir.rstrip("/").split("/")[-1]).strip("_")
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{tail or 'data'}_{digest}".lower()


def dataset_lake(spark: SparkSession, source_dir: str) -> str:
    return _join(lake_root(spark), dataset_slug(source_dir))


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, registered with the SparkContext.

    The cluster's ``spark.checkpoint.dir`` wins; the lake provides a folder
    only when none is set.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session has no local context; the setting is used as is
        return configured or _join(lake_root(spark), "_checkpoints")
    current = sc.getCheckpointDir()
    if current:
        return current
    path = configured or _join(lake_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def parallelism(spark: SparkSession) -> int:
    """How many tasks to spread CPU-heavy per-file work over."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:  # a remote session has no local context
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def stream_checkpoint(spark: SparkSession, source_dir: str, job: str) -> str:
    """Checkpoint location of one streaming job from one source folder into one lake.

    Progress says what a lake already holds, so another lake starts from the beginning.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or _join(lake_root(spark), "_checkpoints")
    return _join(base, "streams", dataset_slug(dataset_lake(spark, source_dir)), job)


def build_session(app_name: str = "countylake", master: str | None = None) -> SparkSession:
    """Session defaults for running jobs from the command line."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

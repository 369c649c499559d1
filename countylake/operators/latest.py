"""Pick one winning row per key, and compare consecutive snapshots.

``latest_by`` keeps, per key, the row with the greatest ordering struct.  It is
a single ``max`` aggregate, combined map-side before the shuffle, so a key that
holds a large share of the rows is reduced on every task before it moves.

``snapshot_diff`` compares each snapshot (a loaded file) with the one before
it.  The file order is a window over one row per file (file metadata only, not
data rows); the data rows themselves meet in one full outer join keyed by
(file, entity), spread over the cluster by that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row with the greatest ``order``.

    ``order`` lists the tie-break columns, most significant first; a null sorts
    lowest.  Columns of ``keep`` not in ``order`` break any remaining tie.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in keep]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*fields)).alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in keep if c not in key])
    )


def file_sequence(files: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """``file_name, previous_file`` for files ordered by ``fetched_at`` then name."""
    w = Window.partitionBy(*partition).orderBy("fetched_at", "file_name")
    return files.select(
        *partition, "file_name", F.lag("file_name").over(w).alias("previous_file")
    )


def snapshot_diff(
    values: DataFrame,
    sequence: DataFrame,
    entity: Sequence[str],
    value: str,
) -> DataFrame:
    """Full outer join of each file's values with its previous file's values.

    ``values`` has ``file_name``, the ``entity`` columns and ``value`` (one row
    per file and entity).  Returns ``file_name, previous_file, *entity,
    old_value, new_value`` for every entity in either file, for files that have
    a previous file.
    """
    seq = sequence.where(F.col("previous_file").isNotNull())
    new = values.join(seq, "file_name").select(
        "file_name", "previous_file", *entity, F.col(value).alias("new_value")
    )
    old = values.join(
        seq.select(F.col("file_name").alias("_next"), F.col("previous_file").alias("file_name")),
        "file_name",
    ).select(
        F.col("_next").alias("file_name"),
        F.col("file_name").alias("previous_file"),
        *entity,
        F.col(value).alias("old_value"),
    )
    return new.join(old, ["file_name", "previous_file", *entity], "full_outer")

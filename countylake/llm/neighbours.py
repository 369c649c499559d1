"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are rotated at random, so that any few dimensions carry an even share of a
distance, and dealt into lists around centroids.  A list is held in column
blocks: the first dimensions of all its vectors, then the next.  For each query that
probes the list, the scan adds up squared differences block by block.  After each block a
hypothesis test compares the partial sum with the distance to beat, and
candidates that are very unlikely to beat it are abandoned.
Exact distances, in double precision on the original vectors, rank what is left.

Equal vectors are scanned once: a group of copies is represented by its
``k + 1`` smallest ids, which is all that any result can show of it.  Large
lists are split, so that a task holds at most about ``ROWS_PER_TASK`` vectors.

Centroids are fitted on at most ``SAMPLE`` distinct vectors, chosen by a hash of their id; all vectors are indexed.

Edge cases: vectors that are null, empty, zero or hold null or non-finite
components take no part, nor do vectors whose length is not the most frequent one.  Ties
go to the smaller id.  A query with fewer candidates than ``k`` gets all that its lists hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylake.llm.texts import stored

SAMPLE = 20_000
ROWS_PER_TASK = 20_000
DIMENSIONS_PER_BLOCK = 16
#: Width of the test: the larger, the fewer true neighbours are abandoned.
CONFIDENCE = 2.1
MOST_LISTS = 1024
#: Share of the lists that a query probes, and their least number.
PROBED_SHARE, LEAST_PROBED = 0.6, 24


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float32) -> np.ndarray:
    """The rows of an Arrow list column of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on a sample, from evenly spread starting rows."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(sample, centroids).argmin(axis=1)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, sample)
        count = np.bincount(nearest, minlength=lists)
        centroids[count > 0] = total[count > 0] / count[count > 0, None]
    return centroids


def random_rotation(size: int, seed: int = 7) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0].astype(np.float32)


def adaptive_scan(query: np.ndarray, blocks: list[np.ndarray], exact, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and exact distances of the ``k`` nearest vectors of a list.

    ``blocks`` hold the rotated vectors by dimension, ``exact(rows)`` gives true distances.
    """
    total = sum(len(b) for b in blocks)
    size = blocks[0].shape[1]
    step = max(4 * k, 64)  # the first rows set the distance to beat
    rows, distances = np.zeros(0, np.int64), np.zeros(0)
    start = 0
    while start < size:
        alive = np.arange(start, min(start + step, size))
        start, step = start + step, 4096
        if len(rows) >= k:
            beat, partial, seen = distances.max() ** 2, np.zeros(len(alive), np.float32), 0
            for block in blocks:
                values = block[:, alive] - query[seen : seen + len(block), None]
                partial += np.einsum("ij,ij->j", values, values)
                seen += len(block)
                width = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < total else 1 + 1e-4
                near = partial <= beat * seen / total * width
                alive, partial = alive[near], partial[near]
        rows = np.append(rows, alive)
        distances = np.append(distances, exact(alive))
        best = np.lexsort((rows, distances))[:k]
        rows, distances = rows[best], distances[best]
    return rows, distances


def _scan_list(rotation: np.ndarray, k: int):
    def scan(part: pa.Table) -> pa.Table:
        seeks = part["seeks"].to_numpy(zero_copy_only=False).astype(bool)
        ids, vectors = part["id"].to_numpy(), matrix(part["vector"])
        held = np.flatnonzero(~seeks)
        held = held[np.argsort(ids[held], kind="stable")]
        turned = np.ascontiguousarray((vectors[held] @ rotation).T)
        blocks = [turned[d : d + DIMENSIONS_PER_BLOCK] for d in range(0, len(turned), DIMENSIONS_PER_BLOCK)]
        out: tuple[list, list, list] = ([], [], [])
        for at in np.flatnonzero(seeks) if len(held) else ():
            query = vectors[at].astype(np.float64)

            def exact(rows: np.ndarray, query=query) -> np.ndarray:
                return np.sqrt(((vectors[held[rows]].astype(np.float64) - query) ** 2).sum(axis=1))

            rows, distances = adaptive_scan(vectors[at] @ rotation, blocks, exact, k)
            for column, values in zip(out, (np.full(len(rows), ids[at]), ids[held[rows]], distances), strict=True):
                column.append(values)
        query_ids, found, scores = (np.concatenate(c) if c else np.zeros(0) for c in out)
        return pa.table({
            "query": pa.array(query_ids.astype(np.int64)), "id": pa.array(found.astype(np.int64)), "score": pa.array(scores.astype(np.float64)),
        })

    return scan


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
    probed_share: float = PROBED_SHARE,
) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` marks: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("seeks")
    ).where("id is not null")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["size"])

    # the smallest ids of each distinct vector: all that its copies can add to a result
    in_copies = Window.partitionBy("vector").orderBy("id")
    copies = (
        usable.withColumn("n", F.row_number().over(in_copies)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    distinct = stored(copies.select(F.col("ids")[0].alias("id"), "ids", "vector"), "vectors")
    queries = stored(
        usable.where("seeks").join(distinct.select(F.col("id").alias("query"), "vector"), "vector").select("id", "query"), "queries"
    )

    sample = matrix(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"])
    lists = int(np.clip(np.sqrt(distinct.count()), 1, min(MOST_LISTS, len(sample))))
    centroids = fit_centroids(sample, lists)
    rotation = random_rotation(sizes["size"])
    probed = min(lists, max(LEAST_PROBED, int(np.ceil(probed_share * lists))))

    def near_lists(count: int):
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                distances = squared_distances(matrix(batch), centroids)
                nearest = np.argsort(distances, axis=1, kind="stable")[:, :count].astype(np.int32)
                yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * count, nearest.ravel())

        of.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(of, "array<int>")("vector")

    listed = stored(distinct.select("id", "vector", near_lists(1).alias("l")).select("id", "vector", F.col("l")[0].alias("list")), "lists")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / ROWS_PER_TASK).cast("int").alias("parts"))
    sought = distinct.join(queries.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    probes = sought.select("id", "vector", F.explode(near_lists(probed)).alias("list"))
    held = listed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = probes.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["list", "part", "id", "vector"]
    found = (
        held.select(*columns, F.lit(False).alias("seeks"))
        .union(asked.select(*columns, F.lit(True).alias("seeks")))
        .groupBy("list", "part")
        .applyInArrow(_scan_list(rotation, k + 1), "query long, id long, score double")
    )

    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    best = (
        found.join(distinct.select("id", "ids"), "id")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    )
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.withColumnRenamed("id", "query_id").join(best, "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )

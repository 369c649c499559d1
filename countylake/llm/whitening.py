"""Whitening: vectors projected on their leading principal components, each scaled to variance 1.

The components are eigenvectors of the covariance V of all vectors.  They are found by subspace
iteration with a Chebyshev filter: a block of directions is multiplied by a
polynomial in V that stays small on the unwanted part of the spectrum and grows fast above it.
Then QR and a Rayleigh-Ritz step turn the block into the best eigenvectors that it holds, until the residual of
every wanted one certifies it.  V itself is never built: each multiplication is a pass over the
centred rows, which the tasks hold as packed blocks, and only as many
numbers as the block of directions has come back to the driver.

Components enter as integers, ``floor(64 * c)``, so that counts, sums and deviations are exact.

Edge cases: vectors that are null, empty, or hold null or non-finite components take no part, nor do vectors
whose length is not the most frequent one.  Directions without variance give no component: a table of equal
vectors, or of one, gives no rows.  Components beyond 2^44 count as that; a deviation that no long integer holds is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import stored

STEPS, OFFSET = 64, 1_000_000
#: Numbers in one packed block of rows.
BLOCK_NUMBERS = 1 << 19
#: Directions held beyond the wanted ones; they widen the gap that the filter uses.
SPARE = 16
#: Most growth of one eigenvector over another between two orthogonalisations.
MOST_SPREAD = 1e7
#: Residual, as a share of the largest eigenvalue, at which a component is certified.
TOLERANCE = 2e-14
MOST_ROUNDS = 200


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def of_one_length(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The usable rows whose vectors have the most frequent length, and that length (0 without any)."""
    rows = vectors.where(usable(F.col(vector)))
    size = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size(vector) == size["size"]), size["size"]) if size else (rows, 0)


def whole_steps(batch: pa.Array, size: int) -> np.ndarray:
    """The rows of an Arrow list column as whole steps, exact in double precision."""
    values = batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(STEPS * values), -(2.0**50), 2.0**50).reshape(-1, size)


def packed_rows(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """All vectors as blocks of at most ``BLOCK_NUMBERS`` numbers each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = whole_steps(batch.column(0), size)
            for start in range(0, len(steps), max(1, BLOCK_NUMBERS // size)):
                block = steps[start : start + max(1, BLOCK_NUMBERS // size)]
                yield pa.record_batch({"block": pa.array([block.tobytes()], pa.binary())})

    return rows.select(vector).mapInArrow(pack, "block binary")


def summed(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks; ``of`` gives arrays of one shape, whose numbers are added by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = of(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total), dtype=np.int32)), "value": pa.array(total)})

    sums = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toArrow()
    return table["value"].to_numpy()[np.argsort(table["at"].to_numpy())]


def spectrum_floor(multiply: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A lower bound of all eigenvalues, from a few Lanczos steps."""
    q = np.random.default_rng(1).standard_normal(size)
    basis, diagonal, beside = [q / np.linalg.norm(q)], [], []
    for _ in range(min(steps, size)):
        w = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ w)
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        rest = np.linalg.norm(w)
        beside.append(rest)
        if rest <= 1e-10 * max(map(abs, diagonal)):
            break
        basis.append(w / rest)
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, ritz[0] - beside[-1])


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply`` gives V times a block of directions.  Certified vectors leave the block, and the others are kept at right angles to them.
    """
    lowest = spectrum_floor(multiply, size)
    width = min(size, count + SPARE)
    block = np.linalg.qr(np.random.default_rng(2).standard_normal((size, width)))[0]
    product = multiply(block)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    best, stalled = np.inf, 0
    for _ in range(MOST_ROUNDS):
        small = block.T @ product
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        rest = product - block * ritz
        rest -= vectors @ (vectors.T @ rest)
        scale = max([*values[:1], ritz[0], 1e-300])
        residual = np.linalg.norm(rest, axis=0) / scale
        wanted = count - len(values)
        certified = int(np.argmax(np.append(residual[:wanted] > TOLERANCE, True)))
        # rounding sets a floor to what can be reached: stop there
        worst = residual[:wanted].max()
        stalled = stalled + 1 if worst > best / 2 and not certified else 0
        best = min(best, worst)
        if stalled >= 3 and worst < 1e-11:
            certified = wanted
        values, vectors = np.append(values, ritz[:certified]), np.hstack([vectors, block[:, :certified]])
        if len(values) >= count:
            break
        block, product, ritz = block[:, certified:], product[:, certified:], ritz[certified:]
        block, product = chebyshev_filtered(multiply, block, product, ritz, lowest)
        for _ in range(2):
            block = block - vectors @ (vectors.T @ block)
            block = np.linalg.qr(block)[0]
        product = multiply(block)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def chebyshev_filtered(
    multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, ritz: np.ndarray, lowest: float
) -> tuple[np.ndarray, np.ndarray]:
    """The block times a Chebyshev polynomial in V that is small between ``lowest`` and its least Ritz value."""
    low, high = min(lowest, ritz[-1]), ritz[-1]
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-12 * max(ritz[0], 1e-300))
    ahead = max((ritz[0] - centre) / half, 1.0)
    growth = np.log(ahead + np.sqrt(ahead * ahead - 1)) or 1e-3
    degree = int(np.clip(np.log(MOST_SPREAD) / growth, 1, 30))
    before, now = block, (product - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - centre * now) / half - before
    return now / np.linalg.norm(now, axis=0), product


def whiten(vectors: DataFrame, count: int = 32, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector and component.

    ``component`` counts from 1 by falling variance.  ``whitened`` is the vector's value on it, ``explained`` the component's
    share of all variance, ``identity_error`` the largest difference between the covariance of the
    whitened values and the identity, and ``deviation`` the squared distance of the vector from the mean times the square of ``n``.
    """
    rows, size = of_one_length(vectors, vector)
    ddl = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    result = f"{vec_id} {vectors.schema[vec_id].dataType.simpleString()}, {ddl}"
    empty = vectors.sparkSession.createDataFrame([], result)
    if not size:
        return empty
    blocks = stored(packed_rows(rows, vector, size), "blocks")
    exact = summed(blocks, size, lambda steps: np.append(steps.astype(np.int64).sum(axis=0), len(steps)), "long")
    n, sums = int(exact[-1]), exact[:-1]
    mean = sums / n

    def multiply(block: np.ndarray) -> np.ndarray:
        return summed(blocks, size, lambda steps: (steps - mean).T @ ((steps - mean) @ block)).reshape(block.shape) / n

    trace = summed(blocks, size, lambda steps: np.atleast_1d(((steps - mean) ** 2).sum()))[0] / n
    if not trace:
        return empty
    values, axes = leading_components(multiply, size, min(count, size))
    kept = values > 1e-12 * values[0]
    values, axes = values[kept], axes[:, kept]
    turn = axes / np.sqrt(values)
    covariance = summed(blocks, size, lambda steps: ((steps - mean) @ turn).T @ ((steps - mean) @ turn)).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        components = len(values)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                steps = whole_steps(part.column(1), size)
                yield pa.record_batch({
                    vec_id: part.column(0).take(pa.array(np.repeat(np.arange(len(steps)), components))),
                    "component": pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(steps))),
                    "n": pa.array(np.full(len(steps) * components, n)),
                    "deviation": deviations(steps, sums, n).take(pa.array(np.repeat(np.arange(len(steps)), components))),
                    "whitened": pa.array(((steps - mean) @ turn).ravel()),
                    "explained": pa.array(np.tile(values / trace, len(steps))),
                    "identity_error": pa.array(np.full(len(steps) * components, error)),
                })

    return rows.select(vec_id, vector).mapInArrow(project, result)


def deviations(steps: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """The exact squared length of ``n * row - sums`` for each row; the offset of the integers cancels out."""
    largest = (np.abs(steps).max(initial=0) + 1) * n + np.abs(sums).max()
    if largest * largest * len(sums) < 2.0**62:
        return pa.array(((n * steps.astype(np.int64) - sums) ** 2).sum(axis=1))
    totals = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True)) for row in steps]
    return pa.array([total if total < 2**63 else None for total in totals], pa.int64())

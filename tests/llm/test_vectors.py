"""Whitening and vector codes against plain computations on small tables that the tests build."""

import hashlib

import numpy as np
import pytest

from countylake.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(count, size=24, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    return [centres[k % 5] + rng.normal(size=size) * np.linspace(0.2, 1.5, size) for k in range(count)]


@pytest.fixture
def table(spark):
    rows = [(3 * k + 1, v.tolist(), k % 3 or None) for k, v in enumerate(vectors(700))]
    rows += [(3 * k, rows[5][1], 7) for k in range(200)]  # copies of one vector
    odd = [(9001, None, 1), (9002, [], 1), (9003, [None] * 24, 1), (9004, [float("nan")] * 24, 1), (9005, [float("inf")] + [0.0] * 23, 1), (9006, [1.0], 1)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


def test_whitened_vectors(table):
    rows, frame = table
    got = whitening.whiten(frame, count=10).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array([np.array(r[1], np.float32) for r in sorted(rows)], np.float64)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]
    expected = centred @ axes / np.sqrt(values)
    whitened = got["whitened"].to_numpy().reshape(n, 10)
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-8
    assert got["vec_id"].tolist() == np.repeat(sorted(r[0] for r in rows), 10).tolist()
    assert got["component"].tolist() == list(range(1, 11)) * n
    assert got["deviation"].tolist() == np.repeat(((n * x - x.sum(axis=0)) ** 2).sum(axis=1), 10).tolist()
    assert np.allclose(got["explained"], np.tile(values / np.var(x, axis=0).sum(), n), rtol=1e-9)
    assert set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1)], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # the second direction has no variance
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [3.0, 2.0], 1)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in one) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviations_beyond_double_precision():
    steps = np.array([[2.0**40, 1.0], [3.0, 2.0]])
    got = whitening.deviations(steps, np.array([5, 7]), 3)
    assert got.to_pylist() == [None, (3 * 3 - 5) ** 2 + (3 * 2 - 7) ** 2]


def plain_codes(rows):
    """Lloyd's rounds over all rows at once."""
    ids = sorted(range(len(rows)), key=lambda k: (rows[k][0], rows[k][1]))
    x = np.floor(4096 * np.array([np.array(r[1], np.float32) for r in rows], np.float64)).astype(np.int64)
    books = [part[ids[:16]] for part in np.split(x, 8, axis=1)]
    for last in [False] * 6 + [True]:
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(np.split(x, 8, axis=1), books, strict=True)]
        nearest = [d.argmin(axis=1) for d in distances]
        if last:
            return np.stack(nearest, axis=1), sum(d.min(axis=1) for d in distances), books
        for part, book, near in zip(np.split(x, 8, axis=1), books, nearest, strict=True):
            for k in set(near.tolist()):
                book[k] = part[near == k].sum(axis=0) // (near == k).sum()


def test_codes_equal_plain_rounds(table, spark, tmp_path):
    rows, frame = table
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(rows)
    got = {r.vec_id: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    by_label = {}
    for row, error in zip(rows, errors, strict=True):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    assert len(got) == len(rows)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    for (vec_id, _, label), code, error in zip(rows, codes, errors, strict=True):
        row = got[vec_id]
        assert (row.code, row.error, row.label_error) == ("".join(f"{c:02x}" for c in code), error, by_label[label])
        assert row.codebooks_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_codes_of_few_vectors(spark):
    nothing, books = vector_codes.encode(spark.createDataFrame([(1, None, 1)], SCHEMA), ["vec_id"])
    assert nothing.count() == 0 and books == []
    two = spark.createDataFrame([(2, [0.5] * 8, 1), (1, [0.0] * 8, 1), (2, [0.0] * 8, 1)], SCHEMA)
    found, books = vector_codes.encode(two, ["vec_id"])
    # the three smallest (id, vector) pairs; the second and the first hold equal vectors
    assert sorted(map(tuple, found.collect())) == [(1, "00" * 8, 0), (2, "00" * 8, 0), (2, "02" * 8, 0)]


def test_a_tree_decides_as_brute_force_does():
    rng = np.random.default_rng(5)
    for points in (rng.integers(-5, 5, (3000, 2)), rng.normal(0, 500, (3000, 8)).astype(np.int64), np.zeros((40, 3), np.int64)):
        tree = vector_codes.CoverTree.unpacked(vector_codes.build_tree(points).packed())
        book = points[:16]
        distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        codes, errors = vector_codes.codes_and_errors(tree, book)
        assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
        for at in range(len(tree.centre)):
            inside = tree.points[tree.first[at] : tree.last[at]]
            assert vector_codes._lengths(inside - tree.points[tree.centre[at]]).max() <= tree.radius[at]

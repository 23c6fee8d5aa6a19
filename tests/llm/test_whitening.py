import random

import numpy as np

from gridmart.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component int, vector string"


def _check(rows, found, components=4):
    """Compare with the eigenvectors of the covariance matrix of the distinct vectors."""
    whole = {i: tuple(int(x) for x in np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in rows}
    distinct = sorted(set(whole.values()))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    matrix = np.array(distinct, float) - np.array(sums, float) / n
    values, vectors = np.linalg.eigh(matrix.T @ matrix / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    for component in range(1, components + 1):
        got = {row["vec_id"]: row for row in found if row["component"] == component}
        assert set(got) == set(whole)
        want = {i: (np.array(x) - np.array(sums) / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1]) for i, x in whole.items()}
        sign = np.sign(sum(got[i]["whitened"] * want[i] for i in want))
        for i, row in got.items():
            assert abs(sign * row["whitened"] - want[i]) < 1e-8
            assert row["n"] == n and row["deviation"] == sum((n * x - s) ** 2 for x, s in zip(whole[i], sums))
            assert abs(row["explained"] - values[component - 1] / values.sum()) < 1e-9 and row["identity_error"] < 1e-9


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(k, 6 / (k + 1)) for k in range(7)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(400)]
    bad = [(5000, None), (5001, [1.0, None] + [0.0] * 5), (5002, [float("nan")] * 7), (5003, [float("-inf")] * 7)]
    frame = spark.createDataFrame([(i, v, 9, "x") for i, v in rows + bad], SCHEMA).repartition(5)
    _check(rows, whitening.whiten(whitening.whole_vectors(frame)).collect())


def test_nearly_dependent_columns_keep_their_precision(spark):
    rng = random.Random(6)
    rows = []
    for i in range(200):
        a, b = rng.randrange(-(10**6), 10**6), rng.randrange(-(10**6), 10**6)
        rows.append((i, [a, b, a + b + rng.choice([-1, 1]), rng.choice([-1, 1])]))
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")).collect()
    table = np.zeros((200, 4))
    for row in found:
        table[row["vec_id"], row["component"] - 1] = row["whitened"]
    # The last two components are a million times smaller than the first two.
    assert np.abs(table.T @ table / 200 - np.eye(4)).max() < 1e-7 and found[0]["identity_error"] < 1e-7


def test_vectors_without_spread(spark):
    rows = [(1, [2.0, 1.0, 0.0]), (2, [2.0, 3.0, 0.0]), (2, [2.0, 3.0, 0.0]), (None, [2.0, 1.0])]
    found = whitening.whiten(whitening.whole_vectors(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA))).collect()
    assert len(found) == 4 * 3
    assert all((row["whitened"] is None) == (row["component"] > 1) for row in found)
    assert all(abs(abs(row["whitened"]) - 1) < 1e-12 for row in found if row["component"] == 1)
    same = whitening.whiten(spark.createDataFrame([(i, [5, 5]) for i in range(3)], "vec_id bigint, vector array<bigint>")).collect()
    assert len(same) == 6 and all(row["whitened"] is None and row["deviation"] == 0 for row in same)


def test_very_large_values_and_empty_tables(spark):
    rows = [(0, [1e30, 1.0]), (1, [-1e30, 2.0]), (2, [0.0, 3.0])]
    found = whitening.whiten(whitening.whole_vectors(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA))).collect()
    assert {row["deviation"] is None for row in found if row["vec_id"] < 2} == {True}
    assert whitening.whiten(whitening.whole_vectors(spark.createDataFrame([], SCHEMA))).count() == 0
    assert whitening.whiten(whitening.whole_vectors(spark.createDataFrame([(1, [], 1, "x")], SCHEMA))).count() == 0

"""Whitening of vectors by shifted CholeskyQR over distributed rows.

The centred vectors are a matrix Y of which no task or driver ever holds more than a part. Each pass
sums the Gram matrix of Y R^-1 over all rows, takes its Cholesky factor and composes it into R, until
the columns of Y R^-1 are orthonormal. The small triangle R then has the singular values and the
right singular vectors of Y itself, to double precision, which the eigenvectors of one Gram matrix
would not reach for an ill-conditioned Y.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept

COMPONENTS = 4
PASSES = 3
LONGEST = 2**63 - 1
# A component with less than this share of the largest standard deviation is rounding, not spread.
LEAST_SPREAD = 1e-13
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * x) as longs; rows without a vector or with a bad component go.

    Shorter vectors are filled up with zeros.
    """
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = embeddings.where(F.col("embedding").isNotNull()).where(good).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    return vectors.select("vec_id", filled.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centre:
    """The number of vectors and their exact sums; centres rows without rounding."""

    def __init__(self, n: int, sums: list[int], largest: int):
        self.n, self.sums = n, sums
        # Beyond the range of a long, Python's own integers take over.
        self.kind = np.int64 if 2 * n * max(largest, 1) <= LONGEST else object

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - S for each row x, exactly."""
        return vectors.astype(self.kind) * self.n - np.array(self.sums, dtype=self.kind)

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors).astype(np.float64) / self.n

    def squares(self, vectors: np.ndarray) -> list[int | None]:
        """The summed squares of each row's deviations; None where a long can't hold them."""
        away = self.deviations(vectors)
        if (away.astype(np.float64) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
            return (away**2).sum(axis=1).tolist()
        exact = (away.astype(object) ** 2).sum(axis=1)
        return [int(value) if value <= LONGEST else None for value in exact]


def _centre(distinct: DataFrame) -> Centre:
    """One exact sum per dimension reaches the driver."""
    places = distinct.select(F.posexplode("vector").alias("place", "x"))
    sums = places.groupBy("place").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.max(F.abs(F.col("x").cast("decimal(20,0)"))).alias("most")
    )
    rows = sums.orderBy("place").collect()
    return Centre(rows[0]["n"], [int(row["sum"]) for row in rows], int(max(row["most"] for row in rows)))


def gram(distinct: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all changed vectors. Each task adds up its own rows; the entries are then summed by place."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = change(_matrix(batch.column(0)))
                total += rows.T @ rows
        line, place = np.triu_indices(width)
        for at in range(0, len(line), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[some].astype(np.int32)), pa.array(place[some].astype(np.int32)), pa.array(total[line[some], place[some]])],
                names=["line", "place", "value"],
            )

    sums = distinct.select("vector").mapInArrow(part, "line int, place int, value double").groupBy("line", "place").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    result = np.zeros((width, width))
    line, place = found["line"].to_numpy(), found["place"].to_numpy()
    result[line, place] = result[place, line] = found["value"].to_numpy()
    return result


def _factor(matrix: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, with a shift that outweighs rounding where the matrix is near singular."""
    width = len(matrix)
    shift = 11 * (n * width + width * (width + 1)) * 2.0**-53 * max(np.trace(matrix), 1e-300)
    if not shifted:
        try:
            return np.linalg.cholesky(matrix).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(matrix + min(shift, np.trace(matrix)) * np.eye(width)).T


def triangle(distinct: DataFrame, centre: Centre, passes: int = PASSES) -> np.ndarray:
    """A square matrix R with R^T R = Y^T Y for the centred rows Y, accurate also where Y is ill-conditioned."""
    width = len(centre.sums)
    whole = np.eye(width)
    for number in range(passes):
        factor = whole

        def orthogonal(vectors: np.ndarray) -> np.ndarray:
            rows = centre.rows(vectors)
            return np.linalg.solve(factor.T, rows.T).T if number else rows

        products = gram(distinct, width, orthogonal)
        if not products.any():
            return np.zeros((width, width))
        if number < passes - 1:
            whole = _factor(products, centre.n, shifted=number == 0) @ whole
    # The last Gram matrix is the identity but for directions without spread: its square root drops these.
    values, vectors = np.linalg.eigh(products)
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ whole


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened principal components of every row of ``vec_id`` and ``vector`` (longs).

    The components are fitted on each distinct vector once: ``n`` vectors. A row per row and component
    (numbered from 1 by falling variance, at most one per dimension): ``deviation`` is the sum over
    dimensions of (n * x - S)^2 with the vectors' sums S, ``whitened`` the centred row's projection in
    standard deviations, ``explained`` the component's share of the variance and ``identity_error`` how
    far the covariance of ``whitened`` over the fitted vectors is from the identity.

    A direction in which the vectors don't differ can't be whitened: ``whitened`` is NULL there. So is
    a ``deviation`` beyond a long. Repeated rows, equal vectors and a NULL ``vec_id`` stay rows of
    their own; an empty table or vectors without dimensions give no rows.
    """
    spark = vectors.sparkSession
    distinct = vectors.select("vector").distinct().transform(kept)
    if not distinct.where(F.size("vector") > 0).take(1):
        return spark.createDataFrame([], WHITENED)
    centre = _centre(distinct)
    n = centre.n
    _, spread, directions = np.linalg.svd(triangle(distinct, centre))
    trace = float((spread**2).sum()) / n
    count = min(components, len(spread))
    alive = spread[:count] > LEAST_SPREAD * max(spread[0], 1e-300)
    scaled = directions[:count].T / np.where(alive, spread[:count] / np.sqrt(n), np.inf)
    explained = [float(value**2 / n / trace) if trace else None for value in spread[:count]]
    covariance = gram(distinct, count, lambda vectors: centre.rows(vectors) @ scaled) / n
    error = float(np.abs(covariance - np.eye(count))[np.ix_(alive, alive)].max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            whitened = centre.rows(rows) @ scaled
            size = len(rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, n)),
                    pa.array(centre.squares(rows), pa.int64()).take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(whitened.ravel(), mask=~np.tile(alive, size)),
                    pa.array(explained * size, pa.float64()),
                    pa.array(np.full(size * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select("vec_id", "vector").mapInArrow(project, WHITENED)

"""Exact top-k search by inner product: a Voronoi join that sends queries only where they can win."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.storage import kept

PIVOTS = 64
GROUP_ROWS = 8192
TILE_CELLS = 1 << 21
EXACT = 2.0**53
MARGIN = 1e-6
CELLED = "vec_id bigint, vector array<double>, cell int, along double, across double"
ASKING = "query_id bigint, query array<double>, sure double"
GROUPED = "cell int, part int, block int"
FOUND = "query_id bigint, version bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * x); rows without an id or with a bad component go.

    Shorter vectors are filled up with zeros, which change no inner product.
    """
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(good)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return vectors.select("vec_id", filled.alias("vector"))


def inner(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, exact: beyond the exact doubles they are summed as integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    queries, vectors = (np.array([[int(x) for x in row] for row in matrix], dtype=object) for matrix in (queries, vectors))
    products = queries @ vectors.T
    return np.clip(products, -(2**63), 2**63 - 1).astype(np.int64)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """Each query's k best rows among ``vectors``, ties to the smaller id, rows of its own id left out.

    ``query`` is the query's place in ``queries``.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = [(np.zeros(0, dtype=np.int64),) * 4]
    step = max(1, TILE_CELLS // max(1, len(ids)))
    for at in range(0, len(query_ids), step):
        own = query_ids[at : at + step]
        scores = inner(queries[at : at + step], vectors)
        other = own[:, None] != ids[None, :]
        scores[~other] = np.iinfo(np.int64).min
        if len(ids) > k:
            other &= scores >= np.partition(scores, len(ids) - k, axis=1)[:, [len(ids) - k]]
        row, column = np.nonzero(other)
        value = scores[row, column]
        rank = np.lexsort((ids[column], -value.astype(object) if value.min(initial=0) == np.iinfo(np.int64).min else -value, row))
        row, column, value = row[rank], column[rank], value[rank]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        found.append((at + row[keep], own[row[keep]], ids[column[keep]], value[keep]))
    return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


class Cells:
    """Cells around pivots, each with a summary that bounds its members' inner products.

    A member is split into its length along the pivot's direction and the length of what is left.
    So is a query. The lengths along multiply, and the rest adds at most the product of its lengths.
    """

    def __init__(self, pivots: np.ndarray):
        length = np.sqrt((pivots**2).sum(axis=1))
        self.pivots, self.directions = pivots, pivots / np.where(length > 0, length, 1)[:, None]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's nearest pivot, and its lengths along and across that pivot's direction."""
        cell = ((self.pivots**2).sum(axis=1) - 2 * points @ self.pivots.T).argmin(axis=1)
        own = self.directions[cell]
        along = (points * own).sum(axis=1)
        return cell, along, np.sqrt(((points - along[:, None] * own) ** 2).sum(axis=1))

    def summarise(self, cell: np.ndarray, least: np.ndarray, most: np.ndarray, across: np.ndarray) -> None:
        self.numbers, self.least, self.most, self.across = cell, least, most, across

    def reached(self, queries: np.ndarray, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and the place of a cell that may hold a score of at least ``sure``."""
        along = queries @ self.directions[self.numbers].T
        square = (queries**2).sum(axis=1)[:, None]
        bound = np.maximum(along * self.least, along * self.most) + np.sqrt(np.maximum(square - along**2, 0)) * self.across
        size = np.maximum(np.abs(self.least), np.abs(self.most)) + self.across
        # Rounding must not rule out a cell that just reaches the score.
        return np.nonzero(bound + MARGIN * np.sqrt(square) * size >= sure[:, None])


def _dealt(ids: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A share for each id, from 0 to its number of ``shares`` - 1."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return mixed.astype(np.int64) % shares


def _repeated(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place as often as ``times`` says, and the copies' numbers from 0 on."""
    row = np.repeat(np.arange(len(times)), times)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)


def _sliced(names: list[str], rows: np.ndarray, columns: list, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``columns`` taken at ``rows`` beside int ``keys``, in batches of bounded size."""
    for at in range(0, len(rows), 10_000):
        some = slice(at, at + 10_000)
        taken = [column.take(pa.array(rows[some])) for column in columns]
        yield pa.RecordBatch.from_arrays([*taken, *(pa.array(key[some].astype(np.int32)) for key in keys)], names=names)


def number_of_pivots(rows: int) -> int:
    """Pivots for a table: their number grows with its square root.

    While cells would hold fewer than ``GROUP_ROWS`` rows there are fewer. So even where no cell can be
    ruled out, a query is sent about as often as plain blocks of rows would need.
    """
    return max(PIVOTS, min(int(rows**0.5), rows // GROUP_ROWS))


def voronoi_cells(vectors: DataFrame, pivots: int) -> tuple[Cells, DataFrame, np.ndarray, list]:
    """The cells of a table, its rows with their cell, each cell's number of rows, and the pivots' rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    rows = sorted({(row["vec_id"], tuple(row["vector"])) for row in rows})
    cells = Cells(np.array([vector for _, vector in rows], dtype=np.float64).reshape(len(rows), -1))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, along, across = cells.assign(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(along), pa.array(across)],
                    names=["vec_id", "vector", "cell", "along", "across"],
                )

    # Repeated rows are one row from here on.
    celled = vectors.distinct().mapInArrow(nearest, CELLED).transform(kept)
    summary = celled.groupBy("cell").agg(F.min("along"), F.max("along"), F.max("across"), F.count("*")).orderBy("cell").collect()
    number, least, most, across, size = (np.array(column) for column in zip(*summary, strict=True))
    cells.summarise(number, least, most, across)
    return cells, celled, size, rows


def top_k(vectors: DataFrame, every: int = 50, k: int = 5, pivots: int | None = None) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k largest inner products of each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all rows of
    another id. Repeated rows count once. Where an id has several vectors, each of them is a
    candidate, and each has a ranking of its own if it is a query.

    Each vector joins the cell of its nearest pivot (a bounded sample: the rows with the smallest
    hashes of their ids). A query is first compared with rows of its own cell and with the pivots.
    The k-th best score found there is one that it reaches for sure, and it is then sent only to cells
    whose summary allows that score. Full cells are dealt to groups of about ``GROUP_ROWS`` rows, so
    one task never has a whole hot cell. So are the queries of a cell, and each group of members
    meets each group of queries.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    cells, celled, size, rows = voronoi_cells(vectors, pivots or number_of_pivots(total))
    pivot_ids = np.array([vec_id for vec_id, _ in rows], dtype=np.int64)
    groups = -(-size // GROUP_ROWS)
    asking = _with_sure_scores(celled, cells, groups, pivot_ids, every, k).transform(kept)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = cells.reached(_matrix(batch.column(1)), batch.column(2).to_numpy())[1]
                place, times = np.unique(place, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(times)], names=["place", "n"])

    blocks = np.zeros(len(groups), dtype=np.int64)
    for place, asked in asking.mapInArrow(tally, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        blocks[place] = -(-asked // GROUP_ROWS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, place = cells.reached(_matrix(batch.column(1)), batch.column(2).to_numpy())
                block = _dealt(batch.column(0).to_numpy()[query], blocks[place])
                row, part = _repeated(groups[place])
                names = ["query_id", "query", "cell", "part", "block"]
                yield from _sliced(names, query[row], batch.columns[:2], cells.numbers[place[row]], part, block[row])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = np.searchsorted(cells.numbers, batch.column(2).to_numpy())
                part = _dealt(batch.column(0).to_numpy(), groups[place])
                row, block = _repeated(blocks[place])
                names = ["vec_id", "vector", "cell", "part", "block"]
                yield from _sliced(names, row, batch.columns[:2], cells.numbers[place[row]], part[row], block)

    def solve(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "version", "vec_id", "score")})
        asked = _matrix(queries["query"])
        best = best_of(queries["query_id"].to_numpy(), asked, members["vec_id"].to_numpy(), _matrix(members["vector"]), k)
        version = queries["version"].take(best["query"])
        return best.drop_columns("query").add_column(1, "version", version)

    # Vectors of one id are told apart by their hashes.
    sent = asking.mapInArrow(send, f"query_id bigint, query array<double>, {GROUPED}").withColumn("version", F.xxhash64("query"))
    members = celled.mapInArrow(deal, f"vec_id bigint, vector array<double>, {GROUPED}")
    key = ("cell", "part", "block")
    found = sent.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(solve, FOUND)
    best = F.row_number().over(Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_sure_scores(celled: DataFrame, cells: Cells, groups: np.ndarray, pivot_ids: np.ndarray, every: int, k: int) -> DataFrame:
    """The queries, each with a score that k rows reach for sure (``sure``; without limit if too few are known).

    A query meets the pivots and the rows in its own group of its own cell.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = batch.column(2).to_numpy()
                shares = groups[np.searchsorted(cells.numbers, cell)]
                dealt = _dealt(batch.column(0).to_numpy(), shares)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(dealt.astype(np.int32))], names=["vec_id", "vector", "cell", "part"]
                )

    def search(members: pa.Table) -> pa.Table:
        ids, points = members["vec_id"].to_numpy(), _matrix(members["vector"])
        asks = ids % every == 0
        sure = np.full(asks.sum(), -np.inf)
        for others, vectors in ((ids, points), (pivot_ids, cells.pivots)):
            best = best_of(ids[asks], points[asks], others, vectors, k)
            query, score = best["query"].to_numpy(), best["score"].to_numpy().astype(np.float64)
            full = np.bincount(query, minlength=len(sure)) == k
            worst = np.full(len(sure), np.inf)
            np.minimum.at(worst, query, score)
            sure[full] = np.maximum(sure, worst)[full]
        chosen = members.filter(pa.array(asks))
        return pa.table({"query_id": chosen["vec_id"], "query": chosen["vector"], "sure": sure})

    dealt = celled.mapInArrow(part, "vec_id bigint, vector array<double>, cell int, part int")
    return dealt.groupBy("cell", "part").applyInArrow(search, ASKING)

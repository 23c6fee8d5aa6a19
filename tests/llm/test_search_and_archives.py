import gzip
import hashlib
import random

import numpy as np
import pytest

from gridmart.llm import knn, warc

EMBEDDED = "vec_id bigint, embedding array<float>, score int, cell string"


@pytest.mark.parametrize("size", [3, 400])
def test_top_k_equals_all_products(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(6)]) for i in range(size)]
    # Repeated vectors tie; rows with a missing or endless component take no part.
    rows += [(1000 + i, [0.5] * 6) for i in range(30)] + [(50, None), (100 * 50, [1.0, None] + [0.0] * 4), (5050, [float("nan")] * 6)]
    rows = [row for row in {i: (i, v) for i, v in rows}.values()]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], EMBEDDED)
    good = {r["vec_id"]: [int(x) for x in r["vector"]] for r in knn.scaled_vectors(frame).collect()}
    assert set(good) == {i for i, v in rows if v and None not in v and v[0] == v[0]}
    expected = set()
    for query in (i for i in good if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[query], good[i])), i) for i in good if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    found = knn.top_k(knn.scaled_vectors(frame), pivots=16)
    assert {tuple(row) for row in found.collect()} == expected


def test_top_k_bounds_both_sides_of_a_group(spark, monkeypatch):
    rng = random.Random(8)
    frame = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(6)], 1, "x") for i in range(400)], EMBEDDED)
    vectors = knn.scaled_vectors(frame)
    expected = {tuple(row) for row in knn.top_k(vectors, every=2, pivots=4).collect()}
    best_of = knn.best_of

    def bounded(query_ids, queries, ids, members, k):
        assert len(query_ids) <= 60 and len(ids) <= 60
        return best_of(query_ids, queries, ids, members, k)

    monkeypatch.setattr(knn, "GROUP_ROWS", 20)
    monkeypatch.setattr(knn, "best_of", bounded)
    assert {tuple(row) for row in knn.top_k(vectors, every=2, pivots=4).collect()} == expected and len(expected) == 1000


def test_top_k_searches_only_cells_that_may_win(spark, monkeypatch):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.02) for x in centres[i % 12]], 1, "x") for i in range(1200)]
    vectors = knn.scaled_vectors(spark.createDataFrame(rows, EMBEDDED))
    cells, celled, size, _ = knn.voronoi_cells(vectors, 40)
    assert size.sum() == len(rows)
    good = {r["vec_id"]: [int(x) for x in r["vector"]] for r in vectors.collect()}
    queries = [i for i in good if i % 50 == 0]
    expected, sure = set(), []
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(good[query], good[i])), i) for i in good if i != query)[:5]
        sure.append(-scores[-1][0])
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    reached = cells.reached(np.array([good[i] for i in queries], dtype=float), np.array(sure, dtype=float))[0]
    assert len(reached) < len(queries) * len(size) / 2
    sent = spark.sparkContext.accumulator(0)
    best_of = knn.best_of

    def counted(query_ids, queries, ids, members, k):
        sent.add(len(query_ids) * len(ids))
        return best_of(query_ids, queries, ids, members, k)

    monkeypatch.setattr(knn, "best_of", counted)
    assert {tuple(row) for row in knn.top_k(vectors, pivots=40).collect()} == expected
    # All products would be compared once by a plain search.
    assert 0 < sent.value < len(queries) * len(rows) / 2


def test_top_k_counts_repeated_rows_once_and_ranks_each_vector_of_an_id(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)], 1, "x") for i in range(120)]
    again = [(50, [9.0, 9.0, -9.0, 9.0], 1, "x"), (7, [8.0, 8.0, 8.0, 8.0], 1, "x")]
    once = knn.scaled_vectors(spark.createDataFrame(rows + again, EMBEDDED))
    twice = knn.scaled_vectors(spark.createDataFrame((rows + again) * 2, EMBEDDED))
    good = [(r["vec_id"], [int(x) for x in r["vector"]]) for r in once.collect()]
    expected = []
    for query, vector in good:
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in good if i != query)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sum(row[0] == 50 for row in expected) == 10
    for vectors in (once, twice):
        assert sorted(tuple(row) for row in knn.top_k(vectors, pivots=8).collect()) == sorted(expected)


def test_top_k_of_no_vectors(spark):
    assert knn.top_k(knn.scaled_vectors(spark.createDataFrame([], EMBEDDED))).count() == 0


PAGES = [
    (1, "http://a.example/", "same " * 300, 1), (2, None, "same " * 300, 2), (9, "http://b.example/ü x\r\n", "same " * 300, 3),
    (3, "u", "short", 4), (4, "u", "short", 5), (5, "u", None, 6), (6, "u", "", 7), (7, "u", "é" * 100_000, 8), (None, "u", "no id" * 400, 9),
]
SCHEMA = "page_id bigint, url string, html string, digest int"


def test_archives_round_trip(spark, scratch):
    archives = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file://{scratch}/warc")
    rows = {row["page_id"]: row for row in warc.read_archives(archives).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html, _ in PAGES:
        row, payload = rows[page_id], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        expected = ("revisit", 9, None) if page_id in (1, 2) else ("response", None, payload)
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none").count() == 0


def test_each_record_is_a_gzip_member_and_damage_is_noticed(spark, scratch):
    archives = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), f"file://{scratch}/warc")
    paths = [row["path"].removeprefix("file://") for row in archives.collect()]
    records = [record for path in paths for record in warc.members(open(path, "rb"))]
    assert len(records) == len(PAGES) and all(record.startswith(b"WARC/1.1\r\n") for record in records)
    assert b"".join(gzip.open(path).read() for path in paths) == b"".join(records)
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(next(record for record in records if b"short" in record).replace(b"short", b"shirt"))
    with open(paths[0], "r+b") as file:
        file.truncate(200)
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(archives).collect()


def test_stores_that_tasks_cannot_write_to_are_refused_at_once(spark):
    with pytest.raises(ValueError, match="wasbs"):
        warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), "wasbs://box@account/archives")

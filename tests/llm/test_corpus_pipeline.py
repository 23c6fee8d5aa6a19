import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string"


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


# Made-up insults and filler words.
def test_each_text_is_judged_on_its_own(spark, scratch):
    rng = random.Random(2)
    labelled = [(i, " ".join(rng.choices([f"word{n}" for n in range(99)], k=20)) + " blorghead" * (i % 3 == 0)) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in labelled], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    extra = [(None, "you blorghead"), (None, "good day"), (1000, "a blorghead"), (1000, "fine words"), (1001, None)]
    left = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(labelled + extra, SCHEMA), scratch)
    clean = [(None, "good day"), (1000, "fine words"), (1001, None)]
    assert rows_of(left) == sorted([row for row in labelled if row[0] % 3] + clean, key=str)


def test_one_row_of_equal_texts_stays(spark, scratch):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, "c"), (3, "d"), (0, "d"), (None, "e"), (None, "e"), (None, "f"), (4, None), (5, "")]
    left = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert rows_of(left) == sorted([(1, "a b"), (3, "c"), (0, "d"), (None, "e"), (None, "f"), (4, None)], key=str)


def test_one_row_of_near_copies_stays(spark, scratch):
    rng = random.Random(3)
    first, second, third = (" ".join(rng.choices("ab cd ef gh ij kl mn".split(), k=150)) for _ in range(3))
    # Case doesn't change a fingerprint, so these are near copies but not equal texts.
    rows = [(1, first), (1, first), (1, first.upper()), (2, first), (None, first), (None, second), (None, second.upper()), (2, third)]
    left = rows_of(corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), scratch))
    assert [(i, text.lower()) for i, text in left] == sorted([(1, first), (None, second), (2, third)], key=str)


@pytest.mark.parametrize("rows", [0, 60])
def test_the_whole_pipeline(spark, scratch, rows):
    rng = random.Random(4)
    words = [f"word{n}" for n in range(99)]
    # Made-up documents with odd rows: a missing id, text or column, repeats, clashing column names.
    texts = {i: " ".join(rng.choices(words, k=30)) + " blorghead" * (i % 3 == 0) for i in range(rows)}
    odd = [(0, texts[1]), (None, None), (None, texts[2]), (2, texts[2]), (2, texts[2]), (900, "x" * 100_000)] if rows else []
    table = [(i, text, f"sha{i}", None, i) for i, text in [*texts.items(), *odd]]
    schema = "doc_id bigint, text string, text_sha256 string, kept string, special bigint"
    spark.createDataFrame(table, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # Document 0 is toxic, but its other row repeats the text of document 1 and has the smaller id.
    expected = [str(i) for i in {i for i in texts if i % 3} - {1} | ({0, None, 900} if rows else set())]
    assert sorted(str(row["doc_id"]) for row in packed if row["start"] == 0) == sorted(expected)


def test_columns_of_the_documents_stay_as_they_are(spark, scratch):
    rows = [(1, "a b", "mine", 7), (1, "a b", "mine", 7), (2, "a  b", "other", 8), (3, "c", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_sha256 string, times int")
    left = corpus_pipeline.drop_copies(spark, docs, scratch)
    assert left.columns == docs.columns and rows_of(left) == [rows[0], rows[3]]

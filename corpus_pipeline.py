"""Prepare a corpus for training: filter, deduplicate, redact and pack its documents.

``run(spark, folder)`` applies ``STAGES`` in order to the table ``documents``. Each stage reads what
the one before has written, so a lost executor or a stopped run never repeats finished stages' work
in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import exact, packing, personal_data, simhash, toxicity
from gridmart.llm.jobs import tokenizer_file
from gridmart.llm.storage import new_folder


def _only_kept(spark: SparkSession, docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` and ``text_sha256`` that has a ``kept`` row in ``decisions``.

    Only the keys that are dropped or repeated are joined. Their number grows with the corpus, so both
    sides are dealt by key at every size, and the texts move once.
    """
    keys = decisions.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    table = new_folder(spark, "decisions")
    keys.where("times > 1 or not kept").write.parquet(table)
    special = spark.read.parquet(table).hint("merge")
    same = docs["doc_id"].eqNullSafe(special["doc_id"]) & (exact.text_sha256(docs["text"]) == special["text_sha256"])
    left = docs.join(special, same, "left_anti")
    repeated = special.where("times > 1 and kept")
    if repeated.limit(1).count():
        # A column of its own name, as the documents may have one for a digest already.
        digest = "_".join(["text_sha256", *docs.columns])
        rows = docs.join(repeated, same, "left_semi").withColumn(digest, exact.text_sha256(docs["text"]))
        left = left.unionByName(rows.dropDuplicates(["doc_id", digest]).drop(digest))
    return left


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.accepted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return _only_kept(spark, docs, exact.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id."""
    return _only_kept(spark, docs, simhash.representatives(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

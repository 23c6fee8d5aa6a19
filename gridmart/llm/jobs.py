"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import (
    byte_bpe,
    exact,
    id_files,
    knn,
    language_model,
    packing,
    personal_data,
    simhash,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from gridmart.llm.storage import kept, new_folder, remove_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text with byte-level BPE, decode the ids again, and report both by digest."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list their records.

    The archives go to the shared checkpoint folder and are removed once they have been read.
    """
    folder = new_folder(spark, "archives")
    archives = warc.write_archives(_table(spark, root, "pages"), folder)
    records = warc.read_archives(archives, payloads=False).drop("payload", "url").transform(kept)
    remove_folder(spark, folder)
    return records


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document kept for each one, by whole texts with white space normalised."""
    return exact.exact_duplicates(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return knn.top_k(knn.scaled_vectors(_table(spark, root, "embeddings")))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to compressed binary files and list what these hold.

    The files go to the shared checkpoint folder and are removed once they have been read.
    """
    folder = new_folder(spark, "token-ids")
    files = id_files.write_id_files(_table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    read = id_files.read_id_files(files, ids=False).drop("ids").transform(kept)
    remove_folder(spark, folder)
    return read


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every text by word counts and by an interpolated trigram model."""
    return language_model.score_documents(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of certain spans, their digest, and all spans."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of three quarters of them."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def text_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes and tokens every text has, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four principal components of every embedding, each with unit variance over all distinct ones."""
    return whitening.whiten(whitening.whole_vectors(_table(spark, root, "embeddings")))

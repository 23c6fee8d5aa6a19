"""Exact duplicates by naming blocks: no hash decides, equal names mean equal texts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept

BLOCK_CHARS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY = ("doc_id", "text_sha256")


def _content(text: Column | str = "text") -> Column:
    """The text with white space normalised; a NULL text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_sha256(text: Column | str = "text") -> Column:
    """Digest of the normalised text, equal for texts that differ in white space only."""
    return F.sha2(_content(text), 256)


def _names(parts: DataFrame, columns: list[str]) -> DataFrame:
    """An integer for each value of ``columns`` that occurs more than once, in sort order within each task.

    Counting has brought equal values together already, so the tasks number theirs apart from each
    other. The checkpoint fixes the integers: a lost task can't deal them out anew.
    """
    repeated = parts.groupBy(*columns).agg(F.sum("copies").alias("times")).where("times > 1").drop("times")
    return repeated.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()).transform(kept)


def _gather(named: DataFrame) -> DataFrame:
    """One row per document: its names in order, or NULL if one of its parts occurs nowhere else."""
    whole = F.count("*") == F.count("name")
    names = F.transform(F.array_sort(F.collect_set(F.struct("at", "name"))), lambda part: part["name"])
    copies = F.max("copies") * F.count(F.when(F.col("at") == 0, 1))
    return named.groupBy(*KEY, "blocks").agg(copies.alias("copies"), F.when(whole, names).alias("names"))


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The document that stands for each one, by its whole text with white space normalised.

    Returns a row per row of ``documents``: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with
    an equal text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Texts are
    cut into blocks; equal blocks get one integer, and so do equal pairs of neighbouring integers,
    until one is left. A part that occurs once ends the search: its document is alone.

    A NULL text counts as empty. Rows that repeat a ``doc_id`` and its text stay rows of one group,
    of which one is kept; a NULL ``doc_id`` is kept only in a group without any other.
    """
    blocks = F.when(F.col("content") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("content", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    cut = (
        documents.select("doc_id", _content().alias("content"))
        .select("doc_id", F.sha2("content", 256).alias("text_sha256"), blocks.alias("parts"))
        .select(*KEY, F.size("parts").alias("blocks"), F.lit(1).alias("copies"), F.posexplode("parts").alias("at", "block"))
    )
    named = cut.join(_names(cut, ["block"]), "block", "left")
    level = _gather(named).transform(kept)
    most = level.agg(F.max(F.size("names"))).first()[0] or 1

    finished = level.where("names is null or size(names) = 1")
    for _ in range(math.ceil(math.log2(most)) if most > 1 else 0):
        level = level.where("size(names) > 1")
        pairs = F.transform(
            F.sequence(F.lit(0), F.expr("cast((size(names) - 1) / 2 as int)")),
            lambda i: F.struct(
                F.get("names", i * 2).alias("left"), F.coalesce(F.get("names", i * 2 + 1), F.lit(-1)).alias("right")
            ),
        )
        paired = level.select(*KEY, "blocks", "copies", F.posexplode(pairs).alias("at", "pair")).select(
            *KEY, "blocks", "copies", "at", "pair.left", "pair.right"
        )
        level = _gather(paired.join(_names(paired, ["left", "right"]), ["left", "right"], "left")).transform(kept)
        finished = finished.unionByName(level.where("names is null or size(names) = 1"))

    # Texts of different numbers of blocks get their last name on different levels.
    named = finished.select(*KEY, "blocks", "copies", F.get("names", F.lit(0)).alias("name"))
    groups = (
        named.where("name is not null")
        .groupBy("blocks", "name")
        .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    return (
        named.join(groups, ["blocks", "name"], "left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )

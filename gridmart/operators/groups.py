"""Groups of rows that hang together through any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for each node of the two columns of ``links``; linked nodes share the smallest label.

    Each round draws groups together: every label points to the smallest one it has a link to, and
    follows two such pointers. Links within a group then go. At least every other label of a chain is
    gone after a round, so long chains take few rounds. Only the number of links left reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    left, right = links.columns
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null").distinct()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    links = links.where("a <> b").checkpoint()
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("label")).agg(F.least(F.min("b"), F.col("label")).alias("first"))
        further = least.select(F.col("label").alias("first"), F.col("first").alias("second"))
        moves = least.join(further, "first").select("label", F.col("second").alias("to")).checkpoint()
        labels = labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label")).checkpoint()
        links = (
            links.join(moves.select(F.col("label").alias("a"), F.col("to").alias("from")), "a")
            .join(moves.select(F.col("label").alias("b"), "to"), "b")
            .where(F.col("from") != F.col("to"))
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
            .distinct()
            .checkpoint()
        )
    return labels

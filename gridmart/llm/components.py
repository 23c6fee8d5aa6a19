"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept


def _point_down(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to its smallest one: the larger only, or all smaller ones."""
    ways = links.select("high", "low")
    if both_ways:
        ways = ways.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = ways.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    joined = ways.join(least, "high")
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that the links reach, for each node of ``links``.

    ``links`` has two columns of node ids; order, repeats and loops don't matter. Each round turns
    the neighbours of every node towards the smallest among them, from both sides, until only stars
    are left. Links stay distributed: the driver sees a count and a checksum per round.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct().transform(kept)
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = _point_down(_point_down(stars, True), False).transform(kept)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)

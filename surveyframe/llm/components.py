"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours, then its smaller ones, to the least node known beside it."""
    both = links.select("low", "high").union(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
    larger = both.where("high > low").join(least, "low").select(F.col("least").alias("low"), "high")
    larger = larger.where("low < high").distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return smaller.where("low < high").union(least.select(F.col("least").alias("low"), "high")).distinct()


def components(links: DataFrame) -> DataFrame:
    """From links ``low`` < ``high`` to one row per linked node: ``node`` and ``component``, its least member.

    Every round is two sums and two joins, so a node with very many links is
    summed where its links lie and no component has to fit into one task.
    Rounds end when the links no longer change; each is checkpointed.
    """
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()

    links = links.select("low", "high").distinct().checkpoint()
    before = state(links)
    while before[0]:
        links = _stars(links).checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

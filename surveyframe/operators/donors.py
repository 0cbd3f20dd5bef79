"""Nearest donors: for each row that lacks a value, the most similar row that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.exprs import quoted


def nearest_donors(df: DataFrame, id_col: str, group: str | Column, position: str | Column, value: str | Column) -> DataFrame:
    """Give each row its own value or that of the nearest row of its group.

    ``value`` is null where a donor is wanted.  Returns the id, ``value`` and
    ``donor``: the id of the row with a value whose position differs least,
    and of equally near ones the smallest id; null where the row has a value of
    its own.  Both are null in a group without values, and where a row without
    a value has no position.  A null group is a group.

    A donor is the next one below or above in the order of positions.  The
    rows are sorted over all tasks, so that a group of any size lies in as many
    ranges as it needs; each range is searched by itself, and what it misses
    comes from a small table with the outermost donors of every range.
    """
    def column(c: str | Column) -> Column:
        return quoted(c) if isinstance(c, str) else c

    rows = df.select(quoted(id_col).alias("id"), F.struct(column(group).alias("key")).alias("key"),
                     column(position).cast("double").alias("position"), column(value).alias("value"))
    sortable = F.col("position").isNotNull()
    donors = rows.where(F.col("value").isNotNull() & sortable).groupBy("key", "position") \
        .agg(F.min(F.struct("id", "value")).alias("donor"))
    wanting = rows.where(F.col("value").isNull() & sortable).select("key", "position", F.lit(None).alias("donor"), "id")
    placed = donors.select("key", "position", F.struct("position", "donor.id", "donor.value").alias("donor"),
                           F.lit(None).cast(df.schema[id_col].dataType).alias("id")).unionByName(wanting) \
        .repartitionByRange("key", "position", "id").withColumn("range", F.spark_partition_id()).checkpoint()

    ranges = placed.where("donor is not null").groupBy("key", "range") \
        .agg(F.min("donor").alias("first"), F.max("donor").alias("last"))
    spans = placed.select("key", "range").distinct().join(ranges, ["key", "range"], "left")
    by_range = Window.partitionBy("key").orderBy("range")
    outer = spans.select(
        "key", "range",
        F.last("last", ignorenulls=True).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", ignorenulls=True).over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("after"))

    inside = Window.partitionBy("key", "range").orderBy("position", "id")
    near = placed.select(
        "key", "range", "position", "id",
        F.last("donor", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
        F.first("donor", ignorenulls=True).over(inside.rowsBetween(0, Window.unboundedFollowing)).alias("above"),
        F.col("donor").isNull().alias("wanting")).where("wanting").join(outer, ["key", "range"])
    choices = [F.when(side.isNotNull(), F.struct(F.abs(side["position"] - F.col("position")).alias("distance"),
                                                 side["id"].alias("id"), side["value"].alias("value")))
               for side in (F.coalesce("below", "before"), F.coalesce("above", "after"))]
    found = near.select("id", F.least(*choices).alias("nearest"))  # by distance, then by id
    own = rows.where(F.col("value").isNotNull()).select("id", "value", F.lit(None).alias("donor"))
    lost = rows.where(F.col("value").isNull() & ~sortable).select("id", "value", F.lit(None).alias("donor"))
    return own.unionByName(found.select("id", F.col("nearest.value").alias("value"), F.col("nearest.id").alias("donor"))) \
        .unionByName(lost).withColumnRenamed("id", id_col)

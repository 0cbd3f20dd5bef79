"""Jobs on the tree-growth panel: repeated girth measurements of planted trees.

Each tree is measured at scheduled ages (days since planting).  Exact
copies of a row count once; a tree can carry two different readings at an
age, and some scheduled readings are missing or null.  A tree's value at an
age is the mean of its distinct non-null readings there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.operators.growth import growth_curves
from surveyframe.operators.panel import (
    filter_group_max,
    growth_to_last,
    interval_growth,
    lag_difference,
    mean_se_by,
    wide_by_time,
    zscore_global,
    zscore_grouped,
)
from surveyframe.sources.tables import read_table

# Scheduled measurement ages of the panel, in days since planting.
SCHEDULED_AGES = (100, 380, 590, 910, 1150, 1310, 1520)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The panel with exact copies removed."""
    return read_table(spark, sf_dir, "tree_growth").select("tree", "age", "circumference").distinct()


def measured_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rows with a circumference reading."""
    return distinct_rows(spark, sf_dir).where(F.col("circumference").isNotNull())


def tree_values(spark: SparkSession, sf_dir: str, keep_empty: bool = False) -> DataFrame:
    """``(tree, age, circumference)``: the mean of distinct non-null readings per tree and age.

    With ``keep_empty`` an age whose readings are all null stays as a null value.
    """
    rows = distinct_rows(spark, sf_dir) if keep_empty else measured_rows(spark, sf_dir)
    return rows.groupBy("tree", "age").agg(F.avg("circumference").alias("circumference"))


def tree_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tree: distinct measurement rows, rows with a reading, and the largest age."""
    return distinct_rows(spark, sf_dir).groupBy("tree").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count("circumference").alias("measured"),
        F.max("age").alias("last_age"),
    )


def tree_zscore_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Circumference standardized over the whole panel."""
    return zscore_global(measured_rows(spark, sf_dir), "circumference")


def tree_zscore_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Circumference standardized within each measurement age."""
    return zscore_grouped(measured_rows(spark, sf_dir), "circumference", ["age"]).select(
        "tree", "age", "circumference", "z"
    )


def tree_last_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tree's rows at its largest age, ties (two readings) and null readings kept."""
    return filter_group_max(distinct_rows(spark, sf_dir), ["tree"], "age")


def tree_growth_to_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean growth rate from planting to the last measurement, in millimetres per day."""
    return growth_to_last(measured_rows(spark, sf_dir), ["tree"], "age", "circumference",
                          name="mm_per_day", last="last_age").select("tree", "last_age", "mm_per_day")


def lagged_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tree and age: the value and its change in value and age from the previous age."""
    values = tree_values(spark, sf_dir)
    return lag_difference(values, ["tree"], "age", ["circumference", "age"])


def tree_lag_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in circumference and age from each tree's previous measurement."""
    return lagged_values(spark, sf_dir).select("tree", "age", "circumference", "d_circumference", "d_age")


def tree_interval_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and SE of the growth rate between consecutive measurements, at each age."""
    return interval_growth(tree_values(spark, sf_dir), "tree", "age", "circumference")


def tree_mean_se_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted mean circumference and its SE at each measurement age."""
    return mean_se_by(tree_values(spark, sf_dir), ["age"], "circumference")


def tree_growth_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The girth that every tree will reach, the age at which it has half of it, and how well the curve fits."""
    return growth_curves(tree_values(spark, sf_dir, keep_empty=True), "tree", "age", "circumference") \
        .withColumnRenamed("full_size", "full_girth")


def tree_growth_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per tree, one circumference column per scheduled age."""
    values = tree_values(spark, sf_dir, keep_empty=True)
    return wide_by_time(values, "tree", "age", "circumference", [float(a) for a in SCHEDULED_AGES],
                        [f"age_{a}" for a in SCHEDULED_AGES])


# ---------------------------------------------------------------- DuckDB reference SQL

_VALUES_CTE = """
rows AS (SELECT DISTINCT tree, age, circumference FROM tree_growth),
measured AS (SELECT * FROM rows WHERE circumference IS NOT NULL),
vals AS (SELECT tree, age, avg(circumference) AS circumference FROM measured GROUP BY ALL),
lagged AS (
    SELECT tree, age, circumference,
           circumference - coalesce(lag(circumference) OVER (PARTITION BY tree ORDER BY age), 0) AS d_circumference,
           age - coalesce(lag(age) OVER (PARTITION BY tree ORDER BY age), 0) AS d_age
    FROM vals
)"""

# Distinct rows, rows with a reading and the largest age per tree.
TREE_COUNTS_SQL = """
SELECT tree, count(*) AS measurements, count(circumference) AS measured, max(age) AS last_age
FROM (SELECT DISTINCT tree, age, circumference FROM tree_growth) GROUP BY tree
"""

# Circumference standardized over the panel.
TREE_ZSCORE_GLOBAL_SQL = f"""WITH {_VALUES_CTE}
SELECT tree, age, circumference,
       (circumference - avg(circumference) OVER ()) / nullif(stddev_samp(circumference) OVER (), 0) AS z
FROM measured"""

# Circumference standardized within each age.
TREE_ZSCORE_BY_AGE_SQL = f"""WITH {_VALUES_CTE}
SELECT tree, age, circumference,
       (circumference - avg(circumference) OVER (PARTITION BY age))
           / nullif(stddev_samp(circumference) OVER (PARTITION BY age), 0) AS z
FROM measured"""

# Rows at each tree's largest age, ties kept.
TREE_LAST_MEASURE_SQL = f"""WITH {_VALUES_CTE}
SELECT tree, age, circumference FROM rows r
WHERE age = (SELECT max(age) FROM rows x WHERE x.tree = r.tree)"""

# Mean circumference over age at the largest measured age of each tree.
TREE_GROWTH_TO_LAST_SQL = f"""WITH {_VALUES_CTE}
SELECT tree, age AS last_age, avg(circumference / age) AS mm_per_day FROM measured m
WHERE age = (SELECT max(age) FROM measured x WHERE x.tree = m.tree)
GROUP BY ALL"""

# Change from the previous measurement per tree.
TREE_LAG_DIFFERENCE_SQL = f"WITH {_VALUES_CTE} SELECT * FROM lagged"

# Mean and SE of the interval growth rate per age.
TREE_INTERVAL_GROWTH_SQL = f"""WITH {_VALUES_CTE}
SELECT age, count(*) AS n, avg(d_circumference / d_age) AS mean_rate,
       CASE WHEN count(*) > 1 THEN stddev_samp(d_circumference / d_age) / sqrt(count(*)) END AS se
FROM lagged GROUP BY age"""

# Mean circumference and its SE per age.
TREE_MEAN_SE_BY_AGE_SQL = f"""WITH {_VALUES_CTE}
SELECT age, count(*) AS n, avg(circumference) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(circumference) / sqrt(count(*)) END AS se
FROM vals GROUP BY age"""

# One row per tree with a column per scheduled age.
TREE_GROWTH_WIDE_SQL = f"""WITH {_VALUES_CTE}
SELECT t.tree,
       max(v.circumference) FILTER (WHERE v.age = 100) AS age_100,
       max(v.circumference) FILTER (WHERE v.age = 380) AS age_380,
       max(v.circumference) FILTER (WHERE v.age = 590) AS age_590,
       max(v.circumference) FILTER (WHERE v.age = 910) AS age_910,
       max(v.circumference) FILTER (WHERE v.age = 1150) AS age_1150,
       max(v.circumference) FILTER (WHERE v.age = 1310) AS age_1310,
       max(v.circumference) FILTER (WHERE v.age = 1520) AS age_1520
FROM (SELECT DISTINCT tree FROM tree_growth) t LEFT JOIN vals v ON v.tree = t.tree
GROUP BY t.tree"""

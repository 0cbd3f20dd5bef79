"""Checks of delivered survey files: codes against the codebook, and the replicate weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.exprs import decimal_number, grouped_sql, quoted, sql_string, strip_ws
from surveyframe.operators.survey import Design
from surveyframe.plans import building, household


def code_usage(units: DataFrame, codebook: DataFrame, weight: str) -> DataFrame:
    """Rows and summed weight of every code that a parsed codebook lists or a column holds.

    Cells without a number share one row with a null code.  All coded columns
    are counted in one pass; only their names, never more than the table has
    columns, come to the driver.
    """
    columns = {f.name.upper(): f for f in units.schema}
    name = F.upper(strip_ws("variable"))
    known = codebook.where(name.isin(list(columns)))
    coded = [columns[r[0]] for r in known.select(name).distinct().orderBy(name).collect()]
    cells = [(decimal_number(strip_ws(quoted(f.name))) if isinstance(f.dataType, T.StringType)
              else F.nullif(quoted(f.name).cast("double"), F.lit(float("nan")))) for f in coded]
    names = F.array(*[F.lit(f.name) for f in coded]).cast("array<string>")
    rows = units.select(quoted(weight).alias("w"), F.posexplode(F.array(*cells).cast("array<double>")).alias("place", "code"))
    used = grouped_sql(rows, ["place", "code"], ["count(1) AS n", "sum(w) AS total"]) \
        .select(names[F.col("place")].alias("variable"), "code", "n", "total")
    spelled = F.element_at(names, F.array_position(F.transform(names, F.upper), name).cast("int"))
    listed = known.select(spelled.alias("variable"), "code", "label", "ordinal").groupBy("variable", "code") \
        .agg(F.min_by("label", "ordinal").alias("label"), F.lit(True).alias("listed"))
    return used.join(listed, ["variable", "code"], "full").selectExpr(
        "variable", "code", "label", "coalesce(listed, false) AS listed", "coalesce(n, 0L) AS n", "coalesce(total, 0D) AS total")


def building_codebook_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings with each code of every coded variable, with codes that the codebook lacks or nobody uses."""
    found = code_usage(building.load_units(spark, sf_dir), building.load_codebook(spark, sf_dir), "finalwt")
    return found.withColumnsRenamed({"n": "buildings", "total": "estimated"})


def weight_ratios(sample: DataFrame, design: Design, by: list[str]) -> DataFrame:
    """How each replicate weight relates to the full one, and the Fay coefficient that this implies."""
    full = f"`{design.weight}`"
    rows = sample.selectExpr(*by, f"{full} AS w", f"posexplode({design.packed}) AS (place, v)") \
        .selectExpr(*by, "place + 1 AS replicate", "w", "v", "CASE WHEN w > 0 THEN v / w END AS ratio")
    return grouped_sql(rows, [*by, "replicate"], [
        "count(1) AS units", "try_divide(sum(v), sum(w)) AS total_ratio", "min(ratio) AS smallest", "max(ratio) AS largest",
        "1 - sqrt(avg((ratio - 1) * (ratio - 1))) AS fay"])


def replicate_weight_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the replicate weights of both surveys keep the full sample's total, and their Fay coefficient."""
    units = building.load_units(spark, sf_dir)
    buildings = weight_ratios(*building.building_design(units).pack(units, []), [])
    units = household.load_units(spark, sf_dir)
    households = weight_ratios(household.distinct_households(units, ["wave"]), household.packed_design(units), ["wave"])
    columns = ["replicate", "units", "total_ratio", "smallest", "largest", "fay"]
    return buildings.selectExpr(f"{sql_string('building')} AS survey", "CAST(NULL AS INT) AS wave", *columns) \
        .union(households.selectExpr(f"{sql_string('household')} AS survey", "wave", *columns))

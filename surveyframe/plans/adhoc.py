"""Analyst SQL over the survey tables, and the general type-dispatching estimator.

``run_sql`` exposes every survey table as a view named after it and runs SQL
text as written (subqueries in the FROM clause included); Spark parses and
optimizes it together with any DataFrame steps around it.

``estimate_variables`` is the general estimator: for any variable of a
replicate-weight sample it returns a weighted mean (numbers, true/false) or
the shares of each level (text), with replicate standard errors, after
removing copies of a unit id.  Other types are rejected before any data is
read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.exprs import ident, sql_string
from surveyframe.operators.clean import dedupe_copies
from surveyframe.operators.survey import (
    Design,
    means_from_sums,
    regroup_sums,
    replicate_mean_sums,
    replicate_variance,
    shares_from_sums,
)
from surveyframe.plans.building import kept_buildings
from surveyframe.sources.tables import read_table, register_views

# Weighted mean televisions by wave and division, counting each household id once.
HOUSEHOLD_TV_SQL = """
SELECT t.wave, t.division, COUNT(*) AS households,
       SUM(t.tv_n * t.nweight) / SUM(t.nweight) AS tv_n
FROM (SELECT DISTINCT id, wave, division, tv_n, nweight FROM household_units) AS t
GROUP BY t.wave, t.division
"""


def run_sql(spark: SparkSession, sf_dir: str, query: str,
            tables: Sequence[str] = ("batting_stints", "household_units", "building_units")) -> DataFrame:
    """Register the survey tables as views and run ``query`` with Spark SQL."""
    register_views(spark, sf_dir, list(tables))
    return spark.sql(query)


def adhoc_sql_query(spark: SparkSession, sf_dir: str, query: str = HOUSEHOLD_TV_SQL) -> DataFrame:
    """Run analyst SQL (by default the household television query) over the survey tables."""
    return run_sql(spark, sf_dir, query)


ESTIMATE_COLUMNS = ["survey", "variable", "group", "level", "estimate", "se", "lwr", "upr"]


def _long(est: DataFrame, survey: str, by: Sequence[str], names: Sequence[str], level: str | None = None) -> DataFrame:
    """Estimates ``name``, ``name_se``, .. in the common long layout; ``level`` is the text variable they belong to."""
    group = f"concat_ws(' | ', {', '.join(f'CAST({ident(k)} AS STRING)' for k in by)})" if by else "''"
    parts = ", ".join(
        f"named_struct('variable', {sql_string(level or x)}, 'level', CAST({ident(level) if level else 'NULL'} AS STRING), "
        f"'estimate', {ident(x)}, 'se', {ident(x + '_se')}, 'lwr', {ident(x + '_lwr')}, 'upr', {ident(x + '_upr')})"
        for x in names)
    return est.selectExpr(f"{sql_string(survey)} AS survey", f"{group} AS `group`", f"inline(array({parts}))") \
        .select(*ESTIMATE_COLUMNS)


def estimate_variables(df: DataFrame, variables: Sequence[str], by: Sequence[str], id_col: str | None,
                       weight: str, replicate_prefix: str, survey: str = "") -> DataFrame:
    """Several variables of one sample, stacked: means of numbers and true/false values, shares of text.

    ``group`` joins the group values with ``' | '`` and ``level`` holds the
    level of a text variable (null for a mean).  Any other type is rejected
    before data are read.  Copies of a unit id are removed; pass no ``id_col``
    where ids are unique.

    The sample is read once: weights are added up by group and text level, and
    every variable is estimated from these sums.
    """
    types = {v: df.schema[v].dataType for v in variables}
    text = [v for v, t in types.items() if isinstance(t, T.StringType)]
    numeric = [v for v, t in types.items() if isinstance(t, (T.NumericType, T.BooleanType))]
    if rest := set(variables) - {*text, *numeric}:
        raise TypeError(f"neither numbers, true/false values nor text: {sorted(rest)}")
    design = Design.from_prefix(df, weight, replicate_prefix)
    sample, design = design.pack(df, [*([id_col] if id_col else []), *variables, *by])
    if id_col is not None:
        sample = dedupe_copies(sample, [id_col])
    sums = replicate_mean_sums(sample, design, numeric, [*by, *text]).checkpoint()
    parts = []
    if numeric:
        means = means_from_sums(regroup_sums(sums, by), numeric, by)
        parts.append(_long(replicate_variance(means, by, numeric, design), survey, by, numeric))
    for v in text:
        shares = shares_from_sums(regroup_sums(sums, by, extra=[v]), v, by)
        parts.append(_long(replicate_variance(shares, [*by, v], ["p"], design), survey, by, ["p"], level=v))
    return reduce(DataFrame.unionByName, parts)


def survey_estimate_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dispatching estimator on both surveys: numeric, true/false and text variables."""
    households = read_table(spark, sf_dir, "household_units").withColumn("heated", F.expr("heathome = 1"))
    buildings = kept_buildings(read_table(spark, sf_dir, "building_units"))
    return estimate_variables(households, ["tv_n", "heated", "tv_type"], ["wave"], "id", "nweight", "brrwt",
                              "household").unionByName(
        estimate_variables(buildings, ["share_of_week"], ["cendiv"], None, "finalwt", "finalwt", "building"))

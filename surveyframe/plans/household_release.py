"""Household jobs that publish many figures at once, and the weights that they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.exprs import grouped_sql, ident, nullify_negative, sql_string
from surveyframe.operators.calibrate import calibrate_replicates
from surveyframe.operators.survey import (
    REP,
    Design,
    attach_long_weights,
    replicate_mean_sums,
    replicate_variance,
    survey_mean,
)
from surveyframe.plans.common import write_result
from surveyframe.plans.household import (
    EARLIER,
    LATER,
    REPLICATE_PREFIX,
    TEMPERATURES,
    distinct_households,
    household_replicate_weights_long,
    load_units,
    packed_design,
)
from surveyframe.sources.tables import HOUSEHOLD_REPLICATES, HOUSEHOLD_UNITS

# ---------------------------------------------------------------- weights from a table of their own


def with_stored_weights(sample: DataFrame, weights: DataFrame) -> tuple[DataFrame, Design]:
    """A household sample joined to long weights (id, replicate, w), and its design."""
    packed = attach_long_weights(sample, weights, "id", "replicate", "w", HOUSEHOLD_REPLICATES)
    return packed, Design(weight="nweight", packed="rep_weights", count=HOUSEHOLD_REPLICATES, fay=0.5)


SETBACKS = {"gone": "tempgone", "night": "tempnite"}


def setback_estimates(units: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean setback of heated homes by wave, division and occasion, with the weights of a long table.

    A group with a home that has no weights there gets no standard error;
    weights of other households play no part.
    """
    heated = distinct_households(units, ["wave", "division", "nweight", *TEMPERATURES], with_weights=False,
                                 where="heathome = 1")
    drops = {name: nullify_negative("temphome") - nullify_negative(c) for name, c in SETBACKS.items()}
    sample, design = with_stored_weights(
        heated.select("id", "wave", "division", "nweight", *[x.alias(name) for name, x in drops.items()]), weights)
    found = survey_mean(sample, design, list(SETBACKS), by=["wave", "division"])
    parts = ", ".join(f"named_struct('variable', '{x}', 'estimate', {x}, 'se', {x}_se, 'lwr', {x}_lwr, 'upr', {x}_upr)"
                      for x in SETBACKS)
    return found.selectExpr("wave", "division", f"inline(array({parts}))")


def thermostat_setback_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far heated homes turn the heat down when away and at night, with stored replicate weights."""
    return setback_estimates(load_units(spark, sf_dir), household_replicate_weights_long(spark, sf_dir))


def calibrated_replicate_weights(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Replicate weights of every household that keep the full sample's totals by division and by rurality."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", "division", "rurality"])
    scaled = calibrate_replicates(sample, packed_design(units), "division", "rurality", within="wave")
    return write_result(spark, scaled.select("id", "wave", "rep_weights"), "calibrated_replicate_weights", sf_dir, out)


# ---------------------------------------------------------------- all figures of a release

# Groupings of the release and the columns that each uses.
DOMAINS = {
    "all": [],
    "region": ["regionc"],
    "division": ["division"],
    "rurality": ["rurality"],
    "division_rurality": ["division", "rurality"],
}
PLACES = ["regionc", "division", "rurality"]


def release_thetas(cells: DataFrame) -> DataFrame:
    """Replicate estimates of all domains and variables from sums by place and television type.

    The small table of sums is added up once for every domain, with and without
    the type, by grouping sets.
    """
    sets = [["wave", REP, *columns, *level] for columns in DOMAINS.values() for level in ([], ["tv_type"])]
    keys = ", ".join(["wave", REP, *PLACES, "tv_type"])
    used = [f"grouping({c}) = {int(c not in columns)}" for columns in DOMAINS.values() for c in PLACES]
    domain = " ".join(f"WHEN {' AND '.join(used[3 * i:3 * i + 3])} THEN '{name}'" for i, name in enumerate(DOMAINS))
    sums = cells.sparkSession.sql(
        f"SELECT {keys}, CASE {domain} END AS domain, grouping(tv_type) = 0 AS typed, "
        "sum(__num0) AS tvs, sum(__num1) AS heated, sum(__den0) AS weight, sum(__nul0) AS no_tvs, sum(__nul1) AS no_heat, "
        f"sum(__nulw) AS no_weight FROM {{cells}} GROUP BY GROUPING SETS ({', '.join('(' + ', '.join(s) + ')' for s in sets)})",
        cells=cells)
    group = ", ".join(["domain", "typed", "wave", REP, *PLACES])
    shares = sums.selectExpr("*", f"sum(weight) OVER (PARTITION BY {group}) AS total",
                             f"sum(no_weight) OVER (PARTITION BY {group}) AS unweighted")
    means = ", ".join(f"named_struct('variable', '{name}', 'level', CAST(NULL AS STRING), 'theta', "
                      f"CASE WHEN {missing} = 0 AND unweighted = 0 THEN try_divide({total}, weight) END)"
                      for name, total, missing in (("tv_n", "tvs", "no_tvs"), ("heated", "heated", "no_heat")))
    share = ("named_struct('variable', 'tv_type', 'level', tv_type, 'theta', "
             "CASE WHEN unweighted = 0 THEN try_divide(weight, total) END)")
    return shares.selectExpr("domain", *PLACES, "wave", REP, f"inline(CASE WHEN typed THEN array({share}) ELSE array({means}) END)")


def household_statistics_release(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Televisions, television types and heating of every domain in both waves, with their change.

    One pass over the households adds up weights by place and television
    type; everything else works on these sums.
    """
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", *PLACES, "tv_type", "tv_n", "heathome"]) \
        .withColumn("heated", F.expr("heathome = 1"))
    design = packed_design(units)
    cells = replicate_mean_sums(sample, design, ["tv_n", "heated"], by=["wave", *PLACES, "tv_type"])
    keys = ["domain", *PLACES, "variable", "level"]
    found = replicate_variance(release_thetas(cells), [*keys, "wave"], ["theta"], design)
    waves = [f"max(CASE WHEN wave = {wave} THEN {value} END) AS {name}_{wave}"
             for wave in (EARLIER, LATER) for name, value in (("est", "theta"), ("se", "theta_se"))]
    table = grouped_sql(found, keys, waves).selectExpr(
        *keys, f"est_{EARLIER}", f"se_{EARLIER}", f"est_{LATER}", f"se_{LATER}", f"est_{LATER} - est_{EARLIER} AS change",
        f"sqrt(se_{LATER} * se_{LATER} + se_{EARLIER} * se_{EARLIER}) AS change_se")
    return write_result(spark, table, "household_statistics_release", sf_dir, out)


# ---------------------------------------------------------------- a look at every column


def household_numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing answers, range and means of every numeric variable and weight, by wave.

    All columns are read as one array, so that a single pass and one small
    shuffle serve them all.
    """
    units = load_units(spark, sf_dir)
    names = [f.name for f in HOUSEHOLD_UNITS if f.dataType.typeName() in ("integer", "long", "double")
             and f.name not in ("id", "wave")]
    weights = {"nweight"} | {c for c in names if c.startswith(REPLICATE_PREFIX)}
    value = {c: f"CAST({ident(c)} AS DOUBLE)" for c in names}
    values = ", ".join(value[c] if c in weights else f"CASE WHEN {ident(c)} >= 0 THEN {value[c]} END" for c in names)
    rows = units.selectExpr("id", "wave", "nweight", f"array({values}) AS x").dropDuplicates(["id"]) \
        .selectExpr("wave", "nweight", "posexplode(x) AS (place, x)")
    found = grouped_sql(rows, ["wave", "place"], [
        "count(x) AS present", "count_if(x IS NULL) AS missing", "min(x) AS smallest", "max(x) AS largest", "avg(x) AS mean",
        "try_divide(sum(x * nweight), sum(CASE WHEN x IS NOT NULL THEN nweight END)) AS weighted_mean"])
    labels = ", ".join(sql_string(c) for c in names)
    return found.selectExpr("wave", f"array({labels})[place] AS variable", "present", "missing", "smallest", "largest", "mean",
                            "weighted_mean")

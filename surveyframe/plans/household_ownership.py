"""Why television ownership changed, and whether its types differ between town and country."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from surveyframe.functions.exprs import chi_squared_sf_sql, grouped_sql
from surveyframe.operators.survey import REP, WT, Design, replicate_mean_sums, replicate_rows, replicate_variance
from surveyframe.plans.household import EARLIER, LATER, distinct_households, load_units, packed_design


def decompose_change(sample: DataFrame, design: Design, value: str, groups: list[str]) -> DataFrame:
    """Split the change of a weighted mean between two waves into change within groups and change of their shares.

    One row per group and one, with null groups, for their sums.  The waves are
    independent samples, so each wave's replicates are tried against the other
    wave's full sample: variant 0 is the estimate, then come the earlier wave's
    replicates and the later one's.  All of this works on sums by group.  A
    missing value leaves everything null.
    """
    R = design.R
    waves = sample.where(f"wave IN ({EARLIER}, {LATER})")
    cells = replicate_mean_sums(waves, design, [value], by=["wave", *groups])
    own, other = (f"CASE WHEN wave = {EARLIER} THEN {a} ELSE {b} END" for a, b in ((0, R), (R, 0)))
    variants = (f"CASE WHEN {REP} > 0 THEN array({REP} + {own}) "
                f"ELSE concat(array(0), sequence(1 + {other}, {R} + {other})) END")
    cells = cells.selectExpr("wave", *groups, "__num0 AS num", "__den0 AS den", "__nul0 + __nulw AS missing",
                             f"explode({variants}) AS variant")
    sums = grouped_sql(cells, ["variant", *groups], [
        "sum(missing) AS missing",
        *[f"coalesce(sum(CASE WHEN wave = {wave} THEN {x} END), 0D) AS {x}_{i}"
          for i, wave in enumerate((EARLIER, LATER)) for x in ("num", "den")]])
    over = "OVER (PARTITION BY variant)"
    parts = sums.selectExpr(
        "variant", *groups, f"sum(missing) {over} AS missing",
        *[f"try_divide(den_{i}, sum(den_{i}) {over}) AS s{i}" for i in (0, 1)],
        *[f"coalesce(try_divide(num_{i}, den_{i}), try_divide(num_{1 - i}, den_{1 - i})) AS m{i}" for i in (0, 1)],
        *[f"try_divide(sum(num_{i}) {over}, sum(den_{i}) {over}) AS whole{i}" for i in (0, 1)])
    parts = parts.selectExpr(
        "variant", *groups, "CASE WHEN missing = 0 THEN (s0 + s1) / 2 * (m1 - m0) END AS within",
        "CASE WHEN missing = 0 THEN (s1 - s0) * ((m0 + m1) / 2 - (whole0 + whole1) / 2) END AS mix")
    names = ", ".join(groups)
    thetas = parts.sparkSession.sql(
        f"SELECT grouping({groups[0]}) AS together, {names}, variant AS {REP}, sum(within) AS within, sum(mix) AS mix "
        f"FROM {{parts}} GROUP BY variant, GROUPING SETS (({names}), ())", parts=parts)
    both = replace(design, count=2 * R, variance_scale=design.scale)
    return replicate_variance(thetas, ["together", *groups], ["within", "mix"], both) \
        .select(*groups, "within", "within_se", "mix", "mix_se")


def tv_change_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in the mean number of televisions, from owning more or fewer and from living elsewhere."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", "division", "rurality", "tv_n"])
    return decompose_change(sample, packed_design(units), "tv_n", ["division", "rurality"])


def design_chi_squared(sample: DataFrame, design: Design, first: str, second: str, by: list[str]) -> DataFrame:
    """Test whether two variables are independent, with a statistic scaled by the design's own variances.

    Shares of all pairs of levels found in a group are compared with the product
    of the levels' shares; null is a level.  A group's pairs are one short list
    for each replicate.
    """
    cells = grouped_sql(replicate_rows(sample, design, [*by, first, second]), [*by, REP, first, second], [f"sum({WT}) AS w"])
    lists = grouped_sql(cells, [*by, REP], [f"collect_list(named_struct('a', {first}, 'b', {second}, 'w', w)) AS pairs",
                                            "sum(w) AS total"]) \
        .selectExpr("*", "array_distinct(pairs.a) AS firsts", "array_distinct(pairs.b) AS seconds")

    def share(condition: str) -> str:
        return f"try_divide(aggregate(filter(pairs, x -> {condition}), 0D, (sum, x) -> sum + x.w), total)"

    grid = (f"flatten(transform(firsts, a -> transform(seconds, b -> named_struct('a', a, 'b', b, "
            f"'p', {share('x.a <=> a AND x.b <=> b')}, 'e', {share('x.a <=> a')} * {share('x.b <=> b')}))))")
    gaps = lists.selectExpr(*by, REP, "size(firsts) AS n_first", "size(seconds) AS n_second", f"inline({grid})") \
        .selectExpr("*", "p - e AS h")
    found = replicate_variance(gaps, [*by, "a", "b"], ["h"], design, carry=["e", "n_first", "n_second"])
    sums = grouped_sql(found, by, ["max((n_first - 1) * (n_second - 1)) AS free", "sum(h * h / e) AS distance",
                                   "CASE WHEN count(h_se) = count(1) THEN sum(h_se * h_se / e) END AS spread"])
    tested = sums.selectExpr(*by, "CASE WHEN free > 0 THEN free * try_divide(distance, spread) END AS statistic",
                             "CASE WHEN free > 0 THEN CAST(free AS INT) END AS df")
    return tested.selectExpr("*", f"{chi_squared_sf_sql('statistic', 'df')} AS p_value")


def tv_type_rurality_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether urban and rural homes of a division differ in their main television type, by wave."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", "division", "rurality", "tv_type"])
    return design_chi_squared(sample, packed_design(units), "tv_type", "rurality", ["wave", "division"])

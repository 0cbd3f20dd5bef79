"""Exact weighted quantiles with replicate standard errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from surveyframe.functions.exprs import grouped_sql, ident
from surveyframe.operators.survey import REP, WT, Design, replicate_rows, replicate_variance

# Two sums of weights that differ by no more than this share count as equal.
SAME_SUM = 1e-9


def replicate_quantiles(df: DataFrame, design: Design, variable: str, levels: Mapping[str, float],
                        by: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Quantiles of a variable for the full sample and every replicate, named by ``levels``.

    A quantile is the smallest value up to which the weights add up to at
    least its share of the group's weight; it is never interpolated.  Null
    values have to be removed before.

    The weights are added up by distinct value first, on every task, so the
    running sums are taken over values and not over rows: a group that holds
    most of the rows is no larger than any other that has the same values.
    """
    keys = list(by)
    sums = grouped_sql(replicate_rows(df, design, [*keys, variable]), [*keys, variable, REP],
                       [f"sum({WT}) AS __sum", "count(1) AS __rows"])
    group = ", ".join([*[ident(k) for k in keys], REP])
    running = sums.selectExpr(
        *[ident(k) for k in keys], ident(variable), REP, "__rows",
        f"sum(__sum) OVER (PARTITION BY {group} ORDER BY {ident(variable)}) AS __up_to",
        f"sum(__sum) OVER (PARTITION BY {group}) AS __all")
    reached = [f"min(CASE WHEN __up_to >= {share!r} * __all * {1 - SAME_SUM!r} THEN {ident(variable)} END) AS {ident(name)}"
               for name, share in levels.items()]
    return grouped_sql(running, [*keys, REP], [*reached, f"sum(__rows) AS {ident(count_name)}"])


def survey_quantiles(df: DataFrame, design: Design, variable: str, levels: Mapping[str, float],
                     by: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Quantiles with replicate standard errors and normal bounds, per group, and its number of rows."""
    thetas = replicate_quantiles(df, design, variable, levels, by, count_name)
    return replicate_variance(thetas, by, list(levels), design, carry=[count_name])

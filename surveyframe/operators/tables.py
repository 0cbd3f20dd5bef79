"""Contingency tables, chi-squared tests and balance tables.

A balance table compares an outcome (say, an exam completed or missing)
across the levels of several person variables.  Rather than one pass per
variable, the rows are first reshaped to ``(var, level, outcome)`` with a
narrow inline, so every variable's counts come from one scan and one
partially aggregated shuffle.  Tests and percentages are then computed on
that small count table with windows per variable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import (
    chi_squared_sf_sql,
    fixed_decimals_sql,
    format_p_value_sql,
    ident,
    pad_left_sql,
    sql_string,
)


def stack_variables(df: DataFrame, variables: Sequence[str] | Mapping[str, str], keep: Sequence[str] = (),
                    var: str = "var", level: str = "level") -> DataFrame:
    """One row per input row and variable: ``(keep.., var, level)`` with the level as text.

    ``variables`` is a list of column names or a mapping from variable name
    to a SQL expression.
    """
    exprs = variables if isinstance(variables, Mapping) else {v: ident(v) for v in variables}
    parts = ", ".join(f"named_struct({sql_string(var)}, {sql_string(n)}, {sql_string(level)}, CAST({e} AS STRING))"
                      for n, e in exprs.items())
    return df.selectExpr(*[ident(k) for k in keep], f"inline(array({parts}))")


def crosstab_counts(df: DataFrame, rows: Sequence[str], column: str, values: Sequence[str],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Counts by ``rows`` with one column per value of ``column``; absent cells are 0.

    The column values are given, so the pivot runs as conditional counts in
    one aggregate with no discovery job.
    """
    names = list(names) if names is not None else list(values)
    aggs = [F.expr(f"count_if({ident(column)} = {sql_string(v)}) AS {ident(n)}")
            for v, n in zip(values, names, strict=True)]
    return df.groupBy(*[ident(r) for r in rows]).agg(*aggs)


def multiway_counts(df: DataFrame, keys: Sequence[str], status: str, values: Sequence[str]) -> DataFrame:
    """Persons by several keys, one count column per status value (0 where none)."""
    return crosstab_counts(df, keys, status, values)


def chi_squared_test(counts: DataFrame, group: Sequence[str], level: str, cells: Sequence[str],
                     yates: bool = True) -> DataFrame:
    """Pearson test of independence per group from a count table with one column per outcome.

    ``counts`` has one row per group and level and one count column per
    outcome (absent cells already 0).  ``E = row total × column total / n``;
    on a 2 × 2 table Yates' correction subtracts ``min(0.5, |O − E|)`` from
    each ``|O − E|``.  Outcomes with no persons at all are not columns of the
    table.  With fewer than two levels or outcomes the statistic, degrees of
    freedom and p-value are null.
    """
    g = [ident(k) for k in group]
    n = len(cells)
    rows = counts.selectExpr(*g, *[f"CAST({ident(c)} AS DOUBLE) AS __o{i}" for i, c in enumerate(cells)],
                             f"CAST({' + '.join(ident(c) for c in cells)} AS DOUBLE) AS __r")
    sums = (rows.groupBy(*g) if g else rows.groupBy()).agg(*[F.expr(a) for a in (
        "count(1) AS __levels", "sum(__r) AS __n", "sum(CASE WHEN __r > 0 THEN 1D / __r END) AS __inverse_rows",
        *[f"sum(__o{i}) AS __c{i}" for i in range(n)],
        *[f"sum(CASE WHEN __r > 0 THEN __o{i} * __o{i} / __r ELSE 0D END) AS __q{i}" for i in range(n)])])

    def over_outcomes(term: str) -> str:
        return "(" + " + ".join(f"(CASE WHEN __c{i} > 0 THEN {term.format(i=i)} ELSE 0 END)" for i in range(n)) + ")"

    # sum((O - E)^2 / E) = n * sum(O^2 / (row * column)) - n, so no row has to meet its column totals.
    agg = sums.selectExpr(*g, "__levels", f"{over_outcomes('1')} AS __outcomes",
                          f"greatest(0D, __n * ({over_outcomes('__q{i} / __c{i}')} - 1)) AS __stat",
                          f"__n * __inverse_rows * {over_outcomes('1D / __c{i}')} AS __inverses")
    if yates:  # the four deviations of a 2 x 2 table are equal, and their squares times sum(1 / E) give the statistic
        dev = "sqrt(__stat / __inverses)"
        agg = agg.withColumn("__stat", F.expr(
            f"CASE WHEN __levels = 2 AND __outcomes = 2 AND __inverses > 0 "
            f"THEN pow({dev} - least(0.5D, {dev}), 2) * __inverses ELSE __stat END"))
    valid = "(__levels > 1 AND __outcomes > 1)"
    dof = f"(CASE WHEN {valid} THEN CAST((__levels - 1) * (__outcomes - 1) AS INT) END)"
    stat = f"(CASE WHEN {valid} THEN __stat END)"
    return agg.selectExpr(*g, f"{stat} AS statistic", f"{dof} AS df", f"{chi_squared_sf_sql(stat, dof)} AS p_value")


def row_percents(counts: DataFrame, cells: Sequence[str], names: Sequence[str] | None = None,
                 total: str = "n") -> DataFrame:
    """Row total and each cell's percent of it (100 × cell / total)."""
    names = list(names) if names is not None else [f"pct_{c}" for c in cells]
    row_total = " + ".join(ident(c) for c in cells)
    return counts.selectExpr(*[ident(c) for c in counts.columns], f"{row_total} AS {ident(total)}",
                             *[f"100D * {ident(c)} / ({row_total}) AS {ident(nm)}" for c, nm in zip(cells, names)])


def percent_count_cells(counts: DataFrame, cells: Sequence[str], digits: int = 1, width: int = 4) -> DataFrame:
    """Replace count columns by 'P (N)' text cells within each row.

    ``N`` gets comma separators and is left-padded to the row's widest ``N``;
    ``P`` is the row percent with ``digits`` decimals (halves away from
    zero), left-padded to ``width``.
    """
    row_total = " + ".join(ident(c) for c in cells)
    texts = {c: f"format_number(CAST({ident(c)} AS BIGINT), 0)" for c in cells}
    widest = f"greatest({', '.join(f'length({t})' for t in texts.values())})" if len(cells) > 1 \
        else f"length({texts[cells[0]]})"
    out = []
    for c in counts.columns:
        if c in cells:
            pct = fixed_decimals_sql(f"100D * {ident(c)} / ({row_total})", digits)
            cell = (f"concat({pad_left_sql(pct, str(width))}, ' (', {pad_left_sql(texts[c], widest)}, ')') "
                    f"AS {ident(c)}")
            out.append(cell)
        else:
            out.append(ident(c))
    return counts.selectExpr(*out)


def balance_table(counts: DataFrame, tests: DataFrame, var: str, level: str, cells: Sequence[str],
                  p_floor: float = 0.001) -> DataFrame:
    """Stack the 'P (N)' rows of every variable and put each variable's p-value on its first level.

    The first level is the smallest in code-point (binary string) order.
    """
    cells_df = percent_count_cells(counts, cells)
    joined = cells_df.join(tests.selectExpr(ident(var), "p_value"), var, "left")
    first = f"min({ident(level)}) OVER (PARTITION BY {ident(var)})"
    p = (f"CASE WHEN {ident(level)} = {first} THEN coalesce({format_p_value_sql('p_value', p_floor)}, '') "
         f"ELSE '' END AS p")
    return joined.selectExpr(ident(var), ident(level), *[ident(c) for c in cells], p)

"""Long and wide reshapes of estimate tables and panels.

Wide-to-long is a narrow ``unpivot`` (nulls kept as rows).  Long-to-wide is a
grouped pivot; the pivot values are always passed explicitly so that Spark
does not run an extra job to discover them, and a cell that would receive two
values raises an error instead of silently picking one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import format_interval_sql, ident, quoted, sql_string
from surveyframe.operators.summarize import union_tagged


def pivot_longer(df: DataFrame, ids: Sequence[str], columns: Sequence[str], names_to: str = "name",
                 values_to: str = "value", names_prefix: str | None = None) -> DataFrame:
    """Wide to long: one row per id row and column; null values stay as rows."""
    out = df.unpivot([quoted(i) for i in ids], [quoted(c) for c in columns], names_to, values_to)
    if names_prefix:
        out = out.withColumn(names_to, F.regexp_replace(names_to, "^" + re.escape(names_prefix), ""))
    return out


def pivot_wider(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str, values: Sequence,
                names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with one column per value of ``names_from``; absent cells are null.

    ``values`` are the expected values of ``names_from`` (so no discovery job
    runs) and ``names`` optionally renames the resulting columns.  A cell with
    two values raises an error.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    aggs = []
    for v, n in zip(values, names, strict=True):
        lit = sql_string(v) if isinstance(v, str) else repr(v)
        hit = f"{ident(names_from)} = {lit}"
        aggs.append(F.expr(
            f"CASE WHEN count_if({hit}) <= 1 THEN max(CASE WHEN {hit} THEN {ident(values_from)} END) "
            f"ELSE raise_error({sql_string('pivot_wider: more than one value for ' + n)}) END AS {ident(n)}"
        ))
    return df.groupBy(*[ident(i) for i in ids]).agg(*aggs) if ids else df.agg(*aggs)


def tidy_estimates(df: DataFrame, ids: Sequence[str], domains: Sequence[str], prefix: str = "",
                   domain: str = "domain", est: str = "est", lwr: str = "lwr", upr: str = "upr") -> DataFrame:
    """``<prefix><domain>[_lwr|_upr]`` columns to rows ``(ids.., domain, est, lwr, upr)``.

    One narrow pass: each row becomes one row per domain through an inline of
    structs, so no shuffle is needed and nulls are kept.
    """
    parts = ", ".join(
        f"named_struct({sql_string(domain)}, {sql_string(d)}, {sql_string(est)}, {ident(prefix + d)}, "
        f"{sql_string(lwr)}, {ident(prefix + d + '_lwr')}, {sql_string(upr)}, {ident(prefix + d + '_upr')})"
        for d in domains
    )
    return df.selectExpr(*[ident(i) for i in ids], f"inline(array({parts}))")


def widen_estimates(df: DataFrame, ids: Sequence[str], domains: Sequence[str], prefix: str = "",
                    domain: str = "domain", est: str = "est", lwr: str = "lwr", upr: str = "upr") -> DataFrame:
    """Inverse of :func:`tidy_estimates`."""
    aggs = []
    for d in domains:
        hit = quoted(domain) == F.lit(d)
        for src, suffix in ((est, ""), (lwr, "_lwr"), (upr, "_upr")):
            aggs.append(F.max(F.when(hit, quoted(src))).alias(f"{prefix}{d}{suffix}"))
    return df.groupBy(*[quoted(i) for i in ids]).agg(*aggs)


def estimate_table(df: DataFrame, rows: Sequence[str], column: str, values: Sequence, names: Sequence[str],
                   est: str = "estimate", lwr: str = "lwr", upr: str = "upr", digits: int = 2) -> DataFrame:
    """Presentation grid: one row per ``rows`` key, one ``'E (L, U)'`` text cell per column value."""
    cells = df.selectExpr(*[ident(r) for r in rows], f"{ident(column)} AS __col",
                          f"{format_interval_sql(ident(est), ident(lwr), ident(upr), digits)} AS __cell")
    return pivot_wider(cells, rows, "__col", "__cell", values, names)


def interval_series(frames: dict[str, DataFrame], keep: Sequence[str], series: str = "series",
                    reference: float | None = None, est: str = "estimate", lwr: str = "lwr",
                    upr: str = "upr") -> DataFrame:
    """Stack estimate tables with a series tag: the rows behind an interval plot.

    With ``reference``, adds ``excludes_reference``: whether the interval lies
    wholly on one side of that value.
    """
    out = union_tagged({tag: frame.select(*[quoted(k) for k in keep]) for tag, frame in frames.items()}, series)
    if reference is not None:
        ref = F.lit(float(reference))
        out = out.withColumn("excludes_reference", (quoted(lwr) > ref) | (quoted(upr) < ref))
    return out


def unpivot_values(df: DataFrame, ids: Sequence[str], columns: dict[str, str | Column], names_to: str,
                   values_to: str) -> DataFrame:
    """Rows ``(ids.., names_to, values_to)`` from named expressions (SQL text or Columns), nulls kept."""
    if all(isinstance(c, str) for c in columns.values()):
        parts = ", ".join(f"named_struct({sql_string(names_to)}, {sql_string(n)}, {sql_string(values_to)}, {c})"
                          for n, c in columns.items())
        return df.selectExpr(*[ident(i) for i in ids], f"inline(array({parts}))")
    parts = [F.struct(F.lit(n).alias(names_to), c.alias(values_to)) for n, c in columns.items()]
    return df.select(*[quoted(i) for i in ids], F.inline(F.array(*parts)))

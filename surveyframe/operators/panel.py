"""Panel measures: repeated measurements of the same units over time.

Order-dependent steps (previous value, last measurement) take an explicit
``order_by``; nothing relies on file order.  Whole-table and per-group
statistics are computed as aggregates and attached by a join or a scalar
subquery rather than with a window, because a window puts each partition
key's rows into one task: a grouping key with few values (an age, a wave)
would otherwise funnel the table through a handful of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import grouped_sql, ident, quoted


def zscore_global(df: DataFrame, x: str, name: str = "z") -> DataFrame:
    """``(x − mean) / sd`` over the whole table (sample sd); null when sd is 0 or undefined.

    Mean and sd come from one scalar subquery (a partial-then-final
    aggregate evaluated once), so no join or single-partition window is
    needed.
    """
    stats = df.agg(F.struct(F.avg(quoted(x)).alias("m"), F.stddev_samp(quoted(x)).alias("s")).alias("st")).scalar()
    m, s = stats.getField("m"), stats.getField("s")
    return df.withColumn(name, F.when(s != 0, (quoted(x) - m) / s))


def zscore_grouped(df: DataFrame, x: str, by: Sequence[str], name: str = "z") -> DataFrame:
    """``(x − group mean) / group sd``; null when the sd is 0 or the group has one row.

    Group statistics come from a partially aggregated ``groupBy`` joined back
    on the keys (null keys match), so a large group never sits in one task.
    """
    stats = df.groupBy(*[quoted(k) for k in by]).agg(
        F.avg(quoted(x)).alias("__m"), F.stddev_samp(quoted(x)).alias("__s")
    )
    stats = stats.select(*[quoted(k).alias(f"__k_{i}") for i, k in enumerate(by)], "__m", "__s")
    cond = F.lit(True)
    for i, k in enumerate(by):
        cond = cond & quoted(k).eqNullSafe(F.col(f"__k_{i}"))
    joined = df.join(stats, cond, "left")
    z = F.when(F.col("__s") != 0, (quoted(x) - F.col("__m")) / F.col("__s"))
    return joined.withColumn(name, z).drop("__m", "__s", *[f"__k_{i}" for i in range(len(by))])


def filter_group_max(df: DataFrame, by: Sequence[str], x: str) -> DataFrame:
    """Rows whose ``x`` equals the largest ``x`` of their group, keeping ties."""
    tops = df.groupBy(*[quoted(k) for k in by]).agg(F.max(quoted(x)).alias("__top"))
    tops = tops.select(*[quoted(k).alias(f"__k_{i}") for i, k in enumerate(by)], "__top")
    cond = quoted(x) == F.col("__top")
    for i, k in enumerate(by):
        cond = cond & quoted(k).eqNullSafe(F.col(f"__k_{i}"))
    return df.join(tops, cond, "left_semi")


def lag_difference(df: DataFrame, by: Sequence[str], order_by: str, columns: Sequence[str],
                   prefix: str = "d_") -> DataFrame:
    """Change of each column from the previous row in ``order_by`` order within ``by``.

    The first row of a group keeps its own value (the change from zero).
    """
    over = f"OVER (PARTITION BY {', '.join(ident(k) for k in by) or '0'} ORDER BY {ident(order_by)})"
    return df.selectExpr("*", *[f"{ident(c)} - lag({ident(c)}, 1, 0) {over} AS {ident(prefix + c)}"
                                for c in columns])


def growth_to_last(df: DataFrame, by: Sequence[str], time: str, value: str, per: float = 1.0,
                   name: str = "rate", last: str = "last_time") -> DataFrame:
    """Mean of ``value / time`` over each group's rows at its largest time, times ``per``.

    Two partial aggregates and no join: means per (group, time), then the
    mean at the largest time per group.
    """
    rows = df.selectExpr(*[ident(k) for k in by], f"{ident(time)} AS __t", f"{ident(value)} AS __v")
    per_time = grouped_sql(rows, [*by, "__t"], ["avg(try_divide(__v, __t)) AS __r"])
    return grouped_sql(per_time, list(by), [f"max(__t) AS {ident(last)}",
                                            f"max_by(__r, __t) * {float(per)!r} AS {ident(name)}"])


def mean_se_by(df: DataFrame, by: Sequence[str], x: str, n: str = "n", mean: str = "mean",
               se: str = "se") -> DataFrame:
    """Count, mean and standard error (sample sd / √n, null for one row) of ``x`` per group."""
    c = ident(x)
    return grouped_sql(df, list(by), [
        f"count({c}) AS {ident(n)}", f"avg({c}) AS {ident(mean)}",
        f"CASE WHEN count({c}) > 1 THEN stddev_samp({c}) / sqrt(count({c})) END AS {ident(se)}",
    ])


def wide_by_time(df: DataFrame, unit: str, time: str, value: str, times: Sequence, names: Sequence[str]) -> DataFrame:
    """One row per unit, one column per scheduled time (null where absent)."""
    aggs = [f"max(CASE WHEN {ident(time)} = {t!r} THEN {ident(value)} END) AS {ident(n)}"
            for t, n in zip(times, names, strict=True)]
    return grouped_sql(df, [unit], aggs)


def interval_growth(df: DataFrame, unit: str, time: str, value: str, n: str = "n", mean: str = "mean_rate",
                    se: str = "se") -> DataFrame:
    """Mean and SE of the growth rate Δvalue / Δtime between consecutive measurements, per time.

    The first measurement of a unit counts its growth from zero at time zero.
    """
    lagged = lag_difference(df, [unit], time, [value, time])
    rates = lagged.selectExpr(ident(time), f"try_divide({ident('d_' + value)}, {ident('d_' + time)}) AS __rate")
    return mean_se_by(rates, [time], "__rate", n=n, mean=mean, se=se)

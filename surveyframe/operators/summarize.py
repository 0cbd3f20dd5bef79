"""Grouped summaries, joins and set operations on plain (unweighted or weighted) rows.

Every group list is an explicit argument; an empty list means one group over
the whole table.  Aggregates are built from Spark's own functions so that
they run as partial-then-final hash aggregates: a group that holds a third of
all rows is combined on each task before the shuffle and never lands whole
on one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.exprs import ident, quoted, safe_div, sql_string


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*[quoted(k) for k in by])


def group_aggregate(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregates given as ``{output name: aggregate column}``; null keys form a group."""
    cols = [a.alias(n) for n, a in aggs.items()]
    return _group(df, by).agg(*cols) if by else df.agg(*cols)


def custom_aggregate(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                     fn: Callable[[Column], Column], names: str = "{col}") -> DataFrame:
    """Apply one aggregate function to many columns in a single pass, naming outputs by template."""
    return group_aggregate(df, by, {names.format(col=c): fn(quoted(c)) for c in columns})


def weighted_mean(x: str | Column, w: str | Column, na: str = "propagate") -> Column:
    """Σ x·w / Σ w as an aggregate column.

    ``na="propagate"`` gives null when any x of the group is null (a plain SQL
    sum would skip it in the numerator only and bias the mean); ``"drop"``
    removes such rows from both sums.
    """
    x = quoted(x) if isinstance(x, str) else x
    w = quoted(w) if isinstance(w, str) else w
    if na == "drop":
        return safe_div(F.sum(x * w), F.sum(F.when(x.isNotNull(), w)))
    if na != "propagate":
        raise ValueError("na must be 'propagate' or 'drop'")
    return F.when(F.count_if(x.isNull()) == 0, safe_div(F.sum(x * w), F.sum(w)))


def weighted_means(df: DataFrame, columns: Sequence[str], weight: str, by: Sequence[str] = (),
                   size: str | None = None, na: str = "propagate") -> DataFrame:
    """Weighted means of many columns in one aggregate (``size`` multiplies the weight)."""
    w = quoted(weight) * quoted(size) if size else quoted(weight)
    return custom_aggregate(df, by, columns, lambda c: weighted_mean(c, w, na))


def weighted_share(df: DataFrame, by: Sequence[str], level: str, weight: str,
                   within: Sequence[str] | None = None, name: str = "share", size: str | None = None) -> DataFrame:
    """Weighted total of each level and its share of the ``within`` group (default: ``by``).

    With ``size`` the weight is ``size × weight``: the share of total size
    (such as floor area) rather than of units.
    """
    within = list(by) if within is None else list(within)
    w = quoted(weight) * quoted(size) if size else quoted(weight)
    tot = _group(df, [*by, level]).agg(F.sum(w).alias("total"))
    return share_of_group(tot, "total", within, name)


def share_of_group(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Ratio of a value to its group's total, computed on the (already grouped) rows."""
    part = [quoted(k) for k in by] if by else [F.lit(0)]
    return df.withColumn(name, safe_div(quoted(value), F.sum(quoted(value)).over(Window.partitionBy(*part))))


def ratio_of_sums(num: str, den: str) -> Column:
    """Pooled rate Σ num / Σ den; null when Σ den is 0."""
    return safe_div(F.sum(quoted(num)), F.sum(quoted(den)))


def sum_of_ratios(num: str, den: str) -> Column:
    """Σ (num / den) over rows whose den is non-zero; null when there is none."""
    return F.sum(safe_div(quoted(num), quoted(den)))


def mean_with_se(x: str) -> list[Column]:
    """Count, mean and standard error (sample sd / √n; null for a single row)."""
    c = quoted(x)
    n = F.count(c)
    return [n.alias("n"), F.avg(c).alias("mean"),
            F.when(n > 1, F.stddev_samp(c) / F.sqrt(n)).alias("se")]


def missing_counts(df: DataFrame) -> DataFrame:
    """Rows ``(column_name, nulls, rows)``, one per column, from one aggregate over one scan.

    The per-column counts are written as one expression each in a single
    ``selectExpr`` so that a file with hundreds of columns costs one call.
    """
    counts = df.selectExpr(
        "count(1) AS __rows",
        *[f"count_if({ident(c)} IS NULL) AS __n{i}" for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'nulls', __n{i})"
                      for i, c in enumerate(df.columns))
    return counts.selectExpr(f"inline(array({pairs}))", "__rows AS rows")


def having_ranked(df: DataFrame, key: str, value: str, threshold: float, time: str | None = None,
                  first: int | None = None, last: int | None = None, name: str | None = None) -> DataFrame:
    """Keys whose total of ``value`` (within an optional inclusive time range) exceeds ``threshold``.

    Sorted by the total descending, ties by key.  The sum is compared, never a
    single row's value.
    """
    name = name or value
    rows = df
    if time is not None and first is not None:
        rows = rows.where(quoted(time) >= first)
    if time is not None and last is not None:
        rows = rows.where(quoted(time) <= last)
    out = rows.groupBy(quoted(key).alias(key)).agg(F.sum(quoted(value)).alias(name))
    return out.where(F.col(name) > threshold).orderBy(F.desc_nulls_last(name), F.asc(key))


def threshold_count(df: DataFrame, entity: str, period: str, thresholds: Mapping[str, float],
                    first: int | None = None, last: int | None = None, name: str = "n") -> DataFrame:
    """Per period, the number of entities whose summed values reach every threshold.

    Values are summed per entity and period first (so two partial stints
    together can qualify), then the qualifying entities are counted.
    """
    rows = df
    if first is not None:
        rows = rows.where(quoted(period) >= first)
    if last is not None:
        rows = rows.where(quoted(period) <= last)
    sums = rows.groupBy(quoted(entity).alias(entity), quoted(period).alias(period)).agg(
        *[F.sum(quoted(c)).alias(f"__sum_{i}") for i, c in enumerate(thresholds)]
    )
    cond = F.lit(True)
    for i, t in enumerate(thresholds.values()):
        cond = cond & (F.col(f"__sum_{i}") >= t)
    return sums.where(cond).groupBy(period).agg(F.count(F.lit(1)).alias(name))


def union_tagged(frames: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Stack tables by column name, adding a column that says where each row came from."""
    out = None
    for value, frame in frames.items():
        part = frame.withColumn(tag, F.lit(value))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def left_join_enrich(df: DataFrame, other: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of ``other`` matched on unit keys (plain equality)."""
    return df.join(other.select(*[quoted(c) for c in (*on, *columns)]), list(on), "left")


def left_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Left join on group keys where a missing key matches a missing key.

    ``keys`` defaults to every column name the two tables share.
    """
    keys = list(keys) if keys is not None else [c for c in df.columns if c in set(other.columns)]
    renamed = other.select(*[quoted(c).alias(f"__r_{c}") if c in keys else quoted(c) for c in other.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & quoted(k).eqNullSafe(F.col(f"__r_{k}"))
    return df.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])

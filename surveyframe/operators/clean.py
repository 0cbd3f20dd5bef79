"""Cleaning coded microdata: codebooks, codes, imputation flags and sentinels.

Public-use survey files store categories as numeric codes, describe them in a
codebook whose format cells hold lines like ``'2' = 'Office'``, flag imputed
answers in companion ``Z`` columns and use negative numbers as response
codes.  The operators here turn such files into labelled, analysable rows
with plain DataFrame expressions.  Codebook lookups are joins that Spark may
broadcast when its size estimate says the codebook is small (it has one row
per variable and code, however large the survey), and that fall back to a
shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.exprs import (
    col,
    ident,
    if_else,
    isin_or_false,
    nullify_negative,
    quoted,
    sql_string,
)

# ---------------------------------------------------------------- rows and columns


def drop_imputed(df: DataFrame, flags: Sequence[str], drop_flags: bool = True) -> DataFrame:
    """Keep reported rows (every flag equal to 0) and optionally remove the flag columns.

    A null flag drops the row.  Plain comparisons let Spark push the test
    into the file scan.
    """
    out = df
    for f in flags:
        out = out.where(quoted(f) == 0)
    return out.drop(*flags) if drop_flags else out


def sentinel_to_null(df: DataFrame, columns: Sequence[str] | None = None,
                     exclude: Sequence[str] = ()) -> DataFrame:
    """Negative numeric values become null (they are response codes, not measurements).

    ``columns`` defaults to every numeric column; ids, weights and other
    columns in ``exclude`` are never touched.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    targets = [c for c in columns if c not in set(exclude)]
    return map_columns(df, nullify_negative, targets)


def map_columns(df: DataFrame, fn: Callable[[Column], Column], columns: Sequence[str] | None = None,
                where: Callable[[T.DataType], bool] | None = None, names: str = "{col}") -> DataFrame:
    """Apply a column function to columns chosen by name or by type, in one projection.

    ``names`` is a template for the output name (``"{col}_z"``); the default
    replaces the column in place.
    """
    chosen = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if where is None or where(f.dataType)
    ]
    return df.withColumns({names.format(col=c): fn(quoted(c)) for c in chosen}) if chosen else df


def derive_only(df: DataFrame, steps: Sequence[tuple[str, Callable[[DataFrame], Column] | Column]]) -> DataFrame:
    """Derive columns in order (later steps see earlier ones) and keep only those columns."""
    out = df
    names = []
    for name, expr in steps:
        out = out.withColumn(name, expr(out) if callable(expr) else expr)
        names.append(name)
    return out.select(*[quoted(n) for n in names])


def dedupe_copies(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per key when rows sharing the key are exact copies (resubmissions).

    A shuffle on the key with map-side combining: a key that repeats many
    times is collapsed on each task before anything crosses the network.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


# ---------------------------------------------------------------- codes and labels


def recode_labels(c: str | Column, mapping: Mapping) -> Column:
    """Label codes from a fixed mapping; an unlisted or null code gives null."""
    return F.coalesce(*[F.when(col(c) == F.lit(k), F.lit(v)) for k, v in mapping.items()])


def recode_position(c: str | Column, labels: Sequence[str]) -> Column:
    """Label a 1-based code by position in ``labels``; out of range or null gives null."""
    return F.get(F.array(*[F.lit(x) for x in labels]), col(c).cast("int") - 1)


def recode_sorted_levels(df: DataFrame, column: str, labels: Sequence[str], name: str | None = None) -> DataFrame:
    """Give the k-th smallest observed value of ``column`` the k-th label.

    The distinct values are ranked in a small side table and joined back; the
    job fails if the number of distinct values differs from the number of labels.
    """
    name = name or column
    levels = df.select(quoted(column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    ranked = levels.withColumn("__k", F.row_number().over(Window.orderBy("__v")))
    lab = F.get(F.array(*[F.lit(x) for x in labels]), F.col("__k") - 1)
    n = F.max("__k").over(Window.partitionBy(F.lit(0)))
    checked = ranked.select(
        "__v",
        F.when(n == len(labels), lab).otherwise(
            F.raise_error(F.lit(f"{column}: number of levels differs from {len(labels)} labels"))
        ).alias("__label"),
    )
    out = df.join(checked, quoted(column).eqNullSafe(F.col("__v")), "left").drop("__v")
    return out.withColumnRenamed("__label", name) if name != column else out.drop(column).withColumnRenamed("__label", name)


def collapse_levels(c: str | Column, groups: Mapping[str, Iterable], other: object = None) -> Column:
    """Merge codes into labelled groups; a code in no group gives ``other``."""
    x = col(c)
    expr = None
    for label, members in groups.items():
        cond = isin_or_false(x, members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)


def bucket(c: str | Column, threshold: float, below: str, above: str) -> Column:
    """Two-level band of a number; null stays null."""
    return if_else(col(c) < threshold, F.lit(below), F.lit(above))


# ---------------------------------------------------------------- codebooks


_TRIM = r"regexp_replace({x}, '^\\s+|\\s+$', '')"
_UNQUOTE = r"regexp_replace(" + _TRIM + r", '^''(.*)''$', '$1')"
_DECIMAL = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def parse_codebook(codebook: DataFrame, variable: str = "variable", cell: str = "values_codes") -> DataFrame:
    """One row per variable, code and label from multi-line format cells.

    Lines are split at CRLF or bare LF and empty lines are skipped.  The code
    is the text before the first ``' = '`` and the label the text after it, so
    later ``' = '`` stay in the label.  Each part loses surrounding white space
    and then one enclosing pair of single quotes; apostrophes inside stay.  A
    code that is not a decimal number (such as ``'.'``) gives no row.
    ``ordinal`` numbers a variable's kept lines in cell order.

    All of this is array arithmetic within each codebook row, with no shuffle.
    """
    code_text = _UNQUOTE.format(x="substring_index(s, ' = ', 1)")
    label_text = _UNQUOTE.format(x="substr(s, instr(s, ' = ') + 3)")
    lines = f"split({ident(cell)}, '\\\\r?\\\\n')"
    keep_line = _TRIM.format(x="s") + " != '' AND instr(s, ' = ') > 0"
    parsed = (f"transform(filter({lines}, s -> {keep_line}), s -> named_struct("
              f"'code', CASE WHEN {code_text} RLIKE {_DECIMAL} THEN try_cast({code_text} AS DOUBLE) END, "
              f"'label', {label_text}))")
    kept = f"filter({parsed}, e -> e.code IS NOT NULL)"
    return (
        codebook.where(f"{ident(cell)} IS NOT NULL")
        .selectExpr(f"{_TRIM.format(x=ident(variable))} AS variable", f"posexplode({kept}) AS (pos, e)")
        .selectExpr("variable", "CAST(pos + 1 AS INT) AS ordinal", "e.code AS code", "e.label AS label")
    )


def codebook_labels(parsed: DataFrame, variable: str) -> DataFrame:
    """``(code, label, ordinal)`` of one variable; names compare trimmed and case-blind."""
    name = sql_string(variable.strip().upper())
    return parsed.where(f"upper({_TRIM.format(x='variable')}) = {name}").selectExpr("code", "label", "ordinal")


def apply_codebook(df: DataFrame, parsed: DataFrame, columns: Mapping[str, tuple[str, Column | str]]) -> DataFrame:
    """Add a label column per coded column by a left join to the parsed codebook.

    ``columns`` maps an output label name to ``(codebook variable, code
    column or expression)``.  A null, non-numeric or unlisted code gives a
    null label.
    """
    out = df
    for i, (name, (variable, code)) in enumerate(columns.items()):
        lab = codebook_labels(parsed, variable).selectExpr(f"code AS __code{i}", f"label AS {ident(name)}")
        key = F.expr(f"CAST({ident(code)} AS DOUBLE)") if isinstance(code, str) else col(code).cast("double")
        out = (
            out.withColumn(f"__key{i}", key)
            .join(lab, F.expr(f"__key{i} = __code{i}"), "left")
            .drop(f"__key{i}", f"__code{i}")
        )
    return out

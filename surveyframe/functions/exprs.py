"""Column expressions shared by every job.

Survey microdata follows missing-value rules that differ from SQL's: a missing
value inside a mean must make the mean missing, a membership test on a missing
code is false rather than unknown, and bounds on a missing estimate stay
missing.  The helpers here encode those rules once, as plain Spark column
expressions, so that every job stays inside whole-stage code generation and
never needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """A column given by name (taken literally) or as a Column."""
    return quoted(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Column reference for a user-supplied name that may hold dots or spaces.

    Built from SQL text, which costs fewer calls into the JVM than ``F.col``.
    """
    return F.expr("`" + name.replace("`", "``") + "`")


def ident(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A string literal for SQL expression text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def grouped_sql(df, keys, exprs):
    """``SELECT keys, exprs FROM df GROUP BY keys`` (no grouping when ``keys`` is empty).

    ``exprs`` are SQL aggregate expressions with aliases.  The statement
    refers to ``df`` through a query parameter, so nothing is registered by
    name in the session.
    """
    keys = [ident(k) for k in keys]

    def esc(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    select = ", ".join(esc(x) for x in [*keys, *exprs])
    group = f" GROUP BY {', '.join(esc(k) for k in keys)}" if keys else ""
    return df.sparkSession.sql(f"SELECT {select} FROM {{source}}{group}", source=df)


def array_of(names: Iterable[str], cast: str | None = "double") -> Column:
    """``array(c1, c2, ...)`` of many columns, built as one expression.

    Wide surveys carry hundreds of weight columns; a single parsed expression
    costs one call into the JVM instead of several per column.
    """
    items = [f"CAST({ident(n)} AS {cast})" if cast else ident(n) for n in names]
    return F.expr("array(" + ", ".join(items) + ")")


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


# SQL text of int_code for a column name substituted at {x}.
INT_CODE_SQL = (r"(CASE WHEN regexp_replace(`{x}`, '^\\s+|\\s+$', '') RLIKE '^[+-]?[0-9]+$' "
                r"THEN try_cast(regexp_replace(`{x}`, '^\\s+|\\s+$', '') AS INT) END)")


def int_code(c: ColumnOrName) -> Column:
    """Read coded text such as ``' 14 '`` or ``'02'`` as an integer.

    Text that is null, empty or not a whole number gives null instead of an
    error, so dirty codes drop out of any filter built on the result.
    """
    if isinstance(c, str):
        return F.expr(INT_CODE_SQL.format(x=c.replace("`", "``")))
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def decimal_number(c: ColumnOrName) -> Column:
    """Read text as a decimal number; anything else (``'.'``, ``'NaN'``) is null."""
    s = col(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double"))


def safe_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Division that gives null on a zero divisor instead of raising."""
    return F.try_divide(col(a), col(b))


def floor_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division that floors, so -7 over 2 is -4, like a floor division."""
    return F.floor(F.try_divide(col(a), col(b)))


def isin_or_false(c: ColumnOrName, values: Iterable) -> Column:
    """Membership test that is false, never null, for a missing value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def if_else(cond: Column, yes, no) -> Column:
    """Three-valued conditional: a null condition gives null, not the else branch."""
    return F.when(cond, yes).when(~cond, no)


def clamp(c: ColumnOrName, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to [lo, hi]; a null value stays null instead of becoming a bound."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(x.isNotNull(), out)


def nullify_negative(c: ColumnOrName) -> Column:
    """Negative values in the survey files are response codes, not measurements."""
    x = col(c)
    return F.when(x >= 0, x)


def critical_value(level: float = 0.95) -> float:
    """Two-sided normal quantile for a confidence level, e.g. 1.959964 for 0.95."""
    if not 0 < level < 1:
        raise ValueError(f"confidence level must lie in (0, 1), got {level}")
    return NormalDist().inv_cdf(1 - (1 - level) / 2)


def fixed_decimals_sql(x: str, digits: int = 2) -> str:
    """SQL text of :func:`fixed_decimals` for the SQL expression ``x``."""
    return (f"(CASE WHEN ({x}) IS NOT NULL AND NOT isnan({x}) "
            f"THEN CAST(CAST(round({x}, {digits}) AS DECIMAL(38,{digits})) AS STRING) END)")


def fixed_decimals(c: ColumnOrName, digits: int = 2) -> Column:
    """Text of a number with exactly ``digits`` decimals.

    Rounds half away from zero from the number's shortest decimal form (so
    0.125 gives 0.13), prints a minus sign only when the rounded value is
    negative, and never pads.
    """
    if isinstance(c, str):
        return F.expr(fixed_decimals_sql(ident(c), digits))
    rounded = F.round(c, digits).cast(f"decimal(38,{digits})")
    return F.when(c.isNotNull() & ~F.isnan(c), rounded.cast("string"))


def format_interval_sql(est: str, lwr: str, upr: str, digits: int = 2) -> str:
    """SQL text of :func:`format_interval` for SQL expressions."""
    parts = [fixed_decimals_sql(v, digits) for v in (est, lwr, upr)]
    return f"concat({parts[0]}, ' (', {parts[1]}, ', ', {parts[2]}, ')')"


def format_interval(est: ColumnOrName, lwr: ColumnOrName, upr: ColumnOrName, digits: int = 2) -> Column:
    """'E (L, U)' text; null when any of the three numbers is null."""
    if all(isinstance(v, str) for v in (est, lwr, upr)):
        return F.expr(format_interval_sql(ident(est), ident(lwr), ident(upr), digits))
    return F.concat(
        fixed_decimals(est, digits), F.lit(" ("),
        fixed_decimals(lwr, digits), F.lit(", "),
        fixed_decimals(upr, digits), F.lit(")"),
    )


def pad_left_sql(text: str, width: str) -> str:
    """SQL text of :func:`pad_left` for SQL expressions."""
    return f"(CASE WHEN length({text}) >= {width} THEN {text} ELSE lpad({text}, {width}, ' ') END)"


def pad_left(text: ColumnOrName, width: int | Column) -> Column:
    """Left-pad with spaces to ``width``; longer text is kept whole (``lpad`` alone would cut it)."""
    t = col(text)
    w = width if isinstance(width, Column) else F.lit(width)
    return F.when(F.length(t) >= w, t).otherwise(F.lpad(t, w, " "))


def format_count(n: ColumnOrName) -> Column:
    """Whole number with comma thousands separators, e.g. 12,345."""
    return F.format_number(col(n).cast("long"), 0)


def format_p_value_sql(p: str, floor: float = 0.001, digits: int = 3) -> str:
    """SQL text of :func:`format_p_value` for the SQL expression ``p``."""
    return (f"(CASE WHEN {p} < {floor!r} THEN 'p < {floor:g}' "
            f"WHEN {p} IS NOT NULL THEN concat('p = ', {fixed_decimals_sql(p, digits)}) END)")


def format_p_value(p: ColumnOrName, floor: float = 0.001, digits: int = 3) -> Column:
    """'p < 0.001' below the floor, else 'p = 0.043'."""
    if isinstance(p, str):
        return F.expr(format_p_value_sql(ident(p), floor, digits))
    x = col(p)
    return (
        F.when(x < floor, F.lit(f"p < {floor:g}"))
        .when(x.isNotNull(), F.concat(F.lit("p = "), fixed_decimals(x, digits)))
    )


def chi_squared_sf_sql(statistic: str, df: str) -> str:
    """SQL text of :func:`chi_squared_sf` for SQL expressions."""
    q = (f"CAST(java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
         f"CAST({df} AS DOUBLE) / 2.0, CAST({statistic} AS DOUBLE) / 2.0) AS DOUBLE)")
    return f"(CASE WHEN {statistic} IS NOT NULL AND {df} IS NOT NULL AND {df} > 0 THEN {q} END)"


def chi_squared_sf(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Upper tail probability of a chi-squared variable: Q(df / 2, statistic / 2).

    Evaluated on the JVM by the regularized incomplete gamma function that
    ships with Spark (Apache Commons Math), so no Python worker is involved.
    """
    if isinstance(statistic, str) and isinstance(df, str):
        return F.expr(chi_squared_sf_sql(ident(statistic), ident(df)))
    a = col(df).cast("double") / 2.0
    x = col(statistic).cast("double") / 2.0
    q = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a,
        x,
    ).cast("double")
    return F.when(col(statistic).isNotNull() & col(df).isNotNull() & (col(df) > 0), q)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))

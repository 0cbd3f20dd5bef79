"""Delimited text in and out, and column extraction.

Survey files are exchanged as headed delimited text with ``NA`` for missing
values.  Writers and readers here keep that convention and always read back
with a declared schema, so ids keep their leading zeros and no column type
depends on a sample of the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.exprs import ident, quoted, sql_string

NA = "NA"


# Characters that a cell can't hold as they are, and what stands for them; the backslash is first to go and last to return.
ESCAPES = [("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r")]


def _escaped(field: T.StructField) -> Column:
    cell = F.col(ident(field.name))
    if not isinstance(field.dataType, T.StringType):
        return cell
    text = cell
    for plain, sign in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(sign))
    return F.when(cell == NA, F.lit("\\" + NA)).otherwise(text).alias(field.name)


def _unescaped(field: T.StructField) -> Column:
    cell = F.col(ident(field.name))
    if not isinstance(field.dataType, T.StringType):
        return cell
    text = cell
    for plain, sign in reversed(ESCAPES):
        text = F.replace(text, F.lit(sign), F.lit(plain))
    return F.when(cell == "\\" + NA, F.lit(NA)).otherwise(text).alias(field.name)


def sink_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write headed delimited text, one part file per partition, ``NA`` for null.

    Text that would be lost is escaped: the text ``NA`` becomes ``\\NA``, line
    breaks ``\\n`` and ``\\r``, and a backslash ``\\-``.  Every record is then one
    line, which readers can split, and ``scan_delimited(escaped=True)`` with the
    same schema gives the same values.
    """
    (
        df.select([_escaped(f) for f in df.schema]).write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", NA)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    infer: bool = False,
    escaped: bool = False,
) -> DataFrame:
    """Read headed delimited text; ``NA`` and empty cells are missing.

    ``escaped`` undoes the escapes of ``sink_delimited`` in text cells.

    Pass ``schema`` for anything but exploration: inference samples the data,
    costs an extra pass and turns text ids such as ``00001`` into numbers.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", NA)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    rows = reader.csv(path)
    return rows.select([_unescaped(f) for f in rows.schema]) if escaped else rows


def select_matching(df: DataFrame, pattern: str, keep: list[str] | None = None) -> list[str]:
    """Column names that match ``pattern`` as a whole (case-sensitive), in file order."""
    rx = re.compile(pattern)
    keep = keep or []
    return [c for c in df.columns if c not in keep and rx.fullmatch(c)]


def extract_columns_long(df: DataFrame, id_col: str, pattern: str) -> DataFrame:
    """One row per input row and matching column: id, column name and value.

    The matching columns are gathered into an array of (name, value) pairs and
    exploded in place, so the extraction is a single narrow pass over the
    table with no shuffle.
    """
    names = select_matching(df, pattern, keep=[id_col])
    if not names:
        raise ValueError(f"no column matches {pattern!r}")
    pairs = ", ".join(f"named_struct('variable', {sql_string(n)}, 'value', CAST({ident(n)} AS DOUBLE))"
                      for n in names)
    return df.select(quoted(id_col).alias(id_col), F.inline(F.expr(f"array({pairs})")))


def extract_columns(df: DataFrame, id_col: str, pattern: str, path: str, sep: str = ",") -> str:
    """Write the id and every column whose name matches ``pattern``, in file order, as headed text."""
    names = select_matching(df, pattern, keep=[id_col])
    if not names:
        raise ValueError(f"no column matches {pattern!r}")
    return sink_delimited(df.selectExpr(ident(id_col), *[ident(n) for n in names]), path, sep=sep)

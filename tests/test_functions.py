"""Missing-value rules, parsing and formatting helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from surveyframe.functions import (
    chi_squared_sf,
    clamp,
    critical_value,
    decimal_number,
    fixed_decimals,
    floor_div,
    format_count,
    format_interval,
    format_p_value,
    if_else,
    int_code,
    isin_or_false,
    safe_div,
    utc_date,
)


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_int_code_reads_dirty_codes(spark):
    got = values(spark, [(" 14 ",), ("02",), ("x",), (None,), ("",), ("2.0",), ("026",)], "s string", int_code("s"))
    assert got == [14, 2, None, None, None, None, 26]


def test_decimal_number_rejects_non_numbers(spark):
    got = values(spark, [("1",), ("2.5",), (".",), ("NaN",), ("-3",)], "s string", decimal_number("s"))
    assert got == [1.0, 2.5, None, None, -3.0]


def test_division_rules(spark):
    df = spark.createDataFrame([(1, 0), (-7, 2), (7, 2)], "a int, b int")
    rows = df.select(safe_div("a", "b").alias("q"), floor_div("a", "b").alias("f")).collect()
    assert rows[0]["q"] is None and rows[1]["f"] == -4 and rows[2]["f"] == 3


def test_membership_and_conditionals_with_null(spark):
    df = spark.createDataFrame([(None,), (4,), (1,)], "x int")
    rows = df.select(isin_or_false("x", [4, 5]).alias("m"),
                     if_else(F.col("x") > 2, F.lit("hi"), F.lit("lo")).alias("c"),
                     clamp(F.col("x").cast("double"), lo=2.0).alias("k")).collect()
    assert [r["m"] for r in rows] == [False, True, False]
    assert [r["c"] for r in rows] == [None, "hi", "lo"]
    assert [r["k"] for r in rows] == [None, 4.0, 2.0]


def test_fixed_decimals_rounds_half_away_from_decimal_value(spark):
    got = values(spark, [(0.125,), (-0.125,), (2.675,), (0.4,), (-0.001,), (None,), (12.0,)], "x double",
                 fixed_decimals("x", 2))
    assert got == ["0.13", "-0.13", "2.68", "0.40", "0.00", None, "12.00"]


def test_interval_text(spark):
    got = values(spark, [(0.47, 0.41, 0.5349), (0.1, None, 0.2)], "e double, l double, u double",
                 format_interval("e", "l", "u"))
    assert got == ["0.47 (0.41, 0.53)", None]


def test_counts_and_p_values(spark):
    assert values(spark, [(1234567,), (5,)], "n long", format_count("n")) == ["1,234,567", "5"]
    got = values(spark, [(0.0004,), (0.0432,), (None,)], "p double", format_p_value("p"))
    assert got == ["p < 0.001", "p = 0.043", None]


def test_chi_squared_tail(spark):
    got = values(spark, [(0.446429, 1), (0.793651, 1), (None, 1)], "s double, d int", chi_squared_sf("s", "d"))
    assert abs(got[0] - 0.504036) < 1e-6 and abs(got[1] - 0.372998) < 1e-6 and got[2] is None


def test_critical_value():
    assert abs(critical_value(0.95) - 1.959964) < 1e-6


def test_utc_date(spark):
    ts = dt.datetime(2010, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert values(spark, [(ts,)], "t timestamp", utc_date("t")) == [dt.date(2010, 3, 31)]

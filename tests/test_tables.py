"""Contingency tables, chi-squared tests, balance tables, reshapes and panel measures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.panel import filter_group_max, growth_to_last, lag_difference, zscore_global
from surveyframe.operators.reshape import pivot_longer, pivot_wider, tidy_estimates, widen_estimates
from surveyframe.operators.tables import balance_table, chi_squared_test, crosstab_counts


def counts_frame(spark, table):
    rows = [("v", str(i), a, b) for i, (a, b) in enumerate(table)]
    return spark.createDataFrame(rows, "var string, level string, complete long, missing long")


def test_chi_squared_with_and_without_correction(spark):
    counts = counts_frame(spark, [[10, 20], [30, 40]])
    r = chi_squared_test(counts, ["var"], "level", ["complete", "missing"]).collect()[0]
    assert abs(r["statistic"] - 0.446429) < 1e-6 and r["df"] == 1 and abs(r["p_value"] - 0.504036) < 1e-6
    r = chi_squared_test(counts, ["var"], "level", ["complete", "missing"], yates=False).collect()[0]
    assert abs(r["statistic"] - 0.793651) < 1e-6 and abs(r["p_value"] - 0.372998) < 1e-6


def test_chi_squared_larger_table_and_degenerate_cases(spark):
    counts = counts_frame(spark, [[10, 20], [30, 40], [5, 25]])
    r = chi_squared_test(counts, ["var"], "level", ["complete", "missing"]).collect()[0]
    obs = [[10, 20], [30, 40], [5, 25]]
    n = sum(map(sum, obs))
    cols = [sum(row[j] for row in obs) for j in range(2)]
    stat = sum((obs[i][j] - sum(obs[i]) * cols[j] / n) ** 2 / (sum(obs[i]) * cols[j] / n)
               for i in range(3) for j in range(2))
    assert abs(r["statistic"] - stat) < 1e-9 and r["df"] == 2
    assert abs(r["p_value"] - math.exp(-stat / 2)) < 1e-9
    one_level = chi_squared_test(counts_frame(spark, [[10, 20]]), ["var"], "level", ["complete", "missing"])
    assert one_level.collect()[0]["statistic"] is None
    one_outcome = chi_squared_test(counts_frame(spark, [[10, 0], [5, 0]]), ["var"], "level",
                                   ["complete", "missing"])
    assert one_outcome.collect()[0]["p_value"] is None


def test_crosstab_fills_absent_cells(spark):
    df = spark.createDataFrame([("a", "complete"), ("a", "complete"), ("b", "missing")], "g string, s string")
    got = {r["g"]: (r["complete"], r["missing"]) for r in crosstab_counts(df, ["g"], "s", ["complete", "missing"])
           .collect()}
    assert got == {"a": (2, 0), "b": (0, 1)}


def test_balance_table_cells(spark):
    counts = spark.createDataFrame([("v", "b", 5, 1234), ("v", "a", 95, 1), ("w", "c", 12, 0), ("w", "d", 3, 4)],
                                   "var string, level string, complete long, missing long")
    tests = chi_squared_test(counts, ["var"], "level", ["complete", "missing"])
    rows = {r["level"]: r for r in balance_table(counts, tests, "var", "level", ["complete", "missing"]).collect()}
    assert rows["b"]["complete"] == " 0.4 (    5)" and rows["b"]["missing"] == "99.6 (1,234)"
    assert rows["a"]["complete"] == "99.0 (95)" and rows["a"]["missing"] == " 1.0 ( 1)"
    assert rows["a"]["p"] == "p < 0.001" and rows["b"]["p"] == ""
    assert rows["c"]["complete"] == "100.0 (12)" and rows["c"]["missing"] == " 0.0 ( 0)"


def test_pivots_round_trip_and_reject_duplicates(spark):
    long = spark.createDataFrame([("t1", "a", 1.0), ("t1", "b", None), ("t2", "a", 3.0)],
                                 "k string, name string, v double")
    wide = pivot_wider(long, ["k"], "name", "v", ["a", "b"])
    back = pivot_longer(wide, ["k"], ["a", "b"], "name", "v")
    assert back.count() == 4 and back.where(F.col("v").isNull()).count() == 2
    dup = long.unionByName(long.limit(1))
    with pytest.raises(Exception):
        pivot_wider(dup, ["k"], "name", "v", ["a", "b"]).collect()


def test_tidy_estimates_round_trip(spark):
    wide = spark.createDataFrame([("d1", 1.0, 0.5, 1.5, None, None, None)],
                                 "g string, x double, x_lwr double, x_upr double, y double, y_lwr double, "
                                 "y_upr double")
    tidy = tidy_estimates(wide, ["g"], ["x", "y"])
    assert tidy.count() == 2
    assert widen_estimates(tidy, ["g"], ["x", "y"]).collect()[0].asDict() == wide.collect()[0].asDict()


def test_panel_measures(spark):
    df = spark.createDataFrame([("t", 3.0, 87.0), ("t", 1.0, 30.0), ("t", 2.0, 58.0), ("t", 3.0, 91.0)],
                               "tree string, age double, c double")
    lagged = lag_difference(df.where("c != 91"), ["tree"], "age", ["c"]).orderBy("age").collect()
    assert [r["d_c"] for r in lagged] == [30.0, 28.0, 29.0]
    assert filter_group_max(df, ["tree"], "age").count() == 2
    g = growth_to_last(df, ["tree"], "age", "c").collect()[0]
    assert g["last_time"] == 3.0 and abs(g["rate"] - (87 / 3 + 91 / 3) / 2) < 1e-12
    flat = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "k string, x double")
    assert all(r["z"] is None for r in zscore_global(flat, "x").collect())


def test_interval_growth_and_weighted_shares(spark):
    from surveyframe.operators.panel import interval_growth
    from surveyframe.operators.summarize import weighted_share

    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 6.0), ("b", 1.0, 4.0), ("b", 3.0, 6.0)],
                               "u string, t double, v double")
    rows = {r["t"]: r for r in interval_growth(df, "u", "t", "v").collect()}
    assert rows[1.0]["mean_rate"] == 3.0 and rows[3.0]["n"] == 2 and rows[3.0]["mean_rate"] == 1.5
    sh = weighted_share(spark.createDataFrame([("x", 1.0, 2.0), ("y", 3.0, 1.0)], "lvl string, w double, s double"),
                        [], "lvl", "w", size="s").collect()
    assert {r["lvl"]: r["share"] for r in sh} == {"x": 0.4, "y": 0.6}


def test_sorted_levels_and_position_labels(spark):
    from surveyframe.operators.clean import recode_position, recode_sorted_levels

    df = spark.createDataFrame([(3,), (1,), (3,), (None,)], "c int")
    out = sorted(recode_sorted_levels(df, "c", ["low", "high"], name="lab").select("c", "lab").collect(),
                 key=lambda r: (r["c"] is None, r["c"] or 0))
    assert [r["lab"] for r in out] == ["low", "high", "high", None]
    with pytest.raises(Exception):
        recode_sorted_levels(df, "c", ["only"]).collect()
    pos = [r[0] for r in df.select(recode_position("c", ["a", "b", "c"])).collect()]
    assert pos == ["c", "a", "c", None]

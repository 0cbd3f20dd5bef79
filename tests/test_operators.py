"""Cleaning, summarizing and source operators on small rows built here, odd rows included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from surveyframe.operators.clean import (
    apply_codebook,
    collapse_levels,
    derive_only,
    drop_imputed,
    map_columns,
    parse_codebook,
    sentinel_to_null,
)
from surveyframe.operators.summarize import (
    custom_aggregate,
    having_ranked,
    left_join_keys,
    missing_counts,
    ratio_of_sums,
    sum_of_ratios,
    threshold_count,
    union_tagged,
    weighted_means,
)
from surveyframe.sources.files import extract_columns_long, scan_delimited, select_matching, sink_delimited


def test_parse_codebook_edge_cases(spark):
    cells = [
        ("PBA ", "'1' = 'Office'\r\n'2' = 'Owner's shop'\r\n'91' = 'Other = not classified'\r\n'.' = 'Missing'\r\n"),
        ("zflag", "'0' = 'Reported'\n'1' = 'Imputed'"),
        ("SQFT", None),
        ("ODD", "  \r\n'x' = 'not a number'\r\n' 3 ' = 'inner spaces'\r\n '3' = ' spaced ' "),
    ]
    parsed = parse_codebook(spark.createDataFrame(cells, "variable string, values_codes string"))
    rows = {(r["variable"], r["code"]): (r["ordinal"], r["label"]) for r in parsed.collect()}
    assert rows == {
        ("PBA", 1.0): (1, "Office"), ("PBA", 2.0): (2, "Owner's shop"), ("PBA", 91.0): (3, "Other = not classified"),
        ("zflag", 0.0): (1, "Reported"), ("zflag", 1.0): (2, "Imputed"),
        ("ODD", 3.0): (1, " spaced "),
    }


def test_apply_codebook_matches_trimmed_case_blind_names(spark):
    parsed = parse_codebook(spark.createDataFrame([(" pba", "'2' = 'Office'")], "variable string, values_codes string"))
    units = spark.createDataFrame([("a", " 2 "), ("b", "02"), ("c", "x"), ("d", None), ("e", "7")],
                                  "id string, pba string")
    from surveyframe.functions import int_code

    out = {r["id"]: r["activity"] for r in apply_codebook(units, parsed, {"activity": ("PBA", int_code("pba"))})
           .collect()}
    assert out == {"a": "Office", "b": "Office", "c": None, "d": None, "e": None}


def test_flags_sentinels_and_derivations(spark):
    df = spark.createDataFrame([(1, 0, 5.0, -2.0), (2, 1, 6.0, 3.0), (3, None, -1.0, 4.0)],
                               "id long, zx int, x double, w double")
    assert [r["id"] for r in drop_imputed(df, ["zx"]).collect()] == [1]
    cleaned = sentinel_to_null(df, exclude=["id", "zx", "w"]).orderBy("id").collect()
    assert [r["x"] for r in cleaned] == [5.0, 6.0, None] and [r["w"] for r in cleaned] == [-2.0, 3.0, 4.0]
    out = derive_only(df, [("a", F.col("x") * 2), ("b", lambda d: F.col("a") + 1)]).orderBy("b").collect()
    assert [tuple(r) for r in out] == [(-2.0, -1.0), (10.0, 11.0), (12.0, 13.0)]
    doubled = map_columns(df, lambda c: c * 10, where=lambda t: t.simpleString() == "double", names="{col}_10")
    assert "x_10" in doubled.columns and "w_10" in doubled.columns and "id_10" not in doubled.columns
    bands = [r[0] for r in df.select(collapse_levels("zx", {"none": [0], "some": [1, 2]}, other="?")).collect()]
    assert bands == ["none", "some", "?"]


def test_sums_are_compared_not_rows(spark):
    rows = [("k1", 2001, 1, 12, 12), ("k1", 2001, 2, 12, 12), ("k2", 2001, 1, 25, 25), ("k3", 1999, 1, 30, 30)]
    df = spark.createDataFrame(rows, "p string, y int, stint int, hr int, sb int")
    counted = {r["y"]: r["n"] for r in threshold_count(df, "p", "y", {"hr": 20, "sb": 20}, first=2000).collect()}
    assert counted == {2001: 2}
    ranked = [tuple(r) for r in having_ranked(df, "p", "hr", 19, time="y", first=2000).collect()]
    assert ranked == [("k2", 25), ("k1", 24)]


def test_rates_and_weighted_means(spark):
    df = spark.createDataFrame([("a", 1, 2, 10.0, 1.0), ("a", 1, 4, None, 3.0), ("b", 0, 0, 4.0, 2.0)],
                               "k string, h int, ab int, x double, w double")
    r = {row["k"]: row for row in df.groupBy("k").agg(ratio_of_sums("h", "ab").alias("pooled"),
                                                     sum_of_ratios("h", "ab").alias("summed")).collect()}
    assert abs(r["a"]["pooled"] - 1 / 3) < 1e-12 and abs(r["a"]["summed"] - 0.75) < 1e-12
    assert r["b"]["pooled"] is None and r["b"]["summed"] is None
    m = {row["k"]: row["x"] for row in weighted_means(df, ["x"], "w", by=["k"]).collect()}
    assert m == {"a": None, "b": 4.0}
    d = {row["k"]: row["x"] for row in weighted_means(df, ["x"], "w", by=["k"], na="drop").collect()}
    assert d == {"a": 10.0, "b": 4.0}
    maxima = custom_aggregate(df, ["k"], ["h", "ab"], F.max, names="max_{col}").orderBy("k").collect()
    assert [tuple(r) for r in maxima] == [("a", 1, 4), ("b", 0, 0)]


def test_joins_on_keys_that_may_be_null(spark):
    left = spark.createDataFrame([("x", None, 1), ("y", "u", 2)], "a string, b string, v int")
    right = spark.createDataFrame([("x", None, 10), ("y", "u", 20)], "a string, b string, e int")
    out = {r["v"]: r["e"] for r in left_join_keys(left, right).collect()}
    assert out == {1: 10, 2: 20}


def test_union_and_missing_counts(spark):
    a = spark.createDataFrame([(1, "p")], "x int, s string")
    b = spark.createDataFrame([(2,)], "x int")
    u = union_tagged({2009: a, 2015: b}, "wave").orderBy("x").collect()
    assert [(r["x"], r["s"], r["wave"]) for r in u] == [(1, "p", 2009), (2, None, 2015)]
    counts = {r["column_name"]: (r["nulls"], r["rows"]) for r in missing_counts(
        spark.createDataFrame([(None, ""), (1, None)], "`odd name` int, s string")).collect()}
    assert counts == {"odd name": (1, 2), "s": (1, 2)}


def test_delimited_text_keeps_ids_spaces_and_nulls(spark, scratch):
    rows = [("00012", " 14 ", None, 1.0000000000000002), ("00013", "", 3, None), ("00014", "NA text", 4, 2.5)]
    schema = "id string, code string, n int, w double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "text")
    sink_delimited(df, path)
    back = scan_delimited(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_column_extract_by_pattern(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0, None)], "id string, wt double, wt1 double, wt10 double, wt2 double")
    assert select_matching(df, r"^wt[0-9]+$", keep=["id"]) == ["wt1", "wt10", "wt2"]
    long = {(r["variable"], r["value"]) for r in extract_columns_long(df, "id", r"^wt[0-9]+$").collect()}
    assert long == {("wt1", 2.0), ("wt10", 3.0), ("wt2", None)}


def test_interval_table_enrich_join_and_small_helpers(spark):
    from surveyframe.operators.clean import bucket
    from surveyframe.operators.reshape import interval_series
    from surveyframe.operators.summarize import left_join_enrich, mean_with_se
    from surveyframe.operators.survey import normal_interval

    a = spark.createDataFrame([("d", 0.5, 0.4, 0.6)], "g string, estimate double, lwr double, upr double")
    b = spark.createDataFrame([("d", 0.2, -0.1, 0.5)], "g string, estimate double, lwr double, upr double")
    rows = {r["series"]: r for r in interval_series({"one": a, "two": b}, ["g", "estimate", "lwr", "upr"],
                                                    reference=0.0).collect()}
    assert rows["one"]["excludes_reference"] is True and rows["two"]["excludes_reference"] is False

    people = spark.createDataFrame([(1, "x"), (2, "y")], "id long, name string")
    exams = spark.createDataFrame([(1, 3, "extra")], "id long, status int, other string")
    got = {r["id"]: r["status"] for r in left_join_enrich(people, exams, ["id"], ["status"]).collect()}
    assert got == {1: 3, 2: None}

    vals = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    r = vals.agg(*mean_with_se("x")).collect()[0]
    assert r["n"] == 3 and r["mean"] == 2.0 and abs(r["se"] - 1 / 3 ** 0.5) < 1e-12
    one = spark.createDataFrame([(5.0,)], "x double").agg(*mean_with_se("x")).collect()[0]
    assert one["se"] is None

    est = spark.createDataFrame([(10.0, 2.0)], "m double, s double")
    lo, hi = est.select(*normal_interval("m", "s", level=0.9)).collect()[0]
    assert abs(lo - (10 - 1.6448536269514722 * 2)) < 1e-9 and abs(hi - (10 + 1.6448536269514722 * 2)) < 1e-9

    ages = [r[0] for r in spark.createDataFrame([(5,), (30,), (None,)], "a int")
            .select(bucket("a", 20, "<20", "20+")).collect()]
    assert ages == ["<20", "20+", None]


def test_stored_tables_show_the_latest_complete_run(spark, monkeypatch):
    from surveyframe.sources import stored

    table = f"stored_{os.getpid()}"
    assert stored.stored_table(spark, table) is None
    first = stored.store_table(spark.createDataFrame([(1, "a")], "x int, y string"), table)
    second = stored.store_table(spark.createDataFrame([(2, "b"), (3, None)], "x int, y string"), table, {"k": "it's"})
    assert sorted(r["x"] for r in spark.table(table).collect()) == [2, 3]
    assert [r["x"] for r in first.collect()] == [1] and second.count() == 2
    assert stored.table_property(spark, table, "k") == "it's"
    with monkeypatch.context() as patch:  # a run that stops before its files are complete changes nothing
        patch.setattr(stored, "show_folder", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        try:
            stored.store_table(spark.createDataFrame([(4, "c")], "x int, y string"), table)
        except KeyboardInterrupt:
            pass
    assert sorted(r["x"] for r in spark.table(table).collect()) == [2, 3]


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    import pytest as _pytest

    from surveyframe.__main__ import find_job, main

    assert find_job("usage_share_report").__name__ == "usage_share_report"
    assert find_job("household.tv_count_by_wave").__name__ == "tv_count_by_wave"
    with _pytest.raises(SystemExit):
        find_job("no_such_job")
    out = os.path.join(scratch, "result")
    main(["batting_max_hbp", sf0001, "--out", out], spark=spark)
    assert capsys.readouterr().out.strip() == out
    assert spark.read.parquet(out).columns == ["max_hbp"]

"""Jobs whose results are checked by laws, brute force or round trips rather than reference SQL."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from surveyframe.functions.exprs import chi_squared_sf
from surveyframe.operators.survey import survey_estimate
from surveyframe.plans import adhoc, building, health, household
from surveyframe.plans.common import snake_name
from surveyframe.sources.stored import materialize_once
from surveyframe.sources.tables import read_table
from surveyframe.streaming import household as household_stream
from tests.conftest import canonical


def text2(x):
    if x is None:
        return None
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) + 0)


def cell(e, lo, hi):
    if None in (e, lo, hi):
        return None
    return f"{text2(e)} ({text2(lo)}, {text2(hi)})"


@pytest.mark.parametrize("sized", [False, True])
def test_usage_grid_formats_the_report(spark, sf001, sized):
    report = building.usage_estimates(spark, sf001, sized=sized).collect()
    grid = (building.usage_sized_estimate_grid if sized else building.usage_estimate_grid)(spark, sf001)
    assert grid.columns == ["activity", "far_northeast", "mid_seaboard", "great_lakes_east", "northern_plains",
                            "southern_seaboard", "inland_southeast", "gulf_and_southwest",
                            "high_desert_and_mountains", "western_coast"]
    rows = {r["activity"]: r for r in grid.collect()}
    assert set(rows) == {r["activity"] for r in report}
    expected = {(r["activity"], snake_name(r["division"])): cell(r["estimate"], r["lwr"], r["upr"]) for r in report}
    for activity, row in rows.items():
        for col in grid.columns[1:]:
            assert row[col] == expected.get((activity, col)), (activity, col)


@pytest.mark.parametrize("sized", [False, True])
def test_category_grids_hold_every_share(spark, odd, sized):
    report = building.category_estimates(spark, odd, sized=sized).collect()
    grid = (building.category_share_sized_grid if sized else building.category_share_grid)(spark, odd)
    assert grid.columns == ["division", "activity", *building.HOURS_CATEGORY_COLUMNS.values()]
    names = {r["label"]: building.HOURS_CATEGORY_COLUMNS[int(r["code"])] for r in building.load_codebook(spark, odd)
             .where("variable = 'WKHRSC' AND code IN (1, 2, 3, 4, 5, 6, 9)").collect()} | {None: "no_category"}
    cells = {(r["division"], r["activity"], c): r[c] for r in grid.collect() for c in grid.columns[2:] if r[c] is not None}
    assert cells == {(r["division"], r["activity"], names[r["hours_category"]]): cell(r["share"], r["lwr"], r["upr"])
                     for r in report}


def test_weekly_hours_are_weighted_means(spark, sf001):
    sums = {}
    units = building.kept_buildings(read_table(spark, sf001, "building_units"), flags=("zwkhrs", "zwkhrsc"))
    for r in building.label_buildings(units, building.load_codebook(spark, sf001)) \
            .select("division", "activity", "wkhrs", "sqft", "finalwt").collect():
        for basis, w in (("building", r["finalwt"]), ("sqft", r["finalwt"] * r["sqft"])):
            top, under = sums.get((r["division"], r["activity"], basis), (0, 0))
            sums[r["division"], r["activity"], basis] = (top + w * r["wkhrs"], under + w)
    report = {tuple(r[:3]): r for r in building.weekly_hours_report(spark, sf001).collect()}
    assert report.keys() == sums.keys()
    for key, (top, under) in sums.items():
        assert math.isclose(report[key]["estimate"], top / under, rel_tol=1e-9) and report[key]["se"] >= 0


def test_interval_series_stacks_both_reports(spark, sf001):
    series = {(r["division"], r["activity"], r["series"]): r for r in
              building.usage_interval_series(spark, sf001).collect()}
    for tag, sized in (("building", False), ("sqft", True)):
        for r in building.usage_estimates(spark, sf001, sized=sized).collect():
            s = series.pop((r["division"], r["activity"], tag))
            assert math.isclose(s["estimate"], r["estimate"], rel_tol=1e-12)
            assert math.isclose(s["upr"], r["upr"], rel_tol=1e-12)
    assert not series


def test_building_ingest_accounts_for_every_row(spark, odd, table):
    units = read_table(spark, odd, "building_units")
    accepted = building.building_ingest(spark, odd, table=table)
    rejected = building.building_quarantine(spark, table)
    n_accepted = accepted.count()
    assert n_accepted + rejected.count() == units.count()
    assert accepted.columns == building.INGEST_COLUMNS
    assert rejected.where(F.col("reason").isNull()).count() == 0
    row = accepted.where(F.size("rep_weights") != 197).count()
    assert row == 0
    bad = {r["reason"] for r in rejected.collect()}
    assert bad <= {"pba missing", "pba not an integer", "pba not in codebook", "finalwt missing or negative",
                   "replicate weight missing or negative", "wkhrs outside 0..168"}
    again = building.building_ingest(spark, odd, table=table)
    assert again.count() == spark.table(table).count() == n_accepted


def test_building_ingest_rejects_bad_rows(spark, sf0001):
    units = read_table(spark, sf0001, "building_units")
    ids = [r["pubid"] for r in units.select("pubid").orderBy("pubid").limit(5).collect()]
    broken = units.withColumns({
        "pba": F.when(F.col("pubid") == ids[0], F.lit(" 2x ")).when(F.col("pubid") == ids[1], F.lit("99"))
        .otherwise(F.col("pba")),
        "finalwt5": F.when(F.col("pubid") == ids[2], F.lit(-1.0)).otherwise(F.col("finalwt5")),
        "wkhrs": F.when(F.col("pubid") == ids[3], F.lit(170.0)).otherwise(F.col("wkhrs")),
    })
    checked = building.validate_buildings(broken, building.load_codebook(spark, sf0001))
    reasons = {r["pubid"]: r["reason"] for r in checked.where(F.col("pubid").isin(ids[:4])).collect()}
    assert reasons == {ids[0]: "pba not an integer", ids[1]: "pba not in codebook",
                       ids[2]: "replicate weight missing or negative", ids[3]: "wkhrs outside 0..168"}


def test_clean_cache_builds_once(spark, sf001, table):
    first = building.building_clean_cache(spark, sf001, table=table)
    assert first.columns == ["pubid", "division", "activity", "sqft", "share_of_week", "finalwt", "rep_weights"]
    calls = []
    second = materialize_once(spark, table, lambda: calls.append(1))
    assert not calls and sorted(second.collect()) == sorted(first.collect())


def test_clean_cache_ignores_a_build_that_stopped(spark, sf001, table):
    def stopped():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        materialize_once(spark, table, stopped)
    rebuilt = building.building_clean_cache(spark, sf001, table=table)
    assert rebuilt.count() == building.clean_building_table(spark, sf001).count()


def test_csv_round_trip_loses_nothing(spark, odd, scratch):
    back = building.building_csv_roundtrip(spark, odd, folder=os.path.join(scratch, "csv"))
    units = read_table(spark, odd, "building_units")
    original = units.select(*units.columns[:10], building.pack_replicates(building.building_design(units),
                                                                          "replicate_weights"))
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_extract_weight_columns(spark, sf0001, scratch):
    folder = os.path.join(scratch, "extract")
    long = building.extract_weight_columns(spark, sf0001, folder=folder)
    units = read_table(spark, sf0001, "building_units")
    assert long.count() == 197 * units.count()
    header = spark.read.text(folder).first()["value"].split(",")
    assert header == ["pubid"] + [f"finalwt{i}" for i in range(1, 198)]


def test_hours_quantiles_within_rank_error(spark, sf001):
    out = building.building_hours_quantiles(spark, sf001).collect()
    units = read_table(spark, sf001, "building_units").select("pba", "wkhrs").collect()
    groups = {}
    for r in units:
        code = r["pba"].strip() if r["pba"] is not None else None
        if code and code.lstrip("+-").isdigit() and r["wkhrs"] is not None:
            groups.setdefault(int(code), []).append(r["wkhrs"])
    assert {r["pba"] for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[r["pba"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_household_ingest_upserts(spark, odd, table):
    first = household.household_ingest(spark, odd, table=table)
    ids = read_table(spark, odd, "household_units").select("id").distinct().count()
    assert first.count() == ids and first.select("id").distinct().count() == ids
    assert first.where((F.col("temphome") < 0) | (F.col("tempgone") < 0) | (F.col("tempnite") < 0)).count() == 0
    again = household.household_ingest(spark, odd, table=table)
    assert again.count() == spark.table(table).count() == ids
    assert sorted(again.collect()) == sorted(first.collect())
    rows = read_table(spark, odd, "household_units").count()
    reports = spark.read.json(household.ingest_reports(spark, table)).collect()
    assert len(reports) == 2
    assert all(r["copies_dropped"] == rows - ids and r["households"] == ids for r in reports)


def test_replicate_weights_long_shape(spark, sf0001):
    long = building.building_replicate_weights_long(spark, sf0001)
    per_unit = long.groupBy("pubid").agg(F.count(F.lit(1)).alias("n"), F.min("replicate").alias("lo"),
                                         F.max("replicate").alias("hi")).collect()
    assert all(r["n"] == 197 and r["lo"] == 1 and r["hi"] == 197 for r in per_unit)


def test_rurality_long_round_trip(spark, sf001):
    wide = household.rurality_contrast(spark, sf001)
    long = household.rurality_estimates_long(spark, sf001)
    from surveyframe.operators.reshape import widen_estimates

    back = widen_estimates(long, ["wave", "division"], ["urban", "rural", "diff"]).select(*wide.columns)
    assert canonical(back.collect()) == canonical(wide.collect())


def test_missing_counts(spark, odd):
    out = {r["column_name"]: r for r in building.building_missing_counts(spark, odd).collect()}
    units = read_table(spark, odd, "building_units")
    assert len(out) == 207
    n = units.count()
    for c in ("pba", "wkhrs", "pubid"):
        assert out[c]["nulls"] == units.where(F.col(c).isNull()).count() and out[c]["rows"] == n


def test_balance_table_matches_counts_and_tests(spark, sf001):
    table = {(r["var"], r["level"]): r for r in health.exam_balance_table(spark, sf001).collect()}
    counts = health.exam_crosstab(spark, sf001).collect()
    tests = {r["var"]: r["p_value"] for r in health.exam_chi_squared(spark, sf001).collect()}
    firsts = {}
    for r in counts:
        firsts[r["var"]] = min(firsts.get(r["var"], r["level"]), r["level"])
    for r in counts:
        n = r["complete"] + r["missing"]
        width = max(len(f"{r['complete']:,}"), len(f"{r['missing']:,}"))
        for col in ("complete", "missing"):
            pct = Decimal(repr(100.0 * r[col] / n)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert table[(r["var"], r["level"])][col] == f"{str(pct):>4} ({r[col]:>{width},})"
        p = tests[r["var"]]
        want = "" if r["level"] != firsts[r["var"]] else ("p < 0.001" if p < 0.001 else f"p = {text3(p)}")
        assert table[(r["var"], r["level"])]["p"] == want


def test_balance_by_cohort_counts_persons(spark, odd):
    exams = {r.seqn for r in read_table(spark, odd, "screening_exams").collect() if r.ohddests == 1}
    cohorts = {}
    for r in read_table(spark, odd, "screening_persons").where("ridstatr = 2").collect():
        cohorts.setdefault(r.seqn // 10_000, []).append(r.seqn in exams)
    counts = {c: (sum(x), len(x) - sum(x)) for c, x in cohorts.items()}
    n = sum(map(sum, counts.values()))
    totals = [sum(x[i] for x in counts.values()) for i in (0, 1)]
    statistic = sum((x[i] - sum(x) * totals[i] / n) ** 2 / (sum(x) * totals[i] / n) for x in counts.values() for i in (0, 1))
    p = spark.range(1).select(chi_squared_sf(F.lit(statistic), F.lit(len(counts) - 1))).first()[0]
    table = {r["cohort"]: r for r in health.exam_balance_by_cohort(spark, odd).collect()}
    assert table.keys() == counts.keys() and len(counts) > 2
    for cohort, cells in counts.items():
        width = max(len(f"{x:,}") for x in cells)
        for name, x in zip(("complete", "missing"), cells):
            share = Decimal(repr(100.0 * x / sum(cells))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert table[cohort][name] == f"{str(share):>4} ({x:>{width},})"
        assert table[cohort]["p"] == ("" if cohort != min(counts) else "p < 0.001" if p < 0.001 else f"p = {text3(p)}")


def text3(x):
    return str(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_chi_squared_p_values_match_statistic(spark, sf001):
    for r in health.exam_chi_squared(spark, sf001).collect():
        if r["statistic"] is not None:
            assert r["df"] == 1
            assert math.isclose(r["p_value"], math.erfc(math.sqrt(r["statistic"] / 2)), rel_tol=1e-9)


def test_streams_restart_without_double_counting(spark, odd, table):
    first = household_stream.household_stream_division_means(spark, odd, table=table).collect()
    again = household_stream.household_stream_division_means(spark, odd, table=table).collect()
    assert sorted(first) == sorted(again)
    batch = household.distinct_households(read_table(spark, odd, "household_units"), ["wave", "division"],
                                          with_weights=False)
    assert sum(r["households"] for r in first) == batch.count()


def test_dispatch_job_layout(spark, sf0001):
    out = adhoc.survey_estimate_dispatch(spark, sf0001)
    assert out.columns == adhoc.ESTIMATE_COLUMNS
    kinds = {(r["variable"], r["level"] is None) for r in out.collect()}
    assert ("tv_type", False) in kinds and ("tv_n", True) in kinds and ("heated", True) in kinds


def test_dispatch_gives_the_estimates_of_each_variable(spark, odd):
    found = adhoc.survey_estimate_dispatch(spark, odd).collect()
    means = {(r["variable"], r["group"]): r for r in found if r["variable"] != "tv_type"}
    shares = {(r["group"], r["level"]): r for r in found if r["variable"] == "tv_type"}
    sample, design = household._sample(spark, odd, ["wave", "tv_n", "heathome", "tv_type"])
    sample = sample.withColumn("heated", F.expr("heathome = 1"))
    for v in ("tv_n", "heated"):
        for r in survey_estimate(sample, design, v, ["wave"]).collect():
            own = means.pop((v, str(r["wave"])))
            assert list(own[4:]) == pytest.approx([r[v], r[f"{v}_se"], r[f"{v}_lwr"], r[f"{v}_upr"]], rel=1e-9)
    for r in survey_estimate(sample, design, "tv_type", ["wave"]).collect():
        own = shares.pop((str(r["wave"]), r["tv_type"]))
        assert list(own[4:]) == pytest.approx([r["p"], r["p_se"], r["p_lwr"], r["p_upr"]], rel=1e-9)
    assert not shares and {v for v, _ in means} == {"share_of_week"}
    with pytest.raises(TypeError, match="received_at"):
        adhoc.estimate_variables(read_table(spark, odd, "household_units"), ["received_at"], [], "id", "nweight", "brrwt")


def test_upsert_replaces_changed_rows_and_adds_new_ones(spark, table):
    schema = "id long, tv_n double, tv_type string"
    household.upsert_households(spark, spark.createDataFrame([(1, 1.0, "Tube"), (2, 2.0, None)], schema), table)
    household.upsert_households(spark, spark.createDataFrame([(2, 5.0, "Plasma"), (3, 0.0, None)], schema), table)
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [(1, 1.0, "Tube"), (2, 5.0, "Plasma"), (3, 0.0, None)]

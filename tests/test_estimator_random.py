"""Estimators against a pure-Python brute force on random samples, and plan shape checks."""

from __future__ import annotations

import math
import random

import pytest

from surveyframe.operators.survey import Design, survey_mean, survey_proportion
from surveyframe.plans import building
from tests.conftest import canonical

R = 6
FAY = 0.5


def brute_mean(rows, group):
    out = {}
    for g in sorted({r[0] for r in rows}, key=str):
        mine = [r for r in rows if r[0] == g]
        thetas = []
        for k in range(R + 1):
            if any(r[2] is None for r in mine):
                thetas.append(None)
                continue
            den = sum(r[3 + k] for r in mine)
            thetas.append(sum(r[2] * r[3 + k] for r in mine) / den if den else None)
        full = thetas[0]
        se = None
        if full is not None and all(t is not None for t in thetas[1:]):
            se = math.sqrt(sum((t - full) ** 2 for t in thetas[1:]) / (R * (1 - FAY) ** 2))
        out[g] = (full, se)
    return out


def brute_share(rows):
    out = {}
    for g in sorted({r[0] for r in rows}, key=str):
        mine = [r for r in rows if r[0] == g]
        for level in {r[1] for r in mine}:
            thetas = []
            for k in range(R + 1):
                tot = sum(r[3 + k] for r in mine)
                part = sum(r[3 + k] for r in mine if r[1] == level)
                thetas.append(part / tot if tot else None)
            full = thetas[0]
            se = None
            if full is not None and all(t is not None for t in thetas[1:]):
                se = math.sqrt(sum((t - full) ** 2 for t in thetas[1:]) / (R * (1 - FAY) ** 2))
            out[(g, level)] = (full, se)
    return out


def random_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(rnd.randint(5, 40)):
        g = rnd.choice(["a", "b", "c", None])
        level = rnd.choice(["u", "v", None])
        x = None if rnd.random() < 0.05 else round(rnd.uniform(-5, 50), 3)
        w = round(rnd.uniform(0.5, 20), 2)
        reps = [round(w * rnd.choice([0.0, 0.5, 1.5]), 2) for _ in range(R)]
        rows.append((g, level, x, w, *reps))
    return rows


SCHEMA = "g string, level string, x double, w double, " + ", ".join(f"w{k} double" for k in range(1, R + 1))
DESIGN = Design(weight="w", replicates=tuple(f"w{k}" for k in range(1, R + 1)), fay=FAY)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("seed", range(8))
def test_mean_and_share_match_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_mean(rows, "g")
    got = {r["g"]: (r["x"], r["x_se"]) for r in survey_mean(df, DESIGN, "x", by=["g"]).collect()}
    assert set(got) == set(want)
    for g in want:
        assert same(got[g][0], want[g][0]) and same(got[g][1], want[g][1]), (g, got[g], want[g])
    want_s = brute_share(rows)
    got_s = {(r["g"], r["level"]): (r["p"], r["p_se"]) for r in survey_proportion(df, DESIGN, "level", by=["g"])
             .collect()}
    assert set(got_s) == set(want_s)
    for k in want_s:
        assert same(got_s[k][0], want_s[k][0]) and same(got_s[k][1], want_s[k][1]), (k, got_s[k], want_s[k])


def test_flagship_plan_scans_once_without_python(spark, sf001):
    df = building.usage_estimates(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("building_units.parquet") == 1


def test_repartitioning_changes_nothing(spark):
    rows = random_rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    a = canonical(survey_mean(df, DESIGN, "x", by=["g"]).collect())
    b = canonical(survey_mean(df.repartition(7, "level"), DESIGN, "x", by=["g"]).collect())
    assert a == b


def test_long_household_weights_give_the_wide_estimates(spark, sf001):
    from surveyframe.operators.survey import attach_long_weights
    from surveyframe.plans import household
    from surveyframe.sources.tables import read_table

    units = read_table(spark, sf001, "household_units")
    long = household.household_replicate_weights_long(spark, sf001)
    sample = household.distinct_households(units, ["wave", "division", "rurality", "tv_n", "nweight"],
                                           with_weights=False)
    packed = attach_long_weights(sample, long, "id", "replicate", "w", 96)
    est = survey_mean(packed, Design(weight="nweight", packed="rep_weights", count=96), "tv_n",
                      by=["wave", "division", "rurality"])
    assert canonical(est.collect()) == canonical(household.tv_count_by_wave(spark, sf001).collect())

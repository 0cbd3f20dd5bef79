"""Replicate-weight estimators on small exact cases and their properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.survey import (
    Design,
    attach_long_weights,
    clamp_interval,
    domain_contrast,
    replicate_weights_long,
    survey_estimate,
    survey_mean,
    survey_proportion,
    survey_total,
    wave_difference,
)

ROWS = [
    (1, 10.0, "u", 4.0, 2.0, 3.0, 1.0, 3.0, 1.0),
    (2, 20.0, "v", 3.0, 2.0, 1.0, 3.0, 1.0, 3.0),
    (3, 30.0, "u", 2.0, 4.0, 6.0, 6.0, 2.0, 2.0),
    (4, 40.0, "v", 1.0, 4.0, 2.0, 2.0, 6.0, 6.0),
]
SCHEMA = "id long, x double, category string, size double, w double, w1 double, w2 double, w3 double, w4 double"
DESIGN = Design(weight="w", replicates=("w1", "w2", "w3", "w4"), fay=0.5)


@pytest.fixture
def sample(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_mean_matches_hand_computation(sample):
    r = one(survey_mean(sample, DESIGN, "x"))
    assert close(r["x"], 28.333333) and close(r["x_se"], 3.726780)
    assert close(r["x_lwr"], 21.028979) and close(r["x_upr"], 35.637688)


def test_size_weighted_mean(sample):
    r = one(survey_mean(sample, DESIGN, "x", size="size"))
    assert close(r["x"], 23.076923) and close(r["x_se"], 3.393363)
    assert close(r["x_lwr"], 16.426055) and close(r["x_upr"], 29.727792)


def test_share_and_clamped_share(sample):
    est = survey_proportion(sample, DESIGN, "category").where(F.col("category") == "u")
    r = one(est)
    assert close(r["p"], 0.5) and close(r["p_se"], 0.372678)
    assert close(r["p_lwr"], -0.230435) and close(r["p_upr"], 1.230435)
    c = one(clamp_interval(est, "p_lwr", "p_upr"))
    assert c["p_lwr"] == 0.0 and c["p_upr"] == 1.0


def test_null_value_propagates_or_drops(spark):
    rows = [r if r[0] != 4 else (4, None, *r[2:]) for r in ROWS]
    df = spark.createDataFrame(rows, SCHEMA)
    assert one(survey_mean(df, DESIGN, "x"))["x"] is None
    assert close(one(survey_mean(df, DESIGN, "x", na="drop"))["x"], 22.5)


def test_scaling_weights_changes_nothing(sample):
    cols = ["w", "w1", "w2", "w3", "w4"]
    scaled = sample.withColumns({c: F.col(c) * 7.5 for c in cols})
    a, b = one(survey_mean(sample, DESIGN, "x")), one(survey_mean(scaled, DESIGN, "x"))
    assert all(close(a[k], b[k], 1e-12) for k in ("x", "x_se", "x_lwr", "x_upr"))


def test_replicates_equal_to_full_weight_give_zero_se(sample):
    flat = sample.withColumns({c: F.col("w") for c in ("w1", "w2", "w3", "w4")})
    assert close(one(survey_mean(flat, DESIGN, "x"))["x_se"], 0.0, 1e-12)


def test_shares_sum_to_one_per_group(sample):
    est = survey_proportion(sample.withColumn("g", F.col("id") % 2), DESIGN, "category", by=["g"])
    for r in est.groupBy("g").agg(F.sum("p").alias("s")).collect():
        assert close(r["s"], 1.0, 1e-12)


def test_boolean_mean_equals_true_share(sample):
    df = sample.withColumn("is_u", F.col("category") == "u")
    mean = one(survey_mean(df, DESIGN, "is_u"))
    share = one(survey_proportion(df, DESIGN, "category").where(F.col("category") == "u"))
    assert close(mean["is_u"], share["p"], 1e-12) and close(mean["is_u_se"], share["p_se"], 1e-12)


def test_long_weights_agree_with_wide(sample):
    long = replicate_weights_long(sample, ["id"], DESIGN, replicate="replicate", weight="rw")
    packed = attach_long_weights(sample.select("id", "x", "w"), long, "id", "replicate", "rw", 4)
    design = Design(weight="w", packed="rep_weights", count=4)
    a, b = one(survey_mean(sample, DESIGN, "x")), one(survey_mean(packed, design, "x"))
    assert all(close(a[k], b[k], 1e-12) for k in ("x", "x_se"))


def test_unit_without_replicates_makes_se_missing(spark, sample):
    long = replicate_weights_long(sample, ["id"], DESIGN, replicate="replicate", weight="rw").where("id != 2")
    packed = attach_long_weights(sample.select("id", "x", "w"), long, "id", "replicate", "rw", 4)
    r = one(survey_mean(packed, Design(weight="w", packed="rep_weights", count=4), "x"))
    assert close(r["x"], 28.333333) and r["x_se"] is None


def test_grouping_and_empty_group_list(sample):
    by_cat = {r["category"]: r for r in survey_mean(sample, DESIGN, "x", by=["category"]).collect()}
    assert set(by_cat) == {"u", "v"}
    assert close(by_cat["u"]["x"], (10 * 2 + 30 * 4) / 6)


def test_total(sample):
    r = one(survey_total(sample, DESIGN, name="n"))
    assert close(r["n"], 12.0) and close(r["n_se"], 0.0)
    t = one(survey_total(sample, DESIGN, variable="x", name="t"))
    reps = [310.0, 330.0, 350.0, 370.0]
    assert close(t["t"], 340.0)
    assert close(t["t_se"], math.sqrt(sum((v - 340.0) ** 2 for v in reps) / (4 * 0.25)))


def test_domain_contrast_keeps_covariance(sample):
    r = one(domain_contrast(sample, DESIGN, "x", "category", "v", "u", names=("v", "u", "d")))
    thetas = []
    for k in range(5):
        w = [row[4 + k] for row in ROWS]
        mv = sum(w[i] * ROWS[i][1] for i in (1, 3)) / sum(w[i] for i in (1, 3))
        mu = sum(w[i] * ROWS[i][1] for i in (0, 2)) / sum(w[i] for i in (0, 2))
        thetas.append(mv - mu)
    se = math.sqrt(sum((t - thetas[0]) ** 2 for t in thetas[1:]) / (4 * 0.25))
    assert close(r["d"], thetas[0]) and close(r["d_upr"] - r["d"], 1.959963984540054 * se)


def test_wave_difference(spark):
    est = spark.createDataFrame([("a", 2009, 10.0, 3.0), ("a", 2015, 14.0, 4.0), ("b", 2015, 1.0, 1.0)],
                                "g string, wave int, v double, s double")
    out = {r["g"]: r for r in wave_difference(est, ["g"], "wave", 2009, 2015, "v", "s").collect()}
    assert close(out["a"]["diff"], 4.0) and close(out["a"]["se"], 5.0)
    assert out["b"]["diff"] is None and out["b"]["se"] is None


def test_dispatch_by_type(spark, sample):
    df = sample.withColumn("when", F.current_timestamp())
    assert "x_se" in survey_estimate(df, DESIGN, "x").columns
    assert "p_se" in survey_estimate(df, DESIGN, "category").columns
    with pytest.raises(TypeError):
        survey_estimate(df, DESIGN, "when")
    with pytest.raises(ValueError):
        survey_estimate(df, DESIGN, "absent")


def test_design_checks():
    with pytest.raises(ValueError):
        Design(weight="w", replicates=("w1",), fay=1.0)
    with pytest.raises(ValueError):
        Design(weight="w")


def test_one_scan_and_no_python_worker(sample):
    plan = survey_mean(sample, DESIGN, "x", by=["category"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan

"""Household release, profile and weights against results worked out by hand from the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyframe.operators.calibrate import fitted_factors
from surveyframe.operators.survey import survey_mean
from surveyframe.plans import household, household_release
from surveyframe.sources.tables import HOUSEHOLD_UNITS, read_table
from tests.conftest import canonical

WEIGHTS = ["nweight", *[f"brrwt{r}" for r in range(1, 97)]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


@pytest.fixture(scope="module")
def households(spark, folder):
    return list({r.id: r for r in read_table(spark, folder, "household_units").collect()}.values())


def deviation(estimates: list[float]) -> float:
    return math.sqrt(sum((x - estimates[0]) ** 2 for x in estimates[1:]) / (96 * 0.25))


def means(members: list, value) -> list[float]:
    return [sum(value(r) * r[w] for r in members) / sum(r[w] for r in members) for w in WEIGHTS]


def test_setbacks_match_sums_over_households(spark, folder, households):
    found = {tuple(r[:3]): r for r in household_release.thermostat_setback_estimates(spark, folder).collect()}
    groups = {}
    for r in households:
        if r.heathome == 1:
            groups.setdefault((r.wave, r.division), []).append(r)
    assert found.keys() == {(*key, x) for key in groups for x in ("gone", "night")}
    for key, members in groups.items():
        for name, column in household_release.SETBACKS.items():
            own = found[*key, name]
            if any(r.temphome < 0 or r[column] < 0 for r in members):
                assert tuple(own[3:]) == (None,) * 4
                continue
            thetas = means(members, lambda r: r.temphome - r[column])
            assert [own.estimate, own.se] == pytest.approx([thetas[0], deviation(thetas)], rel=1e-9, abs=1e-9)


def test_stored_weights_give_the_same_estimates_as_weight_columns(spark, sf001):
    units = read_table(spark, sf001, "household_units")
    sample = household.distinct_households(units, ["wave", "division", "rurality", "tv_n", "nweight"], with_weights=False)
    weights = household.household_replicate_weights_long(spark, sf001)
    packed, design = household_release.with_stored_weights(sample, weights)
    found = survey_mean(packed, design, "tv_n", by=["wave", "division", "rurality"])
    assert canonical(found.collect()) == canonical(household.tv_count_by_wave(spark, sf001).collect())


def test_a_household_without_stored_weights_costs_its_group_the_error(spark, sf001):
    units = read_table(spark, sf001, "household_units")
    weights = household.household_replicate_weights_long(spark, sf001)
    lost = units.where("heathome = 1").orderBy("id").first()
    whole = household_release.setback_estimates(units, weights).collect()
    for kept in (weights.where(F.col("id") != lost.id), weights.where((F.col("id") != lost.id) | (F.col("replicate") != 7))):
        found = {tuple(r[:3]): r for r in household_release.setback_estimates(units, kept).collect()}
        for r in whole:
            own = found[tuple(r[:3])]
            assert own.estimate == pytest.approx(r.estimate)
            assert (own.se is None) == (tuple(r[:2]) == (lost.wave, lost.division) or r.se is None)


def test_calibrated_weights_meet_all_totals(spark, folder, households):
    found = household_release.calibrated_replicate_weights(spark, folder)
    assert found.columns == ["id", "wave", "rep_weights"]
    weights = {r.id: np.array(r.rep_weights) for r in found.collect()}
    assert weights.keys() == {r.id for r in households}
    sums = {}
    for r in households:
        for key in ((r.wave, "division", r.division), (r.wave, "rurality", r.rurality)):
            new, full = sums.get(key, (np.zeros(96), 0.0))
            sums[key] = (new + weights[r.id], full + r.nweight)
    for new, full in sums.values():
        assert np.allclose(new, full, rtol=1e-9, atol=0)
    # One factor of the division times one of the rurality: ratios across two divisions are the same in both places.
    factors = {}
    for r in households:
        factor = weights[r.id] / [r[w] for w in WEIGHTS[1:]]
        assert np.allclose(factors.setdefault((r.wave, r.division, r.rurality), factor), factor, rtol=1e-9)
    for wave, a, _ in factors:
        for other, b, _ in factors:
            square = [factors.get((wave, d, place)) for d in (a, b) for place in ("Urban", "Rural")]
            if wave == other and all(x is not None for x in square):
                assert np.allclose(square[0] * square[3], square[1] * square[2], rtol=1e-6)


def test_fitting_obeys_its_laws():
    draw = np.random.default_rng(2)
    want = draw.uniform(1, 9, (6, 3))
    have = want * draw.choice([0.5, 1.5], want.shape)
    fitted = fitted_factors(have, want) * have
    assert np.allclose(fitted_factors(7 * have, want) * 7 * have, fitted, rtol=1e-9)
    assert np.allclose(fitted_factors(want, want), 1)
    with pytest.raises(ValueError, match="totals missed"):
        fitted_factors(np.array([[1.0, 0.0], [0.0, 1.0]]), np.array([[1.0, 2.0], [3.0, 4.0]]))


def test_release_matches_estimates_by_hand(spark, folder, households):
    expected = {}
    for domain, columns in household_release.DOMAINS.items():
        groups = {}
        for r in households:
            key = (domain, *[r[c] if c in columns else None for c in household_release.PLACES])
            groups.setdefault(key, {}).setdefault(r.wave, []).append(r)
        for key, waves in groups.items():
            for wave, members in waves.items():
                values = {("tv_n", None): lambda r: r.tv_n, ("heated", None): lambda r: float(r.heathome == 1)}
                values |= {("tv_type", t): lambda r, t=t: float(r.tv_type == t) for t in {r.tv_type for r in members}}
                for name, value in values.items():
                    thetas = means(members, value)
                    expected.setdefault((*key, *name), {})[wave] = (thetas[0], deviation(thetas))
    table = household_release.household_statistics_release(spark, folder)
    found = {tuple(r[:6]): r for r in table.collect()}
    assert found.keys() == expected.keys()
    for key, waves in expected.items():
        (early, early_se), (late, late_se) = (waves.get(w, (None, None)) for w in (2009, 2015))
        both = len(waves) == 2
        want = [early, early_se, late, late_se, late - early if both else None, math.hypot(early_se, late_se) if both else None]
        for a, b in zip(found[key][6:], want):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)), key


def test_profile_describes_every_column(spark, folder, households):
    names = [c for c in HOUSEHOLD_UNITS.fieldNames()
             if c not in ("id", "wave", "received_at", "division", "rurality", "tv_type")]
    found = {(r.wave, r.variable): r for r in household_release.household_numeric_profile(spark, folder).collect()}
    waves = {r.wave for r in households}
    assert len(names) == 103 and found.keys() == {(w, c) for w in waves for c in names}
    for (wave, name), own in found.items():
        members = [r for r in households if r.wave == wave]
        filled = [r for r in members if r[name] is not None and (r[name] >= 0 or name in WEIGHTS)]
        assert (own.present, own.missing) == (len(filled), len(members) - len(filled))
        values = [r[name] for r in filled]
        want = [min(values), max(values), sum(values) / len(values),
                sum(r[name] * r.nweight for r in filled) / sum(r.nweight for r in filled)] if filled else [None] * 4
        assert list(own[4:]) == pytest.approx(want, rel=1e-9)


def test_region_change_comes_from_households(spark, folder, households):
    found = {r.region: r for r in household.tv_count_change_by_region(spark, folder).collect()}
    for code, region in household.REGION_LABELS.items():
        thetas = [means([r for r in households if r.wave == w and r.regionc == code], lambda r: r.tv_n) for w in (2009, 2015)]
        assert found[region].diff == pytest.approx(thetas[1][0] - thetas[0][0], abs=1e-9)
        assert found[region].se == pytest.approx(math.hypot(*map(deviation, thetas)), rel=1e-8)


def test_late_answers_match_sums_over_households(spark, folder, households):
    closes = {wave: close.replace(tzinfo=None) for wave, close in household.FIELDWORK_CLOSE.items()}
    variables = {"televisions": lambda r: r.tv_n, "heated": lambda r: float(r.heathome == 1)}
    stamped = read_table(spark, folder, "household_units").select("id", F.date_format("received_at", "yyyy-MM-dd HH:mm:ss"))
    received = {i: dt.datetime.fromisoformat(x) for i, x in stamped.collect()}
    found = {(r.wave, r.variable): r for r in household.household_nonresponse_bias(spark, folder).collect()}
    assert found.keys() == {(r.wave, x) for r in households for x in variables}
    for (wave, name), own in found.items():
        members = [r for r in households if r.wave == wave]
        late = [r for r in members if received[r.id] >= closes[wave]]
        on_time = means([r for r in members if r not in late], variables[name])
        assert own.on_time == pytest.approx(on_time[0])
        if late:
            differences = [a - b for a, b in zip(means(late, variables[name]), on_time)]
            assert [own.diff, own.se] == pytest.approx([differences[0], deviation(differences)], abs=1e-9)
        else:
            assert own.late is None and own["diff"] is None

"""Regressions, decompositions, growth curves and file audits against results worked out by hand."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from surveyframe.operators.growth import HALF_AGE, SPREAD, fit_logistic_curves
from surveyframe.operators.regression import grouped_logistic
from surveyframe.plans import audits, building, building_hours, health, household_ownership, trees
from surveyframe.sources.tables import read_table

WEIGHTS = ["nweight", *[f"brrwt{r}" for r in range(1, 97)]]
FINAL = ["finalwt", *[f"finalwt{r}" for r in range(1, 198)]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


@pytest.fixture(scope="module")
def households(spark, folder):
    return list({r.id: r for r in read_table(spark, folder, "household_units").collect()}.values())


def decomposed(households, earlier, later):
    sums = {2009: defaultdict(lambda: [0.0, 0.0]), 2015: defaultdict(lambda: [0.0, 0.0])}
    for r in households:
        own = sums[r.wave][r.division, r.rurality]
        weight = r[earlier if r.wave == 2009 else later]
        own[0] += weight
        own[1] += weight * r.tv_n
    total = {y: sum(w for w, _ in s.values()) for y, s in sums.items()}
    whole = {y: sum(x for _, x in s.values()) / total[y] for y, s in sums.items()}
    found = {}
    for g in sums[2009].keys() | sums[2015].keys():
        s = [sums[y][g][0] / total[y] if g in sums[y] else 0 for y in (2009, 2015)]
        m = [sums[y][g][1] / sums[y][g][0] if sums[y].get(g, [0])[0] else None for y in (2009, 2015)]
        m = [m[0] if m[0] is not None else m[1], m[1] if m[1] is not None else m[0]]
        found[g] = (sum(s) / 2 * (m[1] - m[0]), (s[1] - s[0]) * (sum(m) / 2 - sum(whole.values()) / 2))
    found[None, None] = tuple(sum(x[i] for x in found.values()) for i in (0, 1))
    assert sum(found[None, None]) == pytest.approx(whole[2015] - whole[2009], abs=1e-12)
    return found


def test_decomposition_matches_sums_over_households(spark, folder, households):
    found = {(r.division, r.rurality): r for r in household_ownership.tv_change_decomposition(spark, folder).collect()}
    full = decomposed(households, "nweight", "nweight")
    others = [decomposed(households, w, "nweight") for w in WEIGHTS[1:]] + [decomposed(households, "nweight", w) for w in WEIGHTS[1:]]
    assert found.keys() == full.keys()
    for g, r in found.items():
        se = [math.sqrt(sum((o[g][i] - full[g][i]) ** 2 for o in others) / 24) for i in (0, 1)]
        assert [r.within, r.mix, r.within_se, r.mix_se] == pytest.approx([*full[g], *se], rel=1e-7, abs=1e-10)


def test_type_test_matches_tables_of_shares(spark, folder, households):
    groups = defaultdict(list)
    for r in households:
        groups[r.wave, r.division].append(r)
    found = {(r.wave, r.division): r for r in household_ownership.tv_type_rurality_test(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        types, places = (list({r[c] for r in members}) for c in ("tv_type", "rurality"))
        free = (len(types) - 1) * (len(places) - 1)
        if free == 0:
            assert tuple(found[key])[2:] == (None, None, None)
            continue
        tables = np.zeros((len(WEIGHTS), len(types), len(places)))
        for r in members:
            tables[:, types.index(r.tv_type), places.index(r.rurality)] += [r[w] for w in WEIGHTS]
        tables /= tables.sum((1, 2), keepdims=True)
        expected = tables.sum(2, keepdims=True) * tables.sum(1, keepdims=True)
        gap = tables - expected
        spread = ((gap[1:] - gap[0]) ** 2).sum(0) / 24
        statistic = free * (gap[0] ** 2 / expected[0]).sum() / (spread / expected[0]).sum()
        assert found[key].df == free
        assert found[key].statistic == pytest.approx(statistic, rel=1e-8)
        if free == 2:
            assert found[key].p_value == pytest.approx(math.exp(-statistic / 2), rel=1e-8)


def test_drivers_match_least_squares_on_all_buildings(spark, folder):
    def code(text):
        return int(text) if text and text.strip().isdigit() else None

    kept = [r for r in read_table(spark, folder, "building_units").collect()
            if r.zwkhrs == 0 and r.zsqft == 0 and (r.sqft or 0) > 0 and r.wkhrs is not None
            and code(r.pba) in building.USAGE_ACTIVITIES]
    levels = [("division", d) for d in sorted({r.cendiv for r in kept})[1:]] + \
        [("activity", a) for a in sorted({code(r.pba) for r in kept})[1:]]
    x = np.array([[1, *[(r.cendiv if f == "division" else code(r.pba)) == c for f, c in levels], math.log10(r.sqft)]
                  for r in kept], float)
    y = np.array([r.wkhrs / 168 for r in kept])
    fits = []
    for name in FINAL:
        root = np.sqrt([r[name] for r in kept])
        fits.append(np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0])
    fits = np.array(fits)
    se = np.sqrt(((fits[1:] - fits[0]) ** 2).sum(0) / (197 * 0.25))
    terms = [("intercept", None), *levels, ("log10_sqft", None)]
    found = {(r.term, r.code): r for r in building_hours.usage_share_drivers(spark, folder).collect()}
    assert found.keys() == set(terms)
    for i, term in enumerate(terms):
        assert [found[term].estimate, found[term].se] == pytest.approx([fits[0, i], se[i]], rel=1e-6, abs=1e-9)
        assert (found[term].level is None) == (term[1] is None)


def test_missing_odds_match_a_fit_of_all_coefficients_at_once(spark, folder):
    complete = {r.seqn for r in read_table(spark, folder, "screening_exams").collect() if r.ohddests == 1}
    persons = [r for r in read_table(spark, folder, "screening_persons").collect() if r.ridstatr == 2]
    cohorts = sorted({r.seqn // 10000 for r in persons})[1:]
    x = np.array([[1, r.ridageyr / 10, r.riagendr == 1, r.dmdeduc2 in (4, 5), *[r.seqn // 10000 == c for c in cohorts]]
                  for r in persons], float)
    y = np.array([r.seqn not in complete for r in persons], float)
    drawn, b = np.append(0, np.full(x.shape[1] - 1, 1 / 25)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        square = (x * (p * (1 - p))[:, None]).T @ x + np.diag(drawn)
        b = b + np.linalg.solve(square, x.T @ (y - p) - drawn * b)
    se = np.sqrt(np.diag(np.linalg.inv(square)))
    terms = [("age_decade", None), ("male", None), ("college", None), *[("cohort", c) for c in cohorts]]
    found = {(r.term, r.cohort): r for r in health.exam_missing_odds(spark, folder).collect()}
    assert found.keys() == set(terms)
    for i, term in enumerate(terms, 1):
        r = found[term]
        assert [r.odds_ratio, r.lwr, r.upr] == pytest.approx(np.exp([b[i], b[i] - 1.959964 * se[i], b[i] + 1.959964 * se[i]]), rel=1e-5)


def test_odds_are_null_without_two_outcomes(spark, scratch):
    rows = spark.createDataFrame([(1, 2.0, True), (2, 3.0, True)], "place int, x double, hit boolean")
    found = grouped_logistic(rows, "hit", {"x": "x"}, "place", 0.04, f"{scratch}/cells").collect()
    assert sorted(map(tuple, found)) == [("place", 2, None, None), ("x", None, None, None)]


def test_curves_are_the_best_over_the_whole_range(spark, folder):
    readings = defaultdict(lambda: defaultdict(set))
    for r in read_table(spark, folder, "tree_growth").collect():
        readings[r.tree][r.age] |= {r.circumference} - {None}
    found = {r.tree: r for r in trees.tree_growth_curves(spark, folder).collect()}
    assert found.keys() == readings.keys()
    rng = np.random.default_rng(3)
    half, spread = rng.uniform(*HALF_AGE, 20_000), np.exp(rng.uniform(*np.log(SPREAD), 20_000))
    for tree, own in list(readings.items())[:60]:
        values = {age: sum(x) / len(x) for age, x in own.items() if x}
        r = found[tree]
        assert r.ages == len(values)
        if len(values) < 4:
            assert tuple(r)[2:] == (None,) * 4
            continue
        age, size = np.array(list(values)), np.array(list(values.values()))
        own_curve = r.full_girth / (1 + np.exp((r.half_age - age) / r.spread))
        assert r.rmse == pytest.approx(math.sqrt(np.mean((size - own_curve) ** 2)), rel=1e-6, abs=1e-9)
        shape = 1 / (1 + np.exp(np.minimum((half[:, None] - age) / spread[:, None], 700)))
        full = np.maximum(shape @ size / np.maximum((shape ** 2).sum(1), 1e-300), 0)
        assert r.rmse <= np.sqrt(((size - full[:, None] * shape) ** 2).mean(1)).min() * 1.0001


def test_curves_find_steep_flat_and_exact_shapes():
    age = np.array([100.0, 380, 590, 910, 1150, 1310, 1520])
    exact = 180 / (1 + np.exp((700 - age) / 330))
    step = np.where(age > 600, 100.0, 0.0)
    found = fit_logistic_curves(age, np.stack([exact, step, np.full(7, 50.0), np.zeros(7), exact[::-1]]))
    assert found[0] == pytest.approx([180, 700, 330, 0], rel=1e-6, abs=1e-6)
    assert found[1, 3] < 100 * math.exp(-16)  # half way between two ages, with the least spread allowed
    assert found[3, 3] == 0
    assert np.isfinite(found).all()


def test_codes_are_counted_against_the_codebook(spark, folder):
    listed = {(r.variable.strip().upper(), r.code): r.label for r in building.load_codebook(spark, folder).collect()}
    units = read_table(spark, folder, "building_units").collect()
    names = [c for c in units[0].__fields__ if c.upper() in {v for v, _ in listed}]
    expected = {(c, code): [0, 0.0] for c in names for v, code in listed if v == c.upper()}
    for r in units:
        for c in names:
            try:
                code = float(r[c])
            except (TypeError, ValueError):
                code = None
            own = expected.setdefault((c, code), [0, 0.0])
            own[0] += 1
            own[1] += r.finalwt
    found = audits.building_codebook_check(spark, folder).collect()
    assert {(r.variable, r.code) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert r.listed == ((r.variable.upper(), r.code) in listed)
        assert r.label == listed.get((r.variable.upper(), r.code))
        assert [r.buildings, r.estimated] == pytest.approx(expected[r.variable, r.code], rel=1e-9)


def test_audit_matches_ratios_of_all_weights(spark, folder, households):
    units = read_table(spark, folder, "building_units").collect()
    samples = {("building", None): (units, FINAL)}
    for wave in {r.wave for r in households}:
        samples["household", wave] = ([r for r in households if r.wave == wave], WEIGHTS)
    found = {(r.survey, r.wave, r.replicate): r for r in audits.replicate_weight_audit(spark, folder).collect()}
    assert len(found) == sum(len(names) - 1 for _, names in samples.values())
    for key, (rows, names) in samples.items():
        w = np.array([r[names[0]] for r in rows])
        for i, name in enumerate(names[1:], 1):
            v = np.array([r[name] for r in rows])
            ratio = v[w > 0] / w[w > 0]
            assert tuple(found[*key, i])[3:] == pytest.approx(
                (len(rows), v.sum() / w.sum(), ratio.min(), ratio.max(), 1 - math.sqrt(np.mean((ratio - 1) ** 2))), rel=1e-9)

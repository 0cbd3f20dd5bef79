"""Jobs on weekly hours against results worked out by hand from the same rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.donors import nearest_donors
from surveyframe.operators.quantiles import survey_quantiles
from surveyframe.operators.survey import Design
from surveyframe.plans import building, building_hours
from surveyframe.sources.tables import read_table

WEIGHTS = ["finalwt", *[f"finalwt{r}" for r in range(1, 198)]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


def code(text: str | None) -> int | None:
    text = (text or "").strip()
    return int(text) if text.lstrip("+-").isdigit() else None


def deviation(estimates: list[float]) -> float:
    return math.sqrt(sum((x - estimates[0]) ** 2 for x in estimates[1:]) / (197 * 0.25))


def grouped(rows: list, key) -> dict:
    found = {}
    for row in rows:
        found.setdefault(key(row), []).append(row)
    return found


def quantile(pairs: list[tuple[float, float]], share: float) -> float:
    total, run = sum(w for _, w in pairs), 0.0
    for value, weight in sorted(pairs):
        run += weight
        if run >= share * total * (1 - 1e-9):
            return value


def test_weighted_quantiles_match_running_sums(spark, folder):
    rows = [r for r in read_table(spark, folder, "building_units").collect()
            if r.zwkhrs == 0 and r.wkhrs is not None and code(r.pba) is not None]
    groups = grouped(rows, lambda r: code(r.pba))
    found = {r.pba: r for r in building_hours.building_weighted_hours_quantiles(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for pba, members in groups.items():
        assert found[pba].n == len(members)
        for name, share in building_hours.QUARTILES.items():
            thetas = [quantile([(r.wkhrs, r[w]) for r in members], share) for w in WEIGHTS]
            assert found[pba][name] == thetas[0]
            assert math.isclose(found[pba][f"{name}_se"], deviation(thetas), rel_tol=1e-9, abs_tol=1e-12)


def test_equal_weights_give_the_value_of_a_rank(spark):
    rows = [(g, float(v), 2.5, 2.5, 5.0) for g, n in (("a", 1), ("b", 4), ("c", 7), ("d", 100)) for v in range(1, n + 1)]
    df = spark.createDataFrame(rows, "g string, x double, w double, w1 double, w2 double")
    found = survey_quantiles(df, Design("w", ("w1", "w2")), "x", {"low": 0.25, "mid": 0.5, "top": 1.0}, by=["g"]).collect()
    for r in found:
        assert (r.low, r.mid, r.top) == (math.ceil(r.n / 4), math.ceil(r.n / 2), r.n) and r.mid_se == 0


def nearest(wanting: tuple, donors: list[tuple]) -> tuple:
    """(value, donor id) for (id, group, position, value) rows."""
    near = [(abs(d[2] - wanting[2]), d[0], d[3]) for d in donors if d[1] == wanting[1]]
    return (min(near)[2], min(near)[1]) if near else (None, None)


def test_hours_come_from_the_nearest_reporting_building(spark, folder):
    rows = [(r.pubid, code(r.pba), r.sqft, r.wkhrs if r.zwkhrs == 0 else None)
            for r in read_table(spark, folder, "building_units").collect()]
    donors = [r for r in rows if r[3] is not None]
    found = building_hours.building_hours_imputation(spark, folder)
    assert found.columns == ["pubid", "hours", "donor"]
    assert {r.pubid: (r.hours, r.donor) for r in found.collect()} == {
        r[0]: (r[3], None) if r[3] is not None else nearest(r, donors) for r in rows}


def test_donors_are_found_across_ranges_and_ties(spark):
    """One group holds most rows and lies in several ranges; many positions are equal."""
    draw = random.Random(1)
    rows = [(f"{i:05d}", draw.choice(["hot"] * 8 + ["b", None]), float(draw.randrange(60) * 10),
             float(i) if draw.random() < 0.02 else None) for i in range(3000)]
    rows += [("x", "none here", 1.0, None), ("y", "hot", None, None), ("z", "hot", None, 5.0), ("w", "b", 1e6, None)]
    df = spark.createDataFrame(rows, "id string, g string, at double, x double")
    donors = [r for r in rows if r[3] is not None and r[2] is not None]
    expected = {r[0]: (r[3], None) if r[3] is not None else (None, None) if r[2] is None else nearest(r, donors) for r in rows}
    assert {r.id: (r.value, r.donor) for r in nearest_donors(df, "id", "g", "at", "x").collect()} == expected
    assert nearest_donors(df.limit(0), "id", "g", "at", "x").count() == 0


def test_peers_keep_every_building(spark, folder):
    rows = read_table(spark, folder, "building_units").collect()
    groups = grouped(rows, lambda r: (r.cendiv, code(r.pba)))
    found = {r.pubid: r for r in building_hours.building_peer_comparison(spark, folder).collect()}
    assert len(found) == len(rows)
    for (cendiv, activity), members in groups.items():
        peers = [r for r in members if r.zwkhrs == 0 and r.wkhrs is not None]
        mean = sum(r.wkhrs * r.finalwt for r in peers) / sum(r.finalwt for r in peers) if peers else None
        for r in members:
            own = found[r.pubid]
            assert (own.cendiv, own.activity, own.wkhrs, own.peers) == (cendiv, activity, r.wkhrs, len(peers))
            assert own.peer_hours == (None if mean is None else pytest.approx(mean, rel=1e-9))
            assert own.gap == (None if mean is None or r.wkhrs is None else pytest.approx(r.wkhrs - mean, abs=1e-9))
        assert sum(found[r.pubid].gap * r.finalwt for r in peers) == pytest.approx(0, abs=1e-4)


def test_activity_contrasts_pair_activities_once(spark, folder):
    units = building.kept_buildings(read_table(spark, folder, "building_units"))
    groups = grouped(units.collect(), lambda r: (r.cendiv, r.pba_code))
    labels = {(r.variable, r.code): r.label for r in building.load_codebook(spark, folder).collect()}
    thetas = {}
    for key, members in groups.items():
        whole = all(r.share_of_week is not None for r in members)
        thetas[key] = [sum(r.share_of_week * r[w] for r in members) / sum(r[w] for r in members) for w in WEIGHTS] if whole else None
    expected = {}
    for (cendiv, a), first in thetas.items():
        for (other, b), second in thetas.items():
            if cendiv == other and a < b:
                key = (labels["CENDIV", cendiv], labels["PBA", a], labels["PBA", b])
                expected[key] = None if first is None or second is None else [x - y for x, y in zip(first, second)]
    found = {tuple(r[:3]): r for r in building_hours.activity_contrasts(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, diffs in expected.items():
        if diffs is None:
            assert tuple(found[key][3:]) == (None,) * 4
            continue
        se = deviation(diffs)
        want = [diffs[0], se, diffs[0] - 1.959963985 * se, diffs[0] + 1.959963985 * se]
        assert list(found[key][3:]) == pytest.approx(want, rel=1e-7, abs=1e-9)


def test_category_series_stack_both_reports(spark, folder):
    kept = building.kept_buildings(read_table(spark, folder, "building_units"), flags=("zwkhrs", "zwkhrsc"))
    codes = sorted(r.wkhrsc for r in kept.select("wkhrsc").distinct().collect() if r.wkhrsc is not None)
    labels = {r.label: int(r.code) for r in building.load_codebook(spark, folder).where(F.col("variable") == "WKHRSC").collect()}
    found = {tuple(r[:4]): r for r in building.category_interval_series(spark, folder).collect()}
    for series, sized in (("building", False), ("sqft", True)):
        for r in building.category_estimates(spark, folder, sized=sized).collect():
            own = found.pop((r.division, r.activity, series, r.hours_category))
            assert own.hours_order == (None if r.hours_category is None else codes.index(labels[r.hours_category]) + 1)
            assert list(own[5:]) == pytest.approx([r.share, r.lwr, r.upr], rel=1e-9, abs=1e-9)
    assert not found


def test_hours_by_size_match_sums_over_buildings(spark, folder):
    rows = read_table(spark, folder, "building_units").collect()
    tops = [5_000, 10_000, 25_000, 50_000, 100_000, 200_000, 500_000]
    groups = grouped(rows, lambda r: (code(r.pba), None if r.sqft is None else 1 + sum(r.sqft > t for t in tops)))
    area = sum(r.sqft * r.finalwt for r in rows if r.sqft is not None)
    found = {(r.pba, r.band): r for r in building_hours.building_hours_by_size(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        own, hours = found[key], [r for r in members if r.zwkhrs == 0 and r.wkhrs is not None]
        assert own.reporting == len(hours)
        assert own.floor_share == pytest.approx(sum(r.sqft * r.finalwt for r in members) / area)
        thetas = [quantile([(r.wkhrs, r[w]) for r in hours], 0.5) for w in WEIGHTS] if hours else None
        assert own.median_hours == (thetas and thetas[0])
        assert own.se == (thetas and pytest.approx(deviation(thetas)))
        assert own.size == list(building_hours.SIZE_BANDS)[key[1] - 1]

"""Hard negatives and exact matrix products against plain loops, on small rows made up here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyframe.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector int"  # the last two clash with names used inside


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 47, 35), (70, 64, 129), (100, 200, 90), (0, 5, 3)])
def test_strassen_is_exact(shape):
    rows, inner, columns = shape
    draw = np.random.default_rng(1)
    for largest in (300, 2**28):
        a, b = draw.integers(-largest, largest, (rows, inner)), draw.integers(-largest, largest, (inner, columns))
        assert (negatives.strassen(a, b) == a @ b).all()


def vectors(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(n):
        vector = [np.float32(c + draw.gauss(0, 0.6)).item() for c in centres[draw.randrange(4)]]
        rows.append((i, draw.randrange(3), vector))
    rows[20:40] = [(i, i % 3, rows[20][2]) for i in range(20, 40)]  # ties
    return rows


def by_hand(rows: list[tuple], every: int) -> set[tuple]:
    usable = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
                    if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v))
    found = set()
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable)
        positives = [(j, -s) for s, j, other in scored if other == label and j != i][:5]
        for positive, high in positives:
            inside = [(j, -s) for s, j, other in scored if other != label and 80 * high <= -100 * s <= 100 * high][:5]
            found |= {(i, positive, rank, j, high, s) for rank, (j, s) in enumerate(inside, 1)}
    return found


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    return [tuple(x) for x in negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()]


def test_hard_negatives_match_plain_loops(spark, monkeypatch):
    rows = vectors(1, 300) + [(301, None, [1.0]), (302, 1, None), (305, 1, [float("nan")] * 12), (310, 2, [1.0, None]),
                              (315, 0, [float("inf")] * 12), (320, 1, [0.5, 2.0]), (325, 2, []), (330, 0, [-9.0] * 12)]
    found = mined(spark, rows, 5)
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, 5)
    monkeypatch.setattr(negatives, "CHUNK_ROWS", 40)
    assert set(mined(spark, rows, 5)) == set(found)


def test_repeated_rows_count_once(spark):
    rows = vectors(2, 60)
    assert sorted(mined(spark, rows + rows[:30], 10)) == sorted(mined(spark, rows, 10))


def test_nothing_comes_of_an_empty_table(spark):
    assert mined(spark, [], 5) == []

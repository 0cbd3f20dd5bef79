"""Growth curves fitted to every member of a panel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import ident

# Bounds of the age at half the full size and of the curve's spread, in days.
HALF_AGE, SPREAD = (0.0, 3000.0), (10.0, 3000.0)
# Points of the first search, evenly spaced in age and in the logarithm of the spread.
HALF_AGES, SPREADS = np.linspace(*HALF_AGE, 301), np.geomspace(*SPREAD, 48)
# Best valleys of that search that are followed to their lowest point.
VALLEYS = 8
MOST_STEPS = 200
FEWEST_AGES = 4
# Trajectories of the same ages that are fitted together.
BLOCK = 128
CURVE = ("full_size", "half_age", "spread", "rmse")


def _curve(age: np.ndarray, half: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip((half[..., None] - age) / spread[..., None], -700, 700)))


def _project(shape: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best full size for each curve, never below 0, and the residuals."""
    squares = (shape * shape).sum(-1)
    full = np.maximum((shape * size).sum(-1) / np.where(squares > 0, squares, 1), 0)
    return full, size - full[..., None] * shape


def _valleys(age: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half ages and spreads of the best local minima on the grid, VALLEYS for each row of ``size``."""
    error = np.empty((len(size), len(SPREADS), len(HALF_AGES)))
    for i, spread in enumerate(SPREADS):
        shape = _curve(age, HALF_AGES, np.full(len(HALF_AGES), spread))
        squares = np.maximum((shape * shape).sum(1), np.finfo(float).tiny)
        error[:, i] = -np.maximum(size @ shape.T, 0) ** 2 / squares  # less the sum of squares, the same for all
    around = np.pad(error, ((0, 0), (1, 1), (1, 1)), constant_values=np.inf)
    lowest = np.ones(error.shape, bool)
    for i, j in ((0, 1), (2, 1), (1, 0), (1, 2)):
        lowest &= error <= around[:, i:i + error.shape[1], j:j + error.shape[2]]
    ranked = np.where(lowest, error, np.inf).reshape(len(size), -1)
    best = np.argpartition(ranked, VALLEYS, 1)[:, :VALLEYS]
    return HALF_AGES[best % len(HALF_AGES)], SPREADS[best // len(HALF_AGES)]


def fit_logistic_curves(age: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Full size, half age, spread and root mean squared error of the best curve for each row of ``size``.

    For a given half age and spread the best full size is known, so only these two
    are searched: a grid over the whole range finds the valleys, and damped
    Gauss-Newton steps, kept within the bounds, follow the best of them down.
    """
    half, spread = _valleys(age, size)
    place = np.stack([half, np.log(spread)], -1)
    low, high = (np.array([HALF_AGE[i], np.log(SPREAD[i])]) for i in (0, 1))
    size, damping = size[:, None, :], np.full(half.shape, 1e-3)

    def at(place):
        shape = _curve(age, place[..., 0], np.exp(place[..., 1]))
        full, rest = _project(shape, size)
        return shape, full, rest, (rest * rest).sum(-1)

    shape, full, rest, error = at(place)
    for _ in range(MOST_STEPS):
        spread = np.exp(place[..., 1])[..., None]
        steep = full[..., None] * shape * (1 - shape)
        slopes = np.stack([-steep / spread, steep * (place[..., :1] - age) / spread], -1)  # of the curve, by half age and log spread
        squares = np.maximum((shape * shape).sum(-1), np.finfo(float).tiny)
        along = np.einsum("tvn,tvnp->tvp", shape, slopes) / squares[..., None]
        slopes -= shape[..., None] * along[..., None, :]  # the full size follows every step
        pull = np.einsum("tvn,tvnp->tvp", rest, slopes)
        held = ((place <= low) & (pull < 0)) | ((place >= high) & (pull > 0))
        slopes, pull = np.where(held[..., None, :], 0, slopes), np.where(held, 0, pull)
        square = np.einsum("tvnp,tvnq->tvpq", slopes, slopes)
        ridge = np.einsum("tvpp->tvp", square) * damping[..., None] + np.finfo(float).tiny ** 0.5
        step = np.linalg.solve(square + ridge[..., None] * np.eye(2), pull[..., None])[..., 0]
        tried = np.clip(place + step, low, high)
        found = at(tried)
        better = found[3] < error
        gain = np.where(better, error - found[3], 0)
        done = (gain <= 1e-12 * error) & (better | (damping > 1e8))
        place = np.where(better[..., None], tried, place)
        shape, rest = (np.where(better[..., None], new, old) for new, old in ((found[0], shape), (found[2], rest)))
        full, error = np.where(better, found[1], full), np.where(better, found[3], error)
        damping = np.clip(np.where(better, damping / 5, damping * 4), 1e-12, 1e12)
        if done.all():
            break
    best = error.argmin(1)[:, None]
    pick = [np.take_along_axis(x, best, 1)[:, 0] for x in (full, place[..., 0], np.exp(place[..., 1]), error)]
    pick[2] = np.clip(pick[2], *SPREAD)
    return np.stack([*pick[:3], np.sqrt(pick[3] / len(age))], 1)


def growth_curves(df: DataFrame, member: str, age: str, size: str) -> DataFrame:
    """S-shaped curve ``full / (1 + exp((half_age - age) / spread))`` with the least squared error for every member.

    ``df`` has one row per member and age.  ``ages`` counts ages with a size; with
    fewer than four there is no curve.  A task holds the ages of a few members
    at once, never the rows that they were averaged from.
    """
    known = F.when(F.expr(f"{ident(age)} IS NOT NULL AND {ident(size)} IS NOT NULL"),
                   F.struct(F.col(age).cast("double").alias("age"), F.col(size).cast("double").alias("size")))
    members = df.groupBy(F.col(member).alias("member")).agg(F.array_sort(F.collect_list(known)).alias("found")) \
        .selectExpr("member", "found.age AS age", "found.size AS size")

    def fit(tables):
        for table in tables:
            fitted = np.full((len(table), 4), np.nan)
            for ages, rows in table.groupby(table["age"].map(tuple)).indices.items():
                if len(ages) < FEWEST_AGES:
                    continue
                for part in np.array_split(rows, -(-len(rows) // BLOCK)):
                    fitted[part] = fit_logistic_curves(np.array(ages), np.stack(table["size"].iloc[part].to_list()))
            yield pd.DataFrame({"member": table["member"], "ages": table["age"].map(len),
                                **dict(zip(CURVE, fitted.T, strict=True))})

    kind = df.schema[member].dataType.simpleString()
    found = members.mapInPandas(fit, f"member {kind}, ages long, {', '.join(f'{c} double' for c in CURVE)}")
    return found.select(F.col("member").alias(member), "ages", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in CURVE])

"""Regressions fitted from small sums: weighted least squares with replicate errors, and penalised logistic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import grouped_sql, ident
from surveyframe.operators.survey import REP, WT, Design, replicate_rows

# Share of a coefficient's variation that the others have to leave for it to count as determined.
DETERMINED = 1e-9
# Steps below which a logistic fit has settled: of a group's effect and of the common coefficients.
SETTLED, SETTLED_COMMON = 1e-10, 1e-7


def effects_regression(df: DataFrame, design: Design, y: str, x: str, factors: Sequence[str]) -> DataFrame:
    """Weighted least squares of ``y`` on ``x`` and the effects of two or more integer factors, for every replicate.

    One row per coefficient and replicate: ``term`` ('intercept', a factor or
    ``x``), ``code`` (the factor's level), REP and ``estimate``.  A factor's
    smallest level has effect 0 and no row.  Estimates are null where the rows
    don't determine all coefficients.

    Rows are added up by levels and replicate; a replicate is then fitted from
    one short table of sums.
    """
    factors = list(factors)
    moments = {"n": "1", "x": x, "xx": f"{x} * {x}", "y": y, "xy": f"{x} * {y}"}
    sums = grouped_sql(replicate_rows(df, design, [*factors, x, y]), [*factors, REP],
                       [f"sum({WT} * {m}) AS {name}" for name, m in moments.items()])

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        levels = [(f, int(code)) for f in factors for code in sorted(table[f].unique())[1:]]
        dummies = np.column_stack([np.ones(len(table)), *[table[f] == code for f, code in levels]]).astype(float)
        n, sx, sxx, sy, sxy = (table[name].to_numpy(float) for name in moments)
        middle = sx.sum() / n.sum()  # x is centred, which keeps the sums of squares exact
        sxx, sxy, sx = sxx - 2 * middle * sx + middle ** 2 * n, sxy - middle * sy, sx - middle * n
        edge = dummies.T @ sx
        square = np.block([[dummies.T @ (dummies * n[:, None]), edge[:, None]], [edge[None], sxx.sum()]])
        size = np.sqrt(np.diag(square))
        found = np.full(len(size), np.nan)
        if np.isfinite(square).all() and (size > 0).all():
            scaled = square / np.outer(size, size)
            if np.linalg.eigvalsh(scaled)[0] > DETERMINED:
                found = np.linalg.solve(scaled, np.append(dummies.T @ sy, sxy.sum()) / size) / size
                found[0] -= found[-1] * middle
        terms = [("intercept", None), *levels, (x, None)]
        return pd.DataFrame({"term": [t for t, _ in terms], "code": pd.array([c for _, c in terms], "Int32"),
                             REP: int(table[REP].iloc[0]), "estimate": found})

    fitted = sums.groupBy(REP).applyInPandas(fit, f"term string, code int, {REP} int, estimate double")
    return fitted.withColumn("estimate", F.expr("CASE WHEN NOT isnan(estimate) THEN estimate END"))


def _group_effects(tables: Iterator[pd.DataFrame], common: np.ndarray, penalty: float, base: int):
    """Batches of groups with their best effects, and what these leave for the common coefficients.

    Each row of ``tables`` is a ``group`` with ``cells``: the common terms' values
    ``x``, the rows ``n`` and those with the outcome ``hits``.
    """
    for table in tables:
        if table.empty:
            continue
        owner = np.repeat(np.arange(len(table)), table["cells"].map(len))
        flat = [cell for cells in table["cells"] for cell in cells]
        x = np.array([[1.0, *c["x"]] for c in flat])
        n, hits = (np.array([c[name] for c in flat], float) for name in ("n", "hits"))
        free = (table["group"] != base).to_numpy()
        effect = np.zeros(len(table))
        while True:
            chance = 1 / (1 + np.exp(-(x @ common + effect[owner])))
            spread = n * chance * (1 - chance)
            curve = np.bincount(owner, spread, len(table)) + penalty
            step = free * (np.bincount(owner, hits - n * chance, len(table)) - penalty * effect) / curve
            if np.abs(step).max() < SETTLED:
                break
            effect += np.sign(step) * np.log1p(np.abs(step))  # damped so that no start can overshoot
        slopes = np.stack([np.bincount(owner, spread * column, len(table)) for column in x.T], 1) * free[:, None]
        yield table["group"], free, effect, curve, slopes, x.T @ (hits - n * chance), x.T @ (x * spread[:, None])


def _fit_common(cells: DataFrame, start: np.ndarray, reach: float, penalty: float,
                base: int) -> tuple[np.ndarray, np.ndarray]:
    """Best common coefficients and the inverse of their curvature, every group's effect following them.

    A group's effect depends on its own cells and the common coefficients only,
    so it is found where the group lies; the driver sees a few sums over all
    groups for each step.  ``reach`` is the largest value of a term.
    """
    common, drawn = start, np.append(0.0, np.full(len(start) - 1, penalty))
    while True:
        def add(tables: Iterator[pd.DataFrame], common=common) -> Iterator[pd.DataFrame]:
            for _, _, _, curve, slopes, gradient, square in _group_effects(tables, common, penalty, base):
                left = square - slopes.T @ (slopes / curve[:, None])
                yield pd.DataFrame({"value": np.concatenate([gradient, left.ravel()])}).rename_axis("place").reset_index()

        rows = cells.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        sums = np.array([r["value"] for r in rows.orderBy("place").collect()])
        square = sums[len(start):].reshape(len(start), -1) + np.diag(drawn)
        step = np.linalg.solve(square, sums[:len(start)] - drawn * common)
        if np.abs(step).max() < SETTLED_COMMON:
            return common, np.linalg.inv(square)
        far = 2 * (abs(step[0]) + reach * np.abs(step[1:]).sum())
        common = common + step * np.log1p(far) / far


def grouped_logistic(df: DataFrame, outcome: str, terms: dict[str, str], group: str, penalty: float,
                     folder: str) -> DataFrame:
    """Effects on the log-odds of ``outcome`` of numeric ``terms`` (SQL text by name) and of every level of ``group``.

    The coefficients maximise the log-likelihood less half of ``penalty`` times
    their squares, the intercept's apart.  Returns ``term``, ``level`` (null but for
    groups), ``estimate`` and its ``se``; the smallest group has effect 0 and no
    row.  If all rows or none have the outcome, estimates are null.
    Rows are counted by group and values once, into ``folder``; each step of the
    fit reads these counts.
    """
    names = list(terms)
    values = ", ".join(f"CAST({x} AS DOUBLE)" for x in terms.values())
    rows = df.selectExpr(f"CAST({ident(group)} AS LONG) AS `group`", f"array({values}) AS x", f"{outcome} AS hit")
    counts = grouped_sql(rows, ["group", "x"], ["count(1) AS n", "count_if(hit) AS hits"])
    grouped_sql(counts, ["group"], ["collect_list(named_struct('x', x, 'n', n, 'hits', hits)) AS cells"]) \
        .write.parquet(folder)
    cells = df.sparkSession.read.parquet(folder)
    whole = cells.selectExpr("`group`", "inline(cells)").selectExpr(
        "min(`group`) AS base", "sum(n) AS n", "sum(hits) AS hits", "max(array_max(transform(x, v -> abs(v)))) AS reach").first()
    schema = "term string, level long, estimate double, se double"
    if not whole.n or whole.hits in (0, whole.n):
        common = [(name, None, None, None) for name in names]
        others = cells.where(F.col("group") != F.lit(whole.base)).selectExpr("`group`", "CAST(NULL AS DOUBLE) AS estimate",
                                                                             "CAST(NULL AS DOUBLE) AS se")
    else:
        start = np.append(np.log(whole.hits / (whole.n - whole.hits)), np.zeros(len(names)))
        base = whole.base
        found, inverse = _fit_common(cells, start, whole.reach, penalty, base)

        def effects(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for level, free, effect, curve, slopes, _, _ in _group_effects(tables, found, penalty, base):
                lean = slopes / curve[:, None]
                se = np.sqrt(1 / curve + np.einsum("gi,ij,gj->g", lean, inverse, lean))
                yield pd.DataFrame({"group": level, "estimate": effect, "se": se})[free]

        others = cells.mapInPandas(effects, "group long, estimate double, se double")
        common = [(name, None, float(found[i]), float(np.sqrt(inverse[i, i]))) for i, name in enumerate(names, 1)]
    return df.sparkSession.createDataFrame(common, schema) \
        .union(others.selectExpr(f"'{group}' AS term", "`group`", "estimate", "se"))

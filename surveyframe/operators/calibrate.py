"""Weights calibrated to known totals by repeated proportional fitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.exprs import grouped_sql, ident
from surveyframe.operators.summarize import left_join_keys
from surveyframe.operators.survey import REP, WT, Design, replicate_rows

# Relative error within which every total has to be met, and when fitting stops.
ALLOWED = 1e-9
FITTED = 1e-13
MOST_ROUNDS = 100_000


def fitted_factors(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Factors for the cells of a table, a row's times a column's, that give the sums of ``want``.

    Rows and columns are scaled in turn until both sums are met.
    """
    rows, columns = want.sum(1), want.sum(0)
    by_row, by_column = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(MOST_ROUNDS):
        with np.errstate(divide="ignore", invalid="ignore"):
            by_row = np.where(rows > 0, rows / (have @ by_column), 0)
            by_column = np.where(columns > 0, columns / (by_row @ have), 0)
        factors = by_row[:, None] * by_column
        error = np.abs((have * factors).sum(1) - rows) / np.maximum(rows, np.finfo(float).tiny)
        if error.max(initial=0) <= FITTED:
            break
    fitted = have * factors
    for sums, totals in ((fitted.sum(1), rows), (fitted.sum(0), columns)):
        if not np.allclose(sums, totals, rtol=ALLOWED, atol=0):
            raise ValueError(f"totals missed by up to {np.nanmax(np.abs(sums / totals - 1)):.1e}")
    return factors


def calibrate_replicates(df: DataFrame, design: Design, first: str, second: str, within: str,
                         name: str = "rep_weights") -> DataFrame:
    """Scale replicate weights so that each replicate has the full sample's totals by ``first`` and by ``second``.

    Within every level of ``within`` and every replicate, a unit's weight is
    multiplied by a factor of its first and one of its second variable.  A total
    that can't be met stops the job.  ``name`` holds the new weights, in
    replicate order.

    Only the weights' sums by cell are fitted, one small table for each
    replicate; the units are read to add them up and once more to scale them.
    """
    cells = [within, first, second]
    sums = grouped_sql(replicate_rows(df, design, cells), [*cells, REP], [f"sum({WT}) AS __have"])
    full = sums.where(f"{REP} = 0").select(*[F.col(c) for c in cells], F.col("__have").alias("__want"))
    tables = left_join_keys(sums.where(f"{REP} > 0"), full, cells)

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        places = [pd.factorize(table[c], use_na_sentinel=False)[0] for c in (first, second)]
        shape = tuple(int(x.max()) + 1 for x in places)
        have, want = np.zeros(shape), np.zeros(shape)
        have[*places], want[*places] = table["__have"], table["__want"]
        return table[[*cells, REP]].assign(__factor=fitted_factors(have, want)[*places])

    types = ", ".join(f"{ident(c)} {df.schema[c].dataType.simpleString()}" for c in cells)
    factors = tables.groupBy(within, REP).applyInPandas(fit, f"{types}, {REP} int, __factor double") \
        .groupBy(*cells).agg(F.transform(F.array_sort(F.collect_list(F.struct(REP, "__factor"))), lambda x: x["__factor"])
                             .alias("__factors"))
    scaled = F.zip_with(F.slice(design.weight_array(), 2, design.R), "__factors", lambda w, factor: w * factor)
    return left_join_keys(df, factors, cells).withColumn(name, scaled).drop("__factors")

"""Jobs on the household energy survey: two waves (2009, 2015), 96 replicate weights.

Interviews can be resubmitted, arriving as exact copies of a row, so every
job counts each household id once.  Estimates follow the replicate method of
:mod:`surveyframe.operators.survey` (Fay's factor 0.5): television counts and
types by wave, division and rurality, their change between waves, winter
thermostat settings, heating shares, population totals and an urban-rural
contrast that keeps the covariance of the two domains.  Intake jobs count
late interviews and negative answer codes, and the ingest job upserts clean
rows into a household table.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.exprs import clamp, grouped_sql, ident, nullify_negative, quoted, sql_string
from surveyframe.operators.clean import dedupe_copies, recode_labels, sentinel_to_null
from surveyframe.operators.reshape import pivot_longer, tidy_estimates, unpivot_values
from surveyframe.operators.summarize import weighted_means
from surveyframe.operators.survey import (
    REP,
    Design,
    domain_contrast,
    pack_replicates,
    replicate_means,
    replicate_weights_long,
    survey_mean,
    survey_proportion,
    survey_total,
    wave_difference,
)
from surveyframe.plans.common import write_result
from surveyframe.session import shared_dir
from surveyframe.sources.stored import job_table, store_table, stored_table
from surveyframe.sources.tables import HOUSEHOLD_REPLICATES, read_table, require_replicates

log = logging.getLogger(__name__)

# Census region codes of the household survey and their names.
REGION_LABELS = {1: "Northeast", 2: "Midwest", 3: "South", 4: "West"}

# Thermostat variables (negative values are answer codes) and their report names.
TEMPERATURES = {"temphome": "temp_home", "tempgone": "temp_gone", "tempnite": "temp_night"}

# Fieldwork of each wave closes at the end of its last day (UTC); later arrivals are late.
FIELDWORK_CLOSE = {
    2009: dt.datetime(2010, 4, 1, tzinfo=dt.timezone.utc),
    2015: dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc),
}

EARLIER, LATER = 2009, 2015

REPLICATE_PREFIX = "brrwt"


def household_design(units: DataFrame) -> Design:
    """Full-sample weight ``nweight``; replicates ``brrwt1..brrwt96``."""
    reps = require_replicates(units, REPLICATE_PREFIX, HOUSEHOLD_REPLICATES)
    return Design(weight="nweight", replicates=tuple(reps), fay=0.5)


def load_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "household_units")


def distinct_households(units: DataFrame, columns: list[str], with_weights: bool = True,
                        where=None) -> DataFrame:
    """One row per household id with only the needed columns (copies removed).

    Copies are exact, so a row filter ``where`` is applied before the
    de-duplication shuffle, which then moves only the rows that survive it.
    """
    rows = units.where(where) if where is not None else units
    if with_weights:
        narrow, _ = household_design(units).pack(rows, ["id", *columns])
    else:
        narrow = rows.select(*[quoted(c) for c in dict.fromkeys(["id", *columns])])
    return dedupe_copies(narrow, ["id"])


def packed_design(units: DataFrame) -> Design:
    """The household design over packed replicate weights (see :func:`distinct_households`)."""
    full = household_design(units)
    return Design(weight=full.weight, packed="rep_weights", count=full.R, fay=full.fay)


def _sample(spark: SparkSession, sf_dir: str, columns: list[str]) -> tuple[DataFrame, Design]:
    units = load_units(spark, sf_dir)
    return distinct_households(units, columns), packed_design(units)


def region_label(c: str = "regionc"):
    """Region name of a region code (null for an unlisted code)."""
    return recode_labels(c, REGION_LABELS)


# ---------------------------------------------------------------- television estimates


def tv_count_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    sample, design = _sample(spark, sf_dir, ["wave", "division", "rurality", "tv_n"])
    return survey_mean(sample, design, "tv_n", by=["wave", "division", "rurality"])


def tv_type_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    sample, design = _sample(spark, sf_dir, ["wave", "division", "rurality", "tv_type"])
    return survey_proportion(sample, design, "tv_type", by=["wave", "division", "rurality"])


def tv_count_by_wave(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted mean number of televisions by wave, division and rurality."""
    return tv_count_estimates(spark, sf_dir)


def tv_type_by_wave(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted share of each main television type (null type is a level) by wave, division, rurality."""
    return tv_type_estimates(spark, sf_dir)


def tv_type_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Television-type shares in percent, bounds clamped to 0..100 (SE kept on the 0..1 scale)."""
    est = tv_type_estimates(spark, sf_dir)
    return est.select(
        "wave", "division", "rurality", "tv_type",
        (F.col("p") * 100).alias("p"), "p_se",
        clamp(F.col("p_lwr") * 100, lo=0.0).alias("p_lwr"),
        clamp(F.col("p_upr") * 100, hi=100.0).alias("p_upr"),
    )


def tv_count_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2015 minus 2009 mean number of televisions by division and rurality (independent samples)."""
    est = tv_count_estimates(spark, sf_dir)
    return wave_difference(est, ["division", "rurality"], "wave", EARLIER, LATER, "tv_n", "tv_n_se")


def tv_count_change_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2015 minus 2009 mean number of televisions by census region, from the region's households."""
    sample, design = _sample(spark, sf_dir, ["wave", "regionc", "tv_n"])
    est = survey_mean(sample.withColumn("region", region_label()), design, "tv_n", by=["wave", "region"])
    return wave_difference(est, ["region"], "wave", EARLIER, LATER, "tv_n", "tv_n_se")


def tv_type_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in television-type shares from 2009 to 2015, in percentage points."""
    est = tv_type_estimates(spark, sf_dir)
    return wave_difference(est, ["division", "rurality", "tv_type"], "wave", EARLIER, LATER, "p", "p_se",
                           scale=100.0, names=("tv_type_diff", "se_diff", "d_lwr", "d_upr"))


def tv_count_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National mean number of televisions per wave (no other groups)."""
    sample, design = _sample(spark, sf_dir, ["wave", "tv_n"])
    est = survey_mean(sample, design, "tv_n", by=["wave"], count_name="households")
    return est.select("wave", "households", "tv_n", "tv_n_se", "tv_n_lwr", "tv_n_upr")


def replicate_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean televisions per wave and division for the full sample (0) and each replicate (1..96)."""
    sample, design = _sample(spark, sf_dir, ["wave", "division", "tv_n"])
    reps = replicate_means(sample, design, ["tv_n"], by=["wave", "division"])
    return reps.select("wave", "division", F.col(REP).cast("int").alias("replicate"), "tv_n")


def rurality_contrast_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    sample, design = _sample(spark, sf_dir, ["wave", "division", "rurality", "tv_n"])
    est = domain_contrast(sample, design, "tv_n", "rurality", "Urban", "Rural", by=["wave", "division"],
                          names=("urban", "rural", "diff"))
    return est.select("wave", "division", *[f"{d}{s}" for d in ("urban", "rural", "diff") for s in ("", "_lwr", "_upr")])


def rurality_contrast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Urban and rural mean televisions and their difference within each wave and division."""
    return rurality_contrast_estimates(spark, sf_dir)


def rurality_estimates_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The urban, rural and difference estimates as one row per wave, division and domain."""
    return tidy_estimates(rurality_contrast_estimates(spark, sf_dir), ["wave", "division"], ["urban", "rural", "diff"])


# ---------------------------------------------------------------- temperatures and heating


def _heated_2015(spark: SparkSession, sf_dir: str, with_weights: bool) -> tuple[DataFrame, Design]:
    units = load_units(spark, sf_dir)
    heated = (F.col("wave") == LATER) & (F.col("heathome") == 1)
    kept = distinct_households(units, ["wave", "heathome", "regionc", "nweight", *TEMPERATURES],
                               with_weights=with_weights, where=heated).withColumn("region", region_label())
    return sentinel_to_null(kept, list(TEMPERATURES)), packed_design(units)


def temperature_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted mean winter thermostat settings by region, heated homes of 2015."""
    kept, _ = _heated_2015(spark, sf_dir, with_weights=False)
    kept = kept.select("region", "nweight", *[F.col(c).alias(n) for c, n in TEMPERATURES.items()])
    return weighted_means(kept, list(TEMPERATURES.values()), "nweight", by=["region"])


def temperature_means_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The thermostat means as one row per region and variable (nulls kept)."""
    wide = temperature_means(spark, sf_dir)
    return pivot_longer(wide, ["region"], list(TEMPERATURES.values()), "variable", "mean")


def temperature_means_se(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Thermostat means with replicate SE and intervals for all three variables from one scan."""
    kept, design = _heated_2015(spark, sf_dir, with_weights=True)
    kept = kept.withColumnsRenamed(TEMPERATURES)
    est = survey_mean(kept, design, list(TEMPERATURES.values()), by=["region"])
    parts = ", ".join(
        f"named_struct('variable', {sql_string(n)}, 'estimate', {ident(n)}, 'se', {ident(n + '_se')}, "
        f"'lwr', {ident(n + '_lwr')}, 'upr', {ident(n + '_upr')})"
        for n in TEMPERATURES.values()
    )
    return est.selectExpr("region", f"inline(array({parts}))")


def heating_share_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted share of heated homes by wave and region (the mean of a true/false value)."""
    sample, design = _sample(spark, sf_dir, ["wave", "regionc", "heathome"])
    sample = sample.withColumns({"region": region_label(), "heated": F.expr("heathome = 1")})
    est = survey_mean(sample, design, "heated", by=["wave", "region"])
    return est.selectExpr("wave", "region", "heated", "heated_se AS se", "heated_lwr AS lwr", "heated_upr AS upr")


def heating_share_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in the weighted share of heated homes from 2009 to 2015 by region, in percentage points.

    The two waves are independent samples, so the SE of the change is the
    root sum of the two waves' squared SEs.
    """
    est = heating_share_by_region(spark, sf_dir)
    return wave_difference(est, ["region"], "wave", EARLIER, LATER, "heated", "se", scale=100.0)


def household_population_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated number of households (Σ nweight) by wave and division, with replicate SE."""
    sample, design = _sample(spark, sf_dir, ["wave", "division"])
    est = survey_total(sample, design, by=["wave", "division"], name="households", count_name="sample")
    return est.select("wave", "division", "sample", "households", F.col("households_se").alias("se"),
                      F.col("households_lwr").alias("lwr"), F.col("households_upr").alias("upr"))


# ---------------------------------------------------------------- intake monitoring


def household_sentinel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Households with negative thermostat codes, by wave, heating status and variable."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", "heathome", *TEMPERATURES], with_weights=False)
    counts = grouped_sql(sample, ["wave", "heathome"],
                         ["count(1) AS households", *[f"count_if({c} < 0) AS neg_{c}" for c in TEMPERATURES]])
    parts = ", ".join(f"named_struct('variable', {sql_string(c)}, 'negative', neg_{c})" for c in TEMPERATURES)
    return counts.selectExpr("wave", "heathome", f"inline(array({parts}))", "households").selectExpr(
        "wave", "heathome", "variable", "households", "negative"
    )


def late_interviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interviews received before and after each wave's fieldwork close."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave", "received_at"], with_weights=False)
    close = recode_labels("wave", FIELDWORK_CLOSE)
    return sample.groupBy("wave").agg(
        F.count_if(F.col("received_at") < close).alias("on_time"),
        F.count_if(F.col("received_at") >= close).alias("late"),
    )


def household_nonresponse_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How households that answered after fieldwork closed differ from those on time, by wave.

    Late answers stand in for households that never answered: a difference in
    their televisions or in the share of heated homes is the bias to expect
    where such households are missing.  Both groups belong to one sample, so the
    standard error keeps their covariance.  A wave without late answers has no
    difference.
    """
    sample, design = _sample(spark, sf_dir, ["wave", "received_at", "tv_n", "heathome"])
    late = F.col("received_at") >= recode_labels("wave", FIELDWORK_CLOSE)
    timed = sample.withColumn("answered", F.when(late, "late").when(~late, "on time"))
    rows = unpivot_values(timed, ["wave", "answered", *design.columns()],
                          {"televisions": "tv_n", "heated": "CAST(heathome = 1 AS DOUBLE)"}, "variable", "value")
    est = domain_contrast(rows, design, "value", "answered", "late", "on time", by=["wave", "variable"],
                          names=("late", "on_time", "diff"))
    return est.select("wave", "variable", "on_time", "late", "diff", F.col("diff_se").alias("se"),
                      F.col("diff_lwr").alias("lwr"), F.col("diff_upr").alias("upr"))


# ---------------------------------------------------------------- ingest and long weights

INGEST_COLUMNS = ["id", "wave", "received_at", "regionc", "division", "rurality", "heathome", "temphome",
                  "tempgone", "tempnite", "tv_n", "tv_type", "nweight", "rep_weights"]


def clean_households(units: DataFrame) -> DataFrame:
    """One row per id; negative thermostat codes become null; replicate weights packed."""
    design = household_design(units)
    rows = units.select(
        "id", "wave", "received_at", "regionc", "division", "rurality", "heathome",
        *[nullify_negative(c).alias(c) for c in TEMPERATURES],
        "tv_n", "tv_type", "nweight", pack_replicates(design, "rep_weights"),
    )
    return dedupe_copies(rows, ["id"])


def upsert_households(spark: SparkSession, delivery: DataFrame, table: str) -> DataFrame:
    """Merge a cleaned delivery into the household table by id; a repeat adds no rows.

    The table then holds the delivery's rows and the earlier ones whose id the
    delivery lacks: one full outer join that prefers the delivery's row, so each
    side is read once.
    """
    old, merged = stored_table(spark, table), delivery
    if old is not None:
        payload = [c for c in delivery.columns if c != "id"]
        both = delivery.select("id", F.struct(*payload).alias("__new")) \
            .join(old.select("id", F.struct(*payload).alias("__old")), "id", "full_outer")
        merged = both.select("id", F.coalesce("__new", "__old").alias("__row")).select("id", "__row.*")
    return store_table(merged, table)


def ingest_reports(spark: SparkSession, table: str) -> str:
    """Folder of the JSON reports of all deliveries to a table."""
    return f"{shared_dir(spark)}/reports/{table}"


def household_ingest(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Clean a delivery of household rows and upsert it into the household table.

    Each run adds a one-row report (input rows, distinct households and copies
    dropped), counted while the delivery is read.
    """
    table = table or job_table("household_ingest", sf_dir)
    delivered, cleaned = Observation(), Observation()
    units = read_table(spark, sf_dir, "household_units").observe(delivered, F.count(F.lit(1)).alias("rows"))
    out = upsert_households(spark, clean_households(units).observe(cleaned, F.count(F.lit(1)).alias("households")), table)
    report = delivered.get | cleaned.get
    report["copies_dropped"] = report["rows"] - report["households"]
    log.info("household ingest: %s", json.dumps(report))
    spark.createDataFrame([report]).coalesce(1).write.mode("append").json(ingest_reports(spark, table))
    return out.select(*INGEST_COLUMNS)


def household_replicate_weights_long(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Long replicate weights (id, wave, replicate, w), one row per distinct id and replicate."""
    units = load_units(spark, sf_dir)
    sample = distinct_households(units, ["wave"])
    long = replicate_weights_long(sample, ["id", "wave"], packed_design(units), replicate="replicate", weight="w")
    return write_result(spark, long, "household_replicate_weights_long", sf_dir, out)


# ---------------------------------------------------------------- DuckDB reference SQL
#
# Plain formulas: de-duplicate with SELECT DISTINCT (copies are exact),
# unpivot the 96 replicate weights (nweight as replicate 0), estimate per
# replicate and join the full-sample value back.

_Z95 = "1.959963984540054"

_HOUSEHOLDS_CTE = """
households AS (SELECT DISTINCT * FROM household_units),
long AS (
    UNPIVOT (SELECT * EXCLUDE (nweight), nweight AS brrwt0 FROM households)
    ON COLUMNS('^brrwt[0-9]+$') INTO NAME wname VALUE w
),
reps AS (SELECT * EXCLUDE (wname), CAST(substr(wname, 6) AS INTEGER) AS rep FROM long)"""


def _variance_sql(thetas: str, keys: list[str], value: str = "theta") -> str:
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM f.{k}" for k in keys) or "TRUE"
    sel = "".join(f"f.{k}, " for k in keys)
    return f"""
SELECT {sel}f.{value} AS est, sqrt(sum(power(t.{value} - f.{value}, 2)) / (96 * 0.25)) AS se
FROM ({thetas}) AS f JOIN ({thetas}) AS t ON {on} AND f.rep = 0 AND t.rep > 0
GROUP BY ALL"""


_TV_MEAN_THETAS = """
SELECT wave, division, rurality, rep,
       CASE WHEN count(*) FILTER (WHERE tv_n IS NULL) = 0 THEN sum(tv_n * w) / nullif(sum(w), 0) END AS theta
FROM reps GROUP BY ALL"""

# Weighted mean televisions by wave, division and rurality.
TV_MEAN_BY_WAVE_SQL = f"""
WITH {_HOUSEHOLDS_CTE}
SELECT wave, division, rurality, est AS tv_n, se AS tv_n_se,
       est - {_Z95} * se AS tv_n_lwr, est + {_Z95} * se AS tv_n_upr
FROM ({_variance_sql(_TV_MEAN_THETAS, ["wave", "division", "rurality"])})
"""

_TV_TYPE_THETAS = """
SELECT wave, division, rurality, tv_type, rep,
       sum(w) / nullif(sum(sum(w)) OVER (PARTITION BY wave, division, rurality, rep), 0) AS theta
FROM reps GROUP BY wave, division, rurality, tv_type, rep"""

# Weighted shares of television types by wave, division and rurality.
TV_TYPE_SHARES_SQL = f"""
WITH {_HOUSEHOLDS_CTE}
SELECT wave, division, rurality, tv_type, est AS p, se AS p_se, est - {_Z95} * se AS p_lwr, est + {_Z95} * se AS p_upr
FROM ({_variance_sql(_TV_TYPE_THETAS, ["wave", "division", "rurality", "tv_type"])})
"""

# Television-type shares in percent with clamped bounds.
TV_TYPE_PERCENT_SQL = f"""
SELECT wave, division, rurality, tv_type, 100 * p AS p, p_se,
       greatest(100 * p_lwr, 0.0) AS p_lwr, least(100 * p_upr, 100.0) AS p_upr
FROM ({TV_TYPE_SHARES_SQL})
"""

# 2015 minus 2009 mean televisions by division and rurality.
TV_MEAN_CHANGE_SQL = f"""
WITH est AS ({TV_MEAN_BY_WAVE_SQL}),
groups AS (SELECT DISTINCT division, rurality FROM est),
d AS (
    SELECT g.division, g.rurality, l.tv_n - e.tv_n AS diff, sqrt(l.tv_n_se ^ 2 + e.tv_n_se ^ 2) AS se
    FROM groups g
    LEFT JOIN est l ON l.wave = 2015 AND l.division IS NOT DISTINCT FROM g.division
                   AND l.rurality IS NOT DISTINCT FROM g.rurality
    LEFT JOIN est e ON e.wave = 2009 AND e.division IS NOT DISTINCT FROM g.division
                   AND e.rurality IS NOT DISTINCT FROM g.rurality
)
SELECT division, rurality, diff, se, diff - {_Z95} * se AS lwr, diff + {_Z95} * se AS upr FROM d
"""

# Change of television-type shares from 2009 to 2015 in percentage points.
TV_TYPE_CHANGE_SQL = f"""
WITH est AS ({TV_TYPE_SHARES_SQL}),
groups AS (SELECT DISTINCT division, rurality, tv_type FROM est),
d AS (
    SELECT g.division, g.rurality, g.tv_type, 100 * (l.p - e.p) AS tv_type_diff,
           100 * sqrt(l.p_se ^ 2 + e.p_se ^ 2) AS se_diff
    FROM groups g
    LEFT JOIN est l ON l.wave = 2015 AND l.division IS NOT DISTINCT FROM g.division
                   AND l.rurality IS NOT DISTINCT FROM g.rurality AND l.tv_type IS NOT DISTINCT FROM g.tv_type
    LEFT JOIN est e ON e.wave = 2009 AND e.division IS NOT DISTINCT FROM g.division
                   AND e.rurality IS NOT DISTINCT FROM g.rurality AND e.tv_type IS NOT DISTINCT FROM g.tv_type
)
SELECT division, rurality, tv_type, tv_type_diff, se_diff,
       tv_type_diff - {_Z95} * se_diff AS d_lwr, tv_type_diff + {_Z95} * se_diff AS d_upr
FROM d
"""

_TV_OVERALL_THETAS = """
SELECT wave, rep, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE tv_n IS NULL) = 0 THEN sum(tv_n * w) / nullif(sum(w), 0) END AS theta
FROM reps GROUP BY ALL"""

# National mean televisions per wave.
TV_MEAN_NATIONAL_SQL = f"""
WITH {_HOUSEHOLDS_CTE},
th AS ({_TV_OVERALL_THETAS}),
v AS ({_variance_sql("SELECT * FROM th", ["wave"])})
SELECT v.wave, CAST(th.n AS BIGINT) AS households, est AS tv_n, se AS tv_n_se,
       est - {_Z95} * se AS tv_n_lwr, est + {_Z95} * se AS tv_n_upr
FROM v JOIN th ON th.wave = v.wave AND th.rep = 0
"""

# Mean televisions per wave and division for the full sample and each replicate.
TV_MEAN_REPLICATES_SQL = f"""
WITH {_HOUSEHOLDS_CTE}
SELECT wave, division, rep AS replicate,
       CASE WHEN count(*) FILTER (WHERE tv_n IS NULL) = 0 THEN sum(tv_n * w) / nullif(sum(w), 0) END AS tv_n
FROM reps GROUP BY ALL
"""

_HEATED_2015 = """
SELECT DISTINCT id, CASE regionc WHEN 1 THEN 'Northeast' WHEN 2 THEN 'Midwest' WHEN 3 THEN 'South'
                                 WHEN 4 THEN 'West' END AS region,
       CASE WHEN temphome >= 0 THEN temphome END AS temp_home,
       CASE WHEN tempgone >= 0 THEN tempgone END AS temp_gone,
       CASE WHEN tempnite >= 0 THEN tempnite END AS temp_night,
       nweight, COLUMNS('^brrwt[0-9]+$')
FROM household_units WHERE wave = 2015 AND heathome = 1"""

# Weighted mean thermostat settings by region, heated homes of 2015.
TEMPERATURE_MEANS_SQL = f"""
SELECT region,
       CASE WHEN count(*) FILTER (WHERE temp_home IS NULL) = 0 THEN sum(temp_home * nweight) / sum(nweight) END
           AS temp_home,
       CASE WHEN count(*) FILTER (WHERE temp_gone IS NULL) = 0 THEN sum(temp_gone * nweight) / sum(nweight) END
           AS temp_gone,
       CASE WHEN count(*) FILTER (WHERE temp_night IS NULL) = 0 THEN sum(temp_night * nweight) / sum(nweight) END
           AS temp_night
FROM ({_HEATED_2015}) GROUP BY region
"""

# The thermostat means as one row per region and variable.
TEMPERATURE_MEANS_LONG_SQL = f"""
SELECT region, variable, mean
FROM (UNPIVOT ({TEMPERATURE_MEANS_SQL}) ON temp_home, temp_gone, temp_night INTO NAME variable VALUE mean)
UNION ALL
SELECT region, 'temp_home', NULL FROM ({TEMPERATURE_MEANS_SQL}) WHERE temp_home IS NULL
UNION ALL
SELECT region, 'temp_gone', NULL FROM ({TEMPERATURE_MEANS_SQL}) WHERE temp_gone IS NULL
UNION ALL
SELECT region, 'temp_night', NULL FROM ({TEMPERATURE_MEANS_SQL}) WHERE temp_night IS NULL
"""

# Thermostat means with replicate SE per region and variable.
TEMPERATURE_MEANS_SE_SQL = f"""
WITH heated AS ({_HEATED_2015}),
long AS (
    UNPIVOT (SELECT * EXCLUDE (nweight), nweight AS brrwt0 FROM heated)
    ON COLUMNS('^brrwt[0-9]+$') INTO NAME wname VALUE w
),
vals AS (
    SELECT region, CAST(substr(wname, 6) AS INTEGER) AS rep, w, 'temp_home' AS variable, temp_home AS x FROM long
    UNION ALL
    SELECT region, CAST(substr(wname, 6) AS INTEGER), w, 'temp_gone', temp_gone FROM long
    UNION ALL
    SELECT region, CAST(substr(wname, 6) AS INTEGER), w, 'temp_night', temp_night FROM long
),
th AS (
    SELECT region, variable, rep,
           CASE WHEN count(*) FILTER (WHERE x IS NULL) = 0 THEN sum(x * w) / nullif(sum(w), 0) END AS theta
    FROM vals GROUP BY ALL
)
SELECT region, variable, est AS estimate, se, est - {_Z95} * se AS lwr, est + {_Z95} * se AS upr
FROM ({_variance_sql("SELECT * FROM th", ["region", "variable"])})
"""

# Weighted share of heated homes by wave and region.
HEATED_SHARE_SQL = f"""
WITH {_HOUSEHOLDS_CTE},
th AS (
    SELECT wave, CASE regionc WHEN 1 THEN 'Northeast' WHEN 2 THEN 'Midwest' WHEN 3 THEN 'South'
                              WHEN 4 THEN 'West' END AS region, rep,
           CASE WHEN count(*) FILTER (WHERE heathome IS NULL) = 0
                THEN sum(CASE WHEN heathome = 1 THEN w ELSE 0 END) / nullif(sum(w), 0) END AS theta
    FROM reps GROUP BY ALL
)
SELECT wave, region, est AS heated, se, est - {_Z95} * se AS lwr, est + {_Z95} * se AS upr
FROM ({_variance_sql("SELECT * FROM th", ["wave", "region"])})
"""

# Change of the heated share from 2009 to 2015 by region, in percentage points.
HEATED_SHARE_CHANGE_SQL = f"""
WITH est AS ({HEATED_SHARE_SQL}),
regions AS (SELECT DISTINCT region FROM est),
d AS (
    SELECT g.region, 100 * (l.heated - e.heated) AS diff, 100 * sqrt(l.se ^ 2 + e.se ^ 2) AS se
    FROM regions g
    LEFT JOIN est l ON l.wave = 2015 AND l.region IS NOT DISTINCT FROM g.region
    LEFT JOIN est e ON e.wave = 2009 AND e.region IS NOT DISTINCT FROM g.region
)
SELECT region, diff, se, diff - {_Z95} * se AS lwr, diff + {_Z95} * se AS upr FROM d
"""

# Estimated households (Σ nweight) by wave and division.
HOUSEHOLD_TOTALS_SQL = f"""
WITH {_HOUSEHOLDS_CTE},
th AS (SELECT wave, division, rep, count(*) AS n, sum(w) AS theta FROM reps GROUP BY ALL),
v AS ({_variance_sql("SELECT * EXCLUDE (n) FROM th", ["wave", "division"])})
SELECT v.wave, v.division, CAST(th.n AS BIGINT) AS sample, est AS households, se,
       est - {_Z95} * se AS lwr, est + {_Z95} * se AS upr
FROM v JOIN th ON th.wave = v.wave AND th.division IS NOT DISTINCT FROM v.division AND th.rep = 0
"""

_DOMAIN_THETAS = """
SELECT wave, division, rep,
       CASE WHEN count(*) FILTER (WHERE rurality = 'Urban' AND tv_n IS NULL) = 0
            THEN sum(CASE WHEN rurality = 'Urban' THEN tv_n * w END)
                 / sum(CASE WHEN rurality = 'Urban' THEN w END) END AS urban,
       CASE WHEN count(*) FILTER (WHERE rurality = 'Rural' AND tv_n IS NULL) = 0
            THEN sum(CASE WHEN rurality = 'Rural' THEN tv_n * w END)
                 / sum(CASE WHEN rurality = 'Rural' THEN w END) END AS rural
FROM reps GROUP BY ALL"""

# Urban and rural mean televisions and their difference within wave and division.
RURALITY_CONTRAST_SQL = f"""
WITH {_HOUSEHOLDS_CTE},
th AS (SELECT *, urban - rural AS diff FROM ({_DOMAIN_THETAS})),
f AS (SELECT * FROM th WHERE rep = 0),
s AS (
    SELECT f.wave, f.division,
           sqrt(sum(power(t.urban - f.urban, 2)) / 24.0) AS urban_se,
           sqrt(sum(power(t.rural - f.rural, 2)) / 24.0) AS rural_se,
           sqrt(sum(power(t.diff - f.diff, 2)) / 24.0) AS diff_se
    FROM f JOIN th t ON t.wave = f.wave AND t.division IS NOT DISTINCT FROM f.division AND t.rep > 0
    GROUP BY ALL
)
SELECT f.wave, f.division,
       f.urban, f.urban - {_Z95} * urban_se AS urban_lwr, f.urban + {_Z95} * urban_se AS urban_upr,
       f.rural, f.rural - {_Z95} * rural_se AS rural_lwr, f.rural + {_Z95} * rural_se AS rural_upr,
       f.diff, f.diff - {_Z95} * diff_se AS diff_lwr, f.diff + {_Z95} * diff_se AS diff_upr
FROM f JOIN s ON s.wave = f.wave AND s.division IS NOT DISTINCT FROM f.division
"""

# Households with negative thermostat codes by wave, heating status and variable.
SENTINEL_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT id, wave, heathome, temphome, tempgone, tempnite FROM household_units)
SELECT wave, heathome, 'temphome' AS variable, count(*) AS households, count(*) FILTER (WHERE temphome < 0) AS negative
FROM h GROUP BY ALL
UNION ALL
SELECT wave, heathome, 'tempgone', count(*), count(*) FILTER (WHERE tempgone < 0) FROM h GROUP BY ALL
UNION ALL
SELECT wave, heathome, 'tempnite', count(*), count(*) FILTER (WHERE tempnite < 0) FROM h GROUP BY ALL
"""

# Interviews received before and after each wave's fieldwork close.
LATE_INTERVIEWS_SQL = """
WITH h AS (SELECT DISTINCT id, wave, received_at FROM household_units),
c AS (
    SELECT *, CASE wave WHEN 2009 THEN TIMESTAMPTZ '2010-04-01 00:00:00+00'
                        WHEN 2015 THEN TIMESTAMPTZ '2016-05-01 00:00:00+00' END AS close FROM h
)
SELECT wave, count(*) FILTER (WHERE received_at < close) AS on_time,
       count(*) FILTER (WHERE received_at >= close) AS late
FROM c GROUP BY wave
"""

# Households and weighted mean televisions per wave and division (the stream's final result).
DIVISION_MEANS_SQL = """
SELECT wave, division, count(*) AS households,
       CASE WHEN count(*) FILTER (WHERE tv_n IS NULL) = 0 THEN sum(tv_n * nweight) / sum(nweight) END AS tv_n
FROM (SELECT DISTINCT id, wave, division, tv_n, nweight FROM household_units)
GROUP BY ALL
"""

# Distinct interviews per wave and UTC day of receipt (the stream's final result).
DAILY_INTAKE_SQL = """
SELECT wave, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS received
FROM (SELECT DISTINCT id, wave, received_at FROM household_units)
GROUP BY ALL
"""

# Long replicate weights per distinct household.
HOUSEHOLD_WEIGHTS_LONG_SQL = """
SELECT id, wave, CAST(substr(wname, 6) AS INTEGER) AS replicate, w
FROM (UNPIVOT (SELECT DISTINCT id, wave, COLUMNS('^brrwt[0-9]+$') FROM household_units)
      ON COLUMNS('^brrwt[0-9]+$') INTO NAME wname VALUE w)
"""

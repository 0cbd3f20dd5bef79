"""Jobs on weekly operating hours: quantiles, filled gaps, peers and contrasts between activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.exprs import int_code
from surveyframe.operators.clean import apply_codebook, recode_position
from surveyframe.operators.donors import nearest_donors
from surveyframe.operators.quantiles import survey_quantiles
from surveyframe.operators.regression import effects_regression
from surveyframe.operators.summarize import left_join_keys, weighted_share
from surveyframe.operators.survey import REP, replicate_means, replicate_variance
from surveyframe.plans.building import SAMPLE_COLUMNS, building_design, kept_buildings, load_codebook, load_units
from surveyframe.plans.common import write_result

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Bands of floor area in square feet, each with the largest area in it.
SIZE_BANDS = {
    "up to 5,000": 5_000,
    "5,001 to 10,000": 10_000,
    "10,001 to 25,000": 25_000,
    "25,001 to 50,000": 50_000,
    "50,001 to 100,000": 100_000,
    "100,001 to 200,000": 200_000,
    "200,001 to 500,000": 500_000,
    "over 500,000": None,
}

# A building reports its hours if they are there and not imputed.
REPORTED = "zwkhrs = 0 AND wkhrs IS NOT NULL"


def building_weighted_hours_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted quartiles of reported weekly hours for each activity code, with replicate standard errors."""
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, ["pba", "wkhrs", "zwkhrs"])
    kept = narrow.where(REPORTED).withColumn("pba", int_code("pba")).where("pba IS NOT NULL")
    found = survey_quantiles(kept, design, "wkhrs", QUARTILES, by=["pba"])
    return found.select("pba", "n", *[c for q in QUARTILES for c in (q, f"{q}_se")])


def building_hours_by_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted median weekly hours by activity code and floor-area band, and the band's share of all floor area.

    All buildings count for the share, which adds up to 1 over all rows, and
    those that report their hours for the median; a group without any has null
    there.
    """
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, ["pba", "sqft", "wkhrs", "zwkhrs"])
    band = sum(F.when(F.col("sqft") > top, 1).otherwise(0) for top in SIZE_BANDS.values() if top) + 1
    coded = narrow.withColumns({"pba": int_code("pba"), "band": F.when(F.col("sqft").isNotNull(), band)})
    groups = ["pba", "band"]
    medians = survey_quantiles(coded.where(REPORTED), design, "wkhrs", {"median_hours": 0.5}, groups, "reporting")
    floor = weighted_share(coded, ["pba"], "band", design.weight, within=[], name="floor_share", size="sqft")
    return left_join_keys(floor, medians, groups).select(
        "pba", "band", recode_position("band", list(SIZE_BANDS)).alias("size"),
        F.coalesce("reporting", F.lit(0)).alias("reporting"), "median_hours", F.col("median_hours_se").alias("se"),
        "floor_share")


def building_hours_imputation(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Weekly hours of every building, taken from the reporting building of its activity with the nearest floor area."""
    units = load_units(spark, sf_dir).select("pubid", "pba", "sqft", "wkhrs", "zwkhrs")
    filled = nearest_donors(units, "pubid", int_code("pba"), "sqft", F.when(F.expr(REPORTED), F.col("wkhrs")))
    return write_result(spark, filled.withColumnRenamed("value", "hours"), "building_hours_imputation", sf_dir, out)


def building_peer_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every building's hours beside the weighted mean of the reporting buildings of its division and activity."""
    units = load_units(spark, sf_dir).select("pubid", "cendiv", int_code("pba").alias("activity"), "wkhrs", "zwkhrs",
                                             "finalwt")
    counted = F.expr(REPORTED)
    peers = units.groupBy("cendiv", "activity").agg(
        F.count_if(counted).alias("peers"),
        F.try_divide(F.sum(F.when(counted, F.col("wkhrs") * F.col("finalwt"))),
                     F.sum(F.when(counted, F.col("finalwt")))).alias("peer_hours"))
    return left_join_keys(units, peers, ["cendiv", "activity"]) \
        .select("pubid", "cendiv", "activity", "wkhrs", "peers", "peer_hours",
                (F.col("wkhrs") - F.col("peer_hours")).alias("gap"))


def activity_contrasts(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Difference in the share of the week in use between every two activities of a division.

    The difference is taken within each replicate, so its standard error keeps
    the covariance of the two activities.  Only the means are paired: a division
    has one short list of them for each replicate.
    """
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, SAMPLE_COLUMNS)
    means = replicate_means(kept_buildings(narrow), design, ["share_of_week"], by=["cendiv", "pba_code"])
    pairs = F.flatten(F.transform("means", lambda a, i: F.transform(
        F.slice("means", i + 2, F.size("means")),
        lambda b: F.struct(a["pba_code"].alias("a"), b["pba_code"].alias("b"),
                           (a["share_of_week"] - b["share_of_week"]).alias("diff")))))
    differences = means.groupBy("cendiv", REP) \
        .agg(F.array_sort(F.collect_list(F.struct("pba_code", "share_of_week"))).alias("means")) \
        .select("cendiv", REP, F.inline(pairs))
    labels = {"division": ("CENDIV", "cendiv"), "activity_a": ("PBA", "a"), "activity_b": ("PBA", "b")}
    found = apply_codebook(replicate_variance(differences, ["cendiv", "a", "b"], ["diff"], design, ("_se", "_lwr", "_upr")),
                           load_codebook(spark, sf_dir), labels)
    return write_result(spark, found.selectExpr("division", "activity_a", "activity_b", "diff", "diff_se AS se",
                                                "diff_lwr AS lwr", "diff_upr AS upr"), "activity_contrasts", sf_dir, out)


def usage_share_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Separate effects of division, activity and floor area on the share of the week in use, from one regression."""
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, SAMPLE_COLUMNS)
    kept = kept_buildings(narrow).where("sqft > 0 AND wkhrs IS NOT NULL").selectExpr(
        "cendiv AS division", "pba_code AS activity", "log10(sqft) AS log10_sqft", "share_of_week", *design.columns())
    thetas = effects_regression(kept, design, "share_of_week", "log10_sqft", ["division", "activity"])
    found = replicate_variance(thetas, ["term", "code"], ["estimate"], design, ("_se", "_lwr", "_upr"))
    labels = {f"{term}_label": (variable, F.expr(f"CASE WHEN term = '{term}' THEN code END"))
              for term, variable in (("division", "CENDIV"), ("activity", "PBA"))}
    return apply_codebook(found, load_codebook(spark, sf_dir), labels).selectExpr(
        "term", "code", "coalesce(division_label, activity_label) AS level", "estimate", "estimate_se AS se",
        "estimate_lwr AS lwr", "estimate_upr AS upr")

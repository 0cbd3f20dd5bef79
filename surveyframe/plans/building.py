"""Jobs on the commercial building survey: how much of the week buildings are in use.

The flagship report estimates, for each census division and building
activity, the weighted mean share of the 168-hour week that buildings are
open, with replicate-weight standard errors (197 replicates, Fay's factor
0.5) and normal 95% intervals.  Companion jobs weight by floor area, estimate
the shares of weekly-hours categories, lay the results out as presentation
grids and plot tables, and prepare the inputs: codebook parsing and labels,
ingest with quarantine, long replicate weights, text export and a build-once
clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.functions.exprs import (
    INT_CODE_SQL,
    decimal_number,
    format_interval,
    grouped_sql,
    int_code,
    quoted,
    strip_ws,
)
from surveyframe.operators.clean import apply_codebook, drop_imputed, parse_codebook
from surveyframe.operators.reshape import estimate_table, interval_series, pivot_wider
from surveyframe.operators.survey import (
    REP,
    WT,
    Design,
    clamp_interval,
    pack_replicates,
    replicate_rows,
    replicate_variance,
    regroup_sums,
    replicate_weights_long,
    survey_mean,
    survey_proportion,
)
from surveyframe.operators.summarize import missing_counts, weighted_share
from surveyframe.plans.common import fresh_path, snake_name, write_result
from surveyframe.sources.files import (
    extract_columns,
    extract_columns_long,
    scan_delimited,
    sink_delimited,
)
from surveyframe.sources.stored import job_table, materialize_once, new_folder, show_folder
from surveyframe.sources.tables import BUILDING_REPLICATES, BUILDING_UNITS, read_table, require_replicates

# Building activity codes (PBA) studied by the usage report: offices, labs,
# food retail, clinics, lodging and four kinds of retail and service.
USAGE_ACTIVITIES = (2, 4, 6, 8, 18, 23, 24, 25, 26)

HOURS_PER_WEEK = 168.0

# Weekly-hours category codes and the grid column that shows each; -1 stands for a building without a category.
HOURS_CATEGORY_COLUMNS = {
    1: "under_40",
    2: "from_40_to_48",
    3: "from_49_to_60",
    4: "from_61_to_84",
    5: "from_85_to_167",
    6: "never_closes",
    9: "answer_withheld",
    -1: "no_category",
}

RESULT_COLUMNS = ["division", "activity", "estimate", "se", "lwr", "upr"]


# ---------------------------------------------------------------- inputs


def building_design(units: DataFrame) -> Design:
    """Full-sample weight ``finalwt``; replicates ``finalwt1..finalwt197`` (all required)."""
    reps = require_replicates(units, "finalwt", BUILDING_REPLICATES)
    return Design(weight="finalwt", replicates=tuple(reps), fay=0.5)


def load_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "building_units")


def load_codebook(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_codebook(read_table(spark, sf_dir, "building_codebook"))


def label_buildings(units: DataFrame, parsed: DataFrame, hours_category: bool = False) -> DataFrame:
    """Add division and activity labels (and the hours-category label) from the codebook."""
    cols = {
        "division": ("CENDIV", quoted("cendiv")),
        "activity": ("PBA", decimal_number(strip_ws("pba"))),
    }
    if hours_category:
        cols["hours_category"] = ("WKHRSC", quoted("wkhrsc"))
    return apply_codebook(units, parsed, cols)


def kept_buildings(units: DataFrame, flags=("zwkhrs", "zsqft"), activities=USAGE_ACTIVITIES) -> DataFrame:
    """Reported (not imputed) rows of the studied activities, with ``pba_code`` and ``share_of_week``.

    A null flag or code fails the comparison and drops the row; the flag
    tests are plain comparisons so that Spark pushes them into the scan.
    """
    studied = f"{INT_CODE_SQL.format(x='pba')} IN ({', '.join(str(a) for a in activities)})"
    return drop_imputed(units, flags, drop_flags=False).where(studied).selectExpr(
        "*", f"{INT_CODE_SQL.format(x='pba')} AS pba_code", f"wkhrs / {HOURS_PER_WEEK!r} AS share_of_week"
    )


SAMPLE_COLUMNS = ["pubid", "cendiv", "pba", "sqft", "wkhrs", "wkhrsc", "zsqft", "zwkhrs", "zwkhrsc"]


def _usage_sample(spark: SparkSession, sf_dir: str, flags=("zwkhrs", "zsqft"), hours_category=False):
    """Kept, labelled buildings with packed replicate weights, and their design."""
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, SAMPLE_COLUMNS)
    kept = kept_buildings(narrow, flags=flags)
    return label_buildings(kept, load_codebook(spark, sf_dir), hours_category=hours_category), design


def _coded_sample(spark: SparkSession, sf_dir: str, flags=("zwkhrs", "zsqft")):
    """Kept buildings keyed by integer codes (labels are attached after aggregation)."""
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, SAMPLE_COLUMNS)
    return kept_buildings(narrow, flags=flags), design


def _labeller(spark: SparkSession, sf_dir: str, hours_category: bool = False):
    """Attach codebook labels to per-code replicate sums (a few rows per code and replicate)."""
    parsed = load_codebook(spark, sf_dir)
    cols = {"division": ("CENDIV", "cendiv"), "activity": ("PBA", "pba_code")}
    if hours_category:
        cols["hours_category"] = ("WKHRSC", "wkhrsc")
    return lambda sums: apply_codebook(sums, parsed, cols)


# ---------------------------------------------------------------- estimates (lazy)
#
# The big aggregation runs on integer codes (cheap hashing, no per-row label
# join); labels are joined onto the small per-code replicate sums, which are
# then added up per label.  Sums are additive, so this is exact.


def usage_estimates(spark: SparkSession, sf_dir: str, sized: bool = False) -> DataFrame:
    """Weighted mean share of the week in use by division and activity (optionally per square foot)."""
    sample, design = _coded_sample(spark, sf_dir)
    est = survey_mean(sample, design, "share_of_week", by=["cendiv", "pba_code"], size="sqft" if sized else None,
                      relabel=_labeller(spark, sf_dir), label_by=["division", "activity"])
    return est.selectExpr("division", "activity", "share_of_week AS estimate", "share_of_week_se AS se",
                          "share_of_week_lwr AS lwr", "share_of_week_upr AS upr")


def category_estimates(spark: SparkSession, sf_dir: str, sized: bool = False) -> DataFrame:
    """Shares of weekly-hours categories within division and activity, bounds clamped to [0, 1]."""
    sample, design = _coded_sample(spark, sf_dir, flags=("zwkhrs", "zwkhrsc"))
    est = survey_proportion(sample, design, "wkhrsc", by=["cendiv", "pba_code"], size="sqft" if sized else None,
                            name="share", relabel=_labeller(spark, sf_dir, hours_category=True),
                            label_by=["division", "activity"], label_level="hours_category")
    est = clamp_interval(est, "share_lwr", "share_upr", 0.0, 1.0)
    return est.selectExpr("division", "activity", "hours_category", "share", "share_se AS se",
                          "share_lwr AS lwr", "share_upr AS upr")


def usage_both_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-building and per-square-foot estimates from one scan and one shuffle.

    Both means share the exploded replicate rows: four sums per code group and
    replicate (Σx·w, Σw, Σx·s·w, Σs·w) give both series at once.
    """
    sample, design = _coded_sample(spark, sf_dir)
    rows = replicate_rows(sample, design, ["cendiv", "pba_code", "share_of_week", "sqft"])
    w = WT
    sums = grouped_sql(rows, ["cendiv", "pba_code", REP], [
        f"sum(share_of_week * {w}) AS __nb", f"sum({w}) AS __db",
        f"sum(share_of_week * sqft * {w}) AS __ns", f"sum(sqft * {w}) AS __ds",
        f"count_if(share_of_week IS NULL OR {w} IS NULL) AS __nul",
    ])
    sums = regroup_sums(_labeller(spark, sf_dir)(sums), ["division", "activity"])
    reps = sums.selectExpr("division", "activity", REP,
                           "CASE WHEN __nul = 0 THEN try_divide(__nb, __db) END AS building",
                           "CASE WHEN __nul = 0 THEN try_divide(__ns, __ds) END AS sqft")
    est = replicate_variance(reps, ["division", "activity"], ["building", "sqft"], design)
    parts = ", ".join(f"named_struct('series', '{tag}', 'estimate', {tag}, 'lwr', {tag}_lwr, 'upr', {tag}_upr)"
                      for tag in ("building", "sqft"))
    return est.selectExpr("division", "activity", f"inline(array({parts}))")


# ---------------------------------------------------------------- registered jobs


def usage_share_report(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: mean share of the week in use by division and activity, written as a table."""
    return write_result(spark, usage_estimates(spark, sf_dir), "usage_share_report", sf_dir, out)


def usage_share_sized_report(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Floor-area weighted share of the week in use, written as a table."""
    return write_result(spark, usage_estimates(spark, sf_dir, sized=True), "usage_share_sized_report", sf_dir, out)


def category_share_report(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Weighted shares of weekly-hours categories, written as a table."""
    return write_result(spark, category_estimates(spark, sf_dir), "category_share_report", sf_dir, out)


def category_share_sized_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Floor-area shares of weekly-hours categories."""
    return category_estimates(spark, sf_dir, sized=True)


def usage_share_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship mean with no groups: one estimate over all kept buildings."""
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, SAMPLE_COLUMNS)
    est = survey_mean(kept_buildings(narrow), design, "share_of_week", count_name="buildings")
    return est.select(
        "buildings",
        F.col("share_of_week").alias("estimate"), F.col("share_of_week_se").alias("se"),
        F.col("share_of_week_lwr").alias("lwr"), F.col("share_of_week_upr").alias("upr"),
    )


def _division_columns(spark: SparkSession, sf_dir: str) -> tuple[list[str], list[str]]:
    """Division labels from the codebook (a handful of rows) and their grid column names."""
    rows = (
        load_codebook(spark, sf_dir)
        .where(F.upper("variable") == "CENDIV")
        .select("label", "ordinal").orderBy("ordinal").collect()
    )
    labels = [r["label"] for r in rows]
    return labels, [snake_name(x) for x in labels]


def _usage_grid(spark: SparkSession, sf_dir: str, sized: bool) -> DataFrame:
    labels, names = _division_columns(spark, sf_dir)
    return estimate_table(usage_estimates(spark, sf_dir, sized=sized), ["activity"], "division", labels, names)


def usage_estimate_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per activity, one 'estimate (lower, upper)' cell per division."""
    return _usage_grid(spark, sf_dir, sized=False)


def usage_sized_estimate_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-square-foot grid: one row per activity, one cell per division."""
    return _usage_grid(spark, sf_dir, sized=True)


def _category_grid(spark: SparkSession, sf_dir: str, size: str | None = None) -> DataFrame:
    sample, design = _coded_sample(spark, sf_dir, flags=("zwkhrs", "zwkhrsc"))
    listed = ", ".join(str(code) for code in HOURS_CATEGORY_COLUMNS if code > 0)
    coded = sample.withColumn("hours_code", F.expr(f"CASE WHEN wkhrsc IN ({listed}) THEN wkhrsc ELSE -1 END"))
    est = survey_proportion(coded, design, "hours_code", by=["cendiv", "pba_code"], size=size, name="share",
                            relabel=_labeller(spark, sf_dir), label_by=["division", "activity"])
    est = clamp_interval(est, "share_lwr", "share_upr", 0.0, 1.0)
    cells = est.select("division", "activity", "hours_code",
                       format_interval("share", "share_lwr", "share_upr").alias("cell"))
    return pivot_wider(cells, ["division", "activity"], "hours_code", "cell", list(HOURS_CATEGORY_COLUMNS),
                       list(HOURS_CATEGORY_COLUMNS.values()))


def category_share_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per division and activity, one 'share (lower, upper)' cell per hours category.

    Withheld answers and buildings without a category have cells of their own,
    so a row's cells hold all of its shares.
    """
    return _category_grid(spark, sf_dir)


def category_share_sized_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same grid for shares of floor area."""
    return _category_grid(spark, sf_dir, size="sqft")


def weekly_hours_report(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Mean weekly hours by division and activity, per building and per square foot, written as a table.

    A grid with one 'estimate (lower, upper)' cell per division is written beside it.
    """
    sample, design = _coded_sample(spark, sf_dir, flags=("zwkhrs", "zwkhrsc"))
    parts = {basis: survey_mean(sample, design, "wkhrs", by=["cendiv", "pba_code"], size=size,
                                relabel=_labeller(spark, sf_dir), label_by=["division", "activity"])
             .withColumnsRenamed({"wkhrs": "estimate", "wkhrs_se": "se", "wkhrs_lwr": "lwr", "wkhrs_upr": "upr"})
             for basis, size in (("building", None), ("sqft", "sqft"))}
    both = interval_series(parts, RESULT_COLUMNS, series="basis").select("division", "activity", "basis", *RESULT_COLUMNS[2:])
    report = write_result(spark, both, "weekly_hours_report", sf_dir, out)
    labels, names = _division_columns(spark, sf_dir)
    write_result(spark, estimate_table(report, ["basis", "activity"], "division", labels, names, digits=1),
                 "weekly_hours_grid", sf_dir, out and f"{out}_grid")
    return report


def usage_interval_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows behind the interval plots: both series stacked, faceted by division."""
    return usage_both_series(spark, sf_dir)


def category_interval_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows behind the interval plots of hours categories: shares of buildings and of floor area, stacked.

    Both series come from one pass.  ``hours_order`` ranks the hours codes that
    occur among the kept buildings and is the same in every group and series.
    """
    sample, design = _coded_sample(spark, sf_dir, flags=("zwkhrs", "zwkhrsc"))
    rows = replicate_rows(sample, design, ["cendiv", "pba_code", "wkhrsc", "sqft"])
    sums = grouped_sql(rows, ["cendiv", "pba_code", "wkhrsc", REP], [
        f"sum({WT}) AS __building", f"sum(sqft * {WT}) AS __sqft", f"count_if({WT} IS NULL) AS __nul"])
    found = sums.where(f"{REP} = 0 AND wkhrsc IS NOT NULL").select("wkhrsc").distinct() \
        .withColumn("hours_order", F.row_number().over(Window.orderBy("wkhrsc")))  # a few codes, not the rows
    labelled = _labeller(spark, sf_dir, hours_category=True)(sums.join(found, "wkhrsc", "left")) \
        .withColumn("hours_order", F.expr("CASE WHEN hours_category IS NOT NULL THEN hours_order END"))
    level = ["division", "activity", "hours_category", "hours_order"]
    sums = regroup_sums(labelled, level)
    group = f"OVER (PARTITION BY division, activity, {REP})"
    shares = sums.selectExpr(*level, REP, *[
        f"CASE WHEN sum(__nul) {group} = 0 THEN try_divide(__{x}, sum(__{x}) {group}) END AS {x}" for x in ("building", "sqft")])
    est = replicate_variance(shares, level, ["building", "sqft"], design)
    parts = ", ".join(f"named_struct('series', '{x}', 'share', {x}, 'lwr', {x}_lwr, 'upr', {x}_upr)" for x in ("building", "sqft"))
    stacked = clamp_interval(est.selectExpr(*level, f"inline(array({parts}))"), "lwr", "upr", 0.0, 1.0)
    return stacked.select("division", "activity", "series", "hours_category", "hours_order", "share", "lwr", "upr")


def activity_mix_by_division(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted count of buildings per division and activity code, and its share of the division."""
    units = load_units(spark, sf_dir)
    coded = units.select("cendiv", int_code("pba").alias("pba"), "finalwt")
    return weighted_share(coded, ["cendiv"], "pba", "finalwt").withColumnRenamed("total", "buildings")


def activity_share_by_division(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted share of buildings of each activity within each division, with replicate SE.

    Every building counts.  The activity is the codebook label of the trimmed
    integer code (null when the code is missing, not a number or unlisted);
    shares of a division sum to 1, bounds are clamped to [0, 1].
    """
    units = load_units(spark, sf_dir)
    narrow, design = building_design(units).pack(units, ["cendiv", "pba"])
    coded = narrow.withColumn("pba_code", int_code("pba"))
    est = survey_proportion(coded, design, "pba_code", by=["cendiv"], name="share",
                            relabel=_labeller(spark, sf_dir), label_by=["division"], label_level="activity")
    est = clamp_interval(est, "share_lwr", "share_upr", 0.0, 1.0)
    return est.select("division", "activity", "share", F.col("share_se").alias("se"),
                      F.col("share_lwr").alias("lwr"), F.col("share_upr").alias("upr"))


def building_missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count of every column of the building file, from one aggregate over one scan."""
    return missing_counts(load_units(spark, sf_dir))


def codebook_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per variable, code and label of the building codebook."""
    return load_codebook(spark, sf_dir)


def codebook_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Division, activity and hours-category labels for every building."""
    units = load_units(spark, sf_dir)
    labelled = label_buildings(units, load_codebook(spark, sf_dir), hours_category=True)
    return labelled.select("pubid", "division", "activity", "hours_category")


def building_hours_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of weekly hours per activity code (rank error ≤ n / accuracy)."""
    units = load_units(spark, sf_dir)
    rows = units.select(int_code("pba").alias("pba"), "wkhrs").where(
        F.col("pba").isNotNull() & F.col("wkhrs").isNotNull()
    )
    q = F.percentile_approx("wkhrs", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("pba").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "pba", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def building_replicate_weights_long(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Long replicate weights (pubid, replicate, weight), written as a table."""
    units = load_units(spark, sf_dir)
    long = replicate_weights_long(units, ["pubid"], building_design(units))
    return write_result(spark, long, "building_replicate_weights_long", sf_dir, out)


def clean_building_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship's cleaned, labelled rows with packed replicate weights (lazy)."""
    sample, design = _usage_sample(spark, sf_dir)
    return sample.select(
        "pubid", "division", "activity", "sqft", "share_of_week", "finalwt",
        pack_replicates(design, "rep_weights"),
    )


def building_clean_cache(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Build the clean table once under a fixed name; later runs read it instead of recomputing."""
    return materialize_once(spark, table or job_table("building_clean_cache", sf_dir),
                            lambda: clean_building_table(spark, sf_dir))


def building_csv_roundtrip(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Export the building file as headed text with NA for null, read it back with its own schema."""
    units = load_units(spark, sf_dir)
    folder = folder or fresh_path(spark, "building_csv_roundtrip", sf_dir)
    sink_delimited(units, folder)
    back = scan_delimited(spark, folder, schema=BUILDING_UNITS, escaped=True)
    design = building_design(back)
    return back.select(*BUILDING_UNITS.fieldNames()[:10], pack_replicates(design, "replicate_weights"))


def extract_weight_columns(spark: SparkSession, sf_dir: str, pattern: str = r"^finalwt[0-9]+$",
                           folder: str | None = None) -> DataFrame:
    """Write pubid and every column matching ``pattern`` as headed text; return them as long rows."""
    units = load_units(spark, sf_dir)
    extract_columns(units, "pubid", pattern, folder or fresh_path(spark, "extract_weight_columns", sf_dir))
    return extract_columns_long(units, "pubid", pattern)


# ---------------------------------------------------------------- ingest with quarantine

INGEST_COLUMNS = ["pubid", "cendiv", "pba", "sqft", "zsqft", "wkhrs", "zwkhrs", "wkhrsc", "zwkhrsc", "finalwt",
                  "rep_weights"]


def validate_buildings(units: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every input row with its integer code, packed weights and a rejection reason (null if accepted).

    The codebook's list of activity codes is a small table joined on the code;
    Spark broadcasts it when its size estimate allows and shuffles otherwise.
    """
    design = building_design(units)
    codes = parsed.where(F.upper(strip_ws("variable")) == "PBA").select(F.col("code").alias("__listed")).distinct()
    staged = (
        units.withColumns({"pba_code": int_code("pba"), "__text": strip_ws("pba")})
        .join(codes, F.col("pba_code").cast("double") == F.col("__listed"), "left")
        .withColumn("rep_weights", pack_replicates(design, "rep_weights"))
    )
    bad_weight = F.exists(F.col("rep_weights"), lambda w: w.isNull() | (w < 0))
    reason = (
        F.when(F.col("__text").isNull() | (F.col("__text") == ""), F.lit("pba missing"))
        .when(F.col("pba_code").isNull(), F.lit("pba not an integer"))
        .when(F.col("__listed").isNull(), F.lit("pba not in codebook"))
        .when(F.col("finalwt").isNull() | (F.col("finalwt") < 0), F.lit("finalwt missing or negative"))
        .when(bad_weight, F.lit("replicate weight missing or negative"))
        .when((F.col("wkhrs") < 0) | (F.col("wkhrs") > HOURS_PER_WEEK), F.lit("wkhrs outside 0..168"))
    )
    return staged.select(
        "pubid", "cendiv", F.col("pba").alias("pba_text"), F.col("pba_code").alias("pba"), "sqft", "zsqft",
        "wkhrs", "zwkhrs", "wkhrsc", "zwkhrsc", "finalwt", "rep_weights", reason.alias("reason"),
    )


def building_ingest(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Validate, normalize and pack building rows; quarantine rejects with a reason.

    One pass writes accepted and rejected rows to two folders.  The first is
    the clean building table, the second its quarantine (``<table>_rejected``),
    with the raw code text and the reason.  A rerun replaces both.
    """
    table = table or job_table("building_ingest", sf_dir)
    units = read_table(spark, sf_dir, "building_units")
    checked = validate_buildings(units, load_codebook(spark, sf_dir))
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    folder = new_folder(spark, table)
    checked.withColumn("status", status).write.partitionBy("status").parquet(folder)
    show_folder(spark, table, f"{folder}/status=accepted", checked.select(*INGEST_COLUMNS).schema)
    show_folder(spark, f"{table}_rejected", f"{folder}/status=rejected", checked.schema)
    return spark.table(table)


def building_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows that the latest ingest into a table rejected, with their reasons."""
    return spark.table(f"{table}_rejected")


# ---------------------------------------------------------------- DuckDB reference SQL
#
# Plain formulas over the raw tables (views named after them): parse the
# codebook, keep and label rows, unpivot the weights, take one estimate per
# replicate and join the full-sample value back.  Tests compare the jobs
# above with these.

_Z95 = "1.959963984540054"

_CODEBOOK_CTE = r"""
codebook_lines AS (
    SELECT regexp_replace(variable, '^\s+|\s+$', '', 'g') AS variable,
           unnest(string_split_regex(values_codes, '\r?\n')) AS line,
           unnest(range(1, len(string_split_regex(values_codes, '\r?\n')) + 1)) AS pos
    FROM building_codebook
    WHERE values_codes IS NOT NULL
),
codebook_parts AS (
    SELECT variable, pos,
           regexp_replace(regexp_replace(split_part(line, ' = ', 1), '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1')
               AS code_text,
           regexp_replace(regexp_replace(substr(line, strpos(line, ' = ') + 3), '^\s+|\s+$', '', 'g'),
                          '^''(.*)''$', '\1') AS label
    FROM codebook_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' AND strpos(line, ' = ') > 0
),
codebook AS (
    SELECT variable,
           CAST(row_number() OVER (PARTITION BY variable ORDER BY pos) AS INTEGER) AS ordinal,
           TRY_CAST(code_text AS DOUBLE) AS code, label
    FROM codebook_parts
    WHERE regexp_full_match(code_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
units AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(regexp_replace(pba, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(pba, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pba_code
    FROM building_units b
),
labelled AS (
    SELECT u.*, u.wkhrs / 168.0 AS share_of_week,
           d.label AS division, a.label AS activity, h.label AS hours_category
    FROM units u
    LEFT JOIN codebook d ON upper(d.variable) = 'CENDIV' AND d.code = u.cendiv
    LEFT JOIN codebook a ON upper(a.variable) = 'PBA' AND a.code = u.pba_code
    LEFT JOIN codebook h ON upper(h.variable) = 'WKHRSC' AND h.code = u.wkhrsc
)"""

_KEEP_USAGE = "zwkhrs = 0 AND zsqft = 0 AND pba_code IN (2, 4, 6, 8, 18, 23, 24, 25, 26)"
_KEEP_CATEGORY = "zwkhrs = 0 AND zwkhrsc = 0 AND pba_code IN (2, 4, 6, 8, 18, 23, 24, 25, 26)"


def _mean_sql(keys: str, size: str, keep: str) -> str:
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM f.{k}" for k in keys.split(", ")) if keys else "TRUE"
    group = f"{keys}, " if keys else ""
    sel_keys = ", ".join(f"f.{k}" for k in keys.split(", ")) + ", " if keys else ""
    return f"""
WITH {_CODEBOOK_CTE},
kept AS (SELECT * FROM labelled WHERE {keep}),
long AS (
    UNPIVOT (SELECT {group}share_of_week AS x, {size} AS s, finalwt AS finalwt0,
                                  COLUMNS('^finalwt[0-9]+$') FROM kept)
    ON COLUMNS('^finalwt[0-9]+$') INTO NAME wname VALUE w
),
thetas AS (
    SELECT {group}CAST(substr(wname, 8) AS INTEGER) AS rep, count(*) AS n,
           CASE WHEN count(*) FILTER (WHERE x IS NULL) = 0 THEN sum(x * s * w) / nullif(sum(s * w), 0) END AS theta
    FROM long GROUP BY ALL
),
full_sample AS (SELECT * FROM thetas WHERE rep = 0)
SELECT {sel_keys}f.n AS n, f.theta AS estimate,
       sqrt(sum(power(t.theta - f.theta, 2)) / (197 * 0.25)) AS se
FROM full_sample f JOIN thetas t ON {on} AND t.rep > 0
GROUP BY ALL
"""


def _finish_mean(inner: str, keys: str, extra: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return (f"SELECT {k}{extra}estimate, se, estimate - {_Z95} * se AS lwr, estimate + {_Z95} * se AS upr "
            f"FROM ({inner}) AS est")


# Weighted mean share of the week in use by division and activity.
USAGE_SHARE_BY_DIVISION_ACTIVITY_SQL = _finish_mean(_mean_sql("division, activity", "1.0", _KEEP_USAGE),
                                                    "division, activity")

# The same mean weighted by floor area.
USAGE_SHARE_PER_SQFT_SQL = _finish_mean(_mean_sql("division, activity", "sqft", _KEEP_USAGE), "division, activity")

# The mean over all kept buildings, with their count.
USAGE_SHARE_ALL_BUILDINGS_SQL = _finish_mean(_mean_sql("", "1.0", _KEEP_USAGE), "",
                                             extra="CAST(n AS BIGINT) AS buildings, ")


def _category_sql(size: str) -> str:
    return f"""
WITH {_CODEBOOK_CTE},
kept AS (SELECT * FROM labelled WHERE {_KEEP_CATEGORY}),
long AS (
    UNPIVOT (SELECT division, activity, hours_category, {size} AS s, finalwt AS finalwt0,
                                  COLUMNS('^finalwt[0-9]+$') FROM kept)
    ON COLUMNS('^finalwt[0-9]+$') INTO NAME wname VALUE w
),
cells AS (
    SELECT division, activity, hours_category, CAST(substr(wname, 8) AS INTEGER) AS rep, sum(s * w) AS sw
    FROM long GROUP BY ALL
),
thetas AS (
    SELECT *, sw / nullif(sum(sw) OVER (PARTITION BY division, activity, rep), 0) AS theta FROM cells
),
full_sample AS (SELECT * FROM thetas WHERE rep = 0),
est AS (
    SELECT f.division, f.activity, f.hours_category, f.theta AS share,
           sqrt(sum(power(t.theta - f.theta, 2)) / (197 * 0.25)) AS se
    FROM full_sample f JOIN thetas t
      ON t.division IS NOT DISTINCT FROM f.division AND t.activity IS NOT DISTINCT FROM f.activity
     AND t.hours_category IS NOT DISTINCT FROM f.hours_category AND t.rep > 0
    GROUP BY ALL
)
SELECT division, activity, hours_category, share, se,
       greatest(share - {_Z95} * se, 0.0) AS lwr, least(share + {_Z95} * se, 1.0) AS upr
FROM est
"""


# Shares of weekly-hours categories within division and activity (bounds clamped).
HOURS_CATEGORY_SHARES_SQL = _category_sql("1.0")

# Floor-area shares of weekly-hours categories within division and activity.
HOURS_CATEGORY_FLOOR_SHARES_SQL = _category_sql("sqft")

# Weighted activity shares within division, all buildings, clamped bounds.
ACTIVITY_SHARES_SQL = f"""
WITH {_CODEBOOK_CTE},
long AS (
    UNPIVOT (SELECT division, activity, finalwt AS finalwt0, COLUMNS('^finalwt[0-9]+$') FROM labelled)
    ON COLUMNS('^finalwt[0-9]+$') INTO NAME wname VALUE w
),
cells AS (
    SELECT division, activity, CAST(substr(wname, 8) AS INTEGER) AS rep, sum(w) AS sw FROM long GROUP BY ALL
),
thetas AS (SELECT *, sw / nullif(sum(sw) OVER (PARTITION BY division, rep), 0) AS theta FROM cells),
full_sample AS (SELECT * FROM thetas WHERE rep = 0),
est AS (
    SELECT f.division, f.activity, f.theta AS share,
           sqrt(sum(power(t.theta - f.theta, 2)) / (197 * 0.25)) AS se
    FROM full_sample f JOIN thetas t
      ON t.division IS NOT DISTINCT FROM f.division AND t.activity IS NOT DISTINCT FROM f.activity AND t.rep > 0
    GROUP BY ALL
)
SELECT division, activity, share, se, greatest(share - {_Z95} * se, 0.0) AS lwr,
       least(share + {_Z95} * se, 1.0) AS upr
FROM est
"""

# Parsed codebook rows.
CODEBOOK_ROWS_SQL = f"WITH {_CODEBOOK_CTE} SELECT variable, ordinal, code, label FROM codebook"

# Division, activity and hours-category labels of every building.
BUILDING_LABELS_SQL = f"WITH {_CODEBOOK_CTE} SELECT pubid, division, activity, hours_category FROM labelled"

# Weighted building counts per division and activity code, and shares of the division.
ACTIVITY_MIX_SQL = f"""
WITH {_CODEBOOK_CTE},
counts AS (SELECT cendiv, pba_code AS pba, sum(finalwt) AS buildings FROM units GROUP BY ALL)
SELECT cendiv, pba, buildings, buildings / nullif(sum(buildings) OVER (PARTITION BY cendiv), 0) AS share
FROM counts
"""

# Long replicate weights: one row per building and replicate 1..197.
BUILDING_WEIGHTS_LONG_SQL = """
SELECT pubid, CAST(substr(wname, 8) AS INTEGER) AS replicate, weight
FROM (UNPIVOT (SELECT pubid, COLUMNS('^finalwt[0-9]+$') FROM building_units)
      ON COLUMNS('^finalwt[0-9]+$') INTO NAME wname VALUE weight)
"""

"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from surveyframe.plans import adhoc, batting, building, health, household, trees
from surveyframe.streaming import household as household_stream
from tests.conftest import assert_same

CASES = [
    (building.usage_share_report, building.USAGE_SHARE_BY_DIVISION_ACTIVITY_SQL),
    (building.usage_share_sized_report, building.USAGE_SHARE_PER_SQFT_SQL),
    (building.usage_share_overall, building.USAGE_SHARE_ALL_BUILDINGS_SQL),
    (building.category_share_report, building.HOURS_CATEGORY_SHARES_SQL),
    (building.category_share_sized_report, building.HOURS_CATEGORY_FLOOR_SHARES_SQL),
    (building.codebook_parse, building.CODEBOOK_ROWS_SQL),
    (building.codebook_apply, building.BUILDING_LABELS_SQL),
    (building.activity_mix_by_division, building.ACTIVITY_MIX_SQL),
    (building.activity_share_by_division, building.ACTIVITY_SHARES_SQL),
    (building.building_replicate_weights_long, building.BUILDING_WEIGHTS_LONG_SQL),
    (household.tv_count_by_wave, household.TV_MEAN_BY_WAVE_SQL),
    (household.tv_type_by_wave, household.TV_TYPE_SHARES_SQL),
    (household.tv_type_percent, household.TV_TYPE_PERCENT_SQL),
    (household.tv_count_change, household.TV_MEAN_CHANGE_SQL),
    (household.tv_type_change, household.TV_TYPE_CHANGE_SQL),
    (household.tv_count_overall, household.TV_MEAN_NATIONAL_SQL),
    (household.replicate_estimates, household.TV_MEAN_REPLICATES_SQL),
    (household.temperature_means, household.TEMPERATURE_MEANS_SQL),
    (household.temperature_means_long, household.TEMPERATURE_MEANS_LONG_SQL),
    (household.temperature_means_se, household.TEMPERATURE_MEANS_SE_SQL),
    (household.heating_share_by_region, household.HEATED_SHARE_SQL),
    (household.heating_share_change, household.HEATED_SHARE_CHANGE_SQL),
    (household.household_population_totals, household.HOUSEHOLD_TOTALS_SQL),
    (household.rurality_contrast, household.RURALITY_CONTRAST_SQL),
    (household.household_sentinel_counts, household.SENTINEL_COUNTS_SQL),
    (household.late_interviews, household.LATE_INTERVIEWS_SQL),
    (household.household_replicate_weights_long, household.HOUSEHOLD_WEIGHTS_LONG_SQL),
    (household_stream.household_stream_division_means, household.DIVISION_MEANS_SQL),
    (household_stream.household_stream_intake, household.DAILY_INTAKE_SQL),
    (health.exam_cohort, health.EXAM_COHORT_SQL),
    (health.exam_crosstab, health.EXAM_CROSSTAB_SQL),
    (health.exam_row_percent, health.EXAM_ROW_PERCENT_SQL),
    (health.exam_multiway_counts, health.EXAM_MULTIWAY_SQL),
    (health.exam_join_audit, health.EXAM_JOIN_AUDIT_SQL),
    (batting.batting_select_league, batting.SELECT_LEAGUE_SQL),
    (batting.batting_row_average, batting.ROW_AVERAGE_SQL),
    (batting.batting_max_hbp, batting.MAX_HBP_SQL),
    (batting.batting_career_average, batting.CAREER_AVERAGE_SQL),
    (batting.batting_career_sum_of_ratios, batting.CAREER_SUM_OF_RATIOS_SQL),
    (batting.batting_season_hbp, batting.SEASON_HBP_SQL),
    (batting.batting_hr_leaders, batting.HR_LEADERS_SQL),
    (batting.batting_twenty_twenty, batting.TWENTY_TWENTY_SQL),
    (trees.tree_counts, trees.TREE_COUNTS_SQL),
    (trees.tree_zscore_global, trees.TREE_ZSCORE_GLOBAL_SQL),
    (trees.tree_zscore_by_age, trees.TREE_ZSCORE_BY_AGE_SQL),
    (trees.tree_last_measure, trees.TREE_LAST_MEASURE_SQL),
    (trees.tree_growth_to_last, trees.TREE_GROWTH_TO_LAST_SQL),
    (trees.tree_lag_difference, trees.TREE_LAG_DIFFERENCE_SQL),
    (trees.tree_interval_growth, trees.TREE_INTERVAL_GROWTH_SQL),
    (trees.tree_mean_se_by_age, trees.TREE_MEAN_SE_BY_AGE_SQL),
    (trees.tree_growth_wide, trees.TREE_GROWTH_WIDE_SQL),
    (adhoc.adhoc_sql_query, adhoc.HOUSEHOLD_TV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", ["SELECT_LEAGUE_SQL", "ROW_AVERAGE_SQL", "MAX_HBP_SQL", "CAREER_AVERAGE_SQL",
                                  "CAREER_SUM_OF_RATIOS_SQL", "SEASON_HBP_SQL", "HR_LEADERS_SQL",
                                  "TWENTY_TWENTY_SQL"])
def test_spark_sql_form_matches_duckdb(spark, sf001, name):
    sql = getattr(batting, name)
    assert_same(batting.sql_form(spark, sf001, sql), sql, sf001)

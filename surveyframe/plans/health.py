"""Jobs on the health examination survey: who completed the dental exam.

Persons screened (demographics) are joined to dental exam records to build
the examined cohort, with age band, gender, education and college labels.
Balance jobs then compare complete and missing exams across the levels of
those variables: cross tables, row percents, a formatted balance table and
Pearson chi-squared tests, all variables in one pass.  An audit job counts
matched, unmatched and repeated dental records and quarantines orphans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.exprs import critical_value, grouped_sql, sql_string
from surveyframe.operators.regression import grouped_logistic
from surveyframe.operators.tables import (
    balance_table,
    chi_squared_test,
    crosstab_counts,
    multiway_counts,
    row_percents,
    stack_variables,
)
from surveyframe.plans.common import fresh_path, write_result
from surveyframe.sources.stored import job_table, store_table
from surveyframe.sources.tables import read_table

# Gender codes of the screening file.
GENDER_LABELS = {1: "Male", 2: "Female"}

# Education codes 4 and 5 (some college, college graduate) count as college.
COLLEGE_CODES = (4, 5)
COLLEGE = "College Graduate/Some College"
NO_COLLEGE = "No College/Age <20"

# Education code given to persons under 20, who are not asked.
UNDER_20_EDUCATION = 10

EXAMINED = 2          # ridstatr: interviewed and examined
EXAM_COMPLETE = 1     # ohddests: dental exam complete

# Log-odds lose a 50th of their squares, which keeps them finite where a cohort has only one outcome.
ODDS_PENALTY = 1 / 25

OUTCOMES = ("complete", "missing")
BALANCE_VARIABLES = ("under_20", "gender", "college")
TEST_VARIABLES = ("under_20", "gender", "college", "cohort")


def exam_status(dental: DataFrame) -> DataFrame:
    """One row per person id with a dental record: whether any record says complete.

    A partial aggregate on ``seqn``: exact copies of a record collapse on each
    task before the shuffle.
    """
    return dental.groupBy("seqn").agg(F.expr(f"max(coalesce(ohddests = {EXAM_COMPLETE}, false)) AS __complete"))


def build_cohort(demo: DataFrame, dental: DataFrame) -> DataFrame:
    """Examined persons with derived labels and exam status ('complete' or 'missing').

    Unknown education of an adult is labelled as no college, and a person
    without a dental record (or with a null status) counts as missing.
    """
    status = exam_status(dental)
    examined = demo.where(f"ridstatr = {EXAMINED}")
    joined = examined.join(status, "seqn", "left")
    education = f"coalesce(dmdeduc2, CASE WHEN ridageyr < 20 THEN {UNDER_20_EDUCATION} END)"
    gender = "CASE riagendr " + " ".join(f"WHEN {k} THEN {sql_string(v)}" for k, v in GENDER_LABELS.items()) + " END"
    college_codes = ", ".join(str(c) for c in COLLEGE_CODES)
    return joined.selectExpr(
        "seqn AS id",
        "CAST(floor(seqn / 10000) AS BIGINT) AS cohort",
        f"{gender} AS gender",
        "ridageyr AS age",
        "CASE WHEN ridageyr < 20 THEN '<20' WHEN ridageyr >= 20 THEN '20+' END AS under_20",
        f"CAST({education} AS INT) AS education",
        f"CASE WHEN coalesce({education} IN ({college_codes}), false) THEN {sql_string(COLLEGE)} "
        f"ELSE {sql_string(NO_COLLEGE)} END AS college",
        "CASE WHEN coalesce(__complete, false) THEN 'complete' ELSE 'missing' END AS ohx",
    )


def cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_cohort(read_table(spark, sf_dir, "health_demo"), read_table(spark, sf_dir, "health_dental"))


def cohort_crosstab(spark: SparkSession, sf_dir: str, variables=BALANCE_VARIABLES) -> DataFrame:
    """Counts of complete and missing exams per variable and level, every variable in one pass."""
    long = stack_variables(cohort(spark, sf_dir), list(variables), keep=["ohx"])
    return crosstab_counts(long, ["var", "level"], "ohx", list(OUTCOMES))


def exam_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The examined cohort with derived labels and exam status."""
    return cohort(spark, sf_dir)


def exam_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exam status against age band, gender and college; absent cells are 0."""
    return cohort_crosstab(spark, sf_dir)


def exam_row_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Percent complete and missing within each level of age band, gender and college."""
    counts = cohort_crosstab(spark, sf_dir)
    return row_percents(counts, list(OUTCOMES), ["pct_complete", "pct_missing"]).select(
        "var", "level", "n", "pct_complete", "pct_missing"
    )


def exam_chi_squared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chi-squared test of exam status against each person variable, in one job."""
    counts = cohort_crosstab(spark, sf_dir, TEST_VARIABLES)
    return chi_squared_test(counts, ["var"], "level", list(OUTCOMES))


def exam_balance_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Formatted balance table: 'P (N)' per exam status and a p-value on each variable's first level."""
    counts = cohort_crosstab(spark, sf_dir)
    tests = chi_squared_test(counts, ["var"], "level", list(OUTCOMES))
    return balance_table(counts, tests, "var", "level", list(OUTCOMES))


def exam_balance_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance table of exam completion across screening cohorts, with a p-value on the first one's row."""
    persons = build_cohort(read_table(spark, sf_dir, "screening_persons"), read_table(spark, sf_dir, "screening_exams"))
    counts = crosstab_counts(persons.selectExpr("'cohort' AS var", "cohort", "ohx"), ["var", "cohort"], "ohx", list(OUTCOMES))
    tests = chi_squared_test(counts, ["var"], "cohort", list(OUTCOMES))
    return balance_table(counts, tests, "var", "cohort", list(OUTCOMES)).drop("var")


def exam_missing_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Odds ratios of missing the dental exam by age, gender, college and screening cohort, each adjusted for the others."""
    persons = read_table(spark, sf_dir, "screening_persons").where(f"ridstatr = {EXAMINED}") \
        .join(exam_status(read_table(spark, sf_dir, "screening_exams")), "seqn", "left") \
        .selectExpr("*", "floor(seqn / 10000) AS cohort")
    terms = {"age_decade": "ridageyr / 10", "male": "riagendr = 1",
             "college": f"coalesce(dmdeduc2 IN {COLLEGE_CODES}, false)"}
    found = grouped_logistic(persons, "NOT coalesce(__complete, false)", terms, "cohort", ODDS_PENALTY,
                             fresh_path(spark, "exam_missing_odds", sf_dir))
    z = critical_value()
    return found.selectExpr("term", "level AS cohort", "exp(estimate) AS odds_ratio", f"exp(estimate - {z} * se) AS lwr",
                            f"exp(estimate + {z} * se) AS upr")


def exam_multiway_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persons by age band, gender and college with one count column per exam status."""
    return multiway_counts(cohort(spark, sf_dir), ["under_20", "gender", "college"], "ohx", list(OUTCOMES))


def exam_join_audit(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Audit of dental records against persons; orphan records are stored in a quarantine table."""
    demo = read_table(spark, sf_dir, "health_demo").selectExpr("seqn", "ridstatr")
    dental = read_table(spark, sf_dir, "health_dental")
    distinct_rows = grouped_sql(dental, ["seqn", "ohddests"], ["count(1) AS __copies"])
    per_person = grouped_sql(distinct_rows, ["seqn"], ["count(1) AS __records", "sum(__copies) AS __rows"])
    both = demo.selectExpr("*", "true AS __person").join(per_person, "seqn", "full_outer")
    person = "coalesce(__person, false)"
    examined = f"({person} AND ridstatr = {EXAMINED})"
    audit = grouped_sql(both, [], [
        f"count_if({person}) AS persons",
        f"count_if({examined}) AS examined",
        f"count_if({examined} AND __records IS NOT NULL) AS examined_with_record",
        "CAST(coalesce(sum(__records), 0) AS BIGINT) AS records",
        "CAST(coalesce(sum(__rows - __records), 0) AS BIGINT) AS copies",
        f"CAST(coalesce(sum(CASE WHEN NOT {person} THEN __records END), 0) AS BIGINT) AS orphan_records",
    ])
    store_table(distinct_rows.selectExpr("seqn", "ohddests").join(demo, "seqn", "left_anti"),
                quarantine or job_table("orphan_dental_records", sf_dir))
    return write_result(spark, audit, "exam_join_audit", sf_dir)


# ---------------------------------------------------------------- DuckDB reference SQL

_COHORT_CTE = """
dental AS (SELECT DISTINCT seqn, ohddests FROM health_dental),
cohort AS (
    SELECT d.seqn AS id, CAST(floor(d.seqn / 10000) AS BIGINT) AS cohort,
           CASE d.riagendr WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS gender,
           d.ridageyr AS age,
           CASE WHEN d.ridageyr < 20 THEN '<20' ELSE '20+' END AS under_20,
           CAST(coalesce(d.dmdeduc2, CASE WHEN d.ridageyr < 20 THEN 10 END) AS INTEGER) AS education,
           CASE WHEN coalesce(d.dmdeduc2, CASE WHEN d.ridageyr < 20 THEN 10 END) IN (4, 5)
                THEN 'College Graduate/Some College' ELSE 'No College/Age <20' END AS college,
           CASE WHEN EXISTS (SELECT 1 FROM dental x WHERE x.seqn = d.seqn AND x.ohddests = 1)
                THEN 'complete' ELSE 'missing' END AS ohx
    FROM health_demo d
    WHERE d.ridstatr = 2
),
stacked AS (
    SELECT 'under_20' AS var, under_20 AS level, ohx FROM cohort
    UNION ALL SELECT 'gender', gender, ohx FROM cohort
    UNION ALL SELECT 'college', college, ohx FROM cohort
),
crosstab AS (
    SELECT var, level, count(*) FILTER (WHERE ohx = 'complete') AS complete,
           count(*) FILTER (WHERE ohx = 'missing') AS missing
    FROM stacked GROUP BY var, level
)"""

# The examined cohort with labels and exam status.
EXAM_COHORT_SQL = f"WITH {_COHORT_CTE} SELECT * FROM cohort"

# Complete and missing exams per variable and level.
EXAM_CROSSTAB_SQL = f"WITH {_COHORT_CTE} SELECT * FROM crosstab"

# Row percents of complete and missing exams.
EXAM_ROW_PERCENT_SQL = f"""WITH {_COHORT_CTE}
SELECT var, level, complete + missing AS n, 100.0 * complete / (complete + missing) AS pct_complete,
       100.0 * missing / (complete + missing) AS pct_missing
FROM crosstab"""

# Persons by age band, gender and college with a count per exam status.
EXAM_MULTIWAY_SQL = f"""WITH {_COHORT_CTE}
SELECT under_20, gender, college, count(*) FILTER (WHERE ohx = 'complete') AS complete,
       count(*) FILTER (WHERE ohx = 'missing') AS missing
FROM cohort GROUP BY ALL"""

# Chi-squared statistic and degrees of freedom per variable (the p-value is checked separately).
EXAM_CHI_SQUARED_STATISTIC_SQL = f"""WITH {_COHORT_CTE},
stacked4 AS (SELECT * FROM stacked UNION ALL SELECT 'cohort', CAST(cohort AS VARCHAR), ohx FROM cohort),
cells AS (
    SELECT v.var, l.level, o.ohx, count(s.ohx) AS obs
    FROM (SELECT DISTINCT var FROM stacked4) v
    JOIN (SELECT DISTINCT var, level FROM stacked4) l ON l.var = v.var
    CROSS JOIN (SELECT DISTINCT ohx FROM stacked4) o
    LEFT JOIN stacked4 s ON s.var = l.var AND s.level = l.level AND s.ohx = o.ohx
    GROUP BY ALL
),
margins AS (
    SELECT *, sum(obs) OVER (PARTITION BY var, level) AS r, sum(obs) OVER (PARTITION BY var, ohx) AS c,
           sum(obs) OVER (PARTITION BY var) AS n,
           count(DISTINCT level) OVER (PARTITION BY var) AS levels
    FROM cells
),
shape AS (
    SELECT var, count(DISTINCT level) AS levels, count(DISTINCT ohx) FILTER (WHERE c > 0) AS outcomes
    FROM margins GROUP BY var
),
terms AS (
    SELECT m.var, m.obs, m.r * m.c / m.n AS e, s.levels, s.outcomes FROM margins m JOIN shape s USING (var)
)
SELECT var,
       CASE WHEN max(levels) > 1 AND max(outcomes) > 1 THEN
           sum(CASE WHEN e > 0 THEN power(abs(obs - e) - CASE WHEN levels = 2 AND outcomes = 2
                                                              THEN least(0.5, abs(obs - e)) ELSE 0 END, 2) / e
                    ELSE 0 END) END AS statistic,
       CASE WHEN max(levels) > 1 AND max(outcomes) > 1 THEN CAST((max(levels) - 1) * (max(outcomes) - 1) AS INTEGER)
            END AS df
FROM terms GROUP BY var"""

# Audit counts of the dental-to-person join.
EXAM_JOIN_AUDIT_SQL = """
WITH dental AS (SELECT DISTINCT seqn, ohddests FROM health_dental)
SELECT (SELECT count(*) FROM health_demo) AS persons,
       (SELECT count(*) FROM health_demo WHERE ridstatr = 2) AS examined,
       (SELECT count(*) FROM health_demo d WHERE ridstatr = 2 AND d.seqn IN (SELECT seqn FROM health_dental))
           AS examined_with_record,
       (SELECT count(*) FROM dental) AS records,
       (SELECT count(*) FROM health_dental) - (SELECT count(*) FROM dental) AS copies,
       (SELECT count(*) FROM dental WHERE seqn NOT IN (SELECT seqn FROM health_demo)) AS orphan_records
"""

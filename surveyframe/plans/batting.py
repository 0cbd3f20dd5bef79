"""Relational queries on batting records, each in DataFrame form and in SQL form.

One row per player, season and stint.  The queries project and rename,
compute rates that are null (never an error) on zero at-bats, take maxima,
pool rates over a career, rank home-run leaders over a season range, and
count players reaching two thresholds in a season when their stints are
added up.  The SQL texts run unchanged on Spark (``spark.sql``) over a view
named ``batting_stints`` and on DuckDB; tests check that both forms agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.operators.summarize import having_ranked, ratio_of_sums, sum_of_ratios, threshold_count
from surveyframe.sources.tables import read_table

SEASON = 2016
FIRST_SEASON = 2000
HR_THRESHOLD = 400
TWENTY = 20

# ------------------------------------------------------------------ SQL forms

SELECT_LEAGUE_SQL = """
SELECT playerid, yearid, lgid AS league, stint
FROM batting_stints
"""

ROW_AVERAGE_SQL = """
SELECT playerid, yearid, lgid AS league, stint,
       CAST(h AS DOUBLE) / NULLIF(CAST(ab AS DOUBLE), 0) AS avg
FROM batting_stints
"""

MAX_HBP_SQL = """
SELECT MAX(hbp) AS max_hbp FROM batting_stints
"""

CAREER_AVERAGE_SQL = """
SELECT playerid, CAST(SUM(h) AS DOUBLE) / NULLIF(CAST(SUM(ab) AS DOUBLE), 0) AS avg
FROM batting_stints
GROUP BY playerid
"""

CAREER_SUM_OF_RATIOS_SQL = """
SELECT playerid, SUM(CAST(h AS DOUBLE) / NULLIF(CAST(ab AS DOUBLE), 0)) AS avg
FROM batting_stints
GROUP BY playerid
"""

SEASON_HBP_SQL = """
SELECT playerid, stint, hbp FROM batting_stints WHERE yearid = 2016
"""

HR_LEADERS_SQL = """
SELECT playerid, hr
FROM (SELECT playerid, CAST(SUM(hr) AS BIGINT) AS hr
      FROM batting_stints
      WHERE yearid >= 2000
      GROUP BY playerid) AS totals
WHERE hr > 400
ORDER BY hr DESC, playerid
"""

TWENTY_TWENTY_SQL = """
SELECT yearid, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT playerid, yearid, SUM(hr) AS season_hr, SUM(sb) AS season_sb
      FROM batting_stints
      WHERE yearid >= 2000
      GROUP BY playerid, yearid) AS seasons
WHERE season_hr >= 20 AND season_sb >= 20
GROUP BY yearid
"""


def stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "batting_stints")


def sql_form(spark: SparkSession, sf_dir: str, query: str) -> DataFrame:
    """Run one of the SQL texts above with Spark over the batting view."""
    stints(spark, sf_dir).createOrReplaceTempView("batting_stints")
    return spark.sql(query)


# ------------------------------------------------------------------ DataFrame forms


def batting_select_league(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Player, season, league (renamed from the league id) and stint of every stint."""
    return stints(spark, sf_dir).select("playerid", "yearid", F.col("lgid").alias("league"), "stint")


def batting_row_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hits over at-bats per stint; null on zero at-bats."""
    return stints(spark, sf_dir).select(
        "playerid", "yearid", F.col("lgid").alias("league"), "stint",
        F.try_divide(F.col("h").cast("double"), F.col("ab").cast("double")).alias("avg"),
    )


def batting_max_hbp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest hit-by-pitch count of any stint (nulls skipped)."""
    return stints(spark, sf_dir).agg(F.max("hbp").alias("max_hbp"))


def batting_career_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifetime batting average: total hits over total at-bats."""
    return stints(spark, sf_dir).groupBy("playerid").agg(ratio_of_sums("h", "ab").cast("double").alias("avg"))


def batting_career_sum_of_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum over stints of hits over at-bats (stints with zero at-bats add nothing)."""
    rows = stints(spark, sf_dir).withColumns({"h": F.col("h").cast("double"), "ab": F.col("ab").cast("double")})
    return rows.groupBy("playerid").agg(sum_of_ratios("h", "ab").alias("avg"))


def batting_season_hbp(spark: SparkSession, sf_dir: str, year: int = SEASON) -> DataFrame:
    """Hit-by-pitch of every stint in one season."""
    return stints(spark, sf_dir).where(F.col("yearid") == year).select("playerid", "stint", "hbp")


def batting_hr_leaders(spark: SparkSession, sf_dir: str, first: int = FIRST_SEASON, last: int | None = None,
                       threshold: int = HR_THRESHOLD) -> DataFrame:
    """Players with more than ``threshold`` home runs in the season range, largest first."""
    out = having_ranked(stints(spark, sf_dir), "playerid", "hr", threshold, time="yearid", first=first, last=last)
    return out.select("playerid", F.col("hr").cast("long").alias("hr"))


def batting_twenty_twenty(spark: SparkSession, sf_dir: str, first: int = FIRST_SEASON,
                          last: int | None = None) -> DataFrame:
    """Per season, players with at least 20 home runs and 20 steals over their stints."""
    return threshold_count(stints(spark, sf_dir), "playerid", "yearid", {"hr": TWENTY, "sb": TWENTY},
                           first=first, last=last)

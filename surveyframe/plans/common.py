"""Helpers shared by the job modules: persisting results and naming columns."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from surveyframe.session import job_path
from surveyframe.sources.stored import job_table, store_table


def write_result(spark: SparkSession, df: DataFrame, job: str, source: str, path: str | None = None) -> DataFrame:
    """Store a job's result and read it back.

    It replaces the job's table for the input folder, or goes to ``path``, where
    nothing may be yet.
    """
    if path is None:
        return store_table(df, job_table(job, source))
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_path(spark: SparkSession, job: str, source: str) -> str:
    """A new, empty folder for one run of a job (never reused, never removed by others)."""
    return f"{job_path(spark, job, source)}/run-{uuid.uuid4().hex}"


def snake_name(label: str) -> str:
    """Column name from a label: lower case, each run of non-alphanumerics becomes one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower())

"""Tables that jobs store, under a name in Spark's catalog.

Every run writes to a folder of its own, and only a complete one gets the
table's name.  So a rerun replaces what readers see, a run that stops midway
changes nothing, and no earlier files are touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from surveyframe.functions.exprs import ident, sql_string
from surveyframe.session import shared_dir, source_key


def job_table(job: str, source: str) -> str:
    """Name of the table that a job keeps for an input folder."""
    return f"surveyframe_{job}_{source_key(source)}"


def show_folder(spark: SparkSession, table: str, folder: str, schema, properties: dict[str, str] | None = None) -> None:
    """Let a table show the Parquet files of a folder from now on."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {ident(table)} SET LOCATION {sql_string(folder)}")
    else:
        spark.catalog.createTable(table, folder, "parquet", schema)
    for key, value in (properties or {}).items():
        spark.sql(f"ALTER TABLE {ident(table)} SET TBLPROPERTIES ({sql_string(key)} = {sql_string(value)})")


def new_folder(spark: SparkSession, table: str) -> str:
    return f"{shared_dir(spark)}/tables/{table}/{uuid.uuid4().hex}"


def store_table(df: DataFrame, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a table's rows and return what was stored."""
    folder = new_folder(df.sparkSession, table)
    df.write.parquet(folder)
    show_folder(df.sparkSession, table, folder, df.schema, properties)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's rows, or None if no run has completed it."""
    if not spark.catalog.tableExists(table):
        return None
    spark.catalog.refreshTable(table)  # another session may have replaced it
    return spark.table(table)


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A property that was stored with a table."""
    if not spark.catalog.tableExists(table):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {ident(table)}").collect()}
    return found.get(key)


def materialize_once(spark: SparkSession, table: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table, which ``build()`` makes only if no run has completed it."""
    stored = stored_table(spark, table)
    return store_table(build(), table) if stored is None else stored

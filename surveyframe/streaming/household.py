"""Incremental household jobs: results kept current as interviews arrive.

Interviews arrive as files of household rows in any order; a resubmitted
interview arrives again as an exact copy.  Each job reads the arriving files
as a Structured Streaming source, removes copies with streaming
de-duplication on the household id (state kept per id, so a copy arriving
months later is still recognised), aggregates, and writes the complete
updated result to a table after every micro-batch.

Progress (source offsets and operator state) lives in a checkpoint folder
under the shared folder that the result table names, so a restart after a stop
resumes where the last committed batch ended: no row is lost and none is
counted twice.  Each batch replaces the whole result, which makes a replayed
batch harmless.  No watermark is set, because a late interview must still count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.functions.exprs import safe_div, utc_date
from surveyframe.session import shared_dir
from surveyframe.sources.stored import job_table, store_table, stored_table, table_property
from surveyframe.sources.tables import HOUSEHOLD_UNITS, table_path


def file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source lists folders; a single-file table such as
    ``household_units.parquet`` becomes listable once its last character is
    written as a one-character class.
    """
    return path[:-1] + "[" + path[-1] + "]"


def arriving_households(spark: SparkSession, source: str, files_per_batch: int = 64) -> DataFrame:
    """Stream of household rows from the files at ``source`` (a folder or a glob).

    ``files_per_batch`` bounds each micro-batch, so a backlog of deliveries is
    worked off in several committed batches rather than one huge one, while
    each batch is large enough that the per-batch commit cost stays small.
    """
    return (
        spark.readStream.schema(HOUSEHOLD_UNITS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def division_means(rows: DataFrame) -> DataFrame:
    """Running households and weighted mean televisions per wave and division, copies once."""
    unique = rows.select("id", "wave", "division", "tv_n", "nweight").dropDuplicates(["id"])
    return unique.groupBy("wave", "division").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum(F.col("tv_n") * F.col("nweight")).alias("weighted_tv"),
        F.sum("nweight").alias("weight"),
        F.count_if(F.col("tv_n").isNull()).alias("missing_tv"),
    )


def daily_intake(rows: DataFrame) -> DataFrame:
    """Running count of distinct interviews per wave and UTC day of receipt."""
    unique = rows.select("id", "wave", "received_at").dropDuplicates(["id"])
    return unique.groupBy("wave", utc_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("received"))


# Table property that holds the stream's checkpoint folder: progress is worth nothing without the result.
PROGRESS = "stream.progress"


def run_to_table(result: DataFrame, table: str, finish=None, once: bool = True):
    """Run a streaming aggregate that replaces a table with its complete result after each batch.

    ``finish`` maps a batch's complete result to the stored columns.  With
    ``once`` the query processes everything available and stops (a scheduled
    incremental run); otherwise it keeps running and the query is returned.
    """
    spark = result.sparkSession
    progress = table_property(spark, table, PROGRESS) or f"{shared_dir(spark)}/streams/{table}/{uuid.uuid4().hex}"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        store_table(finish(batch) if finish is not None else batch, table, {PROGRESS: progress})
        spark.catalog.refreshTable(table)  # a batch has a session of its own

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", progress).foreachBatch(write_batch)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """The complete result that a streaming job stored last."""
    stored = stored_table(spark, table)
    if stored is None:
        raise LookupError(f"no table {table}: the stream has not finished a batch")
    return stored


def division_means_result(batch: DataFrame) -> DataFrame:
    """Stored columns of the division-means table from the running sums."""
    return batch.select(
        "wave", "division", "households",
        F.when(F.col("missing_tv") == 0, safe_div("weighted_tv", "weight")).alias("tv_n"),
    )


def household_stream_division_means(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Run the division-means stream over the arriving household files and return its table."""
    table = table or job_table("household_stream_division_means", sf_dir)
    source = file_pattern(table_path(sf_dir, "household_units"))
    run_to_table(division_means(arriving_households(spark, source)), table, finish=division_means_result)
    return read_result(spark, table)


def household_stream_intake(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Run the daily-intake stream over the arriving household files and return its table."""
    table = table or job_table("household_stream_intake", sf_dir)
    run_to_table(daily_intake(arriving_households(spark, file_pattern(table_path(sf_dir, "household_units")))), table)
    return read_result(spark, table)


def week_of(received: str) -> Column:
    """Monday (UTC) of the week in which an interview was received."""
    return F.date_trunc("week", utc_date(received)).cast("date")


def weekly_sums(rows: DataFrame) -> DataFrame:
    """Running sums per wave and week, copies once; they only ever grow, whatever the order of the deliveries."""
    unique = rows.select("id", "wave", "received_at", "tv_n", "nweight").dropDuplicates(["id"])
    return unique.groupBy("wave", week_of("received_at").alias("week")).agg(
        F.count(F.lit(1)).alias("received"), F.sum(F.col("tv_n") * F.col("nweight")).alias("weighted_tv"),
        F.sum("nweight").alias("weight"), F.count_if(F.col("tv_n").isNull()).alias("missing_tv"))


def progress_to_date(weeks: DataFrame) -> DataFrame:
    """Households of each week and up to it, and their mean number of televisions, from the sums by week."""
    so_far = Window.partitionBy("wave").orderBy("week")  # a wave has as many rows as weeks
    mean = safe_div(F.sum("weighted_tv").over(so_far), F.sum("weight").over(so_far))
    return weeks.select("wave", "week", "received", F.sum("received").over(so_far).alias("to_date"),
                        F.when(F.sum("missing_tv").over(so_far) == 0, mean).alias("tv_n_to_date"))


def follow_fieldwork(spark: SparkSession, deliveries: str, table: str, files_per_batch: int = 64) -> DataFrame:
    """Bring the table of fieldwork progress up to date with a folder of delivery files and return it.

    A delivery may come late, twice or in any order.  The stream keeps one entry
    for each household, and each batch replaces the whole table, which is as small as
    the fieldwork has weeks.
    """
    run_to_table(weekly_sums(arriving_households(spark, deliveries, files_per_batch)), table, finish=progress_to_date)
    return read_result(spark, table)

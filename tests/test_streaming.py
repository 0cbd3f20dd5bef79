"""Streaming household jobs over deliveries that arrive in several runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from surveyframe.plans import household
from surveyframe.sources.tables import read_table
from surveyframe.streaming import household as stream
from tests.conftest import canonical


def test_later_runs_add_new_interviews_and_ignore_resubmissions(spark, odd, scratch, table):
    units = read_table(spark, odd, "household_units")
    inbox = os.path.join(scratch, "inbox")
    units.where(F.col("id") % 2 == 0).write.parquet(os.path.join(inbox, "delivery-1"))

    def run():
        rows = stream.arriving_households(spark, os.path.join(inbox, "*"))
        stream.run_to_table(stream.division_means(rows), table, finish=stream.division_means_result)
        return stream.read_result(spark, table)

    first = run()
    even = household.distinct_households(units.where(F.col("id") % 2 == 0), ["wave", "division"],
                                         with_weights=False)
    assert sum(r["households"] for r in first.collect()) == even.count()

    # The second delivery repeats every interview of the first (resubmissions) and adds the rest.
    units.write.parquet(os.path.join(inbox, "delivery-2"))
    second = run().collect()
    batch = spark.read.parquet(os.path.join(inbox, "*")).transform(
        lambda d: household.distinct_households(d, ["wave", "division", "tv_n", "nweight"], with_weights=False))
    expected = batch.groupBy("wave", "division").agg(
        F.count(F.lit(1)).alias("households"),
        (F.sum(F.col("tv_n") * F.col("nweight")) / F.sum("nweight")).alias("tv_n"),
    )
    assert canonical(second) == canonical(expected.select("wave", "division", "households", "tv_n").collect())
    assert canonical(run().collect()) == canonical(second)


def test_fieldwork_progress_holds_for_deliveries_in_any_order(spark, odd, scratch, table):
    units = read_table(spark, odd, "household_units")
    inbox = os.path.join(scratch, "inbox")
    late, early = (units.where(F.expr(f"{sign} dayofyear(received_at) % 3 = 0")) for sign in ("", "NOT"))
    late.repartition(3).write.parquet(os.path.join(inbox, "1"))
    stream.follow_fieldwork(spark, os.path.join(inbox, "*"), table, files_per_batch=1)
    early.write.parquet(os.path.join(inbox, "2"))  # after a stop, with earlier weeks and a delivery that came before
    late.limit(40).write.parquet(os.path.join(inbox, "3"))
    found = stream.follow_fieldwork(spark, os.path.join(inbox, "*"), table, files_per_batch=1)

    homes = list({r.id: r for r in units.collect()}.values())
    weeks = {}
    for r in homes:
        day = r.received_at.date()
        weeks.setdefault((r.wave, day - dt.timedelta(days=day.weekday())), []).append(r)
    expected = []
    for wave, week in weeks:
        so_far = [r for (w, other), members in weeks.items() if w == wave and other <= week for r in members]
        mean = sum(r.tv_n * r.nweight for r in so_far) / sum(r.nweight for r in so_far)
        expected.append((wave, week, len(weeks[wave, week]), len(so_far), mean))
    assert canonical(found.collect()) == canonical(expected)

"""Codes and tables that must be read in full or refused."""

import pytest

from surveyframe.functions import int_code
from surveyframe.operators.survey import attach_long_weights
from surveyframe.plans import building
from surveyframe.sources import scan_delimited, sink_delimited


def test_codes_of_any_length_are_read(spark):
    codes = spark.createDataFrame([("0000000002",), (" 14 ",), ("99999999999",), ("x",), (None,)], "pba string")
    expected = [2, 14, None, None, None]
    assert [r[0] for r in codes.select(int_code("pba")).collect()] == expected
    assert [r[0] for r in codes.select(int_code(codes["pba"])).collect()] == expected


def test_report_names_an_absent_replicate_column(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/building_units.parquet").drop("finalwt50") \
        .write.parquet(f"{scratch}/building_units.parquet")
    with pytest.raises(ValueError, match="finalwt50"):
        building.usage_share_report(spark, scratch)


def test_unknown_replicate_stops_the_job(spark):
    sample = spark.createDataFrame([(1,)], "id int")
    weights = spark.createDataFrame([(1, 1, 2.0), (1, 3, 2.0)], "id int, replicate int, weight double")
    with pytest.raises(Exception, match="replicate outside 1 to 2: 3"):
        attach_long_weights(sample, weights, "id", "replicate", "weight", 2).collect()
    joined = attach_long_weights(sample, weights, "id", "replicate", "weight", 3).first()
    assert joined["rep_weights"] == [2.0, None, 2.0]


def test_delimited_text_keeps_every_value(spark, tmp_path):
    texts = ["NA", "", None, "a\nb", "a\r\nb", 'say "x", y', "back\\slash", "\\NA", "\\n", "\\", "\\-", " edge ", '"', "NA "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, cell string")
    folder = sink_delimited(rows, str(tmp_path / "cells"))
    back = scan_delimited(spark, folder, schema=rows.schema, escaped=True)
    assert dict(back.collect()) == dict(enumerate(texts))
    assert "2,NA" in "\n".join(x.value for x in spark.read.text(folder).collect()).split("\n")

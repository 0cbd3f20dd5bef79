"""Pipeline stages on their own, with other columns and without documents; all texts are made up here."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

# Columns that carry names used inside the operators.
SCHEMA = "doc_id long, text string, row_number string, label string, id string, kept string, score string"


@pytest.fixture
def folder(spark, scratch) -> str:
    item = " ".join(prose(90, 20))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_number_rows_that_have_no_number_and_keep_all_columns(spark, folder):
    base = prose(91, 120)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:119], "other"]), " ".join(prose(92, 40)),
             " ".join([*prose(93, 30), *prose(90, 20)]), None, ""]
    docs = spark.createDataFrame([(None if i == 3 else 5, x, f"own {i}", "a", "b", "c", "d") for i, x in enumerate(texts)],
                                 SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("exact duplicates", "near duplicates", "benchmark decontamination", "toxicity"):
        found = stages[name](spark, docs, folder)
        assert found.columns[:len(docs.columns)] == docs.columns
        kept[name] = sorted(int(x["row_number"][4:]) for x in found.collect())
    assert len(kept["exact duplicates"]) == 5 and {2, 3, 4} < set(kept["exact duplicates"])
    assert len(kept["near duplicates"]) == 5 and {3, 4, 5, 6} < set(kept["near duplicates"])
    assert kept["benchmark decontamination"] == [0, 1, 2, 3, 5, 6]
    assert kept["toxicity"] == [0, 1, 2, 3, 4, 5, 6]


def test_no_documents_give_no_pieces(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

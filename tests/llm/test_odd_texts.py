"""Learned scores and benchmark search on missing, empty, very long and repeated texts, all made up here."""

from __future__ import annotations

import random

import pytest

from surveyframe.llm import leakage, quality, toxicity
from tests.llm.test_corpus import prose

# Columns that carry names used inside the operators.
SCHEMA = "doc_id long, text string, label string, sample_id string, text_id string, score string"


def table(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, x, "a", "b", "c", "d") for i, x in texts], SCHEMA)


@pytest.mark.parametrize("learn, score, word", [
    (toxicity.learn_toxicity, toxicity.toxicity_score, "idiot"), (quality.learn_quality, quality.quality_score, "fine.")])
def test_every_text_gets_a_score(spark, learn, score, word):
    known = [(i, " ".join([*prose(200 + i, 30), *[word] * (5 * (i % 2))])) for i in range(60)]
    odd = [(100, None), (101, ""), (102, " \n\t"), (103, " ".join(prose(7, 60_000))), (104, "twice"), (104, "twice"),
           (None, "no id"), (105, "\x00 名前 🙂")]
    docs = table(spark, [*known, known[1], *odd])
    labels = spark.createDataFrame([*((i, i % 2) for i in range(60)), (1, 1), (100, 0), (101, None), (102, 7), (None, 1)],
                                   "doc_id long, mark int")
    model = learn(docs, labels, "mark")
    found = docs.select("doc_id", "text", score(model, "text").alias("found")).collect()
    assert len(found) == 69 and all(0 <= x.found <= 1 for x in found)
    by_text = {}
    for x in found:
        by_text.setdefault((x.text or "").strip(), set()).add(x.found)
    assert all(len(scores) == 1 for text, scores in by_text.items() if text)
    assert {x.found for x in found if x.doc_id == 100} == {x.found for x in found if x.doc_id == 101}
    marked = [x.found for x in found if x.doc_id is not None and x.doc_id < 60 and x.doc_id % 2]
    plain = [x.found for x in found if x.doc_id is not None and x.doc_id < 60 and not x.doc_id % 2]
    assert min(marked) > max(plain)


def best_score(item: list[str], text: list[str]) -> float:
    """Best local alignment by the full table: two points for an equal word, one off for any edit."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(item))


def test_leaks_are_those_of_full_tables(spark):
    draw = random.Random(5)
    items = {i: prose(300 + i, 8 + 3 * i) for i in range(8)}
    texts = {}
    for number in range(60):
        copy = []
        for word in items[number % 8]:
            change = draw.random() < (number % 6) / 12
            copy += [] if change and draw.random() < 0.3 else ["new"] * change or [word]
        texts[number] = [*prose(400 + number, 30), *copy, *prose(500 + number, 30)]
    expected = {}
    for number, text in texts.items():
        runs = {tuple(text[j:j + 3]) for j in range(len(text) - 2)}
        for i, item in items.items():
            score = best_score(item, text)
            if score >= leakage.MIN_SCORE and any(tuple(item[j:j + 3]) in runs for j in range(len(item) - 2)):
                expected[number, i] = score
    docs = table(spark, [*((i, " ".join(x).upper()) for i, x in texts.items()), (0, " ".join(texts[0])), (99, None),
                         (98, ""), (97, " ".join([*prose(8, 60_000), *items[3]]))])
    rows = [*((i, " ".join(x)) for i, x in items.items()), (0, " ".join(items[0])), (50, None), (51, ""), (None, "a b c")]
    found = leakage.leaked_items(docs, spark.createDataFrame(rows, "item_id long, text string"))
    found = {(x.doc_id, x.item_id): x.score for x in found.collect()}
    assert found.pop((97, 3)) == 1
    assert 20 < len(expected) < 60 and found == pytest.approx(expected)

"""License notices against a search by hand and on made-up notices."""

import re

import pytest

from surveyframe.llm import licenses

SCHEMA = "doc_id long, text string, row string, words string"  # the last two clash with names used inside

TEXTS = [
    None, "", "  ...  ", "Released under the MIT License.", "UNDER-THE mit\nlicense, under the MIT license",
    "Apache License, Version 2.0 and under the mit license; CC BY-NC 4.0",
    "under the mİt license", "cc by nc", "the cc by nc", "Кирилл under the MIT licenseé",
    "word " * 30_000 + "Apache License Version 2", "licensed under the GNU Lesser General Public License v3 or later",
    "SPDX-License-Identifier: Apache-2.0", "a public license for the general public", "CC BY-NC-SA 4.0",
    "This is free software under the terms of the GNU General Public License, version 3.", "100 K under the MIT License",
]


def by_hand(text: str | None) -> tuple:
    folded = re.sub("[A-Z]", lambda x: x.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(TEXTS)], SCHEMA)
    return {x.doc_id: x for x in licenses.license_notices(docs).collect()}


def test_phrases_are_counted_at_every_place(found):
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i][1:6] == by_hand(text), text[:50]
        assert 0 <= found[i].score <= 1 and (found[i].score > 0) == (found[i].labels != "")


@pytest.mark.parametrize("text,labels", [
    (TEXTS[11], "lgpl-3"), (TEXTS[12], "apache-2"), (TEXTS[13], ""), (TEXTS[14], "cc-by-nc,cc-by-nc-sa"), (TEXTS[15], "gpl-3"),
])
def test_a_detection_inside_another_is_dropped(found, text, labels):
    assert found[TEXTS.index(text)].labels == labels


def test_every_rule_starts_with_a_plain_keyword():
    rules = licenses.rules()
    assert len(rules) > 200
    assert all(re.fullmatch("[a-z0-9]+", licenses.keyword(pattern)) for pattern, *_ in rules)
    assert all(re.match(pattern, "") is None for pattern, *_ in rules)


def test_rows_without_an_id_and_repeated_rows_stay_apart(spark):
    rows = [(None, "mit license"), (None, "nothing"), (3, "gpl"), (3, "gpl"), (3, "cc0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(x.labels for x in licenses.license_notices(docs).collect()) == ["", "cc0", "gpl", "gpl", "mit"]
    assert licenses.license_notices(docs.limit(0)).count() == 0

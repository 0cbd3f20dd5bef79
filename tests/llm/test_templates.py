"""Template lines against a search by hand, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from surveyframe.llm import templates

SCHEMA = "doc_id long, text string, row string, at int"  # the last two clash with names used inside


def cleaned(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    return [tuple(x) for x in templates.drop_template_lines(docs).collect()]


def by_hand(rows: list[tuple]) -> list[tuple]:
    def turn(i):
        return -2**63 if i is None else i

    where, branches = defaultdict(set), defaultdict(dict)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if words := tuple(re.findall(r"[^ \t\r\f\v]+", line)):
                where[words].add((turn(i), text))
    for words, found in where.items():
        start = tuple("<*>" if re.search(r"[\d@/\\]", w) else w for w in words[:2])
        branches[len(words), start][words] = min(found)[0]
    starts = {words: min(found)[0] for words, found in where.items() if len(found) >= 3}
    for lines in branches.values():
        uses = Counter((k, w) for words in lines for k, w in enumerate(words))
        shapes = defaultdict(dict)
        for words, first in lines.items():
            fixed = tuple((k, w) for k, w in enumerate(words) if uses[k, w] >= 10)
            if len(fixed) > 2 and 2 * len(fixed) >= len(words):
                shapes[fixed][words] = first
        for members in shapes.values():
            if len(members) >= 10 and len(set(members.values())) >= 10:
                for words in members:
                    starts[words] = min([starts.get(words, 2**63), *members.values()])
    out = []
    for i, text in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if turn(i) <= starts.get(tuple(re.findall(r"[^ \t\r\f\v]+", x)), 2**63)]
        out.append((i, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return out


def corpus() -> list[tuple]:
    """Posts with headers, menus and prose of few words, so that lines of the same build are common."""
    draw = random.Random(4)
    names, words = ["Ana", "Bo", "Cy", "Di", "Eve"], "the a cat dog runs sits here there now".split()
    rows = []
    for i in range(120):
        lines = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 9))) for _ in range(6)]
        if i % 3 == 0:
            lines.insert(draw.randrange(6), f"Posted by {draw.choice(names)}{i} in  Travel on 2020-01-{i % 28}")
        if i % 4 == 0:
            lines.append(f"{i} replies so far, log in\tto answer")
        if i % 20 == 0:
            lines.insert(0, "Home\tNews\t About us ")
        rows.append((i, "\n".join(lines)))
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, "x " * 40_000 + "\nHome News About us\n"), (None, "no id\nHome News About us")]


def test_templates_match_a_search_by_hand(spark):
    rows = corpus()
    found, expected = cleaned(spark, rows), by_hand(rows)
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(x[2] for x in expected) > 60


@pytest.mark.parametrize("lines", [
    ["The capital of France is Paris today.", "The capital of Spain is Madrid today.", "The capital of Peru is Lima today."],
    ["In 2021 the firm sold 9 boats.", "In 2019 the firm sold 500 boats.", "In 1999 the firm sold 7 boats."],
    ["It is cold", "It is warm", "hi", "hi"],
])
def test_sentences_of_the_same_build_stay(spark, lines):
    assert {x[2] for x in cleaned(spark, list(enumerate(lines)))} == {0}


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rows = [(1, "first\nshared line"), (2, "one text\nshared line"), (2, "another text\nshared line"), (3, "twice"), (3, "twice")]
    found = cleaned(spark, rows)
    assert sorted(x[3] for x in found) == ["another text", "first\nshared line", "one text", "twice", "twice"]
    assert cleaned(spark, []) == []

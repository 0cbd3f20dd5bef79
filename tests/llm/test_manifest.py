"""Merkle manifests against a tree built by hand, on small rows made up here."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from surveyframe.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs, level by level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(places):
            first = i - i % 8
            proofs[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
            places[leaf] = i // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    """(id, leaf) to subroot, root and proof."""
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, encoded(r[0], r[2])))
    groups = [list(group) for _, group in groupby(order, key=lambda r: r[1])]
    trees = [tree([encoded(i, text) for i, _, text in group]) for group in groups]
    root, tops = tree([top for top, _ in trees])
    return {(i, encoded(i, text)): (top, root, proof + above)
            for group, (top, proofs), above in zip(groups, trees, tops) for (i, _, text), proof in zip(group, proofs)}


def listed(spark, rows: list[tuple]):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, digest string")
    return manifest.manifest(docs, manifest.row_digest([F.col("doc_id"), F.col("text")]))


def test_manifest_matches_a_tree_built_by_hand(spark):
    rows = [(i * 3, "de", f"text {i}") for i in range(75)] + [(1, None, None), (2, "", ""), (4, "é", "名前 " * 5000),
                                                              (None, "z", "no id"), (5, "z", "A"), (7, "Z", "one leaf")]
    found = {(x.doc_id, x.leaf): (x.subroot, x.root, [tuple(step) for step in x.proof]) for x in listed(spark, rows).collect()}
    assert found == expected(rows)


def test_trees_higher_than_a_block(spark):
    rows = [(i, "en", str(i)) for i in range(manifest.BLOCK + 9)] + [(-i, "fr", str(i)) for i in range(1, 4)]
    truth = expected(rows)
    found = listed(spark, rows).withColumn("back", manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(truth)
    assert all(x.back == x.root and (x.subroot, x.root, [tuple(s) for s in x.proof]) == truth[x.doc_id, x.leaf] for x in found)


def test_repeated_rows_are_leaves_of_their_own(spark):
    found = listed(spark, [(1, "en", "same"), (1, "en", "same"), (2, "en", "other")]).collect()
    leaves = [encoded(1, "same")] * 2 + [encoded(2, "other")]
    assert len(found) == 3 and {x.root for x in found} == {digest("".join(leaves))}


def test_a_changed_row_leads_to_another_root(spark):
    found = listed(spark, [(i, "en", f"Text {i}") for i in range(20)]) \
        .withColumn("changed", manifest.folded(F.sha2(F.lit("other").cast("binary"), 256), "proof")).collect()
    assert all(x.changed != x.root for x in found)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert listed(spark, []).count() == 0

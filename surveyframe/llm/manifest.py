"""A Merkle manifest of a dataset: one digest for all rows and a proof for each of them.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a tree above them.  Digests go up by time-forward processing: nodes
are labelled so that a parent comes after its children, and a priority queue
ordered by label hands it their digests when its turn comes.  A sweep in
reverse then hands every node the rest of its proof, down to the leaves.

The queue is external.  A task holds it for a block of LEVELS levels only, and
what a block sends further up or down waits, sorted by block, in a shuffle.  So
a group may hold most of the rows, and no task sees more than a block of them.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS

PROOF = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


# ---------------------------------------------------------------- digests and proofs as columns

def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or a hyphen if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def siblings(proof: Column | str) -> Column:
    """Everything that stands beside a leaf's branch, level by level and left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


# ---------------------------------------------------------------- sweeps over a block

def _height(nodes: int) -> int:
    """Levels from so many nodes up to a single one, as far as a block reaches."""
    height = 0
    while nodes > 1 and height < LEVELS:
        nodes, height = ceil(nodes / FANOUT), height + 1
    return height


def swept_up(digests: list[str], height: int) -> list[list[str]]:
    """Digests of all nodes of a block, level by level."""
    levels: list[list[str]] = [digests, *[[] for _ in range(height)]]
    queue = [(1, i // FANOUT, i, digest) for i, digest in enumerate(digests)] if height else []
    while queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        levels[level].append(digest)
        if level < height:
            heappush(queue, (level + 1, node // FANOUT, node, digest))
    return levels


def swept_down(levels: list[list[str]], rest: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Proof of every lowest node, given the one of the highest: what stands before and after it in each run."""
    proofs = [rest]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            first = i - i % FANOUT
            step = ("".join(nodes[first:i]), "".join(nodes[i + 1:first + FANOUT]))
            below.append([step, *proofs[i // FANOUT]])
        proofs = below
    return proofs


def _block_digests(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    table = table.sort_by("at")
    return table, swept_up(table["digest"].to_pylist(), _height(table["size"][0].as_py()))


def _send_up(table: pa.Table) -> pa.Table:
    table, levels = _block_digests(table)
    return pa.table({"tree": table["tree"][:1], "at": pa.array([table["at"][0].as_py() // BLOCK]),
                     "size": pa.array([ceil(table["size"][0].as_py() / BLOCK)]), "digest": pa.array(levels[-1])})


def _send_down(table: pa.Table, above: pa.Table) -> pa.Table:
    table, levels = _block_digests(table)
    proofs = swept_down(levels, [(x["before"], x["after"]) for x in above["proof"][0].as_py()])
    steps = [step for proof in proofs for step in proof]
    before, after = ([step[i] for step in steps] for i in (0, 1))
    ends = np.concatenate([[0], np.cumsum([len(proof) for proof in proofs])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP)))
    return table.append_column("proof", lists) \
        .append_column("top", pa.array([above["top"][0].as_py()] * len(table), pa.string())) \
        .append_column("root", pa.array([above["root"][0].as_py()] * len(table), pa.string()))


# ---------------------------------------------------------------- trees of any size

def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its tree (``at``, from 0) and the tree's number of rows (``size``).

    Rows are sorted over all tasks at once; only the number of rows that each
    task has of a tree is added up.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("run"))
    before = F.sum("run").over(Window.partitionBy("tree").orderBy("part")) - F.col("run")
    shifts = runs.select("tree", "part", (before - F.col("first")).alias("shift"),
                         F.sum("run").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(shifts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")) \
        .drop("row", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def upward(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every LEVELS-th level: leaves first, and at last one node for each tree."""
    tables = [leaves.select("tree", "at", "size", "digest")]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1 or len(tables) == 1:
        tables.append(_blocks(tables[-1]).applyInArrow(_send_up, "tree string, at long, size long, digest string")
                      .checkpoint())
        most = ceil(most / BLOCK)
    return tables


def downward(leaves: DataFrame, tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with their ``proof``, the ``top`` of their tree and the ``root``; ``tops`` has those of each tree."""
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for nodes in [*reversed(tables[1:-1]), leaves]:
        schema = T.StructType([*nodes.schema, *T._parse_datatype_string(f"proof {PROOF}, top string, root string")])
        sent = above.select("tree", F.col("at").alias("block"), "proof", "top", "root").groupBy("tree", "block")
        above = _blocks(nodes).cogroup(sent).applyInArrow(_send_down, schema)
    return above


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Proofs for rows with the columns ``tree`` and ``digest``; ``order`` sorts the rows of a tree.

    Trees are sorted by name under the root.  Adds ``proof`` (what stands
    before and after the row's branch, level by level), ``top`` (the root of its
    tree) and ``root``.
    """
    leaves = numbered(leaves, order)
    tables = upward(leaves)
    tops = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = numbered(tops, ["name"])
    above = upward(tops)
    root = above[-1].select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("top"),
                            F.col("digest").alias("root"))
    proven = downward(tops, above, root).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("top"),
                                                "root").checkpoint()
    return downward(leaves, tables, proven).drop("at", "size")


def manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """Manifest of a table: the id, ``leaf``, ``subroot`` of the row's group, ``root`` and ``proof``.

    Leaves ascend by id in their group, rows without an id first and rows with
    the same id by digest; groups ascend by name, null first.  Every FANOUT
    nodes in a row become one until a single one is left.  A row that occurs
    twice is two leaves, and an empty table gives an empty manifest.  ``carry``
    adds columns computed from the rows, which may be called what they like.
    """
    carry = carry or {}
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(id_col).alias("id"), leaf.alias("digest"),
                         F.struct(F.lit(0), *[column.alias(name) for name, column in carry.items()]).alias("carried"))
    proven = prove(leaves.checkpoint(), ["id", "digest"])
    return proven.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                         "proof", *[F.col("carried")[name].alias(name) for name in carry])

"""Boilerplate lines found by a template tree and dropped, with Spark's own functions only.

A line goes down a tree of fixed depth: by its number of words, then by its
first words, to a branch.  There, lines that many documents repeat as they are
form a template.  So do many different lines that agree in most words: a
position where a branch's lines have words of their own is a variable field.
Two sentences of the same build are no template.

Lines are told apart by digests.  Only branches with enough different lines have
their words read, and of copies only one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First words that all lines of a branch share.
DEPTH = 2
# Documents from which on a line that is repeated as it stands is a template.
DOCUMENTS = 3
# Different lines, each from another document, that it takes to see a template with variable fields.
VARIANTS = 10

# What may be sent to every task at once; larger tables meet the texts in a shuffle.
SENT_BYTES = 16 << 20

SPACES = " \t\r\f\v"
# Words that hold a digit, an address or a path are fields even at the start of a line.
FIELD = r"(?<!\S)[^\s\d@/\\]*+[\d@/\\]\S*"


def single_spaced(line: Column) -> Column:
    """The line with one space between words and none around them."""
    line = F.btrim(line, F.lit(SPACES))
    spaced = line.contains("  ")
    for space in SPACES[1:]:
        spaced = spaced | line.contains(space)
    return F.when(spaced, F.regexp_replace(line, r"[ \t\r\f\x0B]+", " ")).otherwise(line)


def in_tree(texts: DataFrame) -> DataFrame:
    """Where each line that isn't empty stands (``turn``, ``row``, ``at``), and digests of its branch and of itself."""
    lines = texts.select("turn", "row", F.posexplode(F.split("text", "\n")).alias("at", "line")) \
        .select("turn", "row", "at", single_spaced(F.col("line")).alias("line")).where("line != ''")
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    start = F.regexp_replace(F.substring_index("line", " ", DEPTH), FIELD, "<*>")
    return lines.select("turn", "row", "at", F.xxhash64(words, start).alias("branch"), F.xxhash64("line").alias("leaf"))


def _flags(places: str) -> Column:
    """True at each of the ascending places and false before and between them, in time that grows with the last one."""
    gaps = F.zip_with(places, F.concat(F.array(F.lit(-1)), places), lambda place, before: place - before - 1)
    return F.flatten(F.transform(F.filter(gaps, lambda gap: gap.isNotNull()),
                                 lambda gap: F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))))


def _flagged(places: DataFrame, name: str) -> DataFrame:
    """Places of each document as flags of its lines."""
    return places.groupBy("turn", "row").agg(F.sort_array(F.collect_set("at")).alias("places")) \
        .select("turn", "row", F.size("places").alias(f"n_{name}"), _flags("places").alias(name))


def templates_with_fields(texts: DataFrame, lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Leaves (branch, leaf) of templates with variable fields, and where the template starts.

    A word is fixed if VARIANTS different lines of the branch have it at the
    same position.  Lines with the same fixed words form a template if there are
    as many of them, from as many documents, and they have more fixed words than
    the first ones and no fewer than fields.
    """
    def many(groups: DataFrame, keys: list[str]) -> DataFrame:
        return groups.groupBy(*keys).agg(F.count("*").alias("variants"), F.count_distinct("first").alias("documents"),
                                         F.min("first").alias("start")) \
            .where((F.col("variants") >= VARIANTS) & (F.col("documents") >= VARIANTS)).select(*keys, "start")

    busy = leaves.join(many(leaves, ["branch"]).select("branch"), "branch").select("branch", "leaf", "first").checkpoint()
    one = lines.join(busy, ["branch", "leaf"]).groupBy("branch", "leaf") \
        .agg(F.min(F.struct("turn", "row", "at")).alias("place")).select("place.*")
    chosen = _flagged(one, "chosen").checkpoint()
    if (chosen.agg(F.sum(F.size("chosen") + 64)).first()[0] or 0) <= SENT_BYTES:
        chosen = F.broadcast(chosen)
    read = texts.join(chosen, ["turn", "row"]).select(F.explode(F.zip_with(
        F.split("text", "\n"), "chosen", lambda line, chosen: F.when(chosen, line))).alias("line")) \
        .where("line is not null").select(single_spaced(F.col("line")).alias("line"))
    words = read.select(F.xxhash64("line").alias("leaf"), F.posexplode(F.split("line", " ")).alias("position", "word")) \
        .join(busy.select("branch", "leaf"), "leaf") \
        .select("branch", "leaf", "position", F.xxhash64("word").alias("word")).checkpoint()
    fixed = words.groupBy("branch", "position", "word").agg(F.count_distinct("leaf").alias("uses")) \
        .where(F.col("uses") >= VARIANTS).withColumn("fixed", F.xxhash64("position", "word")).drop("uses")
    shapes = words.distinct().join(fixed, ["branch", "position", "word"], "left").groupBy("branch", "leaf") \
        .agg(F.bit_xor("fixed").alias("template"), F.count("fixed").alias("n_fixed"), F.count("*").alias("n_words")) \
        .where((F.col("n_fixed") > DEPTH) & (2 * F.col("n_fixed") >= F.col("n_words"))) \
        .join(busy, ["branch", "leaf"]).checkpoint()
    return shapes.join(many(shapes, ["branch", "template"]), ["branch", "template"]).select("branch", "leaf", "start")


def drop_template_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose template also stands in a document with a smaller id.

    Returns the id, ``n_lines``, ``n_dropped`` and ``kept_text``, one row per
    input row.  Lines end with a line feed; empty ones always stay, and so do
    those of a template's first document.  A null text has no lines and stays
    null.  Rows without an id come first; of rows that share an id none is
    earlier than the others, and a row that is repeated as it is counts once.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("turn"),
                             F.xxhash64(id_col, text_col).alias("row"))
    lines = in_tree(texts).checkpoint()
    leaves = lines.groupBy("branch", "leaf").agg(F.min("turn").alias("first"), F.count_distinct("row").alias("documents")) \
        .checkpoint()
    repeated = leaves.where(F.col("documents") >= DOCUMENTS).select("branch", "leaf", F.col("first").alias("start"))
    known = repeated.union(templates_with_fields(texts, lines, leaves)).groupBy("branch", "leaf") \
        .agg(F.min("start").alias("start")).checkpoint()
    dropped = _flagged(lines.join(known, ["branch", "leaf"]).where("turn > start"), "dropped")
    parts = F.split("text", "\n")
    return texts.join(dropped, ["turn", "row"], "left").select(
        F.col("id").alias(id_col), F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(
            F.zip_with(parts, "dropped", lambda line, drop: F.when(~F.coalesce(drop, F.lit(False)), line)), "\n"))
        .alias("kept_text"))


def documents_without_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the template lines of earlier ones."""
    return drop_template_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""License notices in texts, found by ordered signature rules with Spark's own functions only.

A text is read as lower-case words.  Few of them are keywords, and only there a
passage is cut out and tried against the rules of its keyword.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped: "lesser general public license" is no "general public
license".  Phrases that have to be counted always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.functions.exprs import sql_string

# Anything but ASCII letters, digits and characters beyond ASCII stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are counted wherever they stand, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licenses as texts write them.  The first word is the rule's keyword.
NAMES = """
mit            mit licen[sc]e
mit            expat licen[sc]e
mit-0          mit no attribution( licen[sc]e)?
mit-0          mit 0( licen[sc]e)?
apache-2       apache( software)? licen[sc]e( v| version)? ?2( 0)?
apache-2       apache 2( 0)?( licen[sc]e)?
apache-1       apache( software)? licen[sc]e( v| version)? ?1( [01])?
apache         apache( software| public)? licen[sc]e
bsd-0          0bsd
bsd-0          zero clause bsd( licen[sc]e)?
bsd-2          bsd 2 clause( licen[sc]e)?
bsd-2          simplified bsd licen[sc]e
bsd-2          freebsd licen[sc]e
bsd-3          bsd 3 clause( licen[sc]e)?
bsd-3          new bsd licen[sc]e
bsd-3          modified bsd licen[sc]e
bsd-3          revised bsd licen[sc]e
bsd-4          bsd 4 clause( licen[sc]e)?
bsd-4          original bsd licen[sc]e
bsd            bsd( style)? licen[sc]e
gpl-1          general public licen[sc]e( v| version)? ?1( 0)?
gpl-2          general public licen[sc]e( v| version)? ?2( 0)?( or( any)? later)?
gpl-2          gpl( v| version)? ?2( 0)?( only| or later)?
gpl-2          gplv2( only| or later)?
gpl-3          general public licen[sc]e( v| version)? ?3( 0)?( or( any)? later)?
gpl-3          gpl( v| version)? ?3( 0)?( only| or later)?
gpl-3          gplv3( only| or later)?
gpl            general public licen[sc]e
gpl            gpl
lgpl-2         lesser general public licen[sc]e( v| version)? ?2( [01])?( or( any)? later)?
lgpl-2         library general public licen[sc]e( v| version)? ?2( 0)?( or( any)? later)?
lgpl-2         lgpl( v| version)? ?2( [01])?( only| or later)?
lgpl-3         lesser general public licen[sc]e( v| version)? ?3( 0)?( or( any)? later)?
lgpl-3         lgpl( v| version)? ?3( 0)?( only| or later)?
lgpl-3         lgplv3( only| or later)?
lgpl           lesser general public licen[sc]e
lgpl           library general public licen[sc]e
lgpl           lgpl
agpl-3         affero general public licen[sc]e( v| version)? ?3( 0)?( or( any)? later)?
agpl-3         agpl( v| version)? ?3( 0)?( only| or later)?
agpl-3         agplv3( only| or later)?
agpl           affero general public licen[sc]e
agpl           agpl
gfdl           free documentation licen[sc]e( version)?( 1( [123])?)?
gfdl           gfdl( 1( [123])?)?
mpl-1          mozilla public licen[sc]e( v| version)? ?1( [01])?
mpl-2          mozilla public licen[sc]e( v| version)? ?2( 0)?
mpl-2          mpl 2( 0)?
mpl            mozilla public licen[sc]e
epl-1          eclipse public licen[sc]e( v| version)? ?1( 0)?
epl-2          eclipse public licen[sc]e( v| version)? ?2( 0)?
epl            eclipse public licen[sc]e
edl            eclipse distribution licen[sc]e( v| version)?( 1( 0)?)?
cddl           common development and distribution licen[sc]e( version)?( 1( [01])?)?
cddl           cddl( 1( [01])?)?
cpl            common public licen[sc]e( version)?( 1( 0)?)?
ipl            ibm public licen[sc]e( version)?( 1( 0)?)?
artistic       artistic licen[sc]e( version)?( [12]( 0)?)?
isc            isc licen[sc]e
zlib           zlib( libpng)? licen[sc]e
libpng         libpng licen[sc]e
boost          boost software licen[sc]e( version)?( 1( 0)?)?
unlicense      unlicense
wtfpl          wtfpl
eupl           european union public licen[sc]e( v| version)?( 1( [012])?)?
eupl           eupl( v| version)?( 1( [012])?)?
cecill         cecill( [bc])?( licen[sc]e)?( version)?( 2( [01])?)?
osl            open software licen[sc]e( v| version)?( [123]( 0)?)?
afl            academic free licen[sc]e( v| version)?( [123]( 0)?)?
ms-pl          microsoft public licen[sc]e
ms-rl          microsoft reciprocal licen[sc]e
python         python software foundation licen[sc]e( version)?( 2)?
python         psf licen[sc]e
php            php licen[sc]e( version)?( 3( 01?)?)?
ruby           ruby licen[sc]e
ncsa           ncsa( open source)? licen[sc]e
postgresql     postgresql licen[sc]e
openssl        openssl licen[sc]e
x11            x11 licen[sc]e
w3c            w3c software( notice and)?( document)? licen[sc]e
upl            universal permissive licen[sc]e( v| version)?( 1( 0)?)?
sspl           server side public licen[sc]e( v| version)?( 1)?
busl           business source licen[sc]e( 1 1)?
elastic        elastic licen[sc]e( v| version)?( 2( 0)?)?
ofl            open font licen[sc]e( version)?( 1( [01])?)?
odbl           open( data commons open)? database licen[sc]e( v| version)?( 1( 0)?)?
odc-by         open data commons attribution licen[sc]e( v| version)?( 1( 0)?)?
pddl           public domain dedication and licen[sc]e( v| version)?( 1( 0)?)?
ogl            open government licen[sc]e( v| version)?( [123]( 0)?)?
openrail       openrail( m)?( licen[sc]e)?
llama          llama( [234]( [0-9])?)? community licen[sc]e( agreement)?
cc-by-nc-sa    cc by nc sa( [1234]( [05])?)?
cc-by-nc-nd    cc by nc nd( [1234]( [05])?)?
cc-by-nc       cc by nc( [1234]( [05])?)?
cc-by-sa       cc by sa( [1234]( [05])?)?
cc-by-nd       cc by nd( [1234]( [05])?)?
cc-by          cc by( [1234]( [05])?)?
cc0            cc0( 1( 0)?)?( universal)?
cc-by-nc-sa    creative commons attribution non ?commercial share ?alike( [1234] [05])?
cc-by-nc-nd    creative commons attribution non ?commercial no ?deriv(ative)?s( [1234] [05])?
cc-by-nc       creative commons attribution non ?commercial( [1234] [05])?
cc-by-sa       creative commons attribution share ?alike( [1234] [05])?
cc-by-nd       creative commons attribution no ?deriv(ative)?s( [1234] [05])?
cc-by          creative commons attribution( [1234] [05])?
cc0            creative commons( cc0)?( zero)?( 1 0) universal
cc             creative commons( public)? licen[sc]e
"""

# Sentences that stand in a license's own text or its usual notice.
SENTENCES = """
mit            permission is hereby granted free of charge to any person obtaining a copy
boost          permission is hereby granted free of charge to any person or organization obtaining a copy
isc            permission to use copy modify and or distribute this software for any purpose
gfdl           permission is granted to copy distribute and or modify this document under the terms
bsd            redistribution and use in source and binary forms with or without modification
bsd-3          neither the name of .* nor the names of its contributors may be used
gpl            everyone is permitted to copy and distribute verbatim copies of this license document
gpl            this program is free software you can redistribute it and or modify it
lgpl           this library is free software you can redistribute it and or modify it
mpl-2          this source code form is subject to the terms of the mozilla public license
unlicense      this is free and unencumbered software released into the public domain
zlib           altered source versions must be plainly marked as such
wtfpl          do what the fuck you want to public license
public-domain  released (in)?to the public domain
public-domain  dedicated to the public domain
public-domain  placed in the public domain
"""

# What leads from a notice to a license's name, and from a tag that machines read.
NOTICE = "under( the| an?)?( terms( and conditions)? of( the)?)?( gnu)? "
TAG = "spdx license identifier "

# Kinds of rules by priority, and how sure a detection is.
NAMED, WORDED, NOTICED, TAGGED = 1, 2, 3, 4
SURE = {NAMED: 0.7, WORDED: 0.9, NOTICED: 0.95, TAGGED: 1.0}

# Words of a passage, from its keyword on; no rule looks further.
PASSAGE_WORDS = 24


def rules() -> list[tuple[str, str, int, bool]]:
    """All rules in order: pattern, label, priority and whether it is a phrase to count."""
    names, sentences = ([line.split(None, 1) for line in text.strip().splitlines()] for text in (NAMES, SENTENCES))
    return [
        *((phrase, label, NOTICED, True) for phrase, label in PHRASES.items()),
        *((TAG + name, label, TAGGED, False) for label, name in names),
        *((NOTICE + name, label, NOTICED, False) for label, name in names),
        *((sentence, label, WORDED, False) for label, sentence in sentences),
        *((name, label, NAMED, False) for label, name in names),
    ]


def keyword(pattern: str) -> str:
    """The first word of a pattern, which has to be plain."""
    return pattern.replace("(", " ").split(" ", 1)[0]


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a small table: ``keyword``, ``pattern``, ``label``, ``priority``, ``counted`` and ``place``."""
    values = ", ".join(f"({sql_string(keyword(pattern))}, {sql_string(f'^(?:{pattern})(?= |$)')}, {sql_string(label)}, "
                       f"{priority}, {str(counted).lower()}, {place})"
                       for place, (pattern, label, priority, counted) in enumerate(rules()))
    return spark.sql(f"SELECT * FROM VALUES {values} AS rules(keyword, pattern, label, priority, counted, place)")


def lower_words(text: Column | str) -> Column:
    """Words with A-Z as a-z; a null text has none.

    The Kelvin sign is the one character beyond ASCII whose lower case is an
    ASCII letter, so it is taken out of the way first.
    """
    plain = F.lower(F.replace(F.col(text) if isinstance(text, str) else text, F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), BETWEEN), "")


def passages(texts: DataFrame) -> DataFrame:
    """Number of words of each text, and what stands at its keywords: (``start``, ``passage``)."""
    keywords = sorted({keyword(pattern) for pattern, *_ in rules()})
    words = texts.select("row", "id", F.inline(F.array(F.struct(lower_words("text").alias("words")))))
    at = F.filter(F.transform("words", lambda word, i: F.when(word.isin(keywords), i)), lambda i: i.isNotNull())
    return words.select("row", "id", "words", F.size("words").cast("long").alias("n_words"), at.alias("places")) \
        .select("row", "id", "n_words", F.transform("places", lambda i: F.struct(
            i.cast("long").alias("start"),
            F.array_join(F.slice("words", i + 1, F.lit(PASSAGE_WORDS)), " ").alias("passage"))).alias("passages"))


def without_contained(found: DataFrame) -> DataFrame:
    """Drop detections that lie inside another one of the same text with the same or a higher priority."""
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "place") \
        .rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(*[F.when(F.col("priority") == p, F.max(F.when(~F.col("counted") & (F.col("priority") >= p),
                                                                     F.col("end"))).over(before)) for p in SURE])
    return found.withColumn("reach", reach).where(F.col("counted") | F.col("reach").isNull() | (F.col("reach") < F.col("end")))


def license_notices(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that each text names.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    PHRASES), ``first_word`` and ``last_word`` (the first and the last of these
    places, null without one), ``base_labels`` and ``labels`` (of the phrases, and
    of all rules; distinct, sorted and joined by commas) and ``score``, how sure
    the surest detection is.  Null and empty texts have no words and a score of
    0.  Rows may lack an id or repeat one.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(text_col).alias("text"))
    read = passages(texts).checkpoint()
    tried = read.select("row", F.inline("passages")) \
        .withColumn("keyword", F.substring_index("passage", " ", 1)).join(rule_table(documents.sparkSession), "keyword") \
        .withColumn("match", F.expr("regexp_extract(passage, pattern, 0)")).where("match != ''")
    found = tried.select("row", "start", "label", "priority", "counted", "place",
                         (F.col("start") + F.size(F.split("match", " "))).alias("end"))
    counted = F.when(F.col("counted"), F.col("start"))
    sure = F.coalesce(*[F.when(F.col("priority") == p, F.lit(x)) for p, x in SURE.items()])
    named = without_contained(found).groupBy("row").agg(
        F.count(counted).alias("n_base"), F.min(counted).alias("first_word"), F.max(counted).alias("last_word"),
        F.collect_set(F.when(F.col("counted"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"),
        F.max(sure).alias("score"))
    return read.join(named, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(F.array_join(F.array_sort(x), ","), F.lit("")).alias(name)
          for x, name in (("base", "base_labels"), ("all", "labels"))],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that all documents name."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))

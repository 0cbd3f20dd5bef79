"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surveyframe.llm import exact, leakage, near, phrases, pieces, quality, token_files, toxicity, warc

SCHEMA = "doc_id long, text string, id string, n_words string"  # the last two clash with names used inside
VOCABULARY = [a + b for a in "ka lo mi ne ru si ta vo zu be".split() for b in "ra nd st lk mm".split()]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(VOCABULARY) + str(draw.randrange(40)) * draw.randrange(2) for _ in range(n)]


def rows() -> list[tuple]:
    base, shared = prose(1, 200), prose(2, 30)
    edited = [*base[:100], "edited", *base[101:]]
    texts = [" ".join(base), "\t" + "\n".join(base), " ".join(edited), None, "", "  ", "one", "one", "Two Words",
             " ".join([*prose(3, 60), *shared, *prose(4, 50)]), " ".join([*prose(5, 20), *shared]),
             " ".join(prose(6, 4000)), "été ñandú 名前   x", " ".join(shared[:12])]
    return [(i, text, "x", None) for i, text in enumerate(texts, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates_match_normalised_texts(docs, none):
    found = by_id(exact.exact_duplicates(docs))
    groups: dict[str, list] = {}
    for i, text, *_ in rows():
        groups.setdefault("".join(split(text)), []).append((-len(text or ""), i))
    for members in groups.values():
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size) == (min(members)[1], len(members))
    assert exact.exact_duplicates(none).count() == 0


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    texts = [(None, "one text"), (None, "another text"), (7, "a third"), (7, "a fourth"), (8, "twice"), (8, "twice")]
    found = exact.exact_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(x.group_size for x in found) == [1, 1, 1, 1, 2, 2]
    assert sum(x.kept for x in found) == 5


def test_pipeline_keeps_each_text_once_whatever_its_id(spark, scratch):
    giant = [" ".join(prose(i, 12_000)) for i in (70, 71)]
    texts = [(None, "one text"), (None, "another text"), (7, giant[0]), (7, giant[1]), (8, "twice"), (8, "twice"),
             (None, " ".join(prose(72, 20))), (9, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(None, texts[6][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    model = pieces.model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    expected = [(i, model.encode(text or "")) for i, text in [*texts[:5], texts[7]]]
    assert sorted(map(str, ((x.doc_id, list(x.pieces)) for x in found))) == sorted(map(str, expected))


def test_near_duplicates_match_all_pairs(docs, none):
    found = by_id(near.near_duplicates(docs))
    sets = {}
    for i, text, *_ in rows():
        words = split((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert near.near_duplicates(none).count() == 0


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    base = prose(60, 104)
    texts = [base, [*base[:-10], *prose(61, 10)], [*base[:-20], *prose(62, 20)]]
    sets = [{tuple(x[j:j + 5]) for j in range(100)} for x in texts]
    near_copy, other = (len(sets[0] & x) / len(sets[0] | x) for x in sets[1:])
    assert other < 0.8 <= near_copy < 0.85
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string") \
        .withColumn(corpus_pipeline.ROW, F.col("doc_id"))
    assert {x.doc_id for x in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_blocks_link_groups_whose_first_texts_are_far_apart():
    import pyarrow as pa
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 6, 12, 500)]
    table = pa.table({"id": [1, 2, 3, 4], "component": [1, 2, 3, 4], "shingles": [x.tobytes() for x in sets]})
    links = near._compare(85)(table).to_pylist()
    assert {(x["low"], x["high"]) for x in links} == {(1, 2), (2, 3)}


def test_repeated_passages_match_window_sets(docs, none):
    found = by_id(phrases.remove_repeated_passages(docs))
    first: dict[tuple, int] = {}
    for i, text, *_ in rows():
        words = split(text)
        starts = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        for window in starts:
            first.setdefault(window, i)
        gone = {j + k for j, window in enumerate(starts) if first[window] < i for k in range(13)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i][1:] == (len(words), len(gone), kept)
    assert phrases.remove_repeated_passages(none).count() == 0


def test_words_beyond_the_characters_stay_apart():
    codes = np.array([0, 1_100_001, 500_000, 7, 1_000_007])
    text, width = phrases.spelled(codes)
    words = [text[i:i + width] for i in range(0, len(text), width)]
    assert width == 2 and len(set(words)) == len(codes)
    assert {x[0] for x in words}.isdisjoint(x[1] for x in words)
    text, width = phrases.spelled(np.arange(60_000))
    assert width == 1 and len(set(text)) == 60_000


def test_leaks_are_found_edited_or_not(spark, docs, none):
    item = rows()[9][1].split()[60:90]
    edited = [w for j, w in enumerate(item) if j % 11 != 5]
    more = docs.union(spark.createDataFrame([(99, " ".join([*prose(8, 50), *edited, *prose(9, 9)]), None, None)], SCHEMA))
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(77, 30))), (3, None), (4, "a b")],
                                  "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.score for x in leakage.leaked_items(more, items).collect()}
    assert set(found) == {(10, 1), (11, 1), (99, 1)}
    assert found[10, 1] == 1.0 > found[99, 1]
    assert leakage.leaked_items(none, items).count() == 0


def test_leaks_are_found_with_every_fifth_word_replaced(spark):
    """Made-up copies: some documents hold the items as they are, one holds them edited."""
    items = {1: prose(21, 20), 2: prose(22, 50), 3: prose(23, 4)}
    edited = [" ".join("new" if j % 5 == 4 else w for j, w in enumerate(item)) for item in items.values()]
    whole = [" ".join([*prose(30 + i, 40), *item, *prose(40 + i, 40)]) for i, item in items.items()]
    texts = [*whole, *whole, *(" ".join([*prose(50, 40), x, *prose(51, 40)]) for x in edited)]
    found = leakage.leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                 spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()],
                                                       "item_id long, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(i, i % 3 + 1) for i in range(9)}


def test_scores_separate_held_out_texts(spark, none):
    """Made-up labels: insults beside ordinary words are toxic, words full of signs are poor."""
    data, labels = [], []
    for i in range(400):
        words = prose(100 + i, 40)
        toxic, poor = i % 5 == 0, i % 4 == 0
        words[7:7] = ["idiot"] * toxic
        data.append((i, " ".join(w + "###" * poor for w in words)))
        labels.append((i, int(toxic), int(not poor)))
    data = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    known = labels.where("doc_id < 300")
    machine, ranking = toxicity.learn_toxicity(data, known), quality.learn_quality(data, known)
    scored = data.where("doc_id >= 300").join(labels, "doc_id").select(
        "toxic", "quality", toxicity.toxicity_score(machine, "text").alias("t"),
        quality.quality_score(ranking, "text").alias("q")).collect()
    assert np.mean([(x.t >= 0.7) == x.toxic for x in scored]) > 0.95
    assert np.mean([(x.q >= 0.7) == x.quality for x in scored]) > 0.95
    assert none.select(toxicity.toxicity_score(machine, "text")).count() == 0
    assert 0 <= toxicity.learn_toxicity(none, known).bias + 1


def test_quality_weights_suit_all_pairs(spark):
    """Made-up texts and labels: no small change of the weights lowers the loss over every good and poor text."""
    draw = random.Random(9)
    marks = [int(i % 3 > 0) for i in range(150)]
    texts = [" ".join(w + "#" * (draw.random() < 0.2 - 0.1 * mark) for w in prose(500 + i, 30))
             for i, mark in enumerate(marks)]
    ranking = quality.learn_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                    spark.createDataFrame(list(enumerate(marks)), "doc_id long, quality int"))
    values = np.clip((quality.text_features(pa.array(texts)) - ranking.center) / ranking.scale, -6, 6)
    good, poor = (values[np.array(marks) == mark] for mark in (1, 0))
    lead = (good[:, None] - poor).reshape(-1, values.shape[1])
    slope = -(lead / (1 + np.exp(lead @ ranking.weights))[:, None]).mean(0) + 1e-4 * ranking.weights
    assert np.abs(slope).max() < 2e-4
    strengths = values @ ranking.weights
    assert ranking.cut == pytest.approx(np.quantile(strengths, len(poor) / len(marks)), abs=1e-6)


def test_quality_cut_counts_every_labelled_text(spark):
    """Made-up texts: as many of them reach the threshold as are labelled good, however many there are."""
    data = spark.range(24_000).select(
        F.col("id").alias("doc_id"), (F.hash("id") % 5 != 0).cast("int").alias("quality"),
        F.concat_ws(" ", *[F.substring(F.sha2(F.concat("id", F.lit(f"-{i}")), 256), F.lit(1), 1 + F.abs(F.hash("id", F.lit(i))) % 64)
                           for i in range(9)]).alias("text"))
    ranking = quality.learn_quality(data.drop("quality"), data.drop("text"))
    assert data.where(quality.quality_score(ranking, "text") >= 0.7).count() == data.where("quality = 1").count()


def test_token_files_give_back_every_id(spark, docs, none, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_tokens(docs, f"{scratch}/tokens", path)
    found, start = by_id(token_files.token_index(spark, f"{scratch}/tokens")), 0
    library = token_files.encoder(path).tokenizer
    for i, text, *_ in rows():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_tokens(none, f"{scratch}/none", path)
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


def test_texts_about_special_tokens_get_the_ids_of_the_library():
    """Made-up texts that hold the tokenizer's own signs, in several cases."""
    import pyarrow as pa
    words = token_files.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = ["It ends with <|endoftext|>.", "<|ENDOFTEXT|> Is Not <|endoftext|>", None, "A<|startoftext|>B, c. <|EndOfText|>",
             "plain words"]
    ids, counts = words.encode(pa.array(texts), 2)
    expected = [[*words.tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_any_range_of_compressed_ids_can_be_read():
    ids = np.random.default_rng(3).zipf(1.3, 20_000).clip(max=99).astype(np.uint32)
    symbols, rules, lengths = token_files.compress(ids, 100)
    assert len(symbols) < len(ids) * 0.8
    shard = {"vocabulary": 100, "symbols": symbols.tobytes(), "rules": rules.tobytes(), "lengths": lengths.tobytes()}
    for a, b in [(0, 20_000), (0, 1), (777, 5_003), (19_999, 20_000)]:
        assert (token_files.read_range(shard, a, b) == ids[a:b]).all()


def test_pieces_are_those_of_the_whole_text(docs, none, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    found = by_id(pieces.encode_documents(docs, path).withColumn("back", pieces.piece_text("pieces", path)))
    for i, text, *_ in rows():
        assert (list(found[i].pieces), found[i].back) == (pieces.model(path).encode(text or ""), text or "")
    text = "  two  spaces " + rows()[11][1] + "  "
    parts = pieces.cut(text, 100)
    assert len(parts) > 20
    assert [x for part in parts for x in pieces.model(path).encode(part)] == pieces.model(path).encode(text)
    assert pieces.encode_documents(none, path).count() == 0


def test_archives_keep_pages_and_push_filters_down(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "x")],
                                  "page_id long, url string, html string")
    warc.register_warc(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(f"{scratch}/warc")
    records = {x.record_id: x for x in spark.read.format("warc").load(f"{scratch}/warc").collect()}
    first, second = records["<urn:page:1>"], records["<urn:page:2>"]
    assert (first.record_type, first.refers_to, first.payload_bytes, first.payload) == ("revisit", "<urn:page:2>", 9, None)
    assert (second.record_type, bytes(second.payload).decode()) == ("response", "<p>é</p>")
    assert first.payload_digest == second.payload_digest == "sha1:" + warc.digest_text("<p>é</p>".encode())
    assert spark.read.format("warc").load(f"{scratch}/warc").where("record_type = 'revisit'").count() == 1


def test_archives_from_elsewhere_read_the_same_without_a_list_of_starts(spark, scratch, none):
    rows = [(i, f"http://a/{i}", None if i == 3 else f"<p>{'x' * i * 50}</p>") for i in [*range(1, 40), 7]]
    pages = spark.createDataFrame([*rows, (None, None, "y" * 3_000_000)], "page_id long, url string, html string")
    warc.register_warc(spark)
    folder = warc.full_path(spark, f"{scratch}/own")
    assert folder.startswith("file:")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    os.makedirs(f"{scratch}/other")
    for name in os.listdir(f"{scratch}/own"):
        if name.endswith(".warc.gz"):
            os.symlink(f"{scratch}/own/{name}", f"{scratch}/other/{name}")

    def read(place, payload, test):
        found = spark.read.format("warc").option("payload", payload).load(place).where(test)
        return sorted(found.collect(), key=str)

    for payload in ("true", "false"):
        for test in ("true", "record_type = 'revisit'", "record_id IN ('<urn:page:5>', '<urn:page:7>')"):
            own = read(folder, payload, test)
            assert own == read(f"{scratch}/other", payload, test)
            assert len(own) == {"true": 41, "record_type = 'revisit'": 0}.get(test, 3)
    bodies = {bytes(x.payload).decode() for x in read(folder, "true", "true")}
    assert bodies == {r.html or "" for r in pages.collect()}
    assert warc.page_records(none.selectExpr("doc_id AS page_id", "id AS url", "text AS html")).count() == 0

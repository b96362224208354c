"""Language identification on held-out rows, and the whole pipeline, over the small tables."""

import random
from itertools import combinations

import corpus_pipeline
import numpy as np
import pytest
from marginflow.llm import decontamination
from marginflow.llm.language_id import fit_language_model, identify_languages
from marginflow.llm.near_duplicates import connected, near_links, subtree_pairs
from marginflow.llm.repeats import WINDOW, Anchors, settle
from marginflow.sources.tables import load
from pyspark.sql import functions as F


def test_languages_of_rows_that_the_model_has_not_seen(spark, small_dir):
    docs = load(spark, small_dir, "documents").where("lang is not null and length(text) > 100")
    seen = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    found = identify_languages(docs.where(~seen), fit_language_model(docs.where(seen)), F.col("text"), host=F.col("source"))
    right, accepted, n = found.agg(F.avg((F.col("found_language") == F.col("lang")).cast("int")), F.avg(F.col("language_accepted").cast("int")),
                                   F.count("*")).first()
    assert n > 10
    assert right > 0.9
    assert accepted > 0.8


@pytest.mark.parametrize("common", [2_000, 12_000_000])
def test_rare_languages_stay_in_the_model(spark, common):
    rare = F.col("id") < 3
    docs = spark.range(common + 3).select(F.col("id").alias("doc_id"), F.when(rare, "es").otherwise("en").alias("lang"),
                                          F.when(rare, "los niños comen").otherwise("the children eat").alias("text"))
    assert fit_language_model(docs, sample_rows=10).languages == ("en", "es")


def test_pipeline_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir):
    docs = load(spark, small_dir, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns
        assert docs.count() > 0
    places = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert places.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_row_of_each_group_of_near_duplicates_stays(spark, small_dir):
    one, other, third = ("the cat sat on the mat all day", "a ship left the harbour at night", "rain fell on seven grey hills")
    docs = spark.createDataFrame([(4, one), (4, one), (2, one), (None, one), (None, other), (None, other), (5, third), (5, one + other)],
                                 "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, one), (None, other), (5, third), (5, one + other)], key=str)


def test_leaks_go_by_row_not_by_id(spark, tmp_path):
    item = "which of these ten words comes last in the given row"
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} then"), (1, item), (1, "clean"), (None, "clean too")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == ["clean", "clean too"]


def test_short_benchmark_items_drop_only_documents_that_mostly_consist_of_them(spark, tmp_path):
    items = [("a", "yes"), ("b", "no"), ("c", "what is the sum"), ("d", "which of these ten words comes last in the given row")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = ["yes, the ship came in", "yes no", "they asked what is the sum of it all", "which of these ten words", "", None]
    leaks = ["Yes!", "yes yes yes, so", "So what is the sum? What is the sum?", "a " * 50 + items[3][1]]
    docs = spark.createDataFrame(list(enumerate(clean + leaks)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(clean)))


def test_fingerprints_with_equal_leading_bits_are_joined_in_small_parts(spark):
    rng = random.Random(3)
    alike = [0x5A5A5 << 44 | rng.getrandbits(12) << 32 | 7 for _ in range(400)]
    values = sorted({*alike, *[x ^ 1 << rng.randrange(63) for x in alike[:100]], *[rng.getrandbits(63) for _ in range(100)]})
    distinct = spark.createDataFrame(list(enumerate(values)), "member long, fingerprint long").select("fingerprint", "member")
    largest = subtree_pairs(distinct, 2, subtree=50).groupBy("depth", "low", "high").count().agg({"count": "max"}).first()[0]
    assert largest <= 100
    expected = list(range(len(values)))
    near = [(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 2]
    before = None
    while before != expected:
        before = expected.copy()
        for a, b in near:
            expected[a] = expected[b] = min(expected[a], expected[b])
    groups = dict(map(tuple, connected(near_links(distinct, 2, subtree=50)).collect()))
    assert [groups.get(i, i) for i in range(len(values))] == expected


def test_a_benchmark_in_many_blocks_is_searched_block_by_block(spark, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    items = spark.createDataFrame([("long", " ".join(words)), ("b", " ".join(words[40:60])), ("c", "short one")], "item_id string, text string")
    texts = [" ".join(words[20:90]), "x " + " ".join(words[45:56]) + " short one", "clean", None, " ".join(words[200:209])]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), *[(None, t) for t in texts[1:]]], "doc_id long, text string")
    pieces = decontamination.benchmark_pieces(items, 10, words=50)
    assert max(len(r["text"].split()) for r in pieces.collect()) == 59
    blocks = []
    monkeypatch.setattr(decontamination, "stored", lambda df, purpose: blocks.append(purpose) or corpus_pipeline.stored(df, purpose))
    whole = decontamination.find_benchmark(docs, items)
    assert not blocks
    parts = decontamination.find_benchmark(docs, pieces, block_bytes=300)
    assert blocks.count("benchmark-matches") > 3
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def test_different_anchors_with_one_hash_are_not_taken_for_a_repeat():
    text = np.frombuffer(b"seven grey geese fly over the harbour before sunset", np.uint8)[:WINDOW]
    bounds = np.array([0, WINDOW])
    first = Anchors(text, bounds)
    compared = 0
    for i in range(int(first.at[0]), int(first.at[0]) + 32):
        other = text.copy()
        other[i] += 1
        second = Anchors(other, bounds)
        if second.at[0] == first.at[0]:
            second.hash = first.hash   # as if the hashes had collided
            records = np.vstack([a.records(np.array([0]), np.array([n]))[0] for n, a in enumerate((first, second))])
            assert settle(records, np.array([0, 1])).tolist() == [0, 0]
            compared += 1
    assert compared


def test_a_chunk_without_shared_anchors_has_no_records():
    data = np.frombuffer(bytes(range(97, 123)) * 4, np.uint8)
    anchors = Anchors(data, np.array([0, len(data)]))
    records, number, least = anchors.records(np.zeros(0, np.int64), np.array([1]))
    assert (len(records), len(number), len(least)) == (0, 0, 0) and len(settle(records, least)) == 0

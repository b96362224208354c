import hashlib

import pytest
from pyspark.sql import functions as F

from marginflow.operators import batching
from marginflow.plans import preparation


def test_shuffle_order_matches_md5_and_ignores_partitioning(spark, small_dir):
    a = preparation.shuffle_rows(spark, small_dir).collect()
    by_feed = {}
    for r in a:
        assert r["sort_key"] == hashlib.md5(f"42:{r['obs_id']}".encode()).hexdigest()
        by_feed.setdefault(r["feed_id"], []).append(r)
    for rows in by_feed.values():
        rows.sort(key=lambda r: (r["sort_key"], r["obs_id"]))
        assert [r["pos"] for r in rows] == list(range(len(rows)))
    valid = preparation._valid(spark, small_dir)
    b = batching.shuffle_rows(valid.repartition(13)).select("obs_id", "pos").collect()
    assert {(r["obs_id"], r["pos"]) for r in a} == {(r[0], r[1]) for r in b}


def test_numbering_spans_buckets(spark):
    df = spark.range(5000).select(F.lit(1).alias("g"), F.col("id"),
                                  F.md5(F.col("id").cast("string")).alias("k"))
    got = batching.number_in_order(df, "g", "k", ["id"], bucket_digits=2).collect()
    order = sorted(got, key=lambda r: (r["k"], r["id"]))
    assert [r["pos"] for r in order] == list(range(5000))


def test_batches_partial_and_single_class(spark, small_dir):
    batched = preparation.batched_samples(spark, small_dir)
    partial = {r["feed_id"]: r for r in preparation.drop_partial_batches(spark, small_dir).collect()}
    full = batched.where("full").groupBy("feed_id").count().collect()
    for r in full:
        p = partial[r["feed_id"]]
        assert r["count"] == p["n_full_batches"] * p["batch_size"]
    kept = preparation.batch_manifest(spark, small_dir).count()
    single = preparation.drop_single_class_batches(spark, small_dir).count()
    n_full = batched.where("full").select("feed_id", "batch_id").distinct().count()
    assert kept + single == n_full


def test_epochs_repeat_without_reshuffle(spark, small_dir):
    base = preparation.emit_payloads(spark, small_dir).count()
    rep = preparation.emit_payloads_epochs(spark, small_dir, epochs=3)
    assert rep.count() == 3 * base
    per = rep.groupBy("feed_id", "batch_id").agg(F.count_distinct("value").alias("v")).collect()
    assert all(r["v"] == 1 for r in per)
    with pytest.raises(ValueError):
        preparation.emit_payloads_epochs(spark, small_dir, epochs=0)

"""Reproducible shuffling, fixed-size batches and batch filters.

The shuffle orders each feed's samples by an MD5 digest of ``'<seed>:<id>'``.
The digest depends only on the sample id, so the order is the same however
the input is split into files, partitions or tasks.

Numbering rows in that order must not pull a whole feed into one task: one
feed can hold a large share of all rows.  Rows are therefore bucketed by a
hex prefix of their digest, which preserves the order between buckets.  The
small table of bucket sizes gives each bucket its starting offset, and rows
are numbered inside their bucket only.  Every window below is partitioned by
(feed, bucket) or by (feed, batch), both bounded in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.operators.config import resolved_feeds

SEED = 42
# Hex digits of the digest used as a bucket: 16**3 = 4096 buckets per feed.
BUCKET_DIGITS = 3


def shuffle_key(seed: int, *ids: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>[:<id>...]'``, the sort key of the shuffle."""
    parts = [F.lit(f"{seed}:")]
    for i, c in enumerate(ids):
        if i:
            parts.append(F.lit(":"))
        parts.append(c.cast("string"))
    return F.md5(F.concat(*parts))


def number_in_order(df: DataFrame, group: str, sort_key: str, tie_cols: list[str],
                    out: str = "pos", bucket_digits: int = BUCKET_DIGITS) -> DataFrame:
    """Add ``out``: a 0-based gapless position per ``group`` in (sort_key, ties) order.

    ``sort_key`` must be a hex string whose prefix buckets rows in order.
    """
    bucket = F.substring(F.col(sort_key), 1, bucket_digits)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket",
                           F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(group, "_bucket").orderBy(sort_key, *tie_cols)
    return (keyed.join(offsets, [group, "_bucket"])
            .withColumn(out, (F.row_number().over(inner) - 1 + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def shuffle_rows(valid: DataFrame, seed: int = SEED) -> DataFrame:
    """Valid samples with ``sort_key`` and their shuffled position ``pos`` per feed."""
    keyed = valid.withColumn("sort_key", shuffle_key(seed, F.col("obs_id")))
    return number_in_order(keyed, "feed_id", "sort_key", ["obs_id"])


def assign_batches(shuffled: DataFrame, feeds: DataFrame) -> DataFrame:
    """Cut shuffled samples into batches of the feed's batch size.

    Adds ``batch_size``, ``batch_id = pos div B``, ``row_idx = pos mod B`` and
    ``full`` (the batch holds B rows).  The feed's sample count comes from a
    per-feed partial aggregate, not from a window over the feed.
    """
    cfg = resolved_feeds(feeds).select("feed_id", "batch_size", "n_features", "c_value", "kind")
    totals = shuffled.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_valid"))
    b = F.col("batch_size").cast("long")
    return (shuffled.join(cfg, "feed_id").join(totals, "feed_id")
            .withColumn("batch_id", F.floor(F.col("pos") / b).cast("long"))
            .withColumn("row_idx", (F.col("pos") % b).cast("int"))
            .withColumn("full", F.col("batch_id") < F.floor(F.col("n_valid") / b)))


def with_batch_classes(batched: DataFrame) -> DataFrame:
    """Full batches only, with their label range, computed per bounded batch."""
    w = Window.partitionBy("feed_id", "batch_id")
    return (batched.where("full")
            .withColumn("_min_label", F.min("label").over(w))
            .withColumn("_max_label", F.max("label").over(w)))


def kept_batch_rows(batched: DataFrame) -> DataFrame:
    """Rows of full batches with at least two distinct labels; batch ids keep their gaps."""
    return (with_batch_classes(batched)
            .where(F.col("_min_label") != F.col("_max_label"))
            .drop("_min_label", "_max_label"))


def drop_partial_batches(batched: DataFrame) -> DataFrame:
    """Per feed: valid samples, full batches and the remainder rows left out."""
    per_feed = batched.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_valid"), F.first("batch_size").alias("batch_size"))
    b = F.col("batch_size").cast("long")
    return per_feed.select(
        "feed_id", "n_valid", F.col("batch_size").cast("int").alias("batch_size"),
        F.floor(F.col("n_valid") / b).cast("long").alias("n_full_batches"),
        (F.col("n_valid") % b).cast("long").alias("n_dropped"))


def drop_single_class_batches(batched: DataFrame) -> DataFrame:
    """Full batches whose samples all carry one label, with that label and the batch size."""
    per_batch = batched.where("full").groupBy("feed_id", "batch_id").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n"))
    return (per_batch.where(F.col("lo") == F.col("hi"))
            .select("feed_id", "batch_id", F.col("lo").cast("int").alias("label"), "n"))


def batch_manifest(kept_rows: DataFrame) -> DataFrame:
    """Per kept batch: ordinal among the feed's kept batches, total kept, rows, classes.

    The summary has one row per batch.  Batches are numbered in ranges of
    4096 batch ids plus the range's offset, so no task orders a whole feed.
    """
    per_batch = kept_rows.groupBy("feed_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("label")).cast("int").alias("n_classes"))
    totals = per_batch.groupBy("feed_id").agg(F.count(F.lit(1)).alias("total"))
    keyed = per_batch.withColumn("_key", F.lpad(F.hex("batch_id"), 16, "0"))
    return (number_in_order(keyed, "feed_id", "_key", ["batch_id"], out="_pos", bucket_digits=13)
            .join(totals, "feed_id")
            .select("feed_id", "batch_id", (F.col("_pos") + 1).alias("ordinal"), "total", "n_rows", "n_classes"))


def repeat_epochs(df: DataFrame, epochs: int) -> DataFrame:
    """Each row once per epoch 0 .. epochs-1: a bounded repetition with no reshuffle."""
    if not isinstance(epochs, int) or epochs < 1:
        raise ValueError(f"epochs must be an integer of at least 1, got {epochs!r}")
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))

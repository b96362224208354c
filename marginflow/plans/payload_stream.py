"""Jobs over the received payload lines: parsing, decoding, quarantine and volumes.

These are the table forms of the stream decoder; the streaming job in
:mod:`marginflow.streaming` applies the same functions to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import batching, config, payloads
from marginflow.sources.tables import load, saved


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payload_lines")


def parsed_lines(spark: SparkSession, data_dir: str, every_field: bool = False) -> DataFrame:
    """Every line with its parse status and members."""
    return payloads.parse_lines(_lines(spark, data_dir).select("line_id", "feed_id", "received_at", "value"), every_field)


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line is one JSON object, and its member count."""
    p = parsed_lines(spark, data_dir)
    obj = F.col("line_status") == "object"
    return p.select("line_id", "feed_id", obj.alias("is_object"),
                    F.when(obj, F.col("n_members")).cast("int").alias("n_members"))


def _members(spark: SparkSession, data_dir: str, every_field: bool = False) -> DataFrame:
    return payloads.explode_members(parsed_lines(spark, data_dir, every_field), ["line_id", "feed_id", "received_at"])


def explode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every object line, in text order."""
    return _members(spark, data_dir).select("line_id", "position", "row_key", "is_record")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """'feature-N' keys of every record in numeric order of N, with their values."""
    recs = _members(spark, data_dir, every_field=True).where("is_record")
    keys, values = payloads.numeric_features(F.col("fields"))
    return recs.select("line_id", "row_key", keys.alias("feature_keys"), values.alias("features"))


def extract_features_string_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys starting with 'feature' of every record sorted as text, with their values."""
    recs = _members(spark, data_dir, every_field=True).where("is_record")
    keys, values = payloads.text_order_features(F.col("fields"))
    return recs.select("line_id", "row_key", keys.alias("feature_keys"), values.alias("features"))


def extract_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer label of every record, or why it is unusable."""
    recs = _members(spark, data_dir).where("is_record")
    return recs.select("line_id", "row_key", "label", "label_status")


def classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every object line with its rejection reason, features and label."""
    return payloads.classify_records(_members(spark, data_dir), load(spark, data_dir, "feeds"))


def decode_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records as labelled samples (the table form of the stream decoder)."""
    return payloads.accepted_samples(classified_records(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and rejected records with one reason each."""
    carry = ["line_id", "feed_id"]
    parsed = saved(parsed_lines(spark, data_dir).drop("value"), "parsed-lines")
    members = payloads.explode_members(parsed, carry)
    return payloads.rejections(parsed, payloads.classify_records(members, load(spark, data_dir, "feeds")), carry)


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each (feed, value) with its number of copies.

    Aggregates min(struct(received_at, line_id)) per group, so the groups
    are combined map-side and no window holds a group.
    """
    first = F.min(F.struct("received_at", "line_id"))
    distinct = (_lines(spark, data_dir).groupBy("feed_id", "value")
                .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
                .select(F.col("f.line_id").alias("line_id"), "feed_id",
                        F.col("f.received_at").alias("received_at"), "copies", "value"))
    return saved(distinct, "distinct-payload-lines").drop("value")


def key_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, accepted records whose values differ between text and numeric key order."""
    acc = classified_records(spark, data_dir).where(F.col("reason").isNull())
    by_text = F.sort_array(F.transform("features", lambda x, i: F.struct(i.cast("string").alias("number"), x.alias("value"))))
    differs = F.transform(by_text, lambda f: f["value"]) != F.col("features")
    per_feed = acc.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(differs, 1)).alias("n_differ"))
    cfg = load(spark, data_dir, "feeds").select("feed_id", "n_features")
    return per_feed.join(cfg, "feed_id").select(
        "feed_id", F.col("n_features").cast("int"), "n_records", "n_differ")


def received_payload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object line with members: ordinal in its feed and accepted, rejected and class counts.

    The per-line summary has one row per line; lines are numbered per
    (feed, time bucket) plus the bucket's offset, so a busy feed is never
    ordered in one task.
    """
    recs = classified_records(spark, data_dir)
    per_line = recs.groupBy("line_id", "feed_id", "received_at").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.size(F.collect_set(F.when(F.col("reason").isNull(), F.col("label")))).cast("int").alias("n_classes"))
    # Zero-padded hex of the arrival time: its first 9 digits bucket lines
    # into spans of 2**28 microseconds (about 4.5 minutes) in time order.
    keyed = per_line.withColumn("_t", F.lpad(F.hex(F.unix_micros("received_at")), 16, "0"))
    numbered = batching.number_in_order(keyed, "feed_id", "_t", ["line_id"], out="_pos", bucket_digits=9)
    return numbered.select("line_id", "feed_id", (F.col("_pos") + 1).alias("ordinal"),
                           "n_accepted", "n_rejected", "n_classes")


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def window_start(ts, interval_s) -> F.Column:
    """Start of the tumbling window of ``interval_s`` seconds, aligned at the epoch, holding ``ts``."""
    size = interval_s.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size).cast("long") * size)


def with_windows(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows with ``window_start`` of their feed's stream interval (null: 2 s)."""
    cfg = feeds.select("feed_id", F.coalesce("interval_s", F.lit(config.DEFAULT_INTERVAL_S)).alias("_interval"))
    return (df.join(cfg, "feed_id", "left")
            .withColumn("window_start", window_start(F.col("received_at"),
                                                     F.coalesce("_interval", F.lit(config.DEFAULT_INTERVAL_S))))
            .drop("_interval"))


def windowed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with the stream window they arrived in."""
    return with_windows(decode_payload_stream(spark, data_dir), load(spark, data_dir, "feeds"))


def microbatch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and window: lines received and samples decoded from them."""
    feeds = load(spark, data_dir, "feeds")
    lines = (with_windows(_lines(spark, data_dir).select("feed_id", "received_at"), feeds)
             .groupBy("feed_id", "window_start").agg(F.count(F.lit(1)).alias("n_lines")))
    samples = (windowed_samples(spark, data_dir)
               .groupBy("feed_id", "window_start").agg(F.count(F.lit(1)).alias("n_samples")))
    return (lines.join(samples, ["feed_id", "window_start"], "left")
            .select("feed_id", "window_start", "n_lines",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples")))


def single_class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose accepted samples all share one label."""
    per = windowed_samples(spark, data_dir).groupBy("feed_id", "window_start").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n"))
    return per.where(F.col("lo") == F.col("hi")).select(
        "feed_id", "window_start", F.col("lo").cast("int").alias("label"), "n")


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC arrival day: lines, lines rejected whole, samples and rejected records."""
    day = utc_day(F.col("received_at"))
    parsed = saved(parsed_lines(spark, data_dir).drop("value"), "parsed-lines")
    lines = parsed.groupBy("feed_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line_status") != "object", 1)).alias("n_rejected_lines"))
    members = payloads.explode_members(parsed, ["line_id", "feed_id", "received_at"])
    recs = payloads.classify_records(members, load(spark, data_dir, "feeds")).groupBy("feed_id", day.alias("day")).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_samples"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected_records"))
    return (lines.join(recs, ["feed_id", "day"], "left")
            .select("feed_id", "day", "n_lines", "n_rejected_lines",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
                    F.coalesce("n_rejected_records", F.lit(0)).cast("long").alias("n_rejected_records")))


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: exact count and maximum, approximate median and 99th percentile of delivery lag.

    ``percentile_approx`` keeps a fixed-size sketch per feed, merged across
    partitions, so a busy feed costs no more memory than a quiet one.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    rows = _lines(spark, data_dir).where(F.col("sent_at").isNotNull()).select("feed_id", lag.alias("lag"))
    return rows.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("lag").alias("max_lag_s"),
        F.percentile_approx("lag", 0.5, 10000).alias("p50_lag_s"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag_s"))

"""Observation checks and label derivation.

Observations arrive with copies (the same ``obs_id`` twice) and dirty
vectors.  Validation keeps one row per ``obs_id``, checks the vector against
the feed's declared width, derives an integer class and records the first
failing reason, so the valid samples and the quarantine come from one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.operators.config import resolved_feeds

# Edges of the four classes of a continuous target; intervals are closed on
# the left, so a value equal to an edge belongs to the class above it.
BIN_EDGES = (1.5, 3.0, 4.5)

_INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def distinct_observations(observations: DataFrame) -> DataFrame:
    """One row per ``obs_id``: re-ingested rows are exact copies, so any one will do."""
    return observations.dropDuplicates(["obs_id"])


def bin_target(target: Column) -> Column:
    """Class 0 to 3 of a continuous target at the edges 1.5, 3.0, 4.5; null for null or NaN."""
    lo, mid, hi = BIN_EDGES
    return (F.when(target.isNull() | F.isnan(target), F.lit(None).cast("int"))
            .when(target < lo, 0).when(target < mid, 1).when(target < hi, 2)
            .otherwise(3).cast("int"))


def truncate_label(target: Column) -> Column:
    """Class of a float class target: truncation toward zero, as an int."""
    return target.try_cast("int")


def observation_status(features: Column, target: Column, width: Column) -> Column:
    """First failing check of an observation, or 'ok'."""
    return (F.when(features.isNull(), "no_features")
            .when(F.size(features) != width, "width")
            .when(F.exists(features, lambda x: x.isNull()), "null_feature")
            .when(F.exists(features, lambda x: ~is_finite(x)), "nonfinite_feature")
            .when(target.isNull(), "no_target")
            .when(~is_finite(target), "nonfinite_target")
            .otherwise("ok"))


def checked_observations(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct observations with ``status`` and, for ok rows, ``label``.

    The feed table has a fixed size, so the join is a broadcast hash join
    chosen by the planner from its size; observations are never shuffled
    for it.
    """
    cfg = resolved_feeds(feeds).select("feed_id", "n_features", "target_kind")
    obs = distinct_observations(observations).join(cfg, "feed_id")
    status = observation_status(F.col("features"), F.col("target"), F.col("n_features"))
    label = F.when(F.col("target_kind") == "continuous", bin_target(F.col("target"))) \
        .otherwise(truncate_label(F.col("target")))
    return (obs.withColumn("status", status)
            .withColumn("label", F.when(F.col("status") == "ok", label).cast("int")))


def validate_observations(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per distinct observation: obs_id, feed_id, status, label."""
    return checked_observations(observations, feeds).select("obs_id", "feed_id", "status", "label")


def valid_samples(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """The samples every training job uses: ok rows with feed_id, obs_id, features, label."""
    return (checked_observations(observations, feeds)
            .where(F.col("status") == "ok")
            .select("feed_id", "obs_id", "features", "label"))


def quarantined_observations(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows failing validation, with their reason, for the quarantine table."""
    return (checked_observations(observations, feeds)
            .where(F.col("status") != "ok")
            .select("obs_id", "feed_id", "source_file", "line_no", F.col("status").alias("reason")))


def coerce_types(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Integer labels of class feeds by truncation; features passed through unchanged."""
    cfg = feeds.select("feed_id", "target_kind")
    obs = distinct_observations(observations).join(cfg, "feed_id")
    return (obs.where((F.col("target_kind") == "class") & is_finite(F.col("target")))
            .select("obs_id", "feed_id", truncate_label(F.col("target")).alias("label"), "features"))


def bin_continuous_target(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Four classes of continuous targets, plus the -1 to 2 numbering (label - 1)."""
    cfg = feeds.select("feed_id", "target_kind")
    obs = distinct_observations(observations).join(cfg, "feed_id")
    label = bin_target(F.col("target"))
    return (obs.where(F.col("target_kind") == "continuous")
            .select("obs_id", "feed_id", "target", label.alias("label"),
                    (label - 1).cast("int").alias("label_ref")))


def distinct_classes(valid: DataFrame) -> DataFrame:
    """Per feed: ascending distinct labels, their number and the sample count."""
    return (valid.groupBy("feed_id")
            .agg(F.array_sort(F.collect_set("label")).alias("classes"),
                 F.count(F.lit(1)).alias("n"))
            .select("feed_id", "classes", F.size("classes").alias("n_classes"), "n"))


def class_counts(valid: DataFrame) -> DataFrame:
    """Per feed and label: count and share of the feed's valid samples."""
    per_label = valid.groupBy("feed_id", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = per_label.groupBy("feed_id").agg(F.sum("n").alias("n_feed"))
    return (per_label.join(totals, "feed_id")
            .select("feed_id", "label", "n", (F.col("n") / F.col("n_feed")).alias("share")))


def width_mismatch_report(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and vector width (null for a null array): count and whether it matches."""
    obs = distinct_observations(observations).select(
        "feed_id", F.size("features").alias("w"), F.col("features").isNull().alias("no_array"))
    width = F.when(F.col("no_array"), F.lit(None)).otherwise(F.col("w")).cast("int")
    counts = obs.groupBy("feed_id", width.alias("width")).agg(F.count(F.lit(1)).alias("n"))
    cfg = feeds.select("feed_id", F.col("n_features").alias("declared"))
    return (counts.join(cfg, "feed_id", "left")
            .select("feed_id", "width", "declared", "n",
                    F.coalesce(F.col("width") == F.col("declared"), F.lit(False)).alias("matches")))


def late_uploads(observations: DataFrame) -> DataFrame:
    """Upload files first ingested a whole day or more after the date in their path.

    The date is the ``yyyy/mm/dd`` that follows the feed name in the path.
    """
    obs = distinct_observations(observations)
    per_file = obs.groupBy("feed_id", "source_file").agg(
        F.min("ingested_at").alias("first_ingest"),
        F.count(F.lit(1)).alias("n_rows"))
    date_pattern = r"/(\d{4})/(\d{2})/(\d{2})(/|$)"
    ymd = F.concat_ws("-", *[F.regexp_extract("source_file", date_pattern, i) for i in (1, 2, 3)])
    measured = F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd")).cast("date")
    delay_s = F.unix_micros("first_ingest") / 1e6 - F.unix_date("measured_on").cast("double") * 86400.0
    return (per_file.withColumn("measured_on", measured)
            .withColumn("delay_days", F.floor(delay_s / 86400.0).cast("int"))
            .where(F.col("delay_days") >= 1)
            .select("feed_id", "source_file", "measured_on", "first_ingest", "delay_days", "n_rows"))


def repeated_observation_values(observations: DataFrame) -> DataFrame:
    """Groups of distinct observations of a feed with equal features and target.

    Spark's grouping compares arrays element-wise with null equal to null and
    NaN equal to NaN, which is the required notion of equality, so one
    aggregation on (feed_id, features, target) finds every group.  A group
    holds the ids of one repeated value; its size is that value's multiplicity.
    """
    obs = distinct_observations(observations).where(F.col("features").isNotNull())
    groups = obs.groupBy("feed_id", "features", "target").agg(
        F.array_sort(F.collect_list("obs_id")).alias("obs_ids"))
    return (groups.where(F.size("obs_ids") >= 2)
            .select("feed_id", F.col("obs_ids")[0].alias("first_obs_id"),
                    F.size("obs_ids").cast("long").alias("n"), "obs_ids"))

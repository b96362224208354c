"""Jobs that check, label, shuffle, batch and encode the feeds' samples.

Every function takes a SparkSession and the folder holding the service's
tables and returns a lazy DataFrame; nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import batching, config, payloads, samples
from marginflow.sources import csv_lines
from marginflow.sources.tables import load, saved, scratch_dir, write_payload_lines


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.valid_samples(load(spark, data_dir, "observations"), load(spark, data_dir, "feeds"))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and integer label of every distinct observation.

    The checked rows are written as one table in parts by status: ``ok`` holds the valid samples, the others the quarantine.
    """
    checked = samples.checked_observations(load(spark, data_dir, "observations"), load(spark, data_dir, "feeds"))
    kept = checked.select("obs_id", "feed_id", "source_file", "line_no", "features", "label", "status")
    return saved(kept, "checked-observations", ("status",)).select("obs_id", "feed_id", "status", "label")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer labels of class feeds by truncation toward zero."""
    return samples.coerce_types(load(spark, data_dir, "observations"), load(spark, data_dir, "feeds"))


def bin_continuous_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classes of continuous targets at 1.5, 3.0 and 4.5."""
    return samples.bin_continuous_target(load(spark, data_dir, "observations"), load(spark, data_dir, "feeds"))


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct labels of each feed's valid samples."""
    return samples.distinct_classes(_valid(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label among a feed's valid samples."""
    return samples.class_counts(_valid(spark, data_dir))


def width_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per feed and vector width against the declared width."""
    return samples.width_mismatch_report(load(spark, data_dir, "observations"), load(spark, data_dir, "feeds"))


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files ingested a day or more after their measurement date."""
    return samples.late_uploads(load(spark, data_dir, "observations"))


def repeated_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of observations of a feed with equal features and target."""
    return samples.repeated_observation_values(load(spark, data_dir, "observations"))


def resolve_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model names resolved to a supported kind, unknown names rejected."""
    return config.resolve_model_choice(load(spark, data_dir, "feeds"))


def feed_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved feed settings and whether batching and training can run."""
    return config.feed_config_check(load(spark, data_dir, "feeds"), _valid(spark, data_dir))


def _shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    return batching.shuffle_rows(_valid(spark, data_dir))


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, partition-independent order of each feed's valid samples."""
    return _shuffled(spark, data_dir).select("feed_id", "obs_id", "sort_key", "pos")


def batched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled valid samples cut into batches, with their features and the feed's settings."""
    return batching.assign_batches(_shuffled(spark, data_dir), load(spark, data_dir, "feeds"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch number and index inside the batch of every valid sample."""
    return batched_samples(spark, data_dir).select("feed_id", "obs_id", "batch_id", "row_idx", "full", "label")


def drop_partial_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: valid samples, full batches and remainder rows left out."""
    return batching.drop_partial_batches(batched_samples(spark, data_dir))


def drop_single_class_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full batches discarded because every sample has the same label."""
    return batching.drop_single_class_batches(batched_samples(spark, data_dir))


def kept_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full, mixed-class batches that are emitted and trained on."""
    return batching.kept_batch_rows(batched_samples(spark, data_dir))


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal, total, rows and classes of each kept batch."""
    return batching.batch_manifest(kept_batches(spark, data_dir))


def emitted(lines: DataFrame, order: str) -> DataFrame:
    """``lines`` as a table, after writing them as text files per feed in ``order`` as well."""
    lines = saved(lines, "payloads")
    write_payload_lines(lines, scratch_dir(lines.sparkSession, "payload-lines"), order)
    return lines


def batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON payload line per kept batch."""
    return payloads.encode_batches(kept_batches(spark, data_dir))


def emit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payload lines of every feed's kept batches in batch order."""
    return emitted(batch_payloads(spark, data_dir), "batch_id")


def emit_payloads_epochs(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """The payloads repeated for ``epochs`` epochs, numbered in emission order per feed.

    ``seq`` is epoch * (kept batches of the feed) + rank of the batch.
    """
    pay = batch_payloads(spark, data_dir)
    manifest = batching.batch_manifest(kept_batches(spark, data_dir)).select("feed_id", "batch_id", "ordinal",
                                                                             "total")
    rep = batching.repeat_epochs(pay.join(manifest, ["feed_id", "batch_id"]), epochs)
    seq = F.col("epoch").cast("long") * F.col("total") + F.col("ordinal") - 1
    return emitted(rep.select("feed_id", "epoch", "batch_id", seq.alias("seq"), "value"), "seq")


def payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode kept batches, decode them again and compare every sample with its source."""
    feeds = load(spark, data_dir, "feeds")
    rows = kept_batches(spark, data_dir)
    encoded = payloads.encode_batches(rows).withColumn("line_id", F.lit(0).cast("long")) \
        .withColumn("received_at", F.lit(None).cast("timestamp"))
    decoded = payloads.decode_lines(encoded, feeds, carry=["feed_id", "batch_id"])
    back = decoded.select("feed_id", "batch_id", F.col("row_key").try_cast("int").alias("row_idx"),
                          F.col("reason"), F.col("features").alias("d_features"), F.col("label").alias("d_label"))
    same = (F.col("reason").isNull() & (F.col("d_label") == F.col("label"))
            & (F.size("d_features") == F.size("features"))
            & F.forall(F.arrays_zip("d_features", "features"),
                       lambda p: p["d_features"] == p["features"]))
    return (rows.select("feed_id", "batch_id", "row_idx", "obs_id", "features", "label")
            .join(back, ["feed_id", "batch_id", "row_idx"], "left")
            .select("feed_id", "batch_id", "row_idx", "obs_id", F.coalesce(same, F.lit(False)).alias("same")))


# ---------------------------------------------------------------- CSV uploads

def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted CSV data lines, typed into features and target, and the quarantine of the others."""
    csv_quarantine(spark, data_dir)
    return saved(csv_lines.ingest(load(spark, data_dir, "csv_uploads")), "csv-samples")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV data lines with their reason."""
    return saved(csv_lines.quarantine(load(spark, data_dir, "csv_uploads")), "csv-quarantine")


def csv_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and inferred column types of each uploaded CSV file."""
    return csv_lines.header_schema(load(spark, data_dir, "csv_uploads"))


def number_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable identity for every CSV data line, separating repeated lines."""
    return csv_lines.number_repeated_rows(load(spark, data_dir, "csv_uploads"))


def csv_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines with a finite target, labelled by their feed's target kind."""
    cfg = load(spark, data_dir, "feeds").select("feed_id", "target_kind")
    rows = csv_lines.ingest(load(spark, data_dir, "csv_uploads")).where(samples.is_finite(F.col("target")))
    label = F.when(F.col("target_kind") == "continuous", samples.bin_target(F.col("target"))) \
        .otherwise(samples.truncate_label(F.col("target")))
    return (rows.join(cfg, "feed_id")
            .select("feed_id", "file_path", "line_no", "features", label.cast("int").alias("label")))


def csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload lines built from uploaded CSV files, shuffled and batched as the sender does."""
    rows = csv_samples(spark, data_dir).withColumn(
        "sort_key", batching.shuffle_key(batching.SEED, F.col("file_path"), F.col("line_no")))
    numbered = batching.number_in_order(rows, "feed_id", "sort_key", ["file_path", "line_no"])
    batched = batching.assign_batches(numbered, load(spark, data_dir, "feeds"))
    return payloads.encode_batches(batching.kept_batch_rows(batched))


def emit_csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payload lines of uploaded CSV files in batch order."""
    return emitted(csv_payloads(spark, data_dir), "batch_id")

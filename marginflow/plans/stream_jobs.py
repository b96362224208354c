"""Stream training over recorded payload lines, as tables.

A micro-batch is, per feed, a tumbling window of arrival time of the feed's
stream interval, aligned at the epoch.  Each window's accepted samples are
fitted alone, though tasks fit many of them together, exactly as the
streaming job in :mod:`marginflow.streaming.trainer` fits each closed
window as it arrives; these functions give the same rows for a table at
once, and the per-window summaries built on them.

A window holds what one feed sends in one interval, so a group is bounded
by the feed's rate, never by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.operators import config, evaluation, metrics, training
from marginflow.operators.training import CustomModel, ModelSpec
from marginflow.plans import payload_stream
from marginflow.plans.payload_stream import utc_day
from marginflow.sources.tables import load

METRICS = ["accuracy", "precision", "recall", "f1"]


def window_rows(samples: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted samples with window_start, a microsecond window key and the feed's C."""
    cfg = config.resolved_feeds(feeds).select("feed_id", "c_value")
    return (payload_stream.with_windows(samples, feeds)
            .join(cfg, "feed_id")
            .withColumn("window_key", F.unix_micros("window_start")))


def fit_windows(rows: DataFrame, spec: ModelSpec | CustomModel) -> DataFrame:
    """One fit per (feed, window): the batch model schema plus window_start."""
    fitted = training.fit_batches(rows, spec, group_cols=("feed_id", "window_key"))
    return (fitted.withColumnRenamed("batch_id", "window_key")
            .withColumn("window_start", F.timestamp_micros("window_key")))


def window_metrics(fitted: DataFrame) -> DataFrame:
    """Per window: status ('ok' or 'single_class'), n and the four training metrics."""
    status = F.when(F.col("status") == training.STATUS_SINGLE_CLASS, "single_class").otherwise("ok")
    return fitted.select("feed_id", "window_start", status.alias("status"), "n", *METRICS)


def stream_fits(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    """The fits of every non-empty window of the recorded stream."""
    feeds = load(spark, data_dir, "feeds")
    return fit_windows(window_rows(payload_stream.decode_payload_stream(spark, data_dir), feeds), spec)


def stream_train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the squared-hinge SVM fitted on each stream window."""
    return window_metrics(stream_fits(spark, data_dir, training.SVM))


def stream_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the logistic regression fitted on each stream window."""
    return window_metrics(stream_fits(spark, data_dir, training.LOGISTIC_L2))


def model_rows(fitted: DataFrame) -> DataFrame:
    """The model table: one row per (feed, window, weight row), ``latest`` on the newest fit.

    ``latest`` comes from a per-feed maximum over one row per fitted window,
    joined back, so no window function spans a feed's samples.
    """
    return with_latest(window_weight_rows(fitted))


def window_weight_rows(fitted: DataFrame) -> DataFrame:
    """Weight rows of the two-or-more-class fits: feed_id, window_start, class_label, coef, intercept, classes."""
    ok = fitted.where(F.col("status") != training.STATUS_SINGLE_CLASS)
    rows = training.batch_weight_rows(ok.withColumnRenamed("window_key", "batch_id")).withColumnRenamed(
        "batch_id", "window_key")
    return rows.select("feed_id", F.timestamp_micros("window_key").alias("window_start"),
                       F.col("class_label").cast("int"), "coef", "intercept", "classes")


def with_latest(weights: DataFrame) -> DataFrame:
    """Weight rows with ``latest`` set on the newest fitted window of each feed.

    Single-class windows write no weights, so the previous fit stays latest.
    """
    last = weights.groupBy("feed_id").agg(F.max("window_start").alias("_last"))
    return (weights.join(last, "feed_id")
            .select("feed_id", "window_start", "class_label", "coef", "intercept", "classes",
                    (F.col("window_start") == F.col("_last")).alias("latest")))


def stream_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights fitted on each stream window and the latest model per feed."""
    return model_rows(stream_fits(spark, data_dir, training.SVM)).drop("classes")


def latest_stream_models(table: DataFrame) -> DataFrame:
    """One scoring row per feed from the ``latest`` rows of a stream model table."""
    return scoring_rows(table.where("latest"), ["feed_id"])


def scoring_rows(weights: DataFrame, keys: list[str]) -> DataFrame:
    """The weight rows of each model, which ``keys`` name, put together for scoring.

    Two classes have one weight row whose class_label is the larger class, so
    the labels come from ``classes``.
    """
    return weights.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("class_label", "coef", "intercept"))).alias("_rows"),
        F.first("classes").alias("classes")).select(
        *keys, "classes",
        F.transform("_rows", lambda r: r["coef"]).alias("coef"),
        F.transform("_rows", lambda r: r["intercept"]).alias("intercept"))


def test_then_train(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Metrics of every window's samples under the model fitted on the feed's last window before it that has one.

    ``samples`` carry their window_start; ``weights`` are the rows of the stream's model table.  Windows before the
    first model have status 'no_model' and no metrics, those with one label 'single_class' and zeros.  The last model
    is looked up within a UTC day first and then among the days before, so no task orders a whole feed.
    """
    key = ["feed_id", "window_start"]
    models = scoring_rows(weights, key).withColumnRenamed("window_start", "model_window_start")
    windows = (samples.groupBy(*key).agg(F.count(F.lit(1)).alias("n_all"), (F.min("label") == F.max("label")).alias("_single"))
               .withColumn("_day", utc_day(F.col("window_start")))
               .join(weights.select(*key, F.col("window_start").alias("_own")).distinct(), key, "left"))
    earlier_days = Window.partitionBy("feed_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (windows.groupBy("feed_id", "_day").agg(F.max("_own").alias("_last"))
            .select("feed_id", "_day", F.max("_last").over(earlier_days).alias("_before")))
    earlier = Window.partitionBy("feed_id", "_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.coalesce(F.max("_own").over(earlier), F.col("_before"))
    status = (F.when(F.col("model_window_start").isNull(), "no_model").when(F.col("_single"), "single_class").otherwise("ok"))
    tested = (windows.join(days, ["feed_id", "_day"]).withColumn("model_window_start", last).withColumn("status", status)
              .select(*key, "model_window_start", "status", "n_all"))
    scored = (samples.join(tested.where("status = 'ok'").select(*key, "model_window_start"), key)
              .join(models, ["feed_id", "model_window_start"])
              .withColumn("prediction", evaluation.predict(*map(F.col, ("features", "classes", "coef", "intercept")))))
    found = metrics.weighted_metrics(metrics.confusion_counts(scored, key), key).drop("n")
    return tested.join(found, key, "left").select(
        *key, "model_window_start", "status", F.col("n_all").alias("n"),
        *[F.when(F.col("status") == "single_class", 0.0).otherwise(F.col(m)).alias(m) for m in METRICS])


def metrics_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-line printed report of every trained window."""
    m = stream_train_svm(spark, data_dir)
    return m.select("feed_id", "window_start",
                    metrics.report_text(F.col("n"), *[F.col(c) for c in METRICS]).alias("report"))


def daily_summary(m: DataFrame) -> DataFrame:
    """Per feed and UTC day of a metrics table: windows trained or skipped, samples and mean metrics of the fits."""
    day = utc_day(F.col("window_start"))
    ok = F.col("status") == "ok"
    return m.groupBy("feed_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count(F.when(~ok, 1)).alias("n_single_class"),
        F.sum("n").cast("long").alias("n_samples"),
        F.avg(F.when(ok, F.col("accuracy"))).alias("mean_accuracy"),
        F.avg(F.when(ok, F.col("f1"))).alias("mean_f1"))


def running_means(per_window: DataFrame) -> DataFrame:
    """Running count and means of the metrics per feed in window order.

    A feed's windows are split into UTC days: one small summary row per
    (feed, day) gives each day its starting count and sums, and the running
    window is partitioned by (feed, day), so no task orders a whole feed.
    """
    day = utc_day(F.col("window_start"))
    rows = per_window.withColumn("_day", day)
    daily = rows.groupBy("feed_id", "_day").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(c).alias(f"_s_{c}") for c in METRICS])
    before = Window.partitionBy("feed_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(
        "feed_id", "_day", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt0"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0.0)).alias(f"_o_{c}") for c in METRICS])
    within = Window.partitionBy("feed_id", "_day").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = F.col("_cnt0") + F.count(F.lit(1)).over(within)
    return (rows.join(offsets, ["feed_id", "_day"])
            .select("feed_id", "window_start", seen.cast("long").alias("batches_seen"),
                    *[((F.col(f"_o_{c}") + F.sum(c).over(within)) / seen).alias(f"mean_{c}")
                      for c in METRICS]))

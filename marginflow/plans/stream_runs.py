"""Stream training jobs run end to end with Structured Streaming.

Each job starts the streaming trainer of :mod:`marginflow.streaming.trainer`
on the payload-line table with an available-now trigger, so it reads every
line present, fits each closed window as its micro-batch completes, writes
the metrics, model, report and quarantine tables below the session's
checkpoint folder, and returns the written table.  The rows equal the table
forms in :mod:`marginflow.plans.stream_jobs`, which compute the same windows
from the whole table at once.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import config, evaluation, metrics, payloads, training
from marginflow.operators.training import CustomModel, ModelSpec
from marginflow.plans import model_jobs, preparation, stream_jobs
from marginflow.sources.tables import load, saved, scratch_dir
from marginflow.streaming import trainer
from marginflow.streaming.scorer import StreamScorer


def run_trainer(spark: SparkSession, data_dir: str, spec: ModelSpec | CustomModel | None) -> str:
    """Train on the whole payload-line table as a stream; the folder of the output tables."""
    run = scratch_dir(spark, "stream-train")
    out = os.path.join(run, "tables")
    trainer.run_available(spark, os.path.join(data_dir, "payload_lines.parquet"), load(spark, data_dir, "feeds"),
                          spec, out, os.path.join(run, "checkpoint"))
    return out


def _metrics(spark: SparkSession, data_dir: str, spec: ModelSpec | CustomModel) -> DataFrame:
    out = run_trainer(spark, data_dir, spec)
    return trainer.read_output(spark, out, "metrics").select(
        "feed_id", "window_start", "status", "n", *stream_jobs.METRICS)


def stream_train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the squared-hinge SVM fitted on each micro-batch of the stream."""
    return _metrics(spark, data_dir, training.SVM)


def stream_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the logistic regression fitted on each micro-batch of the stream."""
    return _metrics(spark, data_dir, training.LOGISTIC_L2)


class ClassMeans:
    """A simple classifier of one's own: a sample belongs to the class whose mean is nearest, in units of each feature's spread."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, c: float) -> None:
        self.spread = np.maximum(features.std(axis=0), 1e-12)
        self.classes = np.unique(labels)
        self.means = np.stack([features[labels == k].mean(axis=0) for k in self.classes]) / self.spread

    def predict(self, features: np.ndarray) -> np.ndarray:
        away = ((features / self.spread)[:, None, :] - self.means) ** 2
        return self.classes[away.sum(axis=2).argmin(axis=1)]


def stream_train_custom_model(spark: SparkSession, data_dir: str,
                              model: CustomModel = CustomModel(ClassMeans, ClassMeans.predict)) -> DataFrame:
    """Training metrics of any classifier with a fit and a predict function on each micro-batch of the stream."""
    return _metrics(spark, data_dir, model)


def decode_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records as labelled samples, decoded and appended to a table as the lines stream in."""
    return trainer.read_samples(spark, run_trainer(spark, data_dir, None)).select(
        *payloads.LINE_COLUMNS, "row_key", "features", "label")


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_trainer(spark, data_dir, training.SVM)
    return stream_jobs.with_latest(trainer.read_output(spark, out, "models"))


def stream_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed SVM model table, with ``latest`` on each feed's newest fit."""
    return _model_rows(spark, data_dir).drop("classes")


def stream_latest_model_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of each feed's latest streamed SVM, with the single-class guard."""
    models = stream_jobs.latest_stream_models(_model_rows(spark, data_dir))
    tests = model_jobs.test_samples(load(spark, data_dir, "holdout_samples"), load(spark, data_dir, "feeds"))
    return model_jobs.evaluate_models_on(tests, models, single_class_guard=True)


def stream_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the SVM learnt from earlier micro-batches of the stream does on each new one."""
    out = run_trainer(spark, data_dir, training.SVM)
    tested = stream_jobs.test_then_train(trainer.read_samples(spark, out), trainer.read_output(spark, out, "models"))
    return saved(tested, "test-then-train")


def score_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of each feed's latest usable published model for every sample on the stream, labelled or not."""
    run = scratch_dir(spark, "stream-score")
    models = evaluation.latest_models(load(spark, data_dir, "model_registry"))
    scorer = StreamScorer(load(spark, data_dir, "feeds"), models, os.path.join(run, "tables"))
    trainer.follow(spark, os.path.join(data_dir, "payload_lines.parquet"), scorer, os.path.join(run, "checkpoint")).awaitTermination()
    return scorer.predictions(spark)


def daily_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day: windows trained or skipped, samples and mean metrics of the fits."""
    return stream_jobs.daily_summary(stream_train_svm(spark, data_dir))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of trained windows and running means of their metrics per feed."""
    return stream_jobs.running_means(stream_train_svm(spark, data_dir))


def metrics_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-line report of each streamed SVM micro-batch, keyed by feed and window."""
    m = stream_train_svm(spark, data_dir)
    return m.select("feed_id", "window_start",
                    metrics.report_text(F.col("n"), *[F.col(c) for c in stream_jobs.METRICS]).alias("report"))


def paced_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV payload lines as the sender streams them: batch k of a feed goes out k intervals after its first upload.

    The lines carry the payload-line columns, so the streaming trainer reads
    them exactly as it reads lines received from a feed.
    """
    cfg = load(spark, data_dir, "feeds").select(
        "feed_id", F.coalesce("interval_s", F.lit(config.DEFAULT_INTERVAL_S)).alias("_interval"))
    first = load(spark, data_dir, "csv_uploads").groupBy("feed_id").agg(F.min("uploaded_at").alias("_first"))
    sent = F.col("_first") + F.make_dt_interval(secs=F.col("batch_id") * F.col("_interval"))
    return (preparation.csv_payloads(spark, data_dir).join(first, "feed_id").join(cfg, "feed_id")
            .select(F.xxhash64("feed_id", "batch_id").alias("line_id"), "feed_id",
                    F.lit("csv_uploads").alias("source_file"), sent.alias("sent_at"), sent.alias("received_at"),
                    "value"))


def csv_to_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: uploaded CSV files to paced payload lines to per-window SVM training metrics."""
    run = scratch_dir(spark, "csv-stream")
    lines = os.path.join(run, "lines")
    paced_csv_lines(spark, data_dir).write.parquet(lines)
    out = os.path.join(run, "tables")
    trainer.run_available(spark, lines, load(spark, data_dir, "feeds"), training.SVM, out,
                          os.path.join(run, "checkpoint"))
    return trainer.read_output(spark, out, "metrics").select(
        "feed_id", "window_start", "status", "n", *stream_jobs.METRICS)

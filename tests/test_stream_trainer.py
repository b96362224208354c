"""The streaming trainer against the table form of the same windows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marginflow.operators import training
from marginflow.plans import stream_jobs, stream_runs
from marginflow.sources.tables import load
from marginflow.streaming import trainer
from marginflow.streaming.scorer import StreamScorer

KEY = ["feed_id", "window_start"]


@pytest.fixture(scope="module")
def split_lines(spark, small_dir):
    """The payload lines in three files whose times overlap, so windows span micro-batches and rows come late."""
    folder = os.path.join(tempfile.mkdtemp(prefix="stream-", dir="/tmp"), "lines")
    lines = load(spark, small_dir, "payload_lines").withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(3)))
    for i in (2, 0, 1):
        lines.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_any_files_and_a_restart_match_the_table_form(spark, small_dir, split_lines):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    out, checkpoint, feeds = os.path.join(run, "out"), os.path.join(run, "checkpoint"), load(spark, small_dir, "feeds")

    class StopsOnce(trainer.WindowTrainer):
        """Fails in the middle of the second micro-batch, after its samples are written."""

        def _write_fits(self, rows, batch_id):
            if batch_id == 1:
                raise RuntimeError("made up for the test: the job dies here")
            super()._write_fits(rows, batch_id)

    whole = trainer.WindowTrainer
    trainer.WindowTrainer = StopsOnce
    try:
        with pytest.raises(Exception, match="dies here"):
            trainer.run_available(spark, split_lines, feeds, training.SVM, out, checkpoint, max_files_per_trigger=1)
    finally:
        trainer.WindowTrainer = whole
    trainer.run_available(spark, split_lines, feeds, training.SVM, out, checkpoint, max_files_per_trigger=1)

    streamed = trainer.read_output(spark, out, "metrics")
    table = stream_jobs.stream_train_svm(spark, small_dir).persist()
    assert streamed.count() == table.count() == streamed.select(*KEY).distinct().count()
    cols = KEY + ["status", "n"]
    assert streamed.select(*cols).exceptAll(table.select(*cols)).count() == 0
    worst = (streamed.alias("s").join(table.alias("t"), KEY)
             .agg(F.max(F.abs(F.col("s.f1") - F.col("t.f1")))).first()[0])
    assert worst < 1e-9
    assert len([x for x in os.listdir(os.path.join(out, "metrics")) if x.startswith("batch=")]) == 3


def test_custom_classifier_gets_the_same_windows(spark, small_dir):
    own = stream_runs.stream_train_custom_model(spark, small_dir).persist()
    cols = KEY + ["status", "n"]
    assert own.select(*cols).exceptAll(stream_jobs.stream_train_svm(spark, small_dir).select(*cols)).count() == 0
    assert own.where("status = 'ok'").agg(F.avg("accuracy")).first()[0] > 0.6


def test_latest_streamed_models_score_the_holdout(spark, small_dir):
    scored = stream_runs.stream_latest_model_holdout_eval(spark, small_dir).collect()
    assert scored and all(0 <= r.accuracy <= 1 and r.n > 0 for r in scored)


def test_scored_stream_needs_no_labels_and_repeats_no_row(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines, checkpoint = os.path.join(run, "lines"), os.path.join(run, "checkpoint")
    feeds = spark.createDataFrame([(1, 2), (2, 2), (3, 1)], "feed_id long, n_features int")
    models = spark.createDataFrame([(1, 10, [0, 3], [[1.0, -1.0]], [0.0]), (3, 30, [0, 1], [[1.0, 1.0]], [0.0])],
                                   "feed_id long, model_id long, classes array<int>, coef array<array<double>>, intercept array<double>")
    # made up for the test: records with and without usable labels, a repeated key, a feed without a model, a wider model
    values = [(1, 1, '{"0": {"feature-1": 1, "feature-0": 5, "label": 0}, "1": {"feature-0": 1, "feature-1": 5}}'),
              (2, 1, '{"0": {"feature-0": 5, "feature-1": 1, "label": "x"}, "1": {"feature-0": 1, "feature-0": 2, "feature-1": 5}}'),
              (3, 2, '{"0": {"feature-0": 5, "feature-1": 1, "label": 1}}'), (4, 3, '{"0": {"feature-0": 5, "label": 1}}'), (5, 1, "[1]")]
    rows = spark.createDataFrame(values, "line_id long, feed_id long, value string").withColumn("received_at", F.timestamp_seconds("line_id"))
    scorer = StreamScorer(feeds, models, os.path.join(run, "tables"))
    for part in ("line_id <= 2", "line_id > 2"):
        rows.where(part).coalesce(1).write.mode("append").parquet(lines)
        trainer.follow(spark, lines, scorer, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in scorer.predictions(spark).collect())
    assert got == [(1, "0", 1, 0, 10, 3), (1, "1", 1, None, 10, 0), (2, "0", 1, None, 10, 3), (3, "0", 2, 1, None, None), (4, "0", 3, 1, None, None)]
    reasons = {(r.line_id, r.reason) for r in spark.read.parquet(os.path.join(run, "tables", "quarantine")).collect()}
    assert reasons == {(2, "repeated_key"), (5, "not_object")}


def test_windows_are_tested_with_the_model_before_them(spark):
    day = 86_400
    samples = spark.createDataFrame(
        [(1, t, [x], y) for t, pairs in ((10, [(1.0, 0), (2.0, 1)]), (20, [(1.0, 0), (9.0, 1)]), (30, [(9.0, 1)]), (day + 5, [(9.0, 0), (1.0, 2)]))
         for x, y in pairs], "feed_id long, t long, features array<double>, label int")
    samples = samples.select("feed_id", F.timestamp_seconds("t").alias("window_start"), "features", "label")
    weights = spark.createDataFrame([(1, 10, 1, [1.0], -5.0, [0, 1]), (1, 20, 1, [-1.0], 5.0, [0, 1])],
                                    "feed_id long, t long, class_label int, coef array<double>, intercept double, classes array<int>")
    tested = stream_jobs.test_then_train(samples, weights.withColumn("window_start", F.timestamp_seconds("t")).drop("t"))
    got = {r.t: (r.m, r.status, r.n, r.accuracy) for r in tested.select(
        F.unix_seconds("window_start").alias("t"), F.unix_seconds("model_window_start").alias("m"), "status", "n", "accuracy").collect()}
    assert got == {10: (None, "no_model", 2, None), 20: (10, "ok", 2, 1.0), 30: (20, "single_class", 1, 0.0), day + 5: (20, "ok", 2, 0.5)}

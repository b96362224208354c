import os

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import functions as F

from marginflow.operators import payloads, training
from marginflow.sources.tables import scratch_dir, write_payload_lines
from marginflow.streaming import files, trainer


def test_receiver_trains_on_the_files_that_the_sender_wrote(spark):
    rng = np.random.default_rng(3)
    rows, groups = [], {}
    for feed in (1, 2, 3):
        for batch in range(2):
            x, y = rng.normal(size=(20, 2)), np.arange(20) % (1 if feed == 3 and batch else 2)
            groups.setdefault(feed, []).append((x, y))
            rows += [(feed, batch, i, [float(v) for v in x[i]], int(y[i])) for i in range(20)]
    sent = payloads.encode_batches(spark.createDataFrame(rows, "feed_id long, batch_id int, row_idx int, features array<double>, label int"))
    feeds = spark.createDataFrame([(1, "a", 2, "class", None, None, None, "svm"), (2, "b", 2, "class", None, None, 2.0, "Logistic"), (3, "c", 2, "class", None, None, None, None)],
                                  "feed_id long, feed_name string, n_features int, target_kind string, batch_size int, interval_s int, c_value double, model_kind string")
    run = scratch_dir(spark, "receiver-test")
    folder, out, checkpoint = (os.path.join(run, n) for n in ("landed", "tables", "checkpoint"))
    write_payload_lines(sent, folder, "batch_id")

    def receive():
        trainer.attach(files.stream_lines(spark, folder, max_files_per_trigger=2), files.FileTrainer(feeds, out), checkpoint).awaitTermination()
        return {(r.feed_id, r.source_file): r for r in files.read_output(spark, out, "metrics").collect()}

    found = receive()
    assert sum(r.n for r in found.values()) == 120
    per_feed = {f: [r for r in found.values() if r.feed_id == f] for f in groups}
    for feed, spec, c in ((1, training.SVM, 1.0), (2, training.LOGISTIC_L2, 2.0)):
        if len(per_feed[feed]) == 1:   # both payloads in one file
            x, y = (np.concatenate(v) for v in zip(*groups[feed]))
            assert per_feed[feed][0].accuracy == pytest.approx(training.fit_one(x, y, spec, c)["accuracy"])
    assert {r.feed_id for r in files.latest_models(spark, out).collect()} == {1, 2, 3}
    # a restart reads new files only
    spark.createDataFrame([(3, 9, "{broken"), (3, 9, '{"0": {"feature-0\\n": 1, "feature-1": 2, "label": 0}, "1": {"feature-0": 1, "feature-1": 2, "label": 0}}')],
                          "feed_id long, batch_id int, value string").coalesce(1).select("feed_id", "value").write.mode("append").partitionBy("feed_id").text(folder)
    again = receive()
    new = [r for k, r in again.items() if k not in found]
    assert {k: again[k] for k in found} == found and [(r.feed_id, r.n, r.status) for r in new] == [(3, 1, "single_class")]
    assert {r.reason for r in files.read_output(spark, out, "quarantine").collect()} == {"not_json", "feature_keys"}
    assert files.latest_models(spark, out).where(F.col("feed_id") == 3).first().source_file != new[0].source_file


FEEDS = "feed_id long, feed_name string, n_features int, target_kind string, batch_size int, interval_s int, c_value double, model_kind string"


def land(spark, folder, feed, labels):
    """Write one file: points at (label, -label), so that any classifier tells the labels apart."""
    rows = [(feed, 0, i, [float(y) + i * 1e-3, -float(y)], y) for i, y in enumerate(labels)]
    sent = payloads.encode_batches(spark.createDataFrame(rows, "feed_id long, batch_id int, row_idx int, features array<double>, label int"))
    sent.coalesce(1).select("feed_id", "value").write.mode("append").partitionBy("feed_id").text(folder)


def test_new_files_test_the_latest_model_before_they_replace_it(spark):
    run = scratch_dir(spark, "test-then-train")
    folder, out, checkpoint = (os.path.join(run, n) for n in ("landed", "tables", "checkpoint"))
    feeds = spark.createDataFrame([(1, "a", 2, "class", None, None, None, "svm")], FEEDS)
    seen, models = set(), []
    # labels 0 and 3, then the same, then one label, then a label the model has never seen
    for labels, status, accuracy in (([0, 3] * 10, "no_model", None), ([0, 3] * 5, "ok", 1.0), ([3] * 4, "single_class", 0.0), ([3, 9] * 5, "ok", 0.5)):
        land(spark, folder, 1, labels)
        # each call is a restart from the checkpoint
        trainer.attach(files.stream_lines(spark, folder), files.FileTrainer(feeds, out), checkpoint).awaitTermination()
        new = [r for r in files.read_output(spark, out, "tests").collect() if r.source_file not in seen]
        assert [(r.status, r.n, r.accuracy, r.model_file) for r in new] == [(status, len(labels), accuracy, models[-1] if models else None)]
        seen.add(new[0].source_file)
        if status != "single_class":
            models.append(new[0].source_file)
        assert [r.source_file for r in files.latest_models(spark, out).collect()] == models[-1:]


def test_any_spark_classifier_trains_on_the_stream(spark):
    run = scratch_dir(spark, "estimator-test")
    folder, out = os.path.join(run, "landed"), os.path.join(run, "tables")
    feeds = spark.createDataFrame([(i, "a", 2, "class", None, None, None, None) for i in (1, 2)], FEEDS)
    land(spark, folder, 1, [-2, 5, 7] * 8)
    land(spark, folder, 2, [4] * 6)
    handler = files.EstimatorTrainer(feeds, out, DecisionTreeClassifier(maxDepth=3))
    trainer.attach(files.stream_lines(spark, folder), handler, os.path.join(run, "checkpoint")).awaitTermination()
    found = {r.feed_id: (r.classes, r.status, r.n, r.accuracy, r.f1) for r in files.read_output(spark, out, "metrics").collect()}
    assert found == {1: ([-2, 5, 7], "ok", 24, 1.0, 1.0), 2: ([4], "single_class", 6, 0.0, 0.0)}
    assert DecisionTreeClassificationModel.load(os.path.join(out, "estimators", "batch=0", "feed_id=1")).numClasses == 3

"""The lasting model table.  All models and samples are made up for the tests."""

import os

from marginflow.plans import model_jobs
from marginflow.sources.tables import scratch_dir


def model(feed, version, sign, status="ok"):
    ok = status == "ok"
    return feed, "svm", status, version, [0, 1], [[sign, 0.0]] if ok else None, [0.0] if ok else None, 10


def test_a_rerun_replaces_its_version_and_evaluation_reads_the_newest(spark):
    folder = scratch_dir(spark, "model-table-test")
    spark.createDataFrame([(1, 2), (2, 2), (3, 2)], "feed_id long, n_features int").write.parquet(os.path.join(folder, "feeds.parquet"))
    tests = [(i, f, [float(y * 2 - 1), 5.0], y) for i, (f, y) in enumerate([(1, 0), (1, 1), (2, 0), (2, 1), (3, 0)])]
    spark.createDataFrame([*tests, (9, 1, [1.0, 5.0], None)], "sample_id long, feed_id long, features array<double>, label int").write.parquet(
        os.path.join(folder, "holdout_samples.parquet"))
    table = os.path.join(folder, "models")

    def publish(*models):
        model_jobs.publish_models(spark.createDataFrame(models, model_jobs.MODEL_TABLE), table)

    def accuracies():
        return {r.feed_id: (r.status, r.accuracy) for r in model_jobs.evaluate_published(spark, folder, table).collect()}

    publish(model(1, 1, 1.0), model(2, 1, 1.0), model(3, 1, 1.0))
    publish(model(1, 2, -1.0), model(2, 2, 0.0, status="single_class"))
    assert accuracies() == {1: ("ok", 0.0), 2: ("ok", 1.0), 3: ("single_class", 0.0)}   # feed 2 keeps the version with weights
    publish(model(1, 2, 1.0))
    assert accuracies()[1] == ("ok", 1.0)
    rows = spark.read.schema(model_jobs.MODEL_TABLE).parquet(table).select("feed_id", "version").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]

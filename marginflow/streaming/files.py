"""The receiver of payload text files: every landed file trains its feed's model.

Feeds land their files in ``feed_id=<id>`` below one folder, as
:func:`marginflow.sources.tables.write_payload_lines` writes them.  A file is
read whole by one micro-batch, so nothing is carried from one micro-batch to
the next, and their cost doesn't grow with the run.  What micro-batch ``b``
writes is replaced whole when Spark replays it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import config, evaluation, metrics, payloads, training

COLUMNS = ["line_id", "feed_id", "received_at", "source_file"]
METRICS = ["accuracy", "precision", "recall", "f1"]
MODEL_COLUMNS = ["feed_id", "received_at", "source_file", "kind", "classes", "coef", "intercept"]
MODELS = ("feed_id long, received_at timestamp, source_file string, kind string, classes array<int>, coef array<array<double>>, "
          "intercept array<double>")


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of all files that land below ``folder``: COLUMNS and value.

    The feed comes from the folder's name; a line was received when its file was last changed.  Equal lines of a file
    have the same line_id.
    """
    reader = spark.readStream.schema("value string, feed_id long")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    return reader.text(folder).select(F.xxhash64(path, "value").alias("line_id"), "feed_id", F.col("_metadata.file_modification_time").alias("received_at"),
                                      path.alias("source_file"), "value")


@dataclass
class FileReceiver:
    """A ``foreachBatch`` handler that decodes new lines, writes what it rejects to ``quarantine`` and learns from the rest."""

    feeds: DataFrame
    out_dir: str

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_lines(lines.select(*COLUMNS, "value"), every_field=False).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = payloads.classify_records(payloads.explode_members(parsed, COLUMNS), self.feeds)
            self._write(payloads.rejections(parsed, records, COLUMNS), "quarantine", batch_id)
            self.learn(payloads.accepted_samples(records, COLUMNS), batch_id)
        finally:
            parsed.unpersist()

    def learn(self, samples: DataFrame, batch_id: int) -> None:
        """Take in the accepted samples of a micro-batch."""
        raise NotImplementedError

    def _path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, table, f"batch={batch_id}")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(table, batch_id))


class FileTrainer(FileReceiver):
    """Tests each feed's latest model on its new files, then trains a new one on each of them.

    Writes ``tests``, ``metrics``, ``models`` and ``latest``.  The last has one model per feed, as of each micro-batch; the
    next micro-batch reads that alone, so a restart goes on with the latest models and the length of a run costs nothing.
    """

    def learn(self, samples: DataFrame, batch_id: int) -> None:
        spark = samples.sparkSession
        before = (spark.read.schema(MODELS).parquet(self._path("latest", batch_id - 1)) if batch_id
                  else spark.createDataFrame([], MODELS))
        self._write(tested_files(samples, before), "tests", batch_id)
        samples = samples.join(config.resolved_feeds(self.feeds).select("feed_id", "kind", "c_value"), "feed_id")
        files = samples.groupBy("feed_id", "source_file", "received_at", "kind").agg(F.count(F.lit(1)).alias("n"))
        keyed = samples.withColumn("file_key", F.xxhash64("source_file"))
        fits = [training.fit_batches(keyed.where(F.col("kind") == kind), training.spec_for_kind(kind), ("feed_id", "file_key"))
                for kind in config.SUPPORTED_KINDS]
        fitted = (files.withColumn("batch_id", F.xxhash64("source_file"))
                  .join(fits[0].unionByName(fits[1]).drop("n"), ["feed_id", "batch_id"], "left").drop("batch_id")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            status = (F.when(F.col("kind").isNull(), "unknown_model")
                      .when(F.col("status") == training.STATUS_SINGLE_CLASS, "single_class").otherwise("ok"))
            self._write(fitted.select("feed_id", "source_file", "kind", status.alias("status"), "n", *METRICS), "metrics", batch_id)
            self._write(fitted.where(status == "ok").select(*MODEL_COLUMNS), "models", batch_id)
        finally:
            fitted.unpersist()
        new = spark.read.schema(MODELS).parquet(self._path("models", batch_id))
        self._write(newest(before.unionByName(new)), "latest", batch_id)


def newest(models: DataFrame) -> DataFrame:
    """The model of each feed's file that was received last."""
    rest = [c for c in MODEL_COLUMNS if c not in ("feed_id", "received_at", "source_file")]
    return (models.groupBy("feed_id").agg(F.max_by(F.struct(*MODEL_COLUMNS[1:]), F.struct("received_at", "source_file")).alias("m"))
            .select("feed_id", "m.received_at", "m.source_file", *[f"m.{c}" for c in rest]))


def tested_files(samples: DataFrame, models: DataFrame) -> DataFrame:
    """How well each feed's model in ``models`` does on every file of ``samples``, which it has not seen.

    ``model_file`` is the file that trained it.  Status is 'no_model' with null metrics, 'single_class' with zeros if the
    file carries one label, or 'ok'.
    """
    keys = ["feed_id", "source_file"]
    files = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels"))
    scored = evaluation.score_samples(samples, models.withColumnRenamed("source_file", "model_file"), carry=("model_file",))
    found = metrics.weighted_metrics(metrics.confusion_counts(scored, [*keys, "model_file"]), [*keys, "model_file"]).drop("n")
    status = F.when(F.col("model_file").isNull(), "no_model").when(F.col("labels") < 2, "single_class").otherwise("ok")
    return (files.join(found, keys, "left").withColumn("status", status)
            .select(*keys, "model_file", "status", "n", *[F.when(F.col("status") == "single_class", 0.0).otherwise(F.col(m)).alias(m) for m in METRICS]))


class EstimatorTrainer(FileReceiver):
    """Trains any Spark ML classifier on each micro-batch, one model per feed, each fitted by Spark jobs of its own.

    Writes ``metrics`` and, where the model can be saved, ``estimators/batch=<b>/feed_id=<id>``.  Labels are numbered from 0
    in the order of ``classes``, as these classifiers expect.  A feed with a single label gets no model and zeros.
    """

    def __init__(self, feeds: DataFrame, out_dir: str, estimator: Estimator, parallelism: int = 4) -> None:
        super().__init__(feeds, out_dir)
        self.estimator, self.parallelism = estimator, parallelism

    def learn(self, samples: DataFrame, batch_id: int) -> None:
        spark = samples.sparkSession
        rows = samples.select("feed_id", "label", array_to_vector("features").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)

        def fit(feed: Row) -> list[tuple]:
            if len(feed["classes"]) < 2:
                return [(feed["feed_id"], feed["classes"], None, None, feed["n"])]
            position = F.array_position(F.lit(feed["classes"]), F.col("label")) - 1
            own = rows.where(F.col("feed_id") == feed["feed_id"]).select("features", position.cast("double").alias("label"))
            model = self.estimator.fit(own)
            if isinstance(model, MLWritable):
                model.write().overwrite().save(os.path.join(self._path("estimators", batch_id), f"feed_id={feed['feed_id']}"))
            counts = model.transform(own).groupBy(F.col("label").cast("int"), F.col("prediction").cast("int")).count().collect()
            return [(feed["feed_id"], feed["classes"], *r) for r in counts]

        try:
            feeds = rows.groupBy("feed_id").agg(F.array_sort(F.collect_set("label")).alias("classes"), F.count(F.lit(1)).alias("n")).collect()
            with ThreadPool(self.parallelism) as pool:
                counted = [r for own in pool.map(inheritable_thread_target(spark)(fit), feeds) for r in own]
        finally:
            rows.unpersist()
        keys = ["feed_id", "classes"]
        counts = spark.createDataFrame(counted, "feed_id long, classes array<int>, label int, prediction int, n long")
        found = metrics.weighted_metrics(counts, keys)
        self._write(metrics.guarded(found, F.size("classes") < 2).select(*keys, "status", "n", *METRICS), "metrics", batch_id)


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the receiver's tables."""
    return spark.read.parquet(os.path.join(out_dir, table)).drop("batch")


def latest_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each feed's newest model.  Files of a single class have none, so the model before them stays."""
    return newest(read_output(spark, out_dir, "models"))

"""The streaming trainer: payload lines in, per-window metrics, models and reports out.

``readStream`` reads the payload-line table; every micro-batch goes through
one ``foreachBatch`` handler that

1. decodes the new lines once; malformed lines and records go to ``quarantine``,
2. appends the accepted samples to ``samples``, partitioned by day of arrival,
3. fits every window that got samples on all samples it has so far, in one
   stage, and writes ``metrics``, ``models`` and a text
   ``reports`` sink for those windows.

A window is a tumbling interval of ``received_at`` of the feed's
``interval_s`` seconds.  Rows that come late fit their window again, and
:func:`read_output` gives each window's newest fit.  The result therefore
depends neither on the order of the files nor on how they fall into
micro-batches, and only the days that a micro-batch touches are read again.

Every output of micro-batch ``b`` goes to ``<out>/<table>/batch=b`` and is
replaced whole when Spark replays ``b`` after a failure.  The handler keeps
nothing in memory between micro-batches, so a restart from the checkpoint
neither repeats nor loses a window.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow.operators import metrics, payloads
from marginflow.operators.training import CustomModel, ModelSpec
from marginflow.plans import stream_jobs
from marginflow.plans.payload_stream import utc_day

#: Output tables with one fit per window, of which a later micro-batch may write a newer one.
REFITTED = ("metrics", "models")
SAMPLES = ("line_id long, feed_id long, received_at timestamp, row_key string, features array<double>, label int, "
           "window_start timestamp, window_key long, c_value double, batch int, day date")


@dataclass
class WindowTrainer:
    """The ``foreachBatch`` handler; ``out_dir`` holds one folder per output table.

    Without a ``spec`` it only decodes the lines into ``samples`` and ``quarantine``.
    """

    spark: SparkSession
    feeds: DataFrame
    spec: ModelSpec | CustomModel | None
    out_dir: str

    def _path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, table, f"batch={batch_id}")

    def _write_fits(self, rows: DataFrame, batch_id: int) -> None:
        fitted = stream_jobs.fit_windows(rows, self.spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            m = stream_jobs.window_metrics(fitted)
            m.write.mode("overwrite").parquet(self._path("metrics", batch_id))
            stream_jobs.window_weight_rows(fitted).write.mode("overwrite").parquet(self._path("models", batch_id))
            (m.select(metrics.report_text(F.col("n"), *[F.col(c) for c in stream_jobs.METRICS]))
             .write.mode("overwrite").text(self._path("reports", batch_id)))
        finally:
            fitted.unpersist()

    def _store_samples(self, lines: DataFrame, batch_id: int) -> None:
        """Decode the new lines into ``samples`` and ``quarantine``."""
        carry = payloads.LINE_COLUMNS
        parsed = payloads.parse_lines(lines.select(*carry, "value"), every_field=False).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classified = payloads.classify_records(payloads.explode_members(parsed, carry), self.feeds)
            (payloads.rejections(parsed, classified, ["line_id", "feed_id"])
             .write.mode("overwrite").parquet(self._path("quarantine", batch_id)))
            new = stream_jobs.window_rows(payloads.accepted_samples(classified), self.feeds)
            (new.withColumn("day", utc_day(F.col("window_start")))
             .write.mode("overwrite").partitionBy("day").parquet(self._path("samples", batch_id)))
        finally:
            parsed.unpersist()

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        self._store_samples(lines, batch_id)
        if self.spec is None:
            return
        samples = read_samples(self.spark, self.out_dir).where(F.col("batch") <= batch_id)
        new = samples.where(F.col("batch") == batch_id)
        days = [r["day"] for r in new.select("day").distinct().collect()]
        touched = new.select("feed_id", "window_key").distinct()
        rows = samples.where(F.col("day").isin(days)).join(touched, ["feed_id", "window_key"], "left_semi")
        self._write_fits(rows.drop("batch", "day"), batch_id)


def read_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted samples of all micro-batches, with the ``batch`` and ``day`` that partition them."""
    return spark.read.schema(SAMPLES).parquet(os.path.join(out_dir, "samples"))


def start(spark: SparkSession, lines_dir: str, feeds: DataFrame, spec: ModelSpec | CustomModel | None, out_dir: str,
          checkpoint_dir: str, interval_s: float | None = None,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the trainer over the payload lines in ``lines_dir``, as :func:`follow` reads them."""
    return follow(spark, lines_dir, WindowTrainer(spark, feeds, spec, out_dir), checkpoint_dir, interval_s, max_files_per_trigger)


def follow(spark: SparkSession, lines_dir: str, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
           interval_s: float | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass the rows of the Parquet folder (or single file) ``lines_dir`` to ``handler`` as they come.

    With ``interval_s`` the query runs a micro-batch every that many seconds
    until stopped; without it, it processes what is there now and stops.
    """
    snapshot = spark.read.parquet(lines_dir)
    reader = spark.readStream.schema(snapshot.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = lines_dir.rstrip("/")
    if [f.rstrip("/").rsplit("/", 1)[-1] for f in snapshot.inputFiles()] == [os.path.basename(folder)]:
        # A single Parquet file: the file source watches folders, so watch its
        # folder for that one name.
        reader = reader.option("pathGlobFilter", os.path.basename(folder))
        folder = os.path.dirname(folder)
    return attach(reader.parquet(folder), handler, checkpoint_dir, interval_s)


def attach(lines: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str, interval_s: float | None = None) -> StreamingQuery:
    """Pass a stream to ``handler``, every ``interval_s`` seconds or, without that, until all that is there now is done."""
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = (writer.trigger(processingTime=f"{interval_s} seconds") if interval_s
              else writer.trigger(availableNow=True))
    return writer.start()


def run_available(spark: SparkSession, lines_dir: str, feeds: DataFrame, spec: ModelSpec | CustomModel | None, out_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Train on every line present now."""
    start(spark, lines_dir, feeds, spec, out_dir, checkpoint_dir,
          max_files_per_trigger=max_files_per_trigger).awaitTermination()


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One output table of a trainer run; of windows that were fitted again, the newest fit only."""
    rows = spark.read.parquet(os.path.join(out_dir, table))
    if table in REFITTED:
        key = ["feed_id", "window_start"]
        rows = rows.join(rows.groupBy(*key).agg(F.max("batch").alias("batch")), [*key, "batch"], "left_semi")
    return rows.drop("batch")

"""The streaming scorer: payload lines in, one prediction per sample out.

Every micro-batch is decoded once.  Samples need no label to be scored, and a
label never changes a prediction.  What micro-batch ``b`` writes is replaced
whole when Spark replays ``b`` after a failure, so no row appears twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marginflow.operators import evaluation, payloads

PREDICTIONS = "line_id long, row_key string, feed_id long, label int, model_id long, prediction int"


@dataclass
class StreamScorer:
    """A ``foreachBatch`` handler that writes ``predictions`` and ``quarantine`` below ``out_dir``.

    ``models`` has one published model per feed at most.
    """

    feeds: DataFrame
    models: DataFrame
    out_dir: str

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        carry = ["line_id", "feed_id"]
        parsed = payloads.parse_lines(lines.select(*carry, "value"), every_field=False).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = payloads.classify_records(payloads.explode_members(parsed, carry), self.feeds, label_needed=False)
            self._write(payloads.rejections(parsed, records, carry), "quarantine", batch_id)
            scored = evaluation.score_all(records.where("reason is null"), self.models)
            self._write(scored.select("line_id", "row_key", "feed_id", "label", "model_id", "prediction"), "predictions", batch_id)
        finally:
            parsed.unpersist()

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.out_dir, table, f"batch={batch_id}"))

    def predictions(self, spark: SparkSession) -> DataFrame:
        """The predictions of all micro-batches."""
        return spark.read.schema(PREDICTIONS).parquet(os.path.join(self.out_dir, "predictions")).drop("batch")

"""Classification metrics from confusion counts.

Every metric is derived from one count per (group, label, prediction), so
the sample rows are aggregated once, map-side, and everything after that
works on a table of at most k*k rows per group.  For class c: ``s`` rows
labelled c, ``p`` rows predicted c, ``tp`` both, ``n`` all rows.

* accuracy = sum(tp) / n
* weighted precision = sum(s * tp/p) / n, with tp/p = 0 when p = 0
* weighted recall = sum(s * tp/s) / n, always equal to accuracy
* weighted F1 = sum(s * 2tp/(s+p)) / n, not the harmonic mean of the two above
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1"]


def confusion_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per (keys, label, prediction) of scored rows."""
    return rows.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, class) over the union of labels and predictions: s, p, tp and per-class scores."""
    s = counts.groupBy(*keys, F.col("label").alias("cls")).agg(F.sum("n").alias("s"))
    p = counts.groupBy(*keys, F.col("prediction").alias("cls")).agg(F.sum("n").alias("p"))
    tp = (counts.where(F.col("label") == F.col("prediction"))
          .groupBy(*keys, F.col("label").alias("cls")).agg(F.sum("n").alias("tp")))
    joined = s.join(p, keys + ["cls"], "full").join(tp, keys + ["cls"], "left")
    s_, p_, tp_ = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("s", "p", "tp"))
    return joined.select(
        *keys, F.col("cls").cast("int").alias("label"), s_.alias("s"), p_.alias("p"), tp_.alias("tp"),
        F.coalesce(F.try_divide(tp_, p_), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(tp_, s_), F.lit(0.0)).cast("double").alias("recall"),
        F.coalesce(F.try_divide(2 * tp_, s_ + p_), F.lit(0.0)).cast("double").alias("f1"))


def weighted_metrics(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, accuracy and class-weighted precision, recall and F1."""
    pc = per_class(counts, keys)
    n = F.sum("s")
    return pc.groupBy(*keys).agg(
        n.cast("long").alias("n"),
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("s") * F.col("precision")) / n).alias("precision"),
        (F.sum(F.col("s") * F.col("recall")) / n).alias("recall"),
        (F.sum(F.col("s") * F.col("f1")) / n).alias("f1"))


def full_confusion(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts for every (label, prediction) in K x K per group, K the union of both; zeros kept.

    The grid is built per group from its own class set, which has at most a
    few classes, so it never pairs rows of different groups.
    """
    classes = (counts.select(*keys, F.col("label").alias("c"))
               .union(counts.select(*keys, F.col("prediction").alias("c")))
               .groupBy(*keys).agg(F.array_sort(F.collect_set("c")).alias("k")))
    grid = (classes.select(*keys, F.explode("k").alias("label"), "k")
            .select(*keys, "label", F.explode("k").alias("prediction")))
    return (grid.join(counts, keys + ["label", "prediction"], "left")
            .select(*keys, F.col("label").cast("int"), F.col("prediction").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def guarded(metrics: DataFrame, guard) -> DataFrame:
    """Zero the four metrics and set status 'single_class' where ``guard`` holds, else 'ok'."""
    out = metrics.withColumn("status", F.when(guard, "single_class").otherwise("ok"))
    for m in METRIC_COLUMNS:
        out = out.withColumn(m, F.when(guard, F.lit(0.0)).otherwise(F.col(m)))
    return out


def _four_decimals(values: pd.Series) -> pd.Series:
    """Four digits after the point, rounded from the exact binary value, ties to even.

    Spark's double-to-decimal cast starts from the shortest decimal string, so
    0.12345 (stored as 0.1234500000000000041...) would look like a tie; Python's
    float formatting rounds the exact value.  One call per report row.
    """
    return values.map(lambda v: None if pd.isna(v) else format(float(v), ".4f"))


def report_text(n, accuracy, precision, recall, f1):
    """The five-line metrics report with four decimals, half-even rounding."""
    four_decimals = F.pandas_udf(_four_decimals, "string")
    return F.concat(
        F.lit("Batch size: "), n.cast("string"), F.lit(" samples\n"),
        F.lit("Batch accuracy: "), four_decimals(accuracy), F.lit("\n"),
        F.lit("Batch precision: "), four_decimals(precision), F.lit("\n"),
        F.lit("Batch recall: "), four_decimals(recall), F.lit("\n"),
        F.lit("Batch F1 score: "), four_decimals(f1))

"""Scoring samples with linear models and picking published models.

A model row carries ``classes`` (sorted labels), ``coef`` (weight rows) and
``intercept``.  With one class it always predicts that class; with one
weight row and two classes a score above 0 picks the larger class; with one
row per class the highest score wins and ties go to the first row, which is
the smallest class.  Scores are computed with array expressions inside the
JVM, so scoring is a narrow map over the samples.

Model tables are usually small (one row per feed and version), which the
planner sees from their size and then shuffles no samples for scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.operators.samples import is_finite


def dot(a: Column, b: Column) -> Column:
    """Inner product of two double arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def scores(features: Column, coef: Column, intercept: Column) -> Column:
    """Array of ``coef[r] . x + intercept[r]`` per weight row r."""
    return F.transform(F.arrays_zip(coef.alias("w"), intercept.alias("b")),
                       lambda r: dot(r["w"], features) + r["b"])


def predict(features: Column, classes: Column, coef: Column, intercept: Column) -> Column:
    """Predicted class by the largest linear score, as described in the module docstring."""
    sc = scores(features, coef, intercept)
    top = F.array_position(sc, F.array_max(sc)).cast("int")
    return (F.when(F.size(classes) == 1, F.element_at(classes, 1))
            .when(F.size(coef) == 1,
                  F.when(sc[0] > 0, F.element_at(classes, -1)).otherwise(F.element_at(classes, 1)))
            .otherwise(F.element_at(classes, top))).cast("int")


def well_formed(features: Column, width: Column) -> Column:
    """Exactly ``width`` elements, none null or non-finite."""
    return (F.size(features) == width) & F.forall(features, lambda x: is_finite(x))


def latest_models(registry: DataFrame) -> DataFrame:
    """Each feed's newest usable model: highest version, then later fitted_at, then larger id.

    Models with status 'single_class' are placeholders and never chosen.  The
    window runs over the fixed-size registry, never over samples.
    """
    w = Window.partitionBy("feed_id").orderBy(
        F.col("version").desc(), F.col("fitted_at").desc(), F.col("model_id").desc())
    return (registry.where(F.col("status") != "single_class")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank")
            .withColumn("width", F.size(F.element_at("coef", 1)).cast("int")))


def score_samples(samples: DataFrame, models: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Samples of each model's feed that fit its width, with ``prediction``.

    ``samples`` has feed_id and features; ``models`` one or more rows per
    feed with classes, coef, intercept and the ``carry`` columns, which are
    kept.  Samples meet their models by feed.
    """
    m = models.select("feed_id", *carry, "classes", "coef", "intercept",
                      F.size(F.element_at("coef", 1)).alias("_width"))
    joined = samples.join(m, "feed_id")
    return (joined.where(well_formed(F.col("features"), F.col("_width")))
            .withColumn("prediction", predict(F.col("features"), F.col("classes"), F.col("coef"),
                                              F.col("intercept")))
            .drop("_width", "coef", "intercept"))


def score_all(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Every sample with ``model_id`` and ``prediction`` of its feed's model (one row per feed at most).

    Both are null where the feed has no model or one of another width.
    """
    m = models.select("feed_id", "model_id", "classes", "coef", "intercept")
    fits = F.size(F.element_at("coef", 1)) == F.size("features")
    found = predict(F.col("features"), F.col("classes"), F.col("coef"), F.col("intercept"))
    return (samples.join(m, "feed_id", "left")
            .withColumn("prediction", F.when(fits, found)).withColumn("model_id", F.when(fits, F.col("model_id")))
            .drop("classes", "coef", "intercept"))


def registry_check(registry: DataFrame, feeds: DataFrame, valid: DataFrame) -> DataFrame:
    """Check each published model against its feed's width and classes.

    Feed classes come from one per-feed aggregate over the valid samples.
    """
    feed_classes = valid.groupBy("feed_id").agg(F.collect_set("label").alias("_feed_classes"))
    cfg = feeds.select("feed_id", F.col("n_features").alias("_declared"), F.lit(True).alias("_known"))
    r = (registry.join(cfg, "feed_id", "left")
         .join(feed_classes, "feed_id", "left"))
    feed_cls = F.coalesce(F.col("_feed_classes"), F.array().cast("array<int>"))
    n_missing = F.size(F.filter(feed_cls, lambda c: ~F.array_contains(F.col("classes"), c)))
    k = F.size("classes")
    want_rows = F.when(k <= 2, F.lit(1)).otherwise(k)
    layout_ok = (F.size("coef") == want_rows) & (F.size("intercept") == want_rows)
    width_bad = F.exists("coef", lambda row: F.size(row) != F.col("_declared"))
    status = (F.when(F.col("_known").isNull(), "unknown_feed")
              .when(width_bad, "width")
              .when(~layout_ok, "layout")
              .when((F.col("status") != "single_class") & (n_missing > 0), "missing_classes")
              .otherwise("ok"))
    versions = Window.partitionBy("feed_id", "version")
    return r.select(
        "model_id", "feed_id", "version", status.alias("status"),
        n_missing.cast("int").alias("n_missing"),
        (F.count(F.lit(1)).over(versions) > 1).alias("repeated_version"))

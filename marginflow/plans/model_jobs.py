"""Jobs that fit, score and evaluate the linear models.

Three families, all over the same valid samples:

* per batch: every kept batch of every feed gets a model of its own; tasks
  run in parallel and fit many batches together;
* per feed: one model per feed over all of its samples, fitted by Newton
  iterations whose sums are Spark aggregations (no task holds a feed);
* published models: the model registry is scored on held-out samples with
  array expressions inside the JVM, joined by feed.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.operators import batching, config, evaluation, metrics, samples, table_fits, training
from marginflow.operators.training import ModelSpec
from marginflow.plans import preparation
from marginflow.sources.tables import checkpoint_root, load, saved

METRICS = ["accuracy", "precision", "recall", "f1"]
#: Regularisation strengths that cross-validation compares, and the parts it cuts each feed into.
STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)
FOLDS = 5
MODEL_TABLE = ("feed_id long, kind string, status string, version int, classes array<int>, coef array<array<double>>, "
               "intercept array<double>, n_train long")


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feeds")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.valid_samples(load(spark, data_dir, "observations"), _feeds(spark, data_dir))


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.resolved_feeds(_feeds(spark, data_dir))


# ---------------------------------------------------------------- per feed

def fit_feed_models(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    """One model per feed with two or more classes (classes, coef rows, intercepts)."""
    return saved(table_fits.fit_table(_valid(spark, data_dir), _settings(spark, data_dir), spec), "feed-models")


def _weight_table(models: DataFrame, with_objective: bool = False) -> DataFrame:
    rows = table_fits.table_weight_rows(models)
    cols = ["feed_id", F.col("class_label").cast("int"), "coef", "intercept"]
    return rows.select(*cols, *(["objective"] if with_objective else []))


def svm_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-hinge L2 one-vs-rest SVM per feed: one row per weight row."""
    return _weight_table(fit_feed_models(spark, data_dir, training.SVM))


def svm_fit_hinge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-hinge L2 one-vs-rest SVM per feed, with the objective reached per row."""
    return _weight_table(fit_feed_models(spark, data_dir, training.SVM_HINGE), with_objective=True)


def svm_fit_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-hinge SVM with an L1 penalty per feed, with the objective reached per row."""
    return _weight_table(fit_feed_models(spark, data_dir, training.SVM_L1), with_objective=True)


def logistic_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression per feed: binomial for two classes, multinomial for more."""
    return _weight_table(fit_feed_models(spark, data_dir, training.LOGISTIC_L2))


def logistic_fit_penalties(spark: SparkSession, data_dir: str, penalty: str = "elasticnet",
                           l1_ratio: float = 0.5, max_iter: int = 100) -> DataFrame:
    """Logistic regression per feed with an L1, elastic-net or no penalty and an iteration cap.

    Without a penalty, separable data has no finite optimum; the iteration
    cap then ends the fit and the row's objective shows how far it got.
    """
    spec = ModelSpec(kind="logistic", loss=training.LOGISTIC, penalty=penalty,
                     l1_ratio=l1_ratio, max_iter=max_iter)
    models = fit_feed_models(spark, data_dir, spec)
    return (table_fits.table_weight_rows(models)
            .join(models.select("feed_id", "status", "n_iter"), "feed_id")
            .select("feed_id", F.col("class_label").cast("int"), "coef", "intercept",
                    "objective", "status", "n_iter",
                    F.lit(penalty).alias("penalty"), F.lit(float(l1_ratio)).alias("l1_ratio"),
                    F.lit(int(max_iter)).alias("max_iter")))


def scored_training_rows(valid: DataFrame, models: DataFrame) -> DataFrame:
    """Valid samples of feeds with a model, predicted by that model."""
    return evaluation.score_samples(valid, models.select("feed_id", "classes", "coef", "intercept"))


def train_eval_table(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    """Per feed: fit on all valid samples, predict them, report n and four training metrics.

    Feeds with one class get status 'single_class' and zeros.
    """
    valid = _valid(spark, data_dir)
    models = table_fits.fit_table(valid, _settings(spark, data_dir), spec)
    counts = metrics.confusion_counts(scored_training_rows(valid, models), ["feed_id"])
    fitted = metrics.weighted_metrics(counts, ["feed_id"]).withColumn("status", F.lit("ok"))
    sizes = valid.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_all"),
                                         F.count_distinct("label").alias("n_classes"))
    single = sizes.where(F.col("n_classes") < 2).select(
        "feed_id", F.lit("single_class").alias("status"), F.col("n_all").alias("n"),
        *[F.lit(0.0).alias(m) for m in METRICS])
    return (fitted.select("feed_id", "status", "n", *METRICS)
            .unionByName(single))


def svm_train_eval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the per-feed squared-hinge SVM on its own samples."""
    return train_eval_table(spark, data_dir, training.SVM)


def logistic_train_eval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the per-feed logistic regression on its own samples."""
    return train_eval_table(spark, data_dir, training.LOGISTIC_L2)


def test_samples(holdout: DataFrame, feeds: DataFrame) -> DataFrame:
    """Labelled held-out samples of the feed's declared width, all elements finite."""
    width = feeds.select("feed_id", F.col("n_features").alias("_w"))
    return (holdout.where(F.col("label").isNotNull())
            .join(width, "feed_id")
            .where(evaluation.well_formed(F.col("features"), F.col("_w")))
            .drop("_w"))


def evaluate_feed_models(spark: SparkSession, data_dir: str, spec: ModelSpec,
                         single_class_guard: bool) -> DataFrame:
    """Per feed: fit on all valid samples, score the labelled held-out samples.

    With ``single_class_guard`` a test set of one label gets status
    'single_class' and four zeros instead of metrics.
    """
    models = fit_feed_models(spark, data_dir, spec)
    tests = test_samples(load(spark, data_dir, "holdout_samples"), _feeds(spark, data_dir))
    return evaluate_models_on(tests, models, single_class_guard)


def evaluate_models_on(tests: DataFrame, models: DataFrame, single_class_guard: bool) -> DataFrame:
    """Metrics per feed of ``models`` (one per feed) on ``tests``, optionally guarded.

    The predictions and the confusion counts are written as tables.
    """
    m = models.select("feed_id", "classes", "coef", "intercept")
    scored = saved(evaluation.score_samples(tests, m), "holdout-predictions")
    counts = saved(metrics.confusion_counts(scored, ["feed_id"]), "holdout-confusion")
    wm = metrics.weighted_metrics(counts, ["feed_id"])
    labels = (tests.join(m.select("feed_id"), "feed_id")
              .groupBy("feed_id").agg(F.count_distinct("label").alias("_k")))
    out = wm.join(labels, "feed_id")
    guard = (F.col("_k") < 2) if single_class_guard else F.lit(False)
    return metrics.guarded(out, guard).select("feed_id", "status", "n", *METRICS)


def svm_evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed SVM evaluated on held-out samples, with the single-class guard."""
    return evaluate_feed_models(spark, data_dir, training.SVM, single_class_guard=True)


def logistic_evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed logistic regression evaluated on held-out samples, without a guard."""
    return evaluate_feed_models(spark, data_dir, training.LOGISTIC_L2, single_class_guard=False)


def compare_model_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and F1 of both models per feed and the better kind."""
    s = svm_evaluate_holdout(spark, data_dir).where(F.col("status") == "ok").select(
        "feed_id", F.col("accuracy").alias("svm_accuracy"), F.col("f1").alias("svm_f1"))
    lg = logistic_evaluate_holdout(spark, data_dir).where(F.col("status") == "ok").select(
        "feed_id", F.col("accuracy").alias("logistic_accuracy"), F.col("f1").alias("logistic_f1"))
    diff = F.col("svm_f1") - F.col("logistic_f1")
    better = F.when(diff > 1e-6, "svm").when(diff < -1e-6, "logistic").otherwise("tie")
    return s.join(lg, "feed_id").select("feed_id", "svm_accuracy", "logistic_accuracy",
                                        "svm_f1", "logistic_f1", better.alias("better"))


def cross_validate(shuffled: DataFrame, settings: DataFrame, spec: ModelSpec, strengths: tuple[float, ...] = STRENGTHS,
                   folds: int = FOLDS) -> DataFrame:
    """Per feed and strength C: n, accuracy and F1 of models that each predict a fold they have not seen.

    ``shuffled`` holds samples with their position per feed, which deals them to folds.  Each fold of a feed is fitted
    like a feed of its own, on the feed's other folds; if those carry one label, that label is predicted.  ``best`` marks
    the smallest C whose F1 lies within 1e-6 of the feed's highest.  Feeds with fewer than two labels give no rows.
    """
    mixed = shuffled.groupBy("feed_id").agg(F.count_distinct("label").alias("k")).where("k > 1")
    rows = saved(shuffled.join(mixed, "feed_id", "left_semi")
                 .select("feed_id", "obs_id", "features", "label", (F.col("pos") % folds).alias("fold")), "folds")
    every = F.sequence(F.lit(0).cast("long"), F.lit(folds - 1).cast("long"))
    model_key = (F.col("feed_id") * folds + F.col("fold")).alias("feed_id")
    seen = (rows.withColumn("fold", F.explode(F.filter(every, lambda i: i != F.col("fold"))))
            .select(model_key, "obs_id", "features", "label"))
    widths = settings.withColumn("fold", F.explode(every)).select(model_key, "n_features")
    constant = (seen.groupBy("feed_id").agg(F.collect_set("label").alias("classes")).where(F.size("classes") == 1)
                .join(widths, "feed_id")
                .select("feed_id", "classes", F.array(F.array_repeat(F.lit(0.0), F.col("n_features"))).alias("coef"),
                        F.array(F.lit(0.0)).alias("intercept"), F.explode(F.array(*map(F.lit, strengths))).alias("c_value")))
    every_c = F.explode(F.array(*map(F.lit, strengths))).alias("c_value")
    fitted = table_fits.fit_table(seen, widths.select("feed_id", every_c), spec)
    models = constant.unionByName(fitted.select("feed_id", "classes", "coef", "intercept", "c_value"))
    scored = evaluation.score_samples(rows.withColumn("feed_id", model_key), models, carry=("c_value",))
    keys = ["feed_id", "c_value"]
    counts = metrics.confusion_counts(scored.withColumn("feed_id", F.expr(f"(feed_id - fold) div {folds}")), keys)
    feed = Window.partitionBy("feed_id")   # one row per strength
    near = F.col("f1") >= F.max("f1").over(feed) - 1e-6
    return (metrics.weighted_metrics(counts, keys).select(*keys, "n", "accuracy", "f1", near.alias("near"))
            .withColumn("best", F.col("c_value") == F.min(F.when(F.col("near"), F.col("c_value"))).over(feed)).drop("near"))


def svm_cross_validate_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the squared-hinge SVM's regularisation strength per feed."""
    return cross_validate(batching.shuffle_rows(_valid(spark, data_dir)), _settings(spark, data_dir), training.SVM)


def model_table(spark: SparkSession, data_dir: str) -> str:
    """The lasting model table of the feeds in ``data_dir``, below the session's shared folder."""
    return os.path.join(checkpoint_root(spark), "marginflow", f"feed-models-{zlib.crc32(os.path.abspath(data_dir).encode()):08x}")


def train_feed_models(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per feed: fit the configured model on all valid samples as the feed's next version, and publish it.

    The models go to ``table``, by default :func:`model_table`; a second run replaces the versions of the first.
    Feeds naming an unknown model or holding one class get no weights.
    The two kinds are fitted by one job each, over the feeds of that kind.
    """
    feeds = _feeds(spark, data_dir)
    cfg = config.resolved_feeds(feeds)
    valid = _valid(spark, data_dir)
    fits = []
    for kind in config.SUPPORTED_KINDS:
        settings = cfg.where(F.col("kind") == kind)
        fits.append(table_fits.fit_table(valid.join(settings, "feed_id", "left_semi"), settings, training.spec_for_kind(kind))
                    .select("feed_id", "coef", "intercept"))
    fitted = fits[0].unionByName(fits[1])
    summary = valid.groupBy("feed_id").agg(
        F.array_sort(F.collect_set("label")).alias("classes"), F.count(F.lit(1)).alias("n_train"))
    versions = load(spark, data_dir, "model_registry").groupBy("feed_id").agg(
        F.max("version").alias("_v"))
    status = (F.when(F.col("kind").isNull(), "unknown_model")
              .when(F.size("classes") < 2, "single_class").otherwise("ok"))
    ok = status == "ok"
    models = (summary.join(cfg.select("feed_id", "kind"), "feed_id")
            .join(versions, "feed_id", "left").join(fitted, "feed_id", "left")
            .select("feed_id", "kind", status.alias("status"),
                    (F.coalesce("_v", F.lit(0)) + 1).cast("int").alias("version"),
                    "classes", F.when(ok, F.col("coef")).alias("coef"),
                    F.when(ok, F.col("intercept")).alias("intercept"), "n_train"))
    fitted_now = saved(models, "fitted-models")
    publish_models(fitted_now, table or model_table(spark, data_dir))
    return fitted_now


def latest_published(spark: SparkSession, table: str) -> DataFrame:
    """Each feed's highest version with weights in a model table."""
    models = spark.read.schema(MODEL_TABLE).parquet(table).where("status = 'ok'")
    newest = models.groupBy("feed_id").agg(F.max("version").alias("version"))
    return models.join(newest, ["feed_id", "version"])


def evaluate_published(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Held-out metrics of each feed's latest model in the model table, with the single-class guard."""
    tests = test_samples(_holdout(spark, data_dir), _feeds(spark, data_dir))
    return evaluate_models_on(tests, latest_published(spark, table or model_table(spark, data_dir)), single_class_guard=True)


def publish_models(models: DataFrame, table_path: str) -> None:
    """Upsert models into the model table at ``table_path`` by (feed_id, version).

    The table is partitioned by feed and version and written with dynamic
    partition overwrite: a rerun replaces its own (feed, version) partitions
    and leaves every earlier version untouched.
    """
    (models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_id", "version").parquet(table_path))


# ---------------------------------------------------------------- per batch

def fit_kept_batches(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    """The written table of one model per kept batch, with its training metrics and confusion counts."""
    return saved(training.fit_batches(preparation.kept_batches(spark, data_dir), spec), "batch-models")


def _batch_weights(models: DataFrame) -> DataFrame:
    return training.batch_weight_rows(models).select(
        "feed_id", "batch_id", F.col("class_label").cast("int"), "coef", "intercept")


def svm_fit_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-hinge SVM weights of every kept batch."""
    return _batch_weights(fit_kept_batches(spark, data_dir, training.SVM))


def logistic_fit_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression weights of every kept batch."""
    return _batch_weights(fit_kept_batches(spark, data_dir, training.LOGISTIC_L2))


def batch_train_eval(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    """Per kept batch: n and the training metrics of its own model on its own rows."""
    return fit_kept_batches(spark, data_dir, spec).select("feed_id", "batch_id", "n", *METRICS)


def batch_train_eval_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the per-batch SVMs."""
    return batch_train_eval(spark, data_dir, training.SVM)


def batch_train_eval_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training metrics of the per-batch logistic regressions."""
    return batch_train_eval(spark, data_dir, training.LOGISTIC_L2)


def batch_confusion_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full confusion counts of every per-batch SVM on its own rows, zeros included."""
    models = fit_kept_batches(spark, data_dir, training.SVM)
    counts = models.select("feed_id", "batch_id", F.explode("confusion").alias("c")).select(
        "feed_id", "batch_id", "c.label", "c.prediction", F.col("c.n").alias("n"))
    return metrics.full_confusion(counts, ["feed_id", "batch_id"])


# ---------------------------------------------------------------- published models

def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_registry")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_samples")


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's newest usable published model."""
    return evaluation.latest_models(_registry(spark, data_dir)).select(
        "feed_id", "model_id", "version", "kind", "status", "width")


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of each feed's latest usable model for its well-formed held-out samples."""
    latest = evaluation.latest_models(_registry(spark, data_dir))
    return evaluation.score_samples(_holdout(spark, data_dir), latest, carry=("model_id",)).select(
        "sample_id", "feed_id", "model_id", "prediction")


def _latest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = evaluation.latest_models(_registry(spark, data_dir))
    labelled = _holdout(spark, data_dir).where(F.col("label").isNotNull())
    return evaluation.score_samples(labelled, latest, carry=("model_id", "kind"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the latest models on held-out samples."""
    counts = metrics.confusion_counts(_latest_scored(spark, data_dir), ["feed_id"])
    return metrics.weighted_metrics(counts, ["feed_id"]).select("feed_id", "n", *METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full confusion counts of the latest models on held-out samples, zeros included."""
    counts = metrics.confusion_counts(_latest_scored(spark, data_dir), ["feed_id"])
    return metrics.full_confusion(counts, ["feed_id"])


def per_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predicted count, true positives and per-class scores per feed and class."""
    counts = metrics.confusion_counts(_latest_scored(spark, data_dir), ["feed_id"])
    return metrics.per_class(counts, ["feed_id"]).select(
        "feed_id", "label", "s", "p", "tp", "precision", "recall", "f1")


def evaluate_holdout_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable model per feed on its held-out samples; SVMs get the single-class guard."""
    keys = ["feed_id", "model_id", "kind"]
    scored = saved(_latest_scored(spark, data_dir).select("sample_id", *keys, "label", "prediction"), "holdout-predictions")
    counts = saved(metrics.confusion_counts(scored, keys), "holdout-confusion")
    wm = metrics.weighted_metrics(counts, keys)
    k = counts.groupBy(*keys).agg(F.count_distinct("label").alias("_k"))
    out = wm.join(k, keys)
    guard = (F.col("kind") == "svm") & (F.col("_k") < 2)
    return metrics.guarded(out, guard).select("feed_id", "model_id", "status", "n", *METRICS)


def evaluate_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of every published model, whatever its status."""
    labelled = _holdout(spark, data_dir).where(F.col("label").isNotNull())
    keys = ["model_id", "feed_id", "version", "status"]
    scored = evaluation.score_samples(labelled, _registry(spark, data_dir), carry=("model_id", "version", "status"))
    counts = metrics.confusion_counts(scored, keys)
    return metrics.weighted_metrics(counts, keys).select(*keys, "n", *METRICS)


def best_version_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the usable published model with the best held-out weighted F1.

    The ranking window runs over one row per model, a fixed-size table.
    """
    ev = evaluate_all_versions(spark, data_dir).where(F.col("status") != "single_class")
    w = Window.partitionBy("feed_id").orderBy(F.col("f1").desc(), F.col("accuracy").desc(),
                                              F.col("version").desc(), F.col("model_id").desc())
    return (ev.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("feed_id", "model_id", "version", "f1", "accuracy"))


def holdout_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and held-out label: samples and whether the latest model knows the label."""
    latest = evaluation.latest_models(_registry(spark, data_dir)).select("feed_id", "classes")
    per_label = (_holdout(spark, data_dir).where(F.col("label").isNotNull())
                 .groupBy("feed_id", "label").agg(F.count(F.lit(1)).alias("n")))
    return per_label.join(latest, "feed_id").select(
        "feed_id", F.col("label").cast("int"), "n",
        F.array_contains("classes", F.col("label")).alias("known"))


def registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published model checked against its feed's width, layout and classes."""
    return evaluation.registry_check(_registry(spark, data_dir), _feeds(spark, data_dir),
                                     _valid(spark, data_dir))

"""Fitting linear SVMs and logistic regressions on bounded groups of samples.

:func:`fit_batches` fits one model per batch of a feed, or per window of a
stream.  Groups are small, so a task fits many of them together; all tasks run
in parallel after a single shuffle on the groups' key.  The same task scores the
group's rows and returns its confusion counts, so the rows are read once.  Models over all of a
feed's samples are fitted in :mod:`marginflow.operators.table_fits`.

Model rows follow one layout: ``classes`` are the sorted labels the model
knows, ``coef`` has one weight row for two classes (a positive score means
the larger class) and one per class for three or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.objectives import (
    HINGE, LOGISTIC, MULTINOMIAL, SQUARED_HINGE, data_stats, line_slope, with_intercept)
from marginflow.operators.solver import Problem, minimise
from marginflow.operators.stacked_fits import fit_stack, stacks

STATUS_OK = "ok"
STATUS_NOT_CONVERGED = "not_converged"
STATUS_SINGLE_CLASS = "single_class"


@dataclass(frozen=True)
class ModelSpec:
    """Which linear model to fit.

    ``kind`` is 'svm' or 'logistic'.  An SVM takes ``loss`` 'squared_hinge'
    or 'hinge' and ``penalty`` 'l2' or 'l1' (L1 only with squared hinge), and
    penalises its intercept.  Logistic regression takes ``penalty`` 'l2',
    'l1', 'elasticnet' (mixed by ``l1_ratio``) or 'none' and leaves
    intercepts free.  ``max_iter`` caps Newton iterations per stage.
    """

    kind: str = "svm"
    loss: str = SQUARED_HINGE
    penalty: str = "l2"
    l1_ratio: float = 0.5
    max_iter: int = 200

    def __post_init__(self):
        if self.kind not in ("svm", "logistic"):
            raise ValueError(f"unknown model kind {self.kind!r}")
        if self.kind == "svm":
            if self.loss not in (SQUARED_HINGE, HINGE):
                raise ValueError(f"unknown SVM loss {self.loss!r}")
            if self.penalty not in ("l2", "l1"):
                raise ValueError(f"unknown SVM penalty {self.penalty!r}")
            if self.penalty == "l1" and self.loss == HINGE:
                raise ValueError("the hinge loss is not supported with an L1 penalty")
        elif self.penalty not in ("l2", "l1", "elasticnet", "none"):
            raise ValueError(f"unknown logistic penalty {self.penalty!r}")
        if not 0.0 <= self.l1_ratio <= 1.0:
            raise ValueError("l1_ratio must lie in [0, 1]")


SVM = ModelSpec()
SVM_HINGE = ModelSpec(loss=HINGE)
SVM_L1 = ModelSpec(penalty="l1")
LOGISTIC_L2 = ModelSpec(kind="logistic", loss=LOGISTIC)


@dataclass(frozen=True)
class CustomModel:
    """A classifier of the user's own, fitted and scored per group like the built-in ones.

    ``fit(features, labels, c)`` returns a model of any kind and ``predict(model, features)`` a label per row.
    """

    fit: Callable[[np.ndarray, np.ndarray, float], object]
    predict: Callable[[object, np.ndarray], np.ndarray]


def spec_for_kind(kind: str) -> ModelSpec:
    """The default model of a resolved kind name."""
    return {"svm": SVM, "logistic": LOGISTIC_L2}[kind]


def penalty_weights(spec: ModelSpec) -> tuple[float, float]:
    """Weights of the L2 and the L1 penalty."""
    if spec.penalty == "l2":
        return 1.0, 0.0
    if spec.penalty == "l1":
        return 0.0, 1.0
    if spec.penalty == "elasticnet":
        return 1.0 - spec.l1_ratio, spec.l1_ratio
    return 0.0, 0.0


def problems_for(spec: ModelSpec, n_classes: int, width: int, c: float) -> list[Problem]:
    """The problems of one model: one per weight row, or one multinomial problem."""
    l2, l1 = penalty_weights(spec)
    common = dict(c=c, width=width, n_classes=n_classes, l2=l2, l1=l1,
                  penalise_intercept=spec.kind == "svm", max_iter=spec.max_iter)
    if spec.kind == "logistic":
        if n_classes == 2:
            return [Problem(loss=LOGISTIC, positive=1, **common)]
        return [Problem(loss=MULTINOMIAL, **common)]
    if n_classes == 2:
        return [Problem(loss=spec.loss, positive=1, **common)]
    return [Problem(loss=spec.loss, positive=r, **common) for r in range(n_classes)]


def weight_rows(problems: list[Problem], width: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficient rows, intercepts and total objective of a solved model.

    Multinomial intercepts are defined up to a common shift; they are
    reported shifted to sum to zero.
    """
    if len(problems) == 1 and problems[0].loss == MULTINOMIAL:
        m = problems[0].theta.reshape(problems[0].n_classes, width + 1)
        coef, icpt = m[:, :width], m[:, width] - m[:, width].mean()
    else:
        m = np.vstack([p.theta for p in problems])
        coef, icpt = m[:, :width], m[:, width]
    return coef, icpt, float(sum(p.objective for p in problems))


def predict_positions(z: np.ndarray, coef: np.ndarray, icpt: np.ndarray, n_classes: int) -> np.ndarray:
    """Class positions by the largest linear score.

    One weight row with two classes: position 1 when the score is above 0,
    else 0.  Otherwise the highest-scoring row; ties go to the first row,
    which is the smallest class.
    """
    scores = z[:, :-1] @ coef.T + icpt
    if n_classes == 1:
        return np.zeros(z.shape[0], dtype=int)
    if coef.shape[0] == 1:
        return (scores[:, 0] > 0).astype(int)
    return np.argmax(scores, axis=1)


def _local_evaluate(z: np.ndarray, y: np.ndarray):
    """Data statistics of rows held in memory, with an exact line search along a direction."""
    def evaluate(requests):
        return {k: data_stats(p.loss, z, y, theta, p.positive, p.n_classes, smooth)
                for k, (p, theta, smooth) in requests.items()}

    def slope(p, theta, d, smooth):
        return line_slope(p.loss, z, y, theta, d, p.positive, p.n_classes, smooth)
    evaluate.line_slope = slope
    return evaluate


BATCH_MODEL_SCHEMA = (
    "feed_id long, batch_id long, n long, classes array<int>, coef array<array<double>>, "
    "intercept array<double>, objective double, n_iter int, status string, "
    "confusion array<struct<label:int,prediction:int,n:long>>, "
    "accuracy double, precision double, recall double, f1 double")
MODEL_ARROW = pa.schema([
    ("feed_id", pa.int64()), ("batch_id", pa.int64()), ("n", pa.int64()), ("classes", pa.list_(pa.int32())),
    ("coef", pa.list_(pa.list_(pa.float64()))), ("intercept", pa.list_(pa.float64())), ("objective", pa.float64()),
    ("n_iter", pa.int32()), ("status", pa.string()),
    ("confusion", pa.list_(pa.struct([("label", pa.int32()), ("prediction", pa.int32()), ("n", pa.int64())]))),
    *[(m, pa.float64()) for m in ("accuracy", "precision", "recall", "f1")]])
#: Groups that a task fits together.
GROUPS_AT_ONCE = 5000


def confusion_scores(y: np.ndarray, pred: np.ndarray) -> tuple[float, float, float, float]:
    """Accuracy and class-weighted precision, recall and F1 of one in-memory group.

    The same definitions as :mod:`marginflow.operators.metrics`, applied to
    the rows a task already holds, so a fitted batch needs no second pass.
    """
    n = len(y)
    acc = prec = rec = f1 = 0.0
    for c in np.union1d(y, pred):
        s = float(np.sum(y == c))
        p = float(np.sum(pred == c))
        tp = float(np.sum((y == c) & (pred == c)))
        acc += tp
        prec += s * (tp / p if p else 0.0)
        rec += s * (tp / s if s else 0.0)
        f1 += s * (2.0 * tp / (s + p) if s + p else 0.0)
    return acc / n, prec / n, rec / n, f1 / n


def fit_one(x: np.ndarray, labels: np.ndarray, spec: ModelSpec, c: float) -> dict:
    """Fit, score the same rows and count confusions for one in-memory batch.

    A batch with fewer than two classes gets the single-class guard: a
    zero model with ``status='single_class'``, no predictions and no
    confusion counts.
    """
    classes = np.unique(labels)
    width = x.shape[1]
    out = {"n": int(len(labels)), "classes": [int(v) for v in classes]}
    if len(classes) < 2:
        out.update(coef=[[0.0] * width], intercept=[0.0], objective=0.0, n_iter=0,
                   status=STATUS_SINGLE_CLASS, confusion=[],
                   accuracy=0.0, precision=0.0, recall=0.0, f1=0.0)
        return out
    z = with_intercept(x)
    y = np.searchsorted(classes, labels)
    probs = problems_for(spec, len(classes), width, c)
    solved = minimise(dict(enumerate(probs)), _local_evaluate(z, y))
    coef, icpt, objective = weight_rows([solved[i] for i in range(len(probs))], width)
    pred = predict_positions(z, coef, icpt, len(classes))
    pairs, counts = np.unique(np.stack([y, pred], axis=1), axis=0, return_counts=True)
    status = STATUS_OK if all(p.converged for p in probs) else STATUS_NOT_CONVERGED
    acc, prec, rec, f1 = confusion_scores(y, pred)
    out.update(accuracy=acc, precision=prec, recall=rec, f1=f1)
    out.update(coef=coef.tolist(), intercept=icpt.tolist(), objective=objective,
               n_iter=max(p.n_iter for p in probs), status=status,
               confusion=[{"label": int(classes[a]), "prediction": int(classes[b]), "n": int(k)}
                          for (a, b), k in zip(pairs, counts)])
    return out


def fit_custom(x: np.ndarray, labels: np.ndarray, model: CustomModel, c: float) -> dict:
    """:func:`fit_one` for a user's classifier: the same guard and scores, but no weights."""
    classes = np.unique(labels)
    if len(classes) < 2:
        return fit_one(x, labels, SVM, c)
    pred = np.asarray(model.predict(model.fit(x, labels, c), x)).astype(int)
    pairs, counts = np.unique(np.stack([labels, pred], axis=1), axis=0, return_counts=True)
    acc, prec, rec, f1 = confusion_scores(labels, pred)
    return {"n": int(len(labels)), "classes": [int(v) for v in classes], "coef": [], "intercept": [],
            "objective": None, "n_iter": 0, "status": STATUS_OK,
            "confusion": [{"label": int(a), "prediction": int(b), "n": int(k)} for (a, b), k in zip(pairs, counts)],
            "accuracy": acc, "precision": prec, "recall": rec, "f1": f1}


def fit_many(features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, widths: np.ndarray, c: np.ndarray, spec: ModelSpec) -> list[dict]:
    """:func:`fit_one` for many groups at once, whose samples follow each other; ``features`` has all their numbers in a row."""
    ends, stops = np.cumsum(sizes), np.cumsum(sizes * widths)
    group = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((labels, group))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(group[order]) != 0) | (np.diff(labels[order]) != 0)
    classes = np.split(labels[order][first], np.cumsum(np.bincount(group[order][first], minlength=len(sizes)))[:-1])
    rank = np.cumsum(first) - 1
    position = np.empty(len(order), int)
    position[order] = rank - np.repeat(rank[ends - sizes], sizes)
    known = np.array([len(k) for k in classes])
    out: list[dict] = [{}] * len(sizes)
    for i in np.flatnonzero(known < 2):
        out[i] = fit_one(np.zeros((sizes[i], widths[i])), labels[ends[i] - sizes[i]:ends[i]], spec, c[i])
    several = np.flatnonzero(known > 1)
    for at in stacks(widths[several], known[several], sizes[several], spec.kind == "logistic"):
        own = several[at]
        n, width, k = sizes[own], int(widths[own[0]]), int(known[own[0]])
        z, y = np.zeros((len(own), n.max(), width + 1)), np.full((len(own), n.max()), -1)
        real = np.arange(n.max()) < n[:, None]
        z[real, :width] = np.concatenate([features[stops[i] - sizes[i] * width:stops[i]] for i in own]).reshape(-1, width)
        z[real, width] = 1.0
        y[real] = np.concatenate([position[ends[i] - sizes[i]:ends[i]] for i in own])
        loss = spec.loss if spec.kind == "svm" else LOGISTIC if k == 2 else MULTINOMIAL
        theta, objective, steps, converged = fit_stack(z, y, k, c[own], loss, 1.0, spec.kind == "svm", spec.max_iter)
        scores = z[:, :, :-1] @ theta[:, :, :-1].transpose(0, 2, 1) + theta[:, None, :, -1]
        pred = (scores[:, :, 0] > 0).astype(int) if k == 2 and theta.shape[1] == 1 else scores.argmax(axis=2)
        cell = (np.arange(len(own))[:, None] * k + y) * k + pred
        counts = np.bincount(cell[real], minlength=len(own) * k * k).reshape(-1, k, k)
        support, guessed, hits = counts.sum(axis=2), counts.sum(axis=1), np.einsum("gaa->ga", counts)
        scored = {"accuracy": hits, "precision": support * hits / np.maximum(guessed, 1), "recall": hits,
                  "f1": support * 2.0 * hits / (support + guessed)}
        scored = {name: (v.sum(axis=1) / n).tolist() for name, v in scored.items()}
        for j, i in enumerate(own.tolist()):
            names = classes[i].tolist()
            out[i] = {"n": int(n[j]), "classes": names, "coef": theta[j, :, :-1].tolist(), "intercept": theta[j, :, -1].tolist(),
                      "objective": float(objective[j]), "n_iter": int(steps[j]), "status": STATUS_OK if converged[j] else STATUS_NOT_CONVERGED,
                      "confusion": [{"label": names[a], "prediction": names[b], "n": int(counts[j, a, b])} for a, b in np.argwhere(counts[j])],
                      **{name: v[j] for name, v in scored.items()}}
    return out


def fit_batches(rows: DataFrame, spec: ModelSpec | CustomModel, group_cols=("feed_id", "batch_id")) -> DataFrame:
    """One model per group of ``rows`` (feed_id, batch key, features, label, c_value).

    Returns one row per group in :data:`BATCH_MODEL_SCHEMA`, keyed by
    ``feed_id`` and ``batch_id`` (the second grouping column, renamed).
    Only the needed columns enter the Python workers.
    """
    feed_col, batch_col = group_cols
    slim = rows.select(F.col(feed_col), F.col(batch_col), "features",
                       F.col("label").cast("int"), F.col("c_value").cast("double"))
    if isinstance(spec, ModelSpec) and spec.loss != HINGE and spec.penalty == "l2":
        return _fit_together(slim.withColumnsRenamed({feed_col: "feed_id", batch_col: "batch_id"}), spec)
    fit = fit_custom if isinstance(spec, CustomModel) else fit_one

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        c = float(pdf["c_value"].iloc[0])
        res = fit(x, pdf["label"].to_numpy().astype(int), spec, c)
        res["feed_id"] = int(pdf[feed_col].iloc[0])
        res["batch_id"] = int(pdf[batch_col].iloc[0])
        return pd.DataFrame([res])

    return slim.groupBy(feed_col, batch_col).applyInPandas(fit_group, BATCH_MODEL_SCHEMA)


def _fit_together(rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """:func:`fit_batches` for models that can be fitted many at a time: each group becomes one row first."""
    groups = rows.groupBy("feed_id", "batch_id").agg(
        F.first("c_value").alias("c_value"), F.collect_list(F.struct("features", "label")).alias("samples"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, GROUPS_AT_ONCE) for i in range(0, batch.num_rows, GROUPS_AT_ONCE)):
                sizes = pc.list_value_length(part.column("samples")).to_numpy()
                features, labels = part.column("samples").flatten().flatten()
                widths = pc.list_value_length(features).to_numpy()[np.cumsum(sizes) - sizes]
                fits = fit_many(features.flatten().to_numpy(zero_copy_only=False), labels.to_numpy().astype(int), sizes, widths,
                                part.column("c_value").to_numpy(), spec)
                columns = [part.column(f.name) if f.name in ("feed_id", "batch_id") else pa.array([r[f.name] for r in fits], f.type)
                           for f in MODEL_ARROW]
                yield pa.RecordBatch.from_arrays(columns, schema=MODEL_ARROW)

    return groups.mapInArrow(fit, BATCH_MODEL_SCHEMA)


def batch_weight_rows(models: DataFrame) -> DataFrame:
    """One row per batch model and weight row: class_label, coef, intercept.

    With one weight row the class is the larger of two; otherwise row r
    belongs to the r-th class.
    """
    return models.where(F.col("status") != STATUS_SINGLE_CLASS).select(
        "feed_id", "batch_id", "classes",
        F.posexplode(F.arrays_zip("coef", "intercept")).alias("row", "w")).select(
        "feed_id", "batch_id", "classes",
        F.when(F.size("classes") == 2, F.element_at("classes", 2))
         .otherwise(F.element_at("classes", F.col("row") + 1)).alias("class_label"),
        F.col("w.coef").alias("coef"), F.col("w.intercept").alias("intercept"))

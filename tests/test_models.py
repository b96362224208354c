import numpy as np
import pytest

from marginflow.functions import objectives as O
from marginflow.operators import training
from marginflow.plans import model_jobs

RNG = np.random.default_rng(7)


def blobs(n=60, d=3, k=3, scale=50.0):
    centers = RNG.normal(0, 2, size=(k, d))
    y = RNG.integers(0, k, size=n)
    x = (centers[y] + RNG.normal(0, 1.5, size=(n, d))) * scale
    return x, y * 2 - 1  # labels -1, 1, 3: negative and gapped


def objective(loss, x, y, coef, icpt, c, classes, penalty="l2"):
    """Brute-force objective of a fitted model, summed over its rows."""
    z = np.hstack([x, np.ones((len(x), 1))])
    theta = np.hstack([coef, icpt[:, None]])
    total = 0.0
    if loss == "multinomial":
        s = z @ theta.T
        pos = np.searchsorted(classes, y)
        total += np.sum(np.log(np.exp(s - s.max(1, keepdims=True)).sum(1)) + s.max(1) - s[np.arange(len(y)), pos])
        return 0.5 * np.sum(coef ** 2) + c * total
    for r in range(theta.shape[0]):
        positive = classes[-1] if theta.shape[0] == 1 else classes[r]
        t = np.where(y == positive, 1.0, -1.0)
        m = t * (z @ theta[r])
        if loss == "squared_hinge":
            total += c * np.sum(np.maximum(0, 1 - m) ** 2)
        elif loss == "hinge":
            total += c * np.sum(np.maximum(0, 1 - m))
        else:
            total += c * np.sum(np.logaddexp(0, -m))
        if penalty == "l1":
            total += np.sum(np.abs(theta[r]))
        else:
            total += 0.5 * np.sum(theta[r] ** 2) if loss != "logistic" else 0.5 * np.sum(coef[r] ** 2)
    return total


@pytest.mark.parametrize("spec,loss", [(training.SVM, "squared_hinge"), (training.SVM_HINGE, "hinge"),
                                       (training.SVM_L1, "squared_hinge"),
                                       (training.LOGISTIC_L2, "multinomial")])
def test_fit_is_a_minimum(spec, loss):
    x, y = blobs()
    res = training.fit_one(x, y, spec, 0.7)
    classes = np.array(res["classes"])
    coef, icpt = np.array(res["coef"]), np.array(res["intercept"])
    best = objective(loss, x, y, coef, icpt, 0.7, classes, spec.penalty)
    assert abs(best - res["objective"]) <= 1e-8 * max(1.0, best)
    for _ in range(200):
        dc = RNG.normal(0, 1e-4, size=coef.shape) * max(1e-3, np.abs(coef).max())
        di = RNG.normal(0, 1e-4, size=icpt.shape) * max(1e-3, np.abs(icpt).max())
        if loss == "multinomial":
            di = di - di.mean()
        assert objective(loss, x, y, coef + dc, icpt + di, 0.7, classes, spec.penalty) >= best - 1e-9 * best


def test_binomial_logistic_gradient_vanishes():
    x, y = blobs(k=2)
    res = training.fit_one(x, y, training.LOGISTIC_L2, 1.0)
    assert len(res["coef"]) == 1
    theta = np.hstack([res["coef"][0], res["intercept"]])
    z = O.with_intercept(x)
    stats = O.data_stats("logistic", z, np.searchsorted(res["classes"], y), theta, 1, 2)
    grad = stats[1:1 + theta.size] + np.hstack([theta[:-1], 0.0])
    assert np.max(np.abs(grad)) <= 1e-6 * max(1.0, np.max(np.abs(theta)))


@pytest.mark.parametrize("spec", [training.SVM, training.LOGISTIC_L2])
def test_groups_fitted_together_equal_single_fits(spark, spec):
    groups = {}
    for i, (n, d, k) in enumerate([(20, 3, 2), (13, 3, 2), (20, 3, 4), (7, 5, 3), (40, 2, 3), (20, 3, 2), (9, 2, 1)]):
        x, y = blobs(n, d, k)
        groups[i % 2, i] = x, y, 0.5 + i
    rows = [(f, b, [float(v) for v in xi], int(yi), c) for (f, b), (x, y, c) in groups.items() for xi, yi in zip(x, y)]
    samples = spark.createDataFrame(rows, "feed_id long, batch_id long, features array<double>, label int, c_value double")
    found = {(r.feed_id, r.batch_id): r.asDict(True) for r in training.fit_batches(samples.repartition(3), spec).collect()}
    assert set(found) == set(groups)
    for key, (x, y, c) in groups.items():
        one = training.fit_one(x, y, spec, c)
        assert all(found[key][name] == one[name] for name in ("n", "classes", "status", "confusion"))
        for name in ("coef", "intercept", "objective", "accuracy", "precision", "recall", "f1"):
            assert np.allclose(found[key][name], one[name], rtol=1e-6, atol=1e-9)


def test_fitting_groups_together_takes_few_steps_for_all(monkeypatch):
    calls = []
    monkeypatch.setattr(np.linalg, "solve", lambda *a, solve=np.linalg.solve: calls.append(1) or solve(*a))
    groups = [blobs(20, 3, 2) for _ in range(100)]
    fits = training.fit_many(np.concatenate([x.ravel() for x, _ in groups]), np.concatenate([y for _, y in groups]),
                             np.full(100, 20), np.full(100, 3), np.ones(100), training.SVM)
    assert len(fits) == 100 and len(calls) < 100


def test_groups_of_one_class_alone_are_guarded():
    fits = training.fit_many(np.ones(12), np.array([1, 1, 2, 2]), np.array([2, 2]), np.array([3, 3]), np.ones(2), training.SVM)
    assert [(f["classes"], f["status"]) for f in fits] == [([1], "single_class"), ([2], "single_class")]


def test_single_class_guard():
    x, _ = blobs()
    res = training.fit_one(x, np.zeros(len(x), dtype=int), training.SVM, 1.0)
    assert res["status"] == "single_class" and res["accuracy"] == 0.0 and res["confusion"] == []


def test_cross_validation_predicts_unseen_folds(spark):
    strengths, folds = (0.01, 1.0), 3
    x, y = blobs(n=60, scale=1.0)
    rare = np.zeros(9, int)
    rare[4] = 2   # the fold that holds this label is predicted from a single one
    feeds = {5: (x, y), 6: (x[:9], rare), 7: (x[:5], np.ones(5, int))}
    rows = [(f, i, i, [float(v) for v in xs[i]], int(ys[i])) for f, (xs, ys) in feeds.items() for i in range(len(ys))]
    shuffled = spark.createDataFrame(rows, "feed_id long, obs_id long, pos long, features array<double>, label int")
    settings = spark.createDataFrame([(f, 3, 9.0) for f in feeds], "feed_id long, n_features int, c_value double")
    found = {(r.feed_id, r.c_value): r for r in model_jobs.cross_validate(shuffled, settings, training.SVM, strengths, folds).collect()}
    assert set(found) == {(f, c) for f in (5, 6) for c in strengths}
    for f in (5, 6):
        xs, ys = feeds[f]
        f1 = {}
        for c in strengths:
            pred = np.zeros(len(ys), int)
            for fold in range(folds):
                own = np.arange(len(ys)) % folds == fold
                model = training.fit_one(xs[~own], ys[~own], training.SVM, c)
                at = training.predict_positions(O.with_intercept(xs[own]), np.array(model["coef"]), np.array(model["intercept"]), len(model["classes"]))
                pred[own] = np.array(model["classes"])[at]
            accuracy, _, _, f1[c] = training.confusion_scores(ys, pred)
            assert found[f, c].n == len(ys)
            assert (found[f, c].accuracy, found[f, c].f1) == pytest.approx((accuracy, f1[c]))
        best = min(c for c in strengths if f1[c] >= max(f1.values()) - 1e-6)
        assert [c for c in strengths if found[f, c].best] == [best]


def test_confusion_scores_definitions():
    y = np.array([0, 0, 1, 1, 2])
    p = np.array([0, 1, 1, 1, 1])
    acc, prec, rec, f1 = training.confusion_scores(y, p)
    assert acc == pytest.approx(0.6) and rec == pytest.approx(0.6)
    assert prec == pytest.approx((2 * 1.0 + 2 * 0.5 + 1 * 0.0) / 5)
    assert f1 == pytest.approx((2 * (2 / 3) + 2 * (4 / 6) + 0.0) / 5)

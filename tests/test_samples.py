from datetime import datetime

from pyspark.sql import functions as F

from marginflow.operators import config, samples

FEEDS_SCHEMA = ("feed_id long, feed_name string, n_features int, target_kind string, "
                "column_names array<string>, batch_size int, interval_s int, c_value double, "
                "model_kind string, created_at timestamp")
OBS_SCHEMA = ("obs_id long, feed_id long, source_file string, line_no int, ingested_at timestamp, "
              "features array<double>, target double")
T0 = datetime(2026, 9, 1)


def feeds_df(spark):
    return spark.createDataFrame([
        (1, "a", 2, "class", ["x", "y", "t"], None, None, None, " SVM ", T0),
        (2, "b", 2, "continuous", ["x", "y", "t"], 3, 5, 0.5, "logistic", T0),
        (3, "c", 2, "class", ["x", "y", "t"], 1, 2, 1.0, "svm-ish", T0),
    ], FEEDS_SCHEMA)


def obs_df(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 1, "f/a/2026/09/01/u.csv", 2, T0, [1.0, 2.0], 1.5),
        (1, 1, "f/a/2026/09/01/u.csv", 2, T0, [1.0, 2.0], 1.5),  # exact copy
        (2, 1, "f/a/2026/09/01/u.csv", 3, T0, None, 0.0),
        (3, 1, "f/a/2026/09/01/u.csv", 4, T0, [1.0], 0.0),
        (4, 1, "f/a/2026/09/01/u.csv", 5, T0, [1.0, None], 0.0),
        (5, 1, "f/a/2026/09/01/u.csv", 6, T0, [nan, 1.0], 0.0),
        (6, 1, "f/a/2026/09/01/u.csv", 7, T0, [1.0, 1.0], None),
        (7, 1, "f/a/2026/09/01/u.csv", 8, T0, [1.0, 1.0], inf),
        (8, 1, "f/a/2026/09/01/u.csv", 9, T0, [1.0, 1.0], -0.5),
        (9, 2, "f/b/2026/09/01/u.csv", 2, T0, [1.0, 1.0], 1.5),
        (10, 2, "f/b/2026/09/01/u.csv", 3, T0, [1.0, 1.0], 4.5),
        (11, 2, "f/b/2026/09/01/u.csv", 4, T0, [1.0, 1.0], 1.49),
        (12, 2, "f/b/2026/09/01/u.csv", 5, T0, [1.0, 1.0], -inf),
    ]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_validation_statuses_and_labels(spark):
    got = {r["obs_id"]: (r["status"], r["label"])
           for r in samples.validate_observations(obs_df(spark), feeds_df(spark)).collect()}
    assert got[1] == ("ok", 1)
    assert got[2] == ("no_features", None)
    assert got[3] == ("width", None)
    assert got[4] == ("null_feature", None)
    assert got[5] == ("nonfinite_feature", None)
    assert got[6] == ("no_target", None)
    assert got[7] == ("nonfinite_target", None)
    assert got[8] == ("ok", 0)
    assert got[9] == ("ok", 1)
    assert got[10] == ("ok", 3)
    assert got[11] == ("ok", 0)
    assert got[12] == ("nonfinite_target", None)
    assert len(got) == 12


def test_bin_edges_are_closed_on_the_left(spark):
    rows = samples.bin_continuous_target(obs_df(spark), feeds_df(spark)).collect()
    got = {r["obs_id"]: (r["label"], r["label_ref"]) for r in rows}
    assert got[9] == (1, 0) and got[10] == (3, 2) and got[11] == (0, -1) and got[12] == (0, -1)


def test_truncation_toward_zero(spark):
    got = {r["obs_id"]: r["label"] for r in samples.coerce_types(obs_df(spark), feeds_df(spark)).collect()}
    assert got[1] == 1 and got[8] == 0 and 7 not in got and 6 not in got
    assert got[2] == 0  # null features pass through


def test_model_choice_ignores_case_and_spaces(spark):
    got = {r["feed_id"]: (r["kind"], r["status"])
           for r in config.resolve_model_choice(feeds_df(spark)).collect()}
    assert got == {1: ("svm", "ok"), 2: ("logistic", "ok"), 3: (None, "unknown_model")}


def test_feed_config_check_flags(spark):
    valid = samples.valid_samples(obs_df(spark), feeds_df(spark))
    got = {r["feed_id"]: r["status"] for r in config.feed_config_check(feeds_df(spark), valid).collect()}
    assert got[3] == "unknown_model"
    assert got[1] == "no_full_batch"  # 2 valid rows, batch size 20


def test_repeated_values_treat_nan_as_equal(spark):
    nan = float("nan")
    obs = spark.createDataFrame([
        (1, 1, "p", 2, T0, [nan, 1.0], 0.0), (2, 1, "p", 3, T0, [nan, 1.0], 0.0),
        (3, 1, "p", 4, T0, [None, 1.0], 0.0), (4, 1, "p", 5, T0, [None, 1.0], 0.0),
        (5, 1, "p", 6, T0, None, 0.0), (6, 1, "p", 7, T0, None, 0.0),
        (7, 2, "p", 8, T0, [nan, 1.0], 0.0)], OBS_SCHEMA)
    got = sorted((r["first_obs_id"], r["n"], r["obs_ids"])
                 for r in samples.repeated_observation_values(obs).collect())
    assert got == [(1, 2, [1, 2]), (3, 2, [3, 4])]


def test_late_uploads_whole_days(spark):
    obs = spark.createDataFrame([
        (1, 1, "f/a/2026/09/01/u.csv", 2, datetime(2026, 9, 2, 0, 0, 0), [1.0], 0.0),
        (2, 1, "f/a/2026/09/05/v.csv", 2, datetime(2026, 9, 5, 23, 0, 0), [1.0], 0.0)], OBS_SCHEMA)
    got = samples.late_uploads(obs).select("source_file", "delay_days").collect()
    assert [(r[0], r[1]) for r in got] == [("f/a/2026/09/01/u.csv", 1)]


def test_class_shares_sum_to_one(small_dir, spark):
    from marginflow.plans import preparation
    sums = preparation.class_counts(spark, small_dir).groupBy("feed_id").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums.collect())

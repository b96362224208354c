from pyspark.sql import functions as F

from marginflow.operators import metrics


def test_weighted_metrics_and_full_confusion(spark):
    rows = [(1, 0, 0), (1, 0, 1), (1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 5, 5)]
    df = spark.createDataFrame(rows, "feed_id long, label int, prediction int")
    counts = metrics.confusion_counts(df, ["feed_id"])
    m = {r["feed_id"]: r for r in metrics.weighted_metrics(counts, ["feed_id"]).collect()}
    assert m[1]["accuracy"] == 0.6 and m[1]["recall"] == 0.6
    assert abs(m[1]["precision"] - (2 * 1.0 + 2 * 0.5) / 5) < 1e-12
    assert abs(m[1]["f1"] - (2 * (2 / 3) + 2 * (4 / 6)) / 5) < 1e-12
    assert m[2]["f1"] == 1.0
    full = metrics.full_confusion(counts, ["feed_id"]).where("feed_id = 1")
    assert full.count() == 9 and full.agg(F.sum("n")).first()[0] == 5


def test_report_text_rounds_half_even(spark):
    df = spark.createDataFrame([(40, 0.5, 1.0, 0.03125, 0.12345)], "n long, a double, p double, r double, f double")
    text = df.select(metrics.report_text(F.col("n"), F.col("a"), F.col("p"), F.col("r"), F.col("f"))).first()[0]
    assert text == ("Batch size: 40 samples\nBatch accuracy: 0.5000\nBatch precision: 1.0000\n"
                    "Batch recall: 0.0312\nBatch F1 score: 0.1235")

"""Feed configuration: defaults, model choice and run checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults for unset feed settings: rows per batch, stream interval in seconds,
# regularisation strength C, and the model used when none is named.
DEFAULT_BATCH_SIZE = 20
DEFAULT_INTERVAL_S = 2
DEFAULT_C = 1.0
DEFAULT_KIND = "svm"
SUPPORTED_KINDS = ("svm", "logistic")


def model_kind(name: Column) -> Column:
    """Map a typed model name to 'svm', 'logistic' or null.

    Names are compared after trimming and lower-casing; null selects the
    default.  Unknown names give null rather than silently picking a model.
    """
    norm = F.lower(F.regexp_replace(name, r"^\s+|\s+\z", ""))
    return (F.when(name.isNull(), F.lit(DEFAULT_KIND))
            .when(norm.isin(*SUPPORTED_KINDS), norm)
            .otherwise(F.lit(None).cast("string")))


def resolved_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds with defaults applied and the model kind resolved."""
    return feeds.select(
        "feed_id", "feed_name", "n_features", "target_kind",
        F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)).cast("int").alias("batch_size"),
        F.coalesce("interval_s", F.lit(DEFAULT_INTERVAL_S)).cast("int").alias("interval_s"),
        F.coalesce("c_value", F.lit(DEFAULT_C)).cast("double").alias("c_value"),
        F.col("model_kind"),
        model_kind(F.col("model_kind")).alias("kind"),
    )


def resolve_model_choice(feeds: DataFrame) -> DataFrame:
    """One row per feed: the typed name, the resolved kind and 'ok' or 'unknown_model'."""
    kind = model_kind(F.col("model_kind"))
    return feeds.select(
        "feed_id", "model_kind", kind.alias("kind"),
        F.when(kind.isNull(), "unknown_model").otherwise("ok").alias("status"))


def feed_config_check(feeds: DataFrame, valid: DataFrame) -> DataFrame:
    """Flag feeds whose settings make batching or training impossible.

    ``valid`` holds the valid samples (feed_id per row); their count per feed
    is a partial aggregate, so only one row per feed is shuffled.
    """
    counts = valid.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_valid"))
    cfg = resolved_feeds(feeds).join(counts, "feed_id", "left")
    n_valid = F.coalesce("n_valid", F.lit(0)).cast("long")
    status = (F.when(F.col("kind").isNull(), "unknown_model")
              .when(F.col("batch_size") < 2, "bad_batch_size")
              .when(F.col("interval_s") < 1, "bad_interval")
              .when(~(F.col("c_value") > 0), "bad_c")
              .when(F.col("batch_size") > n_valid, "no_full_batch")
              .otherwise("ok"))
    return cfg.select("feed_id", "kind", "batch_size", "interval_s", "c_value",
                      n_valid.alias("n_valid"), status.alias("status"))


def runnable_feeds(check: DataFrame) -> DataFrame:
    """Feeds allowed to run: those whose configuration check is 'ok'."""
    return check.where(F.col("status") == "ok").select("feed_id")

"""JSON payload lines: encoding batches and decoding received lines.

A payload is one JSON object per kept batch, keyed by the row index in
decimal; each value is a record ``{"feature-0": x, ..., "label": k}``.

Encoding is one aggregation per (feed, batch): each row's record text is
built with string expressions, and the batch's records are joined in
row-index order.  A batch is bounded, so no group grows with the data.

Decoding first reads each line (:mod:`marginflow.functions.json_tokens`), which
gives every record's label and ordered features, then finds the rejection
reason with Spark expressions.  Jobs that look at the keys themselves get all
fields of a record instead.
The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions.json_tokens import FEATURE_KEY, FEATURE_PREFIX, tokenize


# ---------------------------------------------------------------- encoding

def record_text(features: Column, label: Column) -> Column:
    """JSON text of one record: feature-0 .. feature-(d-1) as numbers, then label."""
    pairs = F.transform(features, lambda x, i: F.concat(
        F.lit(f'"{FEATURE_PREFIX}'), i.cast("string"), F.lit('":'), x.cast("string")))
    return F.concat(F.lit("{"), F.array_join(pairs, ","),
                    F.when(F.size(features) > 0, F.lit(",")).otherwise(F.lit("")),
                    F.lit('"label":'), label.cast("string"), F.lit("}"))


def encode_batches(rows: DataFrame, keys=("feed_id", "batch_id")) -> DataFrame:
    """One payload per group of ``rows`` (row_idx, features, label): keys and value."""
    entry = F.struct(F.col("row_idx").alias("i"),
                     F.concat(F.lit('"'), F.col("row_idx").cast("string"), F.lit('":'),
                              record_text(F.col("features"), F.col("label"))).alias("t"))
    return (rows.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
            .select(*keys, F.concat(F.lit("{"), F.array_join(F.transform("_entries", lambda e: e["t"]), ","),
                                    F.lit("}")).alias("value")))


# ---------------------------------------------------------------- decoding

def parse_lines(lines: DataFrame, every_field: bool = True) -> DataFrame:
    """Lines with line_status ('object', 'empty', 'not_json', 'not_object'), n_members, members.

    Members have all their ``fields`` or, as :func:`classify_records` needs it, their label and features.
    """
    return tokenize(lines, every_field=every_field)


def explode_members(parsed: DataFrame, carry: list[str]) -> DataFrame:
    """One row per member of an object line: carried columns, position, row_key, is_record, and what was parsed of it."""
    return (parsed.where(F.col("line_status") == "object")
            .select(*carry, F.explode("members").alias("m"))
            .select(*carry, "m.*"))


def _first_occurrences(fields: Column) -> Column:
    """Fields whose key has not appeared earlier in the record."""
    return F.filter(fields, lambda f: ~f["repeated"])


def _feature_number(f: Column) -> Column:
    """The digits after 'feature-'."""
    return F.substring(f["key"], F.lit(len(FEATURE_PREFIX) + 1), F.length(f["key"]))


def _number_value(f: Column) -> Column:
    return F.when(f["kind"].isin("int", "float"), f["num"])


def numeric_features(fields: Column) -> tuple[Column, Column]:
    """(keys, values) of 'feature-N' keys in ascending N, first value of a repeated key."""
    feats = F.filter(_first_occurrences(fields), lambda f: f["key"].rlike(FEATURE_KEY))
    keyed = F.transform(feats, lambda f: F.struct(
        _feature_number(f).try_cast("decimal(38,0)").alias("n"),
        f["key"].alias("key"), _number_value(f).alias("v")))
    ordered = F.sort_array(keyed)
    return F.transform(ordered, lambda s: s["key"]), F.transform(ordered, lambda s: s["v"])


def text_order_features(fields: Column) -> tuple[Column, Column]:
    """(keys, values) of keys starting with 'feature', sorted as text, first value of a repeat."""
    feats = F.filter(_first_occurrences(fields), lambda f: f["key"].startswith("feature"))
    keyed = F.transform(feats, lambda f: F.struct(f["key"].alias("key"), _number_value(f).alias("v")))
    ordered = F.sort_array(keyed)
    return F.transform(ordered, lambda s: s["key"]), F.transform(ordered, lambda s: s["v"])


def record_reason(width: Column, label_needed: bool = True) -> Column:
    """First rule a record breaks, or null when it is accepted."""
    reasons = [F.when(~F.col("is_record"), "not_object").when(F.col("repeats_key"), "repeated_key")]
    if label_needed:
        reasons.append(F.when(F.col("label_status") == "missing", "label_missing").when(F.col("label_status") != "ok", "label_invalid"))
    reasons.append(F.when(width.isNull() | F.col("n_features").isNull() | (F.col("n_features") != width), "feature_keys")
                   .when(F.col("features").isNull(), "feature_value"))
    return F.coalesce(*reasons)


def classify_records(members: DataFrame, feeds: DataFrame, label_needed: bool = True) -> DataFrame:
    """Members, parsed without every field, with ``reason`` (null when accepted), ``features`` and ``label``.

    ``feeds`` gives each feed's declared width.  Without ``label_needed``, records
    with no usable label are accepted too and have a null one.
    """
    widths = feeds.select("feed_id", F.col("n_features").alias("_width"))
    m = members.join(widths, "feed_id", "left")
    return (m.withColumn("reason", record_reason(F.col("_width"), label_needed))
            .withColumns({c: F.when(F.col("reason").isNull(), F.col(c)) for c in ("features", "label")})
            .drop("_width"))


LINE_COLUMNS = ["line_id", "feed_id", "received_at"]


def decode_lines(lines: DataFrame, feeds: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every member of every object line, classified; lines keep ``carry`` columns."""
    carry = carry or LINE_COLUMNS
    parsed = parse_lines(lines.select(*dict.fromkeys(carry + ["value"])), every_field=False)
    return classify_records(explode_members(parsed, carry), feeds)


def accepted_samples(classified: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Accepted records: carried line columns, row_key, features, label."""
    carry = carry or LINE_COLUMNS
    return classified.where(F.col("reason").isNull()).select(*carry, "row_key", "features", "label")


def line_rejections(parsed: DataFrame, carry: list[str]) -> DataFrame:
    """Lines rejected whole, with reason 'empty', 'not_json' or 'not_object'."""
    return (parsed.where(F.col("line_status") != "object")
            .select(*carry, F.lit(None).cast("string").alias("row_key"),
                    F.col("line_status").alias("reason")))


def rejections(parsed: DataFrame, classified: DataFrame, carry: list[str]) -> DataFrame:
    """Lines rejected whole and records rejected alone, with one reason each."""
    records = classified.where(F.col("reason").isNotNull()).select(*carry, "row_key", "reason")
    return line_rejections(parsed, carry).unionByName(records)

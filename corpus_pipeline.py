"""From raw documents to packed training sequences, one stored table per stage.

Every stage but the last returns the columns of ``documents`` for those rows that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.decontamination import find_benchmark
from marginflow.llm.language_id import fit_language_model, identify_languages
from marginflow.llm.near_duplicates import near_duplicate_groups
from marginflow.llm.packing import Capacity, pack_documents
from marginflow.llm.queries import tokenizer_json
from marginflow.llm.repeats import find_repeats
from marginflow.llm.texts import stored
from marginflow.sources.tables import load


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored so that it stays; doc_id may be null or come more than once."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` but for those in ``dropped``, which are stored first so that the planner knows their size."""
    return rows.join(stored(dropped.select("_row"), "dropped-documents"), "_row", "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like none of the labelled languages."""
    found = identify_languages(docs, fit_language_model(docs), F.col("text"), host=F.col("source"))
    return found.where("language_accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: that with the smallest doc_id, the first of several."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words=3, distance=3)
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    return without(rows, rows.select("_row").join(kept, "_row", "left_anti")).select(docs.columns)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes and more that an earlier document has; documents with nothing left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = find_repeats(docs, carried=others, as_text=True).where("n_bytes = 0 or kept <> ''").withColumnRenamed("kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or consist mostly of one shorter item."""
    rows = numbered(docs)
    found = find_benchmark(rows.select(F.col("_row").alias("doc_id"), "text"), load(spark, sf_dir, "benchmark"), short_share=0.5)
    return without(rows, found.where(F.size("spans") > 0).withColumnRenamed("doc_id", "_row")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    _, places = pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), 2, Capacity(tokens=1024))
    return places


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated strings", remove_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

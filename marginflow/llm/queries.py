"""Jobs over whole tables: each applies one operator with production settings and reports its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm import (
    decontamination, hard_negatives, katz, language_id, near_duplicates, packing, phrases, quality, repeats, token_counts, token_files,
    url_rules)
from marginflow.llm.pieces import read_tokenizer
from marginflow.sources.tables import load, scratch_dir


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    _, places = packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), 2,
                                       packing.Capacity(tokens=1024))
    return places


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report what reading those gives: place, size and checksum."""
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_json("word_bpe_49k.json"), 1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    return token_counts.count_tokens(load(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), 512)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages of ten words, and of which items."""
    found = decontamination.find_benchmark(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


#: Host, path and verdict of the rules that page addresses are held against.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the address rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document, and whether it stays, alone and with its source."""
    return quality.judge_quality(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats from documents with a smaller doc_id, and a digest of the rest."""
    found = repeats.find_repeats(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to: three-word shingles, three differing bits at most."""
    found = near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by its text and its source, and whether it is accepted."""
    docs = load(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs)
    found = language_id.identify_languages(docs.select("doc_id", "text", "source"), model, F.col("text"), host=F.col("source"))
    return found.select("doc_id", F.col("found_language").alias("language"), F.col("language_confidence").alias("confidence"),
                        F.col("language_accepted").alias("accepted"))


#: The language most pages below an address suffix of a country are in; suffixes of several languages tell nothing.
SUFFIX_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "cn": "zh", "co": "es", "cz": "cs", "de": "de", "dk": "da", "es": "es",
    "fi": "fi", "fr": "fr", "gr": "el", "hu": "hu", "ie": "en", "it": "it", "jp": "ja", "kr": "ko", "mx": "es", "nl": "nl", "no": "no",
    "nz": "en", "pl": "pl", "pt": "pt", "ro": "ro", "ru": "ru", "se": "sv", "tr": "tr", "ua": "uk", "uk": "en", "us": "en",
}


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every raw page by its text, its markup, its address and its host."""
    model = language_id.fit_language_model(load(spark, data_dir, "documents"))
    host = url_rules.url_host(F.col("url"))
    usual = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    text = F.regexp_replace("html", r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    pages = load(spark, data_dir, "pages").select("page_id", "html", "url")
    found = language_id.identify_languages(
        pages, model, text, host=F.nullif(host, F.lit("")), parent=F.nullif(F.substring_index(host, ".", -2), F.lit("")),
        declared=F.nullif(F.regexp_extract("html", r'(?i)<html[^>]*\slang="?([a-z]+)', 1), F.lit("")),
        suffix=usual[F.substring_index(host, ".", -1)])
    return found.select("page_id", F.col("found_language").alias("language"), F.col("language_confidence").alias("confidence"),
                        F.col("language_accepted").alias("accepted"))


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of ``embeddings`` (vec_id, embedding, label); rows without a finite vector or a label take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = embeddings.where(F.col("label").isNotNull() & finite)
    return hard_negatives.mine_hard_negatives(rows.select("vec_id", "label", vector.alias("vector")), F.col("vec_id") % 100 == 0)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of every language in the documents."""
    return phrases.mine_phrases(load(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model that six sevenths of them train."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz.score_texts(load(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Language identification by fusing evidence with Bayes' rule.

The text's likelihood under each language comes from byte trigrams.  It is
combined with what the markup declares, what the address suffix suggests and
what the host usually publishes.  Host priors are soft counts of the first
estimate, added up by host and smoothed towards the parent domain and all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices

GRAMS = 1 << 16
#: Lower-case letters and non-ASCII bytes; everything else parts words.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
#: Neighbouring trigrams overlap, so each counts as a fraction of independent evidence.
TEMPER = 0.25
#: How often markup and address suffixes name the right language, where they name one.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Rows that a parent's rate counts for in the prior of a host.
PRIOR_ROWS = 20.0
SLICE = 1 << 19


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter trigrams of all texts, and how many each text has; trigrams of white space don't count."""
    joined = [b" " + t.translate(LETTERS) + b" " for t in texts]
    data = np.frombuffer(b"".join(joined) + b"  ", np.uint8).astype(np.uint32)
    code = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> 16
    real = (data[1:-1] != 0x20) & ((data[:-2] != 0x20) | (data[2:] != 0x20))
    ends = np.cumsum([len(j) for j in joined])
    counts = np.diff(np.append(0, np.cumsum(real))[np.append(0, ends)])
    return code[real], counts


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigrams by language, and the mean one below which a text is in none of them."""

    languages: tuple[str, ...]
    table: np.ndarray
    least_mean: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the tempered log-likelihood of each language, then the mean of the best."""
        codes, counts = gram_codes(texts)
        out = np.zeros((len(texts), len(self.languages) + 1))
        some = np.flatnonzero(counts)
        if len(some):
            sums = np.add.reduceat(self.table[codes], (np.cumsum(counts) - counts)[some], axis=0, dtype=np.float64)
            out[some, :-1] = sums * TEMPER
            out[some, -1] = sums.max(axis=1) / counts[some]
        return out


def fit_language_model(labelled: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Fit trigram probabilities on rows (text, lang, doc_id): all of a language, or about ``sample_rows`` of one that has more.

    Each language has its own share, so that rare ones stay however many rows the others have.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = usable.groupBy("lang").agg(F.least(F.lit(1.0), sample_rows / F.count("*")).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) < F.col("share") * 2.0 ** 53
    sample = usable.join(F.broadcast(shares), "lang").where(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, texts in text_slices(batches):
            for lang, text in zip(part.column("lang").to_pylist(), texts.cast(pa.binary()).to_pylist(), strict=True):
                codes, _ = gram_codes([text])
                totals[lang] = totals.get(lang, 0) + np.bincount(codes, minlength=GRAMS)
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])], ["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((GRAMS, 0), np.float32), 0.0)
    found = np.zeros((GRAMS, len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        found[own["gram"].to_numpy(), i] = own["n"].to_numpy()
    table = np.log((found + 0.1) / (found.sum(axis=0) + 0.1 * GRAMS))
    usual = (found * table).sum(axis=0) / found.sum(axis=0)
    return LanguageModel(languages, table.astype(np.float32), float((usual.min() + table.min(axis=0).max()) / 2))


def identify_languages(rows: DataFrame, model: LanguageModel, text: Column, host: Column | None = None, parent: Column | None = None,
                       declared: Column | None = None, suffix: Column | None = None, least_confidence: float = 0.5) -> DataFrame:
    """``rows`` with ``found_language``, ``language_confidence`` and ``language_accepted`` added.

    ``declared`` and ``suffix`` are language codes or null, which tells nothing, as a null host does.  A text that looks like
    none of the languages, or like several, is not accepted; neither is one without letters, such as an empty or null one.
    """
    nothing = F.lit(None).cast("string")
    languages = model.languages
    if not languages:
        return rows.select("*", nothing.alias("found_language"), F.lit(0.0).alias("language_confidence"), F.lit(False).alias("language_accepted"))

    @F.arrow_udf("array<double>")
    def likelihood(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=SLICE)
        scores = np.concatenate([np.zeros((0, len(languages) + 1)), *[model.score(own.cast(pa.binary()).to_pylist()) for _, own in slices]])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]), pa.array(scores.ravel()))

    # texts are scored once in each pass: the planner repeats no nondeterministic function to filter earlier
    likelihood = likelihood.asNondeterministic()

    def named(code: Column | None, right: float, language: str) -> Column:
        known = (nothing if code is None else F.lower(code)).isin(*languages)
        wrong = (1 - right) / max(len(languages) - 1, 1)
        return F.when(known, F.log(F.when(F.lower(code if code is not None else nothing) == language, right).otherwise(wrong))).otherwise(0.0)

    def posterior(logs: list[Column]) -> Column:
        top = F.greatest(*logs) if len(logs) > 1 else logs[0]
        weights = [F.exp(x - top) for x in logs]
        return F.array(*[w / sum(weights[1:], weights[0]) for w in weights])

    host, parent = (nothing if c is None else c for c in (host, parent))
    seen = rows.withColumn("_score", likelihood(text)).withColumn("_host", host).withColumn("_parent", parent)
    evidence = F.array(*[F.col("_score")[i] + named(declared, DECLARED_RIGHT, x) + named(suffix, SUFFIX_RIGHT, x) for i, x in enumerate(languages)])
    seen = seen.withColumn("_evidence", evidence)
    known = seen.where(F.col("_score")[len(languages)] >= model.least_mean).where(F.col("_score")[len(languages)] < 0)
    first = known.select("_host", "_parent", posterior([F.col("_evidence")[i] for i in range(len(languages))]).alias("p"))
    sums = [F.sum(F.col("p")[i]).alias(f"p{i}") for i in range(len(languages))]
    hosts = stored(first.groupBy("_host", "_parent").agg(*sums), "host-languages")
    every = hosts.agg(*[F.sum(f"p{i}") for i in range(len(languages))]).first()
    total = sum(x or 0.0 for x in every)
    overall = [((x or 0.0) + 1) / (total + len(languages)) for x in every]

    def smoothed(towards: list) -> list[Column]:
        own = sum((F.col(f"p{i}") for i in range(1, len(languages))), F.col("p0"))
        return [(F.col(f"p{i}") + PRIOR_ROWS * above) / (own + PRIOR_ROWS) for i, above in enumerate(towards)]

    parents = (hosts.where("_parent is not null").groupBy("_parent").agg(*[F.sum(f"p{i}").alias(f"p{i}") for i in range(len(languages))])
               .select(F.col("_parent"), F.array(*smoothed([F.lit(x) for x in overall])).alias("_above")))
    base = F.array(*[F.lit(x) for x in overall])
    priors = (hosts.where("_host is not null").join(parents, "_parent", "left").withColumn("_above", F.coalesce("_above", base))
              .groupBy("_host").agg(*[F.sum(f"p{i}").alias(f"p{i}") for i in range(len(languages))], F.first("_above").alias("_above"))
              .select("_host", F.array(*smoothed([F.col("_above")[i] for i in range(len(languages))])).alias("_prior")))
    fused = seen.join(priors, "_host", "left").withColumn("_prior", F.coalesce("_prior", base))
    p = posterior([F.col("_evidence")[i] + F.log(F.col("_prior")[i]) for i in range(len(languages))])
    best = F.array_max("_p")
    names = F.array(*[F.lit(x) for x in languages])
    like = F.col("_score")[len(languages)]
    return fused.withColumn("_p", p).select(
        *[F.col(f"`{c}`") for c in rows.columns], F.element_at(names, F.array_position("_p", best).cast("int")).alias("found_language"),
        best.alias("language_confidence"), ((like < 0) & (like >= model.least_mean) & (best >= least_confidence)).alias("language_accepted"))

"""Quality rules for documents and for the hosts they come from.

Every document is measured once.  Rule failures are added up by host, each
host's failure rates are shrunk towards the rate of all hosts with a beta prior
that is estimated from the hosts themselves, and documents of hosts that fail
often, and far more often than all others, are dropped with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: What makes a document fail: SQL over its measures.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 5 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: The rules that drop a document by themselves.
BASE_RULES = ("short", "repetitive")
#: A host is dropped if the shrunk failure rate of a rule exceeds this and, that many times over, the rate of all other hosts.
MAX_HOST_RATE = 0.3
TIMES_OTHERS = 3.0


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, lines with a word, how many of those equal an earlier line, and
    words in three-word windows that the text has twice or more."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for w in windows:
            (twice if w in seen else seen).add(w)
        end = 0
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text, source)."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            columns = zip(*map(measure, texts.to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "host", *names])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("host"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{n} long" for n in names)))


def host_verdicts(scores: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host and in columns named after the rules: the shrunk failure rates, and ``host_dropped``.

    A rule that fails everywhere says nothing about a host, so its documents are then judged one by one.
    """
    hosts = scores.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.expr(f"int({test})")).alias(rule) for rule, test in RULES.items()])
    hosts = stored(hosts, "host-failures")
    moments = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *[
        x for rule in RULES for x in (F.sum(rule).alias(rule), F.var_pop(F.col(rule) / F.col("n")).alias(f"{rule}_var"))]).first()
    rates, bad = [], []
    for rule in RULES:
        mean = (moments[rule] or 0) / (moments["n"] or 1)
        # hosts that differ little tell much about each other: the prior then counts as many documents
        spread = max(moments[f"{rule}_var"] or 0.0, 1e-6)
        weight = min(max(mean * (1 - mean) / spread - 1, 10.0), 1000.0)
        rate = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        others = ((moments[rule] or 0) - F.col(rule)) / F.greatest((moments["n"] or 0) - F.col("n"), F.lit(1))
        rates.append(rate.alias(rule))
        bad.append(rate > F.greatest(F.lit(max_rate), TIMES_OTHERS * others))
    return hosts.select("host", *rates, F.array_contains(F.array(*bad), True).alias("host_dropped"))


def judge_quality(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): its measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and so fails.  Documents without a source are judged alone.
    """
    scores = stored(measured(docs), "document-measures")
    verdicts = host_verdicts(scores, max_rate).select("host", "host_dropped")
    failed = F.expr(" or ".join(f"({RULES[rule]})" for rule in BASE_RULES))
    return (scores.join(verdicts, "host", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_dropped", F.lit(False))))

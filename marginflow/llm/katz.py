"""Scores of texts under a Katz back-off model that is learnt from some of them.

A word that followed its history in training has its discounted share of the history's count; all other words share
what the discounts left over, in proportion to their probability after the history without its oldest word.  The
discounts are Good and Turing's, and the weights make the probabilities after every history sum to one.

Blocks of texts list their distinct n-grams to tables of counts, partitioned by order and hash, and get each total back.
One block for each n-gram then adds its part to the table of its history, which answers with the history's weight.  So
no task holds all followers of a common word, and a block evaluates its tokens order by order without further joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices
from marginflow.llm.words import blobs, dealt, in_order, lists, mixed, split_words, unblobbed, with_answers

#: Tokens of a block, and distinct n-grams that blocks send to one part of a table, about.
BLOCK_TOKENS = 5 << 18
TABLE_KEYS = 1 << 21
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Bytes that tell the keys of one part of a table apart.
KEY_BYTES = 6
#: The number that stands for a text's end, and for what comes before its first word.
EDGE = 0


def discounts(n: np.ndarray) -> np.ndarray:
    """The share that counts of 0 to DISCOUNTED keep, where ``n[r]`` n-grams occurred r times in training.

    Small or odd tables give no shares between 0 and 1; each count then loses one half.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        most = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - most) / (1 - most)
    return np.append(0.0, kept if np.all((kept > 0) & (kept < 1)) else (r - 0.5) / r)


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, kept[np.minimum(counts, DISCOUNTED)], 1.0)


def number_tokens(rows: DataFrame) -> DataFrame:
    """Blocks of texts: their doc_ids, which of them train, their lengths in tokens, distinct words, and tokens as numbers of words."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            words = pa.chunked_array([w for _, w, _ in held], pa.binary()).combine_chunks().dictionary_encode()
            lengths = np.concatenate([n for _, _, n in held])
            ends = np.cumsum(lengths + 1) - 1
            tokens = np.zeros(int(ends[-1]) + 1, np.int32)
            inside = np.ones(len(tokens), bool)
            inside[ends] = False
            tokens[inside] = words.indices.to_numpy() + 1
            hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
            every = lambda name: pa.concat_arrays([p.column(name) for p, _, _ in held])
            return pa.RecordBatch.from_arrays(
                [held[0][0].column("row")[:1], lists([0, len(lengths)], every("doc_id")), lists([0, len(lengths)], every("trains")),
                 lists([0, len(lengths)], (lengths + 1).astype(np.int32)), pa.array([len(tokens)]), blobs([0, len(hashes) + 1], np.append(np.uint64(EDGE), hashes)),
                 blobs([0, len(tokens)], tokens)], ["block", "doc_id", "trains", "lengths", "n_tokens", "words", "tokens"])

        for part, texts in text_slices(batches):
            words, text, _ = split_words(texts)
            held.append((part, words, np.bincount(text, minlength=len(part))))
            size += len(words) + len(part)
            if size >= BLOCK_TOKENS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return rows.mapInArrow(blocks, "block long, doc_id array<long>, trains array<boolean>, lengths array<int>, n_tokens long, words binary, tokens binary")


class Grams:
    """The n-grams of a block of texts."""

    def __init__(self, row: pa.RecordBatch, order: int) -> None:
        self.lengths = row.column("lengths").flatten().to_numpy()
        words = unblobbed(row.column("words"), "<u8")
        trains = row.column("trains").flatten().to_numpy(zero_copy_only=False)
        self.trains = np.repeat(trains, self.lengths)
        # every text follows order - 1 edges, so that all its tokens have whole histories
        edges = order - 1
        self.real = np.arange(len(self.trains)) + np.repeat(np.arange(1, len(self.lengths) + 1) * edges, self.lengths)
        padded = np.full(len(self.trains) + edges * len(self.lengths), words[0])
        padded[self.real] = words[unblobbed(row.column("tokens"), "<i4")]
        self.keys = [padded]
        for size in range(1, order):
            self.keys.append(mixed(self.keys[-1] + np.uint64(size)) + np.append(padded[:size], padded[:-size]))

    def of(self, size: int) -> np.ndarray:
        """The n-gram of ``size`` words that ends at each token."""
        return self.keys[size - 1][self.real]

    def before(self, size: int) -> np.ndarray:
        """The ``size`` words before each token."""
        return self.keys[size - 1][self.real - 1]


def answer_of(row: pa.RecordBatch, column: str, name: str, kind: str, hashes: np.ndarray, tables: int, size: int) -> np.ndarray:
    """What the tables of n-grams of ``size`` words answered, in the order of the keys that a block asked for."""
    found = row.column(column).flatten()
    mine = found.filter(pa.array(found.field("shard").to_numpy() // tables == size))
    return in_order([unblobbed(mine.field(name), kind)], dealt(mixed(hashes), tables)[0])


def question(block: pa.Array, hashes: np.ndarray, tables: int, size: int, **values: np.ndarray) -> pa.RecordBatch:
    """A row for each table that knows some of the keys; ``size`` goes into the number of the table."""
    order, numbers, cuts = dealt(mixed(hashes), tables)
    keys = blobs(cuts, hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
    return pa.RecordBatch.from_arrays(
        [block.take(pa.array(np.zeros(len(numbers), np.int32))), pa.array(numbers + size * tables), keys,
         *[blobs(cuts, v[order]) for v in values.values()]], ["block", "shard", "keys", *values])


def same_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The number of each key that blocks sent to one part of a table, and where each block's keys begin and end."""
    sent = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, KEY_BYTES) for k in table["keys"]]
    whole = np.zeros((sum(map(len, sent)), 8), np.uint8)
    whole[:, :KEY_BYTES] = np.concatenate(sent)
    return pa.array(whole.view("<i8")[:, 0]).dictionary_encode().indices.to_numpy(), np.append(0, np.cumsum([len(k) for k in sent]))


def sum_counts(table: pa.Table) -> pa.Table:
    """Total counts: each block gets twice that of its n-grams, plus one where it is to speak for the n-gram."""
    place, bounds = same_keys(table)
    totals = np.bincount(place, unblobbed(table["counts"], "<i4")).astype(np.int64)
    speaks = np.zeros(len(place), np.int64)
    speaks[np.unique(place, return_index=True)[1]] = 1
    stats = np.append(np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3), totals.sum())
    n = len(table)
    return pa.table({"block": pa.concat_arrays([*table["block"].chunks, pa.nulls(1, pa.int64())]),
                     "shard": pa.array([table["shard"][0].as_py()] * (n + 1), pa.int32()),
                     "totals": blobs(np.append(bounds, bounds[-1]), 2 * totals[place] + speaks),
                     "stats": lists(np.append(np.zeros(n + 1, np.int32), len(stats)), stats)})


def weigh_histories(table: pa.Table) -> pa.Table:
    """For each history, what its followers' counts are divided by, and the weight of the shorter history after it."""
    place, bounds = same_keys(table)
    count, lost, lower = (np.bincount(place, unblobbed(table[c], "<f8")) for c in ("count", "lost", "lower"))
    extra = np.where(lost > 0, 0.0, 1.0)   # something must be left over
    whole = count + extra
    weight = np.where(count > 0, (lost + extra) / whole / np.maximum(1 - lower, np.finfo(float).tiny), 1.0)
    return pa.table({"block": table["block"], "shard": table["shard"], "whole": blobs(bounds, whole[place]), "weight": blobs(bounds, weight[place])})


def score_texts(docs: DataFrame, trains: Column, order: int = 2) -> DataFrame:
    """The log10 probability of every text under the model of n-grams of ``order`` words that some texts train.

    Words are lower-cased (A-Z) and parted by white space; every text ends in one more token.  All words that training
    does not have are one unknown word.  ``docs`` has doc_id and text; other columns are ignored.  A null text is empty,
    a null ``trains`` false, and repeated rows count and are scored each.  Without any training text, all scores are 0.

    Returns doc_id, trained, n_tokens, n_known (tokens that training has), train_tokens, base_score (of single words, each
    counted once more than it occurred) and score.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(trains, F.lit(False)).alias("trains"), F.col("text").cast("string").alias("text"))
    blocks = stored(number_tokens(rows), "numbered-tokens", large_rows=True)
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    tables = max(docs.sparkSession.sparkContext.defaultParallelism, -(-n_tokens // TABLE_KEYS))

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Grams]]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1), Grams(batch.slice(i, 1), order)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, grams in singly(batches):
            for size in range(1, order + 1):
                keys, place = np.unique(grams.of(size), return_inverse=True)
                yield question(row.column("block"), keys, tables, size, counts=np.bincount(place[grams.trains], minlength=len(keys)).astype(np.int32))

    counted = stored(blocks.mapInArrow(ask_counts, "block long, shard int, keys binary, counts binary")
                     .groupBy("shard").applyInArrow(sum_counts, "block long, shard int, totals binary, stats array<long>"), "ngram-counts")
    spread = counted.where("block is null").select(F.expr(f"shard div {tables}").alias("size"), F.posexplode("stats").alias("r", "n"))
    stats = np.zeros((order + 1, DISCOUNTED + 4), np.int64)
    for r in spread.groupBy("size", "r").agg(F.sum("n").alias("n")).collect():
        stats[r["size"], r["r"]] = r["n"]
    kept = [discounts(n.astype(float)) for n in stats]
    train_tokens, vocabulary = int(stats[1, -1]), int(stats[1, 1:-1].sum())
    r = np.arange(1, DISCOUNTED + 1)
    lost = float((stats[1, r] * r * (1 - kept[1][r])).sum())
    whole = train_tokens + (0 if lost > 0 else 1)
    unknown = (lost if lost > 0 else 1) / whole

    def evaluate(row: pa.RecordBatch, grams: Grams, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token, and its probability after ``longest - 1`` words."""
        keys, place = np.unique(grams.of(1), return_inverse=True)
        counts = (answer_of(row, "answers", "totals", "<i8", keys, tables, 1) >> 1)[place]
        p = np.where(counts > 0, discounted(counts, kept[1]) / whole, unknown)
        for size in range(2, longest + 1):
            keys, place = np.unique(grams.of(size), return_inverse=True)
            seen = (answer_of(row, "answers", "totals", "<i8", keys, tables, size) >> 1)[place]
            keys, place = np.unique(grams.before(size - 1), return_inverse=True)
            total, weight = (answer_of(row, f"weights_{size}", n, "<f8", keys, tables, size)[place] for n in ("whole", "weight"))
            p = np.where(seen > 0, discounted(seen, kept[size]) / total, weight * p)
        return counts, p

    def ask_weights(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        for row, grams in singly(batches):
            _, lower = evaluate(row, grams, size - 1)
            keys, first = np.unique(grams.of(size), return_index=True)
            answer = answer_of(row, "answers", "totals", "<i8", keys, tables, size)
            mine = np.flatnonzero((answer > 1) & (answer & 1 > 0))
            count, first = answer[mine] >> 1, first[mine]
            histories, place = np.unique(grams.before(size - 1), return_inverse=True)
            total = lambda values: np.bincount(place[first], values, minlength=len(histories)).astype(float)
            yield question(row.column("block"), histories, tables, size, count=total(count.astype(float)),
                           lost=total(count - discounted(count, kept[size])), lower=total(lower[first]))

    known = with_answers(blocks, counted, "totals")
    for size in range(2, order + 1):
        known = stored(known, "tokens-with-counts", large_rows=True)
        asked = known.mapInArrow(partial(ask_weights, size=size), "block long, shard int, keys binary, count binary, lost binary, lower binary")
        weights = asked.groupBy("shard").applyInArrow(weigh_histories, "block long, shard int, whole binary, weight binary")
        found = with_answers(known.select("block"), weights, "whole", "weight").withColumnRenamed("answers", f"weights_{size}")
        known = known.join(found.hint("shuffle_hash"), "block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, grams in singly(batches):
            counts, p = evaluate(row, grams, order)
            starts = np.cumsum(grams.lengths) - grams.lengths
            base = np.log10((counts + 1) / (train_tokens + vocabulary + 1))
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_id").flatten(), row.column("trains").flatten(), pa.array(grams.lengths.astype(np.int64)),
                 pa.array(np.add.reduceat(counts > 0, starts, dtype=np.int64)), pa.array(np.full(len(starts), train_tokens)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(p), starts))],
                ["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return known.mapInArrow(score, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

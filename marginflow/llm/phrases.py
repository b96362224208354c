"""Phrases whose words occur together far more often than their parts do without each other.

Phrases grow from pairs: each block of text numbers its words by frequency, so that the pairs of frequent words
fall into few square tiles, which ``bincount`` counts by direct address; the pairs of all other tiles are sorted.
Pairs that are frequent over all blocks get numbers of their own, and neighbouring pairs, which share a word, are
counted in the same way as phrases of three words, and so on.

Blocks list their distinct pairs to shards, which sum them and answer with the numbers of the frequent ones.  Both
are bounded, and a pair that every text has costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices
from marginflow.llm.words import dealt, in_order, lists, mixed, split_words, with_answers

PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Words of a block, and keys that blocks send to a shard at most, about.
BLOCK_WORDS = 1 << 21
SHARD_KEYS = 1 << 22
#: Numbers on either side of a tile.  A tile is counted by direct address if its pairs are at least a sixteenth of its cells.
TILE = 1 << 10
DENSE = TILE * TILE // 16
#: Tiles on either side of the square in which dense tiles are looked for.
TILES = 128


def count_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in a sequence of numbers, in which -1 parts pieces.

    Returns where pairs begin, which of the distinct pairs each is, the distinct pairs (the left number in the upper 32
    bits), and how often each occurs.
    """
    at = np.flatnonzero((sequence[:-1] >= 0) & (sequence[1:] >= 0))
    ids, number, counts = np.unique(sequence, return_inverse=True, return_counts=True)
    by_rank = np.argsort(-counts, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[by_rank] = np.arange(len(ids))
    left, right = rank[number[at]], rank[number[at + 1]]
    tile = np.where((left < TILE * TILES) & (right < TILE * TILES), left // TILE * TILES + right // TILE, TILES * TILES).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    sizes = np.bincount(tile, minlength=TILES * TILES + 1)
    ends = np.cumsum(sizes)
    which = np.empty(len(at), np.int64)
    keys, totals, known, dense = [], [], 0, np.zeros(TILES * TILES + 1, bool)
    for t in np.flatnonzero(sizes[:-1] >= DENSE):
        dense[t] = True
        own = order[ends[t] - sizes[t]:ends[t]]
        cell = left[own] % TILE * TILE + right[own] % TILE
        filled = np.bincount(cell, minlength=TILE * TILE)
        found = np.flatnonzero(filled)
        table = np.zeros(TILE * TILE, np.int64)
        table[found] = np.arange(len(found)) + known
        which[own] = table[cell]
        keys.append((found // TILE + t // TILES * TILE) << 32 | found % TILE + t % TILES * TILE)
        totals.append(filled[found])
        known += len(found)
    rest = np.flatnonzero(~dense[tile])
    found, number, filled = np.unique(left[rest] << 32 | right[rest], return_inverse=True, return_counts=True)
    which[rest] = number + known
    ranks, totals = np.concatenate([*keys, found]), np.concatenate([*totals, filled])
    ids = ids[by_rank].astype(np.int64)
    return at, which, ids[ranks >> 32] << 32 | ids[ranks & 0xFFFFFFFF], totals


def without_gaps(sequence: np.ndarray) -> np.ndarray:
    """One -1 instead of several in a row."""
    return sequence[(sequence >= 0) | (np.append(0, sequence[:-1]) >= 0)].astype(np.int32)


def number_words(docs: DataFrame) -> DataFrame:
    """Blocks of one language each: its distinct words, how often each occurs, and the text as numbers of words."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = {}, 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            for i, (lang, parts) in enumerate(held.items()):
                words = pa.chunked_array([w for w, _ in parts], pa.binary()).combine_chunks().dictionary_encode()
                place = words.indices.to_numpy()
                new = np.concatenate([np.diff(p, prepend=-1) != 0 for _, p in parts])
                sequence = np.full(len(place) + int(new.sum()), -1, np.int32)
                sequence[np.arange(len(place)) + np.cumsum(new)] = place
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block + i]), pa.array([lang], pa.string()), lists([0, len(words.dictionary)], words.dictionary),
                     lists([0, len(words.dictionary)], np.bincount(place, minlength=len(words.dictionary))), lists([0, len(sequence)], sequence)],
                    ["block", "lang", "words", "counts", "sequence"])

        for part, texts in text_slices(batches):
            block = part.column("row")[0].as_py() if block is None else block
            langs = part.column("lang")
            for lang in langs.unique().to_pylist():
                words, _, pieces = split_words(texts.filter(pc.equal(langs, lang)), b" \t", PIECE_ENDS)
                if len(words):
                    held.setdefault(lang, []).append((words, pieces))
                    size += len(words)
            if size >= BLOCK_WORDS:
                yield from flush()
                held, size, block = {}, 0, None
        if held:
            yield from flush()

    # blocks that begin with one row take its number and those after it, which are free: each language has a row
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(blocks, "block long, lang string, words array<binary>, counts array<long>, sequence array<int>")


def settle(questions: DataFrame, shards: int, least: int, key_type: str) -> DataFrame:
    """Sum the counts of equal keys per language, and number those that occur at least ``least`` times.

    Every block gets the number of each of its keys, or -1.  Rows without a block list the frequent keys of a shard.
    """
    def meet(table: pa.Table) -> pa.Table:
        asked, counts = table["keys"].combine_chunks(), table["counts"].combine_chunks().flatten().to_numpy()
        coded = asked.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        totals = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(totals, place, counts)
        frequent = np.flatnonzero(totals >= least)
        frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
        numbers = np.full(len(totals), -1, np.int64)
        numbers[frequent] = np.arange(len(frequent)) * shards + table["shard"][0].as_py()
        if numbers.max(initial=0) >= 1 << 31:
            raise OverflowError("too many frequent phrases to number")
        n = len(table)
        bounds = np.append(0, np.cumsum(asked.value_lengths().to_numpy()))
        more = np.append(np.zeros(n + 1, np.int32), len(frequent))
        return pa.table({
            "lang": pa.concat_arrays([*table["lang"].chunks, table["lang"][:1].combine_chunks()]),
            "block": pa.concat_arrays([*table["block"].chunks, pa.nulls(1, pa.int64())]),
            "shard": pa.array([table["shard"][0].as_py()] * (n + 1), pa.int32()),
            "numbers": lists(np.append(bounds, bounds[-1] + len(frequent)), np.append(numbers[place], numbers[frequent]).astype(np.int32)),
            "keys": lists(more, coded.dictionary.take(pa.array(frequent))), "totals": lists(more, totals[frequent])})

    return stored(questions.groupBy("lang", "shard").applyInArrow(
        meet, f"lang string, block long, shard int, numbers array<int>, keys array<{key_type}>, totals array<long>"), "phrase-counts")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language, and all words per language."""
    texts = stored(number_words(docs), "numbered-words", large_rows=True)
    n_words = texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # a block has no more distinct pairs than words
    total = n_words.agg(F.sum("n")).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // SHARD_KEYS))

    def question(block: pa.Array, lang: pa.Array, keys: pa.Array | np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order, numbers, cuts = dealt(hashes, shards)
        same = pa.array(np.zeros(len(numbers), np.int32))
        taken = keys.take(pa.array(order)) if isinstance(keys, pa.Array) else keys[order]
        return pa.RecordBatch.from_arrays([block.take(same), lang.take(same), pa.array(numbers), lists(cuts, taken), lists(cuts, counts[order])],
                                          ["block", "lang", "shard", "keys", "counts"])

    def hashes_of(words: pa.Array) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in singly(batches):
            words = row.column("words").flatten()
            yield question(row.column("block"), row.column("lang"), words, hashes_of(words), row.column("counts").flatten().to_numpy())

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in singly(batches):
            _, _, keys, counts = count_pairs(row.column("sequence").flatten().to_numpy())
            yield question(row.column("block"), row.column("lang"), keys, mixed(keys), counts)

    def numbers(row: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
        found = row.column("answers").flatten()
        lengths = found.field("numbers").value_lengths().to_numpy()
        return in_order(np.split(found.field("numbers").flatten().to_numpy(), np.cumsum(lengths)[:-1]) if len(found) else [], dealt(hashes, shards)[0])

    def renumber(batches: Iterator[pa.RecordBatch], words: bool) -> Iterator[pa.RecordBatch]:
        for row in singly(batches):
            sequence = row.column("sequence").flatten().to_numpy()
            if words:
                new = np.append(numbers(row, hashes_of(row.column("words").flatten())), -1)[sequence]
            else:
                at, which, keys, _ = count_pairs(sequence)
                new = np.full(len(sequence), -1, np.int64)
                new[at] = numbers(row, mixed(keys))[which]
            new = without_gaps(new)
            yield pa.RecordBatch.from_arrays([row.column("block"), row.column("lang"), lists([0, len(new)], new)], ["block", "lang", "sequence"])

    asked = "block long, lang string, shard int, keys array<{}>, counts array<long>"
    found = settle(texts.select("block", "lang", "words", "counts").mapInArrow(ask_words, asked.format("binary")), shards, least, "binary")
    entry = F.explode(F.arrays_zip("keys", "totals", "numbers")).alias("e")
    level = found.where("block is null").select("lang", entry).select(
        "lang", F.col("e.numbers").alias("id"), F.array(F.col("e.keys").cast("string")).alias("words"), F.col("e.totals").alias("f"))
    phrases, words = level.drop("id"), True
    for _ in range(1, longest):
        source = texts.select("block", "lang", "sequence", *(["words"] if words else []))
        texts = stored(with_answers(source, found, "numbers").mapInArrow(lambda batches, w=words: renumber(batches, w), "block long, lang string, sequence array<int>"),
                       "numbered-phrases", large_rows=True)
        words = False
        found = settle(texts.mapInArrow(ask_pairs, asked.format("long")), shards, least, "long")
        pairs = found.where("block is null").select("lang", entry).select(
            "lang", F.col("e.numbers").alias("id"), F.shiftright("e.keys", 32).alias("left"),
            F.col("e.keys").bitwiseAND(0xFFFFFFFF).alias("right"), F.col("e.totals").alias("f"))
        left = level.select("lang", F.col("id").alias("left"), F.col("words").alias("head"))
        right = level.select("lang", F.col("id").alias("right"), F.element_at("words", -1).alias("tail"))
        level = stored(pairs.join(left, ["lang", "left"]).join(right, ["lang", "right"])
                       .select("lang", "id", F.concat("head", F.array("tail")).alias("words"), "f"), "frequent-phrases")
        phrases = phrases.union(level.drop("id"))
    return phrases, n_words


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, keep: int = 2000, share_percent: int = 80) -> DataFrame:
    """The ``keep`` closest phrases of every language, of two to ``longest`` words that occur at least ``least`` times.

    Words are lower-cased (A-Z), parted by blanks and tabs, and no phrase crosses one of ``.,;:!?`` or a line end.  Each
    cut parts a phrase that occurs a times into a head (l times) and a tail (r times); its score is 2000000 a / (l + r),
    rounded down, at the worst cut, the first of several.  Phrases within a longer one that occurs in ``share_percent`` of
    their places are left out.  Ties go to the more frequent phrase, then to the order of UTF-8 bytes.

    ``docs`` has lang and text; other columns are ignored.  A null text is empty, a null language ``und``; rows count as
    often as they come.  Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    found, n_words = frequent_phrases(docs, least, longest)
    known = stored(found.select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("f").cast("decimal(20,0)").alias("f")), "phrases")
    phrases = known.where(F.size("words") > 1)
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("head", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("tail", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
            .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]))
    worst = F.min(F.struct(F.expr("(2000000 * f) div (l + r)").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(worst)
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.join(n_words, "lang").select("lang", "rank", "phrase", *[F.col(c).cast("long").alias(n) for c, n in (
        ("a", "a"), ("cut.l", "l"), ("cut.r", "r"), ("n", "n"), ("cut.score", "score"))])

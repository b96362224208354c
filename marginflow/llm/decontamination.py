"""Find benchmark texts inside documents with Wu-Manber multi-pattern search.

Texts become lower-case words between single spaces, so a window of words is a
plain byte string.  A table tells from the last bytes of a search window how far
the window may move without missing any string; where it may not move, the
bucket of those bytes names the strings to compare directly.  Many stretches of
text are searched side by side.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices

WINDOW_WORDS = 10
#: Bytes of benchmark text whose tables a task holds at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 << 20
#: Words of a benchmark item that stay together; a longer item is cut, without losing windows.
PIECE_WORDS = 10_000
#: Search strings are split at these lengths, so that short ones don't shorten the steps of long ones.
LENGTH_CLASSES = (0, 8, 20, 40)
TABLE_BITS = 18
STRETCH = 1024
#: Digits, a-z and every byte of a non-ASCII character stay, A-Z are lowered, all else parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
                   for b in range(256))


def normalized(texts: list[bytes]) -> np.ndarray:
    """The words of all texts, each between single spaces, with a line feed between texts."""
    data = np.frombuffer(b" " + b" \n ".join(t.translate(WORD_BYTES) for t in texts) + b" ", np.uint8)
    keep = data != 0x20
    keep[1:] |= data[:-1] != 0x20
    keep[0] = True
    return data[keep]


class LengthClass:
    """Wu-Manber tables of search strings of similar length."""

    def __init__(self, patterns: list[bytes], numbers: list[int]) -> None:
        self.patterns, self.least = patterns, min(map(len, patterns))
        self.block = min(8, self.least)
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns), np.uint8).reshape(len(patterns), -1)
        self.shift = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.int64)
        for end in range(self.block - 1, self.least):
            slots = self.slots(np.hstack([np.zeros((len(heads), 8), np.uint8), heads[:, :end + 1]])[:, -8:].copy().view("<u8")[:, 0])
            np.minimum.at(self.shift, slots, self.least - 1 - end)
        self.buckets: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        for slot, pattern, number in zip(slots.tolist(), patterns, numbers, strict=True):
            self.buckets[slot].append((pattern, number))

    def slots(self, blocks: np.ndarray) -> np.ndarray:
        own = blocks >> np.uint64(64 - 8 * self.block)
        return ((own * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every occurrence in ``data``: where it starts, and the number of the string."""
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))   # the 8 bytes up to each position
        at = np.arange(self.least - 1, len(data), STRETCH)
        ends = np.minimum(at + STRETCH, len(data))
        found = []
        while len(at):
            slots = self.slots(blocks[at])
            step = self.shift[slots]
            stop = step == 0
            found.append((at[stop], slots[stop]))
            at = at + np.maximum(step, 1)
            inside = at < ends
            at, ends = at[inside], ends[inside]
        raw = data.tobytes()
        for positions, slots in found:
            for end, slot in zip(positions.tolist(), slots.tolist(), strict=True):
                start = end - self.least + 1
                for pattern, number in self.buckets.get(slot, ()):
                    if raw.startswith(pattern, start):
                        yield start, number


class Benchmark:
    """The windows of benchmark items as search strings, and which items have each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int, short_share: float = 0.0) -> None:
        self.window, self.short_share = window, short_share
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = normalized([text.encode()]).tobytes().split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" " + b" ".join(words[i:i + window]) + b" "] |= {item} - {None}
        strings = list(owners)
        self.items = [owners[s] for s in strings]
        self.words = np.array([s.count(b" ") - 1 for s in strings], np.int64)
        classes = defaultdict(list)
        for number, s in enumerate(strings):
            classes[sum(len(s) >= least for least in LENGTH_CLASSES)].append(number)
        self.classes = [LengthClass([strings[n] for n in numbers], numbers) for numbers in classes.values()]

    def search(self, texts: list[bytes], covered: list[list[tuple[int, int]]], items: list[set[str]]) -> np.ndarray:
        """The number of words of each text; extends its covered word spans and its items."""
        data = normalized(texts)
        words = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
        ends = np.searchsorted(words, np.append(np.flatnonzero(data == 0x0A), len(data)))
        begins = np.append(0, ends[:-1])
        hits = [hit for c in self.classes for hit in c.search(data)]
        if hits:
            starts, numbers = np.array(hits).T
            first = np.searchsorted(words, starts)
            owner = np.searchsorted(ends, first, side="right")
            if self.short_share:
                counts = self.telling(first, numbers, owner, ends - begins)
                first, numbers, owner = first[counts], numbers[counts], owner[counts]
            mark = np.zeros(len(words) + 1, np.int64)
            np.add.at(mark, first, 1)
            np.add.at(mark, first + self.words[numbers], -1)
            for text, number in np.unique(np.stack([owner, numbers]), axis=1).T.tolist():
                items[text] |= self.items[number]
            for text in np.unique(owner).tolist():
                a, b = int(begins[text]), int(ends[text])
                inside = np.cumsum(mark[a:b]) > 0  # windows don't cross texts
                for start, end in covered[text]:
                    inside[start:end] = True
                edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
                covered[text] = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
        return ends - begins

    def telling(self, first: np.ndarray, numbers: np.ndarray, owner: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Which hits are whole windows, or of a short item that covers more than ``short_share`` of its text's words."""
        order = np.lexsort([first, numbers, owner])
        at, number, text = first[order], numbers[order], owner[order]
        again = (np.diff(number) == 0) & (np.diff(text) == 0)
        covers = self.words[number]
        covers[:-1][again] = np.minimum(covers[:-1], np.diff(at))[again]   # up to where the item comes again
        group = np.append(0, np.cumsum(~again))
        out = np.zeros(len(order), bool)
        out[order] = np.bincount(group, covers)[group] > self.short_share * n_words[text]
        return out | (self.words[numbers] >= self.window)


FOUND = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                   ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
FOUND_DDL = "row long, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def benchmark_pieces(benchmark: DataFrame, window: int, words: int = PIECE_WORDS) -> DataFrame:
    """Benchmark items (item_id, text) in pieces of about ``words`` words that have the same windows together."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            for item, text in zip(part.column("item_id").to_pylist(), texts.to_pylist(), strict=True):
                own = normalized([text.encode()]).tobytes().split()
                pieces = [b" ".join(own[i:i + words + window - 1]).decode() for i in range(0, max(1, len(own) - window + 1), words)]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array(pieces)], ["item_id", "text"])

    return (benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(cut, "item_id string, text string"))


def merged(passes: list[DataFrame]) -> DataFrame:
    """One row for each document from what several passes have found in it."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for row in batch.column("spans").to_pylist():
                own: list[dict[str, int]] = []
                for span in sorted(row, key=lambda s: s["start"]):
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                spans.append(own)
            items = [sorted(set(x)) for x in batch.column("items").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, FOUND.field("spans").type),
                                              pa.array(items, FOUND.field("items").type)], schema=FOUND)

    together = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
    return (reduce(DataFrame.union, passes).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *together)
            .mapInArrow(merge, FOUND_DDL))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   block_bytes: int = BENCHMARK_BYTES, short_share: float = 0.0) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_words, the spans of words inside benchmark windows, and their items.

    A window is ``window`` consecutive words of an item (item_id, text), or a shorter item as a whole.  Spans are
    maximal runs of word numbers, end excluded.  Null texts have no words, and items without words match nothing;
    a window of an item without id counts but names no item.  A shorter item counts only in texts of whose words it
    covers more than ``short_share``, so that common words alone needn't make a text suspect.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    pieces = benchmark_pieces(benchmark, window).withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
    if n_blocks > 1:
        rows, pieces = stored(rows, "numbered-documents"), stored(pieces, "benchmark-blocks")

    def search(number: int) -> DataFrame:
        block = [(r["item_id"], r["text"]) for r in pieces.where(F.col("block") == number).collect()]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            patterns = Benchmark(block, window, short_share)
            for part, texts in text_slices(batches):
                spans: list[list[tuple[int, int]]] = [[] for _ in range(part.num_rows)]
                names: list[set[str]] = [set() for _ in range(part.num_rows)]
                n_words = patterns.search(texts.cast(pa.binary()).to_pylist(), spans, names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(n_words),
                     pa.array([[{"start": a, "end": b} for a, b in row] for row in spans], FOUND.field("spans").type),
                     pa.array([sorted(x) for x in names], FOUND.field("items").type)], schema=FOUND)

        return rows.mapInArrow(scan, FOUND_DDL)

    if n_blocks == 1:
        return search(0).drop("row")
    # each pass is over before the next block is read; all but the first keep only documents with a match
    passes = [stored(search(n) if n == 0 else search(n).where(F.size("spans") > 0), "benchmark-matches") for n in range(n_blocks)]
    return merged(passes).drop("row")

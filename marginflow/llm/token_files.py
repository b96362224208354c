"""Token ids of a corpus in compact files: canonical length-limited Huffman codes in independent blocks.

A folder holds ``codebook`` (the code length of every id; canonical codes follow
from the lengths) and ``blocks``.  A block holds whole documents in ascending
order of doc_id and can be read alone.  It notes the bit offset of every 128th
id of a document, so a reader decodes all those stretches side by side, each
step by one look into a table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.pieces import encoder
from marginflow.llm.texts import ragged, stored, text_bytes, text_slices

#: The longest code in bits; the reader's table has 2 ** MAX_BITS entries.
MAX_BITS = 16
#: Ids between two bit-offset checkpoints of a document.
STRETCH = 128
#: A block ends with the document that takes it over so many ids.
BLOCK_IDS = 1 << 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``max_bits``, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < len(leaves))
        weights = weights[rank][:len(rank) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ascending by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.int64)
    widths = lengths[order]
    steps = np.left_shift(np.int64(1), MAX_BITS - widths)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - widths)
    return codes


def encode_ids(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all documents, each from a whole byte on; the byte bounds of the documents, and each id's bit offset."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    last = np.cumsum(sizes) - 1
    n_bytes = -(-np.diff(ends[last], prepend=0) // 8)
    bounds = np.append(0, np.cumsum(n_bytes))
    at = ends - bits + np.repeat(bounds[:-1] * 8 - (ends[last] - np.diff(ends[last], prepend=0)), sizes)
    # a code lies in one or two words of 32 bits; codes don't overlap, so sums are unions, exact in 53 bits
    word, both = at >> 5, codes[ids] << (64 - bits - (at & 31) - 1)
    n = int(bounds[-1] // 4 + 2)
    high = np.bincount(word, weights=(both >> 31).astype(np.float64), minlength=n)
    low = np.bincount(word + 1, weights=((both & 0x7FFFFFFF) << 1).astype(np.float64), minlength=n)[:n]
    return (high + low).astype(np.uint32).astype(">u4").view(np.uint8)[:bounds[-1]], bounds, at


def decode_stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The ids from each bit offset on, ``sizes[i]`` of them, one stretch after another."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    windows = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order], sizes[order]
    out = np.zeros((int(left[0]), len(order)), np.uint32)
    for step in range(int(left[0])):
        n = int(np.searchsorted(-left, -step, side="left"))  # stretches with an id left
        here = at[:n]
        code = windows[here >> 3] >> (24 - MAX_BITS - (here & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
        out[step, :n] = symbols[code]
        at[:n] += widths[code]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return out.T.ravel()[ragged(place * out.shape[0], sizes)]


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """All ids of every document as little-endian unsigned 32-bit numbers; a null or empty text is the end id alone."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_json)
        for part, texts in text_slices(batches):
            ids, sizes = tokens.encode(texts.to_pylist(), end_id)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binaries(ids.astype("<u4").view(np.uint8), np.append(0, np.cumsum(sizes)) * 4)],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the stretches of ``data`` between the bounds."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def id_counts(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in the whole corpus; at most one number per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            data, _ = text_bytes(batch.column("ids"))
            found = np.bincount(np.frombuffer(data.tobytes(), "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return {r.id: r.n for r in rows}


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids to a new ``folder`` in ascending order of doc_id."""
    spark = docs.sparkSession
    tokens = stored(tokenized(docs, tokenizer_json, end_id), "token-ids")
    found = id_counts(tokens)
    counts = np.zeros(max(found, default=-1) + 1, np.int64)
    counts[list(found)] = list(found.values())
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    (spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id long, bits int")
     .coalesce(1).write.parquet(os.path.join(folder, "codebook")))

    # ranges of doc_id that hold about as many documents; null ids come first
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(tokens.approxQuantile("doc_id", [i / n_parts for i in range(1, n_parts)], 0.1 / n_parts)) if n_parts > 1 else np.zeros(0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw in text_slices(batches, "ids", limit=4 * BLOCK_IDS):
            ids = np.frombuffer(b"".join(raw.to_pylist()), "<u4").astype(np.int64)
            sizes = np.array([len(x) // 4 for x in raw.to_pylist()], np.int64)
            data, bounds, at = encode_ids(ids, sizes, lengths, codes)
            marks = -(-sizes // STRETCH)
            first = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(sizes)), marks)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(marks) - marks, marks)
            offsets = at[first[owner] + number * STRETCH] - bounds[owner] * 8
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.searchsorted(cuts, part.column("doc_id").fill_null(np.iinfo(np.int64).min), side="right").astype(np.int32)),
                 pa.array(sizes), binaries(data, bounds),
                 binaries(offsets.astype("<i8").view(np.uint8), np.append(0, np.cumsum(marks)) * 8)],
                ["doc_id", "part", "n_ids", "data", "checkpoints"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, size = 0, [], 0

        def close() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            sizes, data = rows["n_ids"].to_numpy(), rows["data"].to_pylist()
            begins = np.cumsum([0, *map(len, data)]) * 8
            marks = [np.frombuffer(x, "<i8") + b for x, b in zip(rows["checkpoints"].to_pylist(), begins[:-1], strict=True)]
            return pa.RecordBatch.from_pydict({
                "part": [held[0]["part"][0].as_py()], "ids_before": [before], "n_ids": [int(sizes.sum())],
                "doc_ids": [rows["doc_id"].to_pylist()], "doc_sizes": [sizes.tolist()],
                "checkpoints": [np.concatenate(marks).tolist()], "data": [b"".join(data)]},
                schema=pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("doc_sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("data", pa.binary())]))

        for batch in batches:
            ends = np.cumsum(batch.column("n_ids").to_numpy())
            start = 0
            while start < len(ends):
                done = ends[start - 1] if start else 0
                stop = min(len(ends), int(np.searchsorted(ends, done + BLOCK_IDS - size)) + 1)
                held.append(batch.slice(start, stop - start))
                size, start = size + int(ends[stop - 1] - done), stop
                if size >= BLOCK_IDS:
                    yield close()
                    before, held, size = before + size, [], 0
        if held:
            yield close()

    coded = tokens.mapInArrow(encode, "doc_id long, part int, n_ids long, data binary, checkpoints binary")
    (coded.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("doc_id", F.crc32("data"))
     .mapInArrow(block, "part int, ids_before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, checkpoints array<long>, data binary")
     .write.option("compression", "none").parquet(os.path.join(folder, "blocks")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, ``start`` (ids of all documents before it), ``n_ids``, and ``ids``."""
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    book = spark.read.parquet(os.path.join(folder, "codebook")).collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.int64)
    lengths[[r.id for r in book]] = [r.bits for r in book]
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    symbols = np.zeros(1 << MAX_BITS, np.uint32)
    widths = np.zeros(1 << MAX_BITS, np.int64)
    spans = 1 << (MAX_BITS - lengths[order])
    symbols[:spans.sum()], widths[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)

    # one number per file part, so the driver adds them up
    totals = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before = dict(zip(sorted(totals), np.cumsum([0, *(totals[p] for p in sorted(totals))]).tolist(), strict=False))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, row=row, batch=batch: batch.column(name)[row]
                sizes = get("doc_sizes").values.to_numpy()
                marks = -(-sizes // STRETCH)
                stretch = np.full(int(marks.sum()), STRETCH)
                stretch[np.cumsum(marks) - 1] = sizes - (marks - 1) * STRETCH
                ids = decode_stretches(np.frombuffer(get("data").as_buffer(), np.uint8),
                                       get("checkpoints").values.to_numpy().copy(), stretch, symbols, widths)
                ends = np.cumsum(sizes)
                start = before[get("part").as_py()] + get("ids_before").as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [get("doc_ids").values, pa.array(start), pa.array(sizes), binaries(ids.astype("<u4").view(np.uint8), np.append(0, ends) * 4)],
                    ["doc_id", "start", "n_ids", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_ids long, ids binary")

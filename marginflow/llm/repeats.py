"""Remove byte strings that documents repeat from others, by sorting sampled suffixes.

Every window of ``WINDOW`` bytes holds one anchor: the smallest of its hashed
32-byte strings.  Equal windows have equal anchors, so

1. anchors that occur in one place only are ruled out, with four bytes each;
2. the windows around the others meet by anchor in a shard; those with two equal
   hashes of the anchor and equal bytes around it are one, which the smallest doc_id keeps;
3. each chunk of documents gets back one bit per window.

Text moves between tasks once, compressed, and shards grow in number, not in size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import ragged, stored, text_bytes, text_slices

WINDOW = 50
ANCHOR = 32
SPREAD = WINDOW - ANCHOR + 1          # strings of ANCHOR bytes in a window, and windows around an anchor at most
SIDE = SPREAD - 1                     # bytes that windows have before and after their anchor, together
AROUND = np.append(np.arange(-SIDE, 0), ANCHOR + np.arange(SIDE))
RECORD = 10 + len(AROUND) + 8
#: Text bytes that are hashed at once, at some 70 bytes of memory each.
CHUNK_BYTES = 1 << 19
#: Text bytes whose anchors one shard takes, about a tenth as many.
SHARD_BYTES = 8 << 20
#: Parts in which a task settles its shard, one after another, as each needs several times its own size.
PARTS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
CHECK = np.uint64(0xD6E8FEB86659FD93)
NO_ID = np.iinfo(np.int64).max


def packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


class Anchors:
    """The anchors of a chunk of documents: for each, its hash and the range of windows around it."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data = data
        self.hash = np.zeros(0, np.uint64)
        self.first = self.last = self.at = self.doc = np.zeros(0, np.int64)
        if len(data) >= WINDOW:
            hashed = (data.astype(np.uint64) + np.uint64(1)) * MIX
            hashed ^= hashed >> np.uint64(29)
            width = 1
            while width < ANCHOR:
                hashed = hashed[:-width] * (MIX ^ np.uint64(width * 0x1357 * 2)) + hashed[width:]
                width *= 2
            hashed ^= hashed >> np.uint64(32)
            hashed *= MIX
            # the leftmost smallest string of each window: its position is in the low half
            least = hashed & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashed), dtype=np.uint64)
            width = 1
            while 2 * width <= SPREAD:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:len(data) - WINDOW + 1], least[SPREAD - width:])
            sizes = np.diff(bounds)
            long = np.flatnonzero(sizes >= WINDOW)
            windows = ragged(bounds[long], sizes[long] - WINDOW + 1)   # none crosses documents
            if len(windows):
                at = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                self.first, self.last = windows[new], windows[np.append(new[1:], len(windows)) - 1]
                self.at = at[new]
                self.hash = hashed[self.at]
                self.doc = np.searchsorted(bounds, self.first, side="right") - 1
        self.distinct, self.number = np.unique(self.hash, return_inverse=True)

    def by_shard(self, bits: int) -> Iterator[tuple[int, int, int]]:
        """Shards that have anchors, and which of the distinct ones, in ascending order."""
        cuts = np.searchsorted(self.distinct, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        ends = np.append(cuts[1:], len(self.distinct))
        for shard in np.flatnonzero(ends > cuts).tolist():
            yield shard, int(cuts[shard]), int(ends[shard])

    def shared(self, masks: list[dict] | None, bits: int) -> np.ndarray:
        """Which anchors occur in several documents, here or, by the masks, elsewhere."""
        known = np.zeros(len(self.distinct), bool)
        several = np.unique(np.stack([self.number, self.doc]), axis=1)[0] if len(self.number) else self.number
        known[several[1:][several[1:] == several[:-1]]] = True
        found = {m["shard"]: m["mask"] for m in masks or ()}
        for shard, a, b in self.by_shard(bits) if found else ():
            if shard in found:
                known[a:b] |= np.unpackbits(np.frombuffer(found[shard], np.uint8), count=b - a).astype(bool)
        return np.flatnonzero(known[self.number])

    def records(self, chosen: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct surroundings of the chosen anchors, ordered by hash; which anchors have each; its smallest doc_id.

        A record is the anchor's hash, the bytes before it in its first window, the number of windows, and what the
        windows have on either side of the anchor, and a second hash of the anchor, independent of the first.
        """
        before = (self.at - self.first)[chosen]
        count = (self.last - self.first)[chosen] + 1
        index = self.at[chosen].astype(np.int32)[:, None] + AROUND.astype(np.int32)
        text = self.data[np.clip(index, 0, max(len(self.data) - 1, 0))]
        text[(AROUND < -before[:, None]) | (AROUND >= (WINDOW - before + count - 1)[:, None])] = 0
        head = self.hash[chosen].astype(">u8").view(np.uint8).reshape(-1, 8)
        eights = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))   # the 8 bytes from each position
        second = np.zeros(len(chosen), np.uint64)
        for i in range(0, ANCHOR, 8):
            second = (second ^ eights[self.at[chosen] + i]) * CHECK
            second ^= second >> np.uint64(32)
        whole = np.hstack([head, before.astype(np.uint8)[:, None], count.astype(np.uint8)[:, None], text, second.view(np.uint8).reshape(-1, 8)])
        distinct, number = np.unique(as_keys(whole), return_inverse=True)
        least = np.full(len(distinct), NO_ID)
        np.minimum.at(least, number, ids[self.doc[chosen]])
        return distinct.view(np.uint8).reshape(len(distinct), RECORD), number, least


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as single values that sort like strings."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"V{rows.shape[1]}")[:, 0] if len(rows) else np.zeros(0, f"V{rows.shape[1]}")


def settle(records: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each record, bits of the windows that a smaller doc_id has as well."""
    distinct, number = np.unique(as_keys(records), return_inverse=True)
    least = np.full(len(distinct), NO_ID)
    np.minimum.at(least, number, ids)
    rows = distinct.view(np.uint8).reshape(len(distinct), RECORD)
    out = np.where(ids > least[number], (1 << SPREAD) - 1, 0)
    # the same anchor in other surroundings: the suffixes within are sorted, equal neighbours share a window
    hashes = as_keys(rows[:, :8])
    same = hashes[1:] == hashes[:-1]
    open_ = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if len(open_):
        bits = np.zeros(len(distinct), np.int64)
        for before in range(SPREAD):   # windows are alike only if the anchor lies at one place in them
            step = rows[open_, 8].astype(np.int64) - before
            has = (step >= 0) & (step < rows[open_, 9])
            own, step = open_[has], step[has]
            if not len(own):
                continue
            begin = 10 + SIDE - before
            _, group = np.unique(as_keys(np.hstack([rows[own, :8], rows[own, -8:], rows[own, begin:begin + SIDE]])), return_inverse=True)
            first = np.full(group.max() + 1, NO_ID)
            np.minimum.at(first, group, least[own])
            bits[own] |= np.where(first[group] < least[own], 1 << step, 0)
        out |= bits[number]
    return out


def find_repeats(docs: DataFrame, carried: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, and ``carried`` columns): n_bytes, removed spans, and the bytes kept.

    A byte is removed if a string of 50 bytes that covers it also starts in a document with a smaller doc_id, judged on
    the input; strings don't cross documents.  Null texts are empty, shorter ones stay whole, rows of one doc_id don't
    remove each other's text, and null doc_ids come last.  With ``as_text`` the kept bytes are text, without characters
    that a removed string has cut.
    """
    names = [f"carried_{i}" for i in range(len(carried))]
    rows = docs.select(F.monotonically_increasing_id().alias("chunk"), F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       *[F.col(c).alias(n) for c, n in zip(carried, names, strict=True)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_slices(batches, limit=CHUNK_BYTES):
            size = part.column("text").nbytes
            yield pa.RecordBatch.from_arrays([part.column("chunk")[:1], pa.array([size]), pa.array([packed(part)], pa.binary())],
                                             ["chunk", "size", "rows"])

    chunks = stored(rows.mapInArrow(pack, "chunk long, size long, rows binary"), "text-chunks")
    total = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(5, math.ceil(math.log2(max(total, 1) / SHARD_BYTES)))

    def read(data: pa.Scalar) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        batch = unpacked(data)
        data, bounds = text_bytes(batch.column("text").fill_null(""))
        return batch, batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(), data, bounds

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed_rows in zip(batch.column("chunk"), batch.column("rows"), strict=True):
                _, _, data, bounds = read(packed_rows)
                anchors = Anchors(data, bounds)
                short = (anchors.distinct >> np.uint64(32 - bits)).astype("<u4")   # the bits below those of the shard
                found = [(shard, short[a:b].tobytes()) for shard, a, b in anchors.by_shard(bits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in found], pa.int64()), pa.array([chunk.as_py()] * len(found), pa.int64()),
                     pa.array([x for _, x in found], pa.binary())], ["shard", "chunk", "hashes"])

    def mark_shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
        every = np.concatenate(lists)
        order = np.argsort(every, kind="stable")
        same = np.diff(every[order].astype(np.int64)) == 0
        common = np.zeros(len(every), bool)
        common[order] = np.append(same, False) | np.append(False, same)
        masks = [np.packbits(x).tobytes() for x in np.split(common, np.cumsum([len(x) for x in lists])[:-1])]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "mask": pa.array(masks, pa.binary())})

    masks = (chunks.select("chunk", "rows").mapInArrow(list_anchors, "shard long, chunk long, hashes binary")
             .groupBy("shard").applyInArrow(mark_shared, "chunk long, shard long, mask binary")
             .groupBy("chunk").agg(F.collect_list(F.struct("shard", "mask")).alias("masks")))
    marked = chunks.select("chunk", "rows").join(masks.hint("shuffle_hash"), "chunk", "left")

    def list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed_rows, known in zip(batch.column("chunk"), batch.column("rows"), batch.column("masks"), strict=True):
                _, ids, data, bounds = read(packed_rows)
                anchors = Anchors(data, bounds)
                records, _, least = anchors.records(anchors.shared(known.as_py(), bits), ids)
                shard = (records[:, :8].copy().view(">u8")[:, 0] >> np.uint64(64 - bits)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)).tolist()
                spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(shard[a]) for a, _ in spans], pa.int64()), pa.array([chunk.as_py()] * len(spans), pa.int64()),
                     pa.array([pa.compress(records[a:b].tobytes(), "zstd", asbytes=True) for a, b in spans], pa.binary()),
                     pa.array([pa.compress(least[a:b].tobytes(), "zstd", asbytes=True) for a, b in spans], pa.binary()),
                     pa.array([b - a for a, b in spans], pa.int64())], ["shard", "chunk", "records", "ids", "n"])

    def settle_shard(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        ids = [np.frombuffer(pa.decompress(x, n * 8, "zstd"), np.int64) for x, n in zip(table["ids"].to_pylist(), sizes, strict=True)]
        records = [np.frombuffer(pa.decompress(x, n * RECORD, "zstd"), np.uint8).reshape(-1, RECORD)
                   for x, n in zip(table["records"].to_pylist(), sizes, strict=True)]
        records, ids = np.concatenate(records), np.concatenate(ids)
        found = np.zeros(len(ids), "<u4")
        for part in range(PARTS):   # equal anchors are in one part
            own = np.flatnonzero(records[:, 7] % PARTS == part)
            if len(own):
                found[own] = settle(records[own], ids[own])
        verdicts = np.split(found, np.cumsum(sizes)[:-1])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "verdicts": pa.array([v.tobytes() for v in verdicts], pa.binary())})

    verdicts = (marked.mapInArrow(list_records, "shard long, chunk long, records binary, ids binary, n long")
                .groupBy("shard").applyInArrow(settle_shard, "chunk long, shard long, verdicts binary")
                .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "verdicts"))).alias("verdicts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_rows, known, found in zip(batch.column("rows"), batch.column("masks"), batch.column("verdicts"), strict=True):
                rows, ids, data, bounds = read(packed_rows)
                cover = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    anchors = Anchors(data, bounds)
                    chosen = anchors.shared(known.as_py(), bits)
                    _, number, least = anchors.records(chosen, ids)
                    gone = np.frombuffer(b"".join(f["verdicts"] for f in found.as_py()), "<u4").astype(np.int64)[number]
                    gone[ids[anchors.doc[chosen]] > least[number]] = (1 << SPREAD) - 1
                    for step in range(SPREAD):
                        starts = anchors.first[chosen] + step
                        starts = starts[(gone >> step & 1 > 0) & (starts <= anchors.last[chosen])]
                        cover[starts] += 1
                        cover[starts + WINDOW] -= 1
                out = np.cumsum(cover[:-1]) > 0
                spans, kept = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = out[a:b]
                    edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist() if own.any() else []
                    spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
                    left = (data[a:b][~own] if edges else data[a:b]).tobytes()
                    kept.append(left.decode("utf-8", "ignore") if as_text else left)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *[rows.column(n) for n in names], pa.array(np.diff(bounds)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string() if as_text else pa.binary())],
                    ["doc_id", *names, "n_bytes", "spans", "kept"])

    types = "".join(f"{n} {rows.schema[n].dataType.simpleString()}, " for n in names)
    cleaned = marked.join(verdicts.hint("shuffle_hash"), "chunk", "left").mapInArrow(
        remove, f"doc_id long, {types}n_bytes long, spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}")
    return cleaned.select("doc_id", *[F.col(n).alias(c) for c, n in zip(carried, names, strict=True)], "n_bytes", "spans", "kept")

"""Vector best-fit packing of tokenized documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, as attention stays inside a piece).  Pieces are placed
from the longest to the shortest, each into the open sequence whose residual
capacities have the smallest weighted norm after the placement.  Pieces of one
length are alike, and so are sequences with equal residuals, so a whole class is
placed at a time and the work follows the number of classes, not of documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.pieces import encoder
from marginflow.llm.texts import stored, text_slices

#: Pieces that one task packs together; more tasks, not larger ones, take up a larger corpus.
PIECES_PER_TASK = 250_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each residual weighs in the choice of a sequence."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def vector(self) -> np.ndarray:
        """Tokens, documents and attention cost; a capacity that isn't given never binds."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, numbered from 0."""
    full = capacity.vector()
    scale = np.array(capacity.weights) / full
    order = np.argsort(-lengths, kind="stable")
    values, counts = np.unique(-lengths, return_counts=True)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    residuals = np.zeros((0, 3), np.int64)       # of each class of open sequences
    members: list[np.ndarray] = []               # the sequences of each class
    made, at = 0, 0
    for length, left in zip((-values).tolist(), counts.tolist(), strict=True):
        need = np.array([length, 1, length ** 2], np.int64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        changed = defaultdict(list)
        while left:
            fits = np.flatnonzero((residuals >= need).all(axis=1))
            if len(fits):
                norm = (((residuals[fits] - need) * scale) ** 2).sum(axis=1)
                k = int(fits[np.argmin(norm)])
                room, open_ = residuals[k], members[k]
            else:
                k, room = -1, full
            each = int((room // need).min())     # a piece put here leaves the tightest place for the next one alike
            if k < 0:
                open_ = np.arange(made, made + -(-left // each))
                made += len(open_)
            used = open_[:-(-left // each)]
            for some, n in ((used[:left // each], each), (used[left // each:], left % each)):
                if len(some) and n:
                    placed = order[at:at + len(some) * n]
                    sequence[placed] = np.repeat(some, n)
                    offset[placed] = full[0] - room[0] + np.tile(np.arange(n) * length, len(some))
                    at, left = at + len(placed), left - len(placed)
                    changed[tuple((room - n * need).tolist())].append(some)
            if k >= 0:
                members[k] = open_[len(used):]
                if not len(members[k]):
                    residuals[k] = -1
        # classes that can't take even the smallest piece left are closed
        smallest = -values[-1]
        keep = [i for i in range(len(members)) if residuals[i, 0] >= smallest]
        pool = defaultdict(list, {tuple(residuals[i].tolist()): [members[i]] for i in keep})
        for state, groups in changed.items():
            if state[0] >= smallest:
                pool[state] += groups
        residuals = np.array(list(pool), np.int64).reshape(-1, 3)
        members = [np.concatenate(groups) for groups in pool.values()]
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int) -> DataFrame:
    """The token ids of every document, those of long ones cut into pieces of ``max_tokens``; the first may be shorter.

    ``ids`` are little-endian unsigned 32-bit numbers.  A null or empty text is the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_json)
        for part, texts in text_slices(batches):
            ids, sizes = tokens.encode(texts.to_pylist(), end_id)
            pieces = -(-sizes // max_tokens)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (sizes - (pieces - 1) * max_tokens)[owner]
            start = np.where(number > 0, first + (number - 1) * max_tokens, 0)
            length = np.where(number > 0, max_tokens, first)
            bounds = np.append(0, np.cumsum(length)) * 4
            raw = memoryview(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array([bytes(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    sized = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return sized.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (doc_id, piece, length, and any other columns).

    Pieces are dealt evenly to tasks of about ``PIECES_PER_TASK``, each of which leaves a few
    unfilled sequences at most.  Pieces lie in a sequence without gaps, from offset 0.
    """
    shards = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * shards + rows["shard"], offset=offset).drop(columns="shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(pack, schema + "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: Capacity) -> tuple[DataFrame, DataFrame]:
    """Tokenize and pack ``docs`` (doc_id, text): the tokenized pieces, and the place of each.

    The ids stay in the stored table of pieces; only their lengths and checksums move between tasks.
    ``training_sequences`` puts both together.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_json, end_id, capacity.tokens), "token-pieces")
    places = pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
    return pieces, places


def training_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """One row per sequence: its ids in order as little-endian unsigned 32-bit numbers, and its documents."""
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ids = pieces.withColumn("ids_crc32", F.crc32("ids")).dropDuplicates(keys)
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = places.alias("a").join(ids.alias("b"), same).select("a.sequence_id", "a.offset", "a.doc_id", "b.ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (joined.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"),
                    F.expr("aggregate(parts.ids, cast('' as binary), (a, x) -> concat(a, x))").alias("ids")))

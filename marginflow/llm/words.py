"""Words of whole texts as Arrow arrays, and keys that blocks of text share, settled in shards."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: The ASCII bytes \x20 and \x09-\x0D.
SPACES = b" \t\n\v\f\r"
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array, spaces: bytes = SPACES, breaks: bytes = b"") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts with A-Z lower-cased, each word's text number, and its piece number.

    ``spaces`` part words, ``breaks`` part pieces as well; no piece crosses texts.
    """
    data, bounds = text_bytes(texts)
    kind = np.zeros(256, np.uint8)
    kind[list(spaces)], kind[list(breaks)] = 1, 2
    kinds, first = kind[data], np.zeros(len(data) + 1, bool)
    first[bounds] = True
    inside = kinds == 0
    begin = inside & first[:-1]
    begin[1:] |= inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(begin)
    letters = LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(bounds, starts, side="right") - 1, np.cumsum(first[:-1] | (kinds == 2))[starts]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Integers spread evenly over 64 bits."""
    keys = keys.astype(np.uint64) * MIX
    return (keys ^ keys >> np.uint64(32)) * MIX


def dealt(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts keys shard by shard, the shards that have keys, and where each begins and the last ends."""
    shard = ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    numbers, starts = np.unique(shard[order], return_index=True)
    return order, numbers, np.append(starts, len(order)).astype(np.int32)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """An Arrow list per range between neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def blobs(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of the rows of ``values`` between neighbouring bounds: Spark copies them whole, unlike lists."""
    width = values.itemsize * math.prod(values.shape[1:])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(np.asarray(bounds, np.int32) * np.int32(width)),
                                                                pa.py_buffer(np.ascontiguousarray(values))])


def unblobbed(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of all blobs of a column, one after another."""
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(b.as_buffer(), kind) for b in column]])


def in_order(answers: Iterable[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Answers of a block's shards, in ascending order of shards, put back in the order of the block's keys."""
    found = np.concatenate([np.zeros(0, np.int64), *answers])
    out = np.empty_like(found)
    out[order] = found
    return out


def with_answers(blocks: DataFrame, answers: DataFrame, *columns: str) -> DataFrame:
    """Blocks with what the shards answered them in ``answers``; null for blocks that asked nothing."""
    found = answers.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", *columns))).alias("answers"))
    return blocks.join(found.hint("shuffle_hash"), "block", "left")

"""SimHash near-duplicates by a binary trie joined with itself.

Fingerprints form a binary trie.  Pairs of its nodes are walked together from
the top; a pair is dropped as soon as its paths differ in more bits than allowed,
so only near fingerprints ever meet.  Tasks take pairs of subtrees, keep one link
per fingerprint and group instead of all pairs, and connected groups are then
closed over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.texts import stored, text_slices

BITS = 64
#: Fingerprints below one subtree at most, two of which a task joins.
SUBTREE = 1 << 17
#: Bits by which pairs with a larger subtree are split further.
SPLIT_BITS = 4
#: Node pairs that are walked at once.
WALK = 1 << 18


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 with seed 42 of every run of ``words`` words; of all words if there are fewer."""
    parts = text.lower().split()
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[words - 1:].tolist() or ends[-1:].tolist()
    return [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops, strict=False)]


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the 64-bit fingerprint of every row: the bits set in over half of its shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, limit=1 << 20):
            hashes = [shingle_hashes(t, words) if t.strip() else [] for t in texts.cast(pa.binary()).to_pylist()]
            sizes = np.array([len(h) for h in hashes])
            some = np.flatnonzero(sizes)
            out = np.zeros(len(sizes), np.uint64)
            if len(some):
                flat = np.fromiter((h for own in hashes for h in own), np.uint64, int(sizes.sum()))
                starts = (np.cumsum(sizes) - sizes)[some]
                for bit in range(BITS):
                    ones = np.add.reduceat((flat >> np.uint64(bit) & np.uint64(1)).astype(np.int64), starts)
                    out[some] |= (2 * ones > sizes[some]).astype(np.uint64) << np.uint64(bit)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


class Groups:
    """Connected groups of the numbers below ``n``, as the smallest member of each."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                above = self.root[self.root]
                if (above == self.root).all():
                    break
                self.root = above


def near_groups(values: np.ndarray, left: int, depth: int, distance: int) -> np.ndarray:
    """Join the subtree of the first ``left`` values with that of the rest, or with itself if there is no rest.

    Both parts are sorted, distinct and agree in their first ``depth`` bits each.  Returns each value's group.
    """
    n, groups = len(values), Groups(len(values))
    ones: dict[int, np.ndarray] = {}

    def middle(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
        """Where the next bit of a node's values turns to one."""
        if level not in ones:
            ones[level] = np.append(0, np.cumsum(values >> np.uint64(BITS - 1 - level) & np.uint64(1), dtype=np.int32))
        return high - (ones[level][high] - ones[level][low])

    whole = left == n
    used = 0 if whole else int(np.bitwise_count((values[0] ^ values[-1]) >> np.uint64(BITS - depth))) if depth else 0
    start = [0, left, 0, left, 0] if whole else [0, left, left, n, used]
    stack = [(depth, np.array([start], np.int64))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > WALK:
            stack += [(level, pairs[i:i + WALK]) for i in range(0, len(pairs), WALK)]
            continue
        a, a_end, b, b_end, errors = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= distance
            groups.link(x[near], y[near])
            a, a_end, b, b_end, errors = pairs[~single].T
        if not len(a) or level == BITS:
            continue
        a_mid, b_mid = middle(a, a_end, level), middle(b, b_end, level)
        own = a == b
        below = [(a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1)]
        crossed = np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~own]   # a node with itself crosses once
        pairs = np.hstack([*map(np.stack, below), crossed]).T
        alive = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= distance)
        stack.append((level + 1, pairs[alive]))
    return groups.root


def subtree_pairs(distinct: DataFrame, distance: int, subtree: int = SUBTREE) -> DataFrame:
    """Deal out fingerprints to the pairs of subtrees in which near ones meet, named by ``depth``, ``low`` and ``high``.

    Where many fingerprints share their leading bits, pairs are split by further bits until no side exceeds ``subtree``.
    """
    def masks(bits: int) -> Column:
        found = [sum(1 << bit for bit in own) for k in range(min(distance, bits) + 1) for own in combinations(range(bits), k)]
        return F.explode(F.array(*[F.lit(m).cast("long") for m in found]))

    depth = min(16, max(4, math.ceil(math.log2(max(distinct.count(), 1) / subtree))))
    node = F.shiftrightunsigned("fingerprint", BITS - depth)
    pairs = (distinct.select("fingerprint", "member", node.alias("node"), masks(depth).alias("mask"))
             .withColumn("other", F.col("node").bitwiseXOR(F.col("mask"))))
    done = []
    while True:
        pairs = pairs.select("fingerprint", "member", F.lit(depth).alias("depth"), F.least("node", "other").alias("low"),
                             F.greatest("node", "other").alias("high"))
        sizes = distinct.groupBy(F.shiftrightunsigned("fingerprint", BITS - depth).alias("node")).count()
        crowded = stored(sizes.where(F.col("count") > subtree).select("node"), "crowded-subtrees")
        if crowded.isEmpty():
            return reduce(DataFrame.union, done, pairs)
        for side in ("low", "high"):
            pairs = pairs.join(F.broadcast(crowded.select(F.col("node").alias(side), F.lit(True).alias(f"{side}_crowded"))), side, "left")
        split = F.coalesce("low_crowded", "high_crowded", F.lit(False))
        done.append(pairs.where(~split).select("fingerprint", "member", "depth", "low", "high"))
        apart = F.col("low").bitwiseXOR(F.col("high"))
        depth += SPLIT_BITS
        node = F.shiftrightunsigned("fingerprint", BITS - depth)
        pairs = (pairs.where(split).select("fingerprint", "member", node.alias("node"), apart.alias("apart"), masks(SPLIT_BITS).alias("mask"))
                 .where(F.bit_count("apart") + F.bit_count("mask") <= distance)
                 .withColumn("other", F.col("node").bitwiseXOR(F.shiftleft("apart", SPLIT_BITS)).bitwiseXOR(F.col("mask"))))


def near_links(distinct: DataFrame, distance: int, subtree: int = SUBTREE) -> DataFrame:
    """Links (a, b) between the ``member`` numbers of near fingerprints that connect all groups of them."""
    def join(table: pa.Table) -> pa.Table:
        values, members = table["fingerprint"].to_numpy().view(np.uint64), table["member"].to_numpy()
        order = np.argsort(values)
        values, members, depth = values[order], members[order], table["depth"][0].as_py()
        first = int(np.searchsorted(values >> np.uint64(BITS - depth), table["low"][0].as_py(), side="right"))
        if table["low"][0].as_py() != table["high"][0].as_py() and first in (0, len(values)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        root = near_groups(values, first, depth, distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": members[linked], "b": members[root[linked]]})

    return subtree_pairs(distinct, distance, subtree).groupBy("depth", "low", "high").applyInArrow(join, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest number that each linked number (a, b) reaches, as ``member`` and ``component``.

    Each round hangs the larger neighbours of every number, then the smaller ones, on its smallest neighbour;
    the rounds grow with the logarithm of a group's size.  Each round is stored, so lost executors cost one round.
    """
    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        if larger_only:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = pairs.join(least, "a")
        if larger_only:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a <> b")

    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            return pairs.toDF("member", "component")
        state = now
        pairs = stored(hang(hang(pairs, True).distinct(), False).distinct(), "links")


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id reachable over near fingerprints) of every row.

    Words are what ASCII white space parts, A-Z lowered.  Texts without words, null ones too, have fingerprint 0 and
    are linked like others.  Repeated rows are kept.  Rows without doc_id link nothing and have no component.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("member")), "distinct-fingerprints")
    groups = connected(near_links(distinct, distance))
    named = distinct.join(groups, "member", "left").select("fingerprint", F.coalesce("component", "member").alias("component_id"))
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))

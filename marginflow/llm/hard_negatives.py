"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, taken for several candidates at once: their components, made
non-negative by a bias, lie in separate fields of one wide number, which an anchor's component multiplies
once.  The sum over the components holds the score of each candidate in its field.  The wide numbers are the
53-bit integers that a double holds exactly, so the products are one matrix multiplication.

Anchors and candidates are dealt to the cells of a grid, whose sides grow with the tables, so no task holds
more than ``ANCHOR_ROWS`` anchors and ``CANDIDATE_ROWS`` candidates.  Each cell reports its best few rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.texts import stored

ANCHOR_ROWS = 1 << 16
CANDIDATE_ROWS = 1 << 17
#: Scores that a task holds at once.
SCORES = 1 << 21
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices; ValueError if one might not fit a double exactly."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    a, c = anchors - low_a, candidates - low_c
    width = a.shape[1]
    bits = max(1, (width * int(a.max()) * int(c.max())).bit_length())
    if bits > EXACT_BITS:
        raise ValueError(f"inner products of up to {bits} bits are not exact")
    fields = EXACT_BITS // bits
    filled = np.zeros((-len(c) % fields, width), np.int64)
    places = np.left_shift(1, bits * np.arange(fields))
    wide = (np.vstack([c, filled]).reshape(-1, fields, width) * places[:, None]).sum(axis=1)
    sums = (a.astype(float) @ wide.astype(float).T).astype(np.int64)
    apart = (sums[:, :, None] >> (bits * np.arange(fields)) & ((1 << bits) - 1)).reshape(len(a), -1)[:, :len(c)]
    return apart + low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1) + width * low_a * low_c


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    values = vectors.combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def blocks(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The scores of a cell, a few anchors at a time: the first anchor's number, and anchors by candidates."""
    sizes = [t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (rows, anchors)]
    candidates, own = (matrix(t["vector"], int(max(sizes))) for t in (rows, anchors))
    step = max(1, SCORES // len(candidates))
    for start in range(0, len(own), step):
        yield start, packed_products(own[start:start + step], candidates)


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def first_of_each(group: np.ndarray, count: int) -> np.ndarray:
    """Which of the grouped, ordered entries are among the first ``count`` of their group."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < count


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` rows of other labels.

    ``rows`` has vec_id and label (long) and vector (array of long); other columns are ignored.  ``anchor`` says which
    rows are anchors.  Positives are the highest-scoring other rows of the anchor's label.  Negatives score at most as
    high as the positive, and at least ``least_percent`` of it; a positive that scores below zero has none.  Ties go to
    the smaller vec_id.  Rows with a null in vec_id, label, vector or its components take no part, missing components
    count as zero, and of rows that share a vec_id the smallest (label, vector) stands for all.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    marked = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                         anchor.alias("anchor")).where(whole & (F.size("vector") > 0))
    data = stored(marked.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    sizes = data.agg(F.count(F.lit(1)), F.count(F.when(F.col("anchor"), 1))).first()
    across = max(-(-sizes[0] // CANDIDATE_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    down = max(1, -(-sizes[1] // ANCHOR_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = data.withColumn("across", place(across)).withColumn("down", every(down)).groupBy("across", "down")
    # columns of their own, as cogrouping wants them
    chosen = (data.where("anchor").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector")])
              .withColumn("down", place(down)).withColumn("across", every(across)))

    def best_positives(found: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        for label in np.intersect1d(column(found, "label"), column(anchors, "label")) if len(found) and len(anchors) else ():
            same = found.filter(column(found, "label") == label).sort_by("vec_id")
            own = anchors.filter(column(anchors, "label") == label)
            ids, own_ids = column(same, "vec_id"), column(own, "vec_id")
            for start, scores in blocks(same, own):
                a, c = np.nonzero(ids != own_ids[start:start + len(scores), None])
                order = np.lexsort((c, -scores[a, c], a))
                order = order[first_of_each(a[order], positives)]
                out.append(np.stack([own_ids[start + a[order]], ids[c[order]], scores[a[order], c[order]]]))
        return pa.table(list(np.hstack(out)), ["anchor_id", "positive_id", "positive_score"])

    def best(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = candidates.cogroup(chosen.groupBy("across", "down")).applyInArrow(
        best_positives, "anchor_id long, positive_id long, positive_score long")
    pairs = stored(best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    goals = (pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores")))

    def best_negatives(found: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        if len(found) and len(anchors):
            found = found.sort_by("vec_id")
            ids, labels, own_ids, own_labels = column(found, "vec_id"), column(found, "label"), column(anchors, "vec_id"), column(anchors, "label")
            goal_of = np.repeat(np.arange(len(anchors)), anchors["scores"].combine_chunks().value_lengths().to_numpy())
            goal_ids, goals = (anchors[n].combine_chunks().flatten().to_numpy() for n in ("ids", "scores"))
            most, least = np.zeros(len(anchors), np.int64), np.full(len(anchors), np.iinfo(np.int64).max)
            np.maximum.at(most, goal_of, goals)
            np.minimum.at(least, goal_of, goals)
            for start, scores in blocks(found, anchors):
                here = slice(start, start + len(scores))
                near = (scores <= most[here, None]) & (100 * scores >= least_percent * least[here, None])
                a, c = np.nonzero(near & (labels != own_labels[here, None]))
                order = np.lexsort((c, -scores[a, c], a))
                a, c = a[order], c[order]
                value = scores[a, c]
                ends = np.searchsorted(a, np.arange(len(scores) + 1))
                for g in np.flatnonzero((goal_of >= start) & (goal_of < start + len(scores))):
                    begin, end = ends[goal_of[g] - start], ends[goal_of[g] - start + 1]
                    first = begin + np.searchsorted(-value[begin:end], -goals[g])
                    taken = np.arange(first, min(first + negatives, end))
                    taken = taken[100 * value[taken] >= least_percent * goals[g]]
                    same = np.ones(len(taken), np.int64)
                    out.append(np.stack([own_ids[goal_of[g]] * same, goal_ids[g] * same, goals[g] * same, ids[c[taken]], value[taken]]))
        return pa.table(list(np.hstack(out)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    hard = candidates.cogroup(chosen.join(goals, "vec_id").groupBy("across", "down")).applyInArrow(
        best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

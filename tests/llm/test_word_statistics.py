"""Hard negatives, phrases and the back-off model against plain versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginflow.llm import hard_negatives, katz, phrases
from marginflow.llm.texts import stored


def plain_hard_negatives(rows, is_anchor):
    out = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, k) for i, k, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)}
    return out


VECTORS = "vec_id long, label long, vector array<long>, anchor string, across int"


def test_hard_negatives_match_a_plain_version(spark):
    rng = random.Random(5)
    common = [rng.randrange(-9, 99) for _ in range(6)]
    rows = [(i, rng.randrange(3), common if i % 3 == 0 else [rng.randrange(-9, 99) for _ in range(6)]) for i in range(300)]
    odd = [(None, 1, common), (900, None, common), (910, 1, None), (920, 1, [1, None]), (0, *rows[0][1:])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], VECTORS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain_hard_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packed_products_are_exact_or_refused():
    rng = np.random.default_rng(1)
    for size in (1, 3, 200, 1 << 22):
        a, c = rng.integers(-size, size, (5, 8)), rng.integers(-size, size, (7, 8))
        assert np.array_equal(hard_negatives.packed_products(a, c), a @ c.T)
    with pytest.raises(ValueError):
        hard_negatives.packed_products(np.array([[0, 1 << 40]]), np.array([[0, 1 << 40]]))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_phrases(docs, least, keep):
    out = []
    for lang in {d[0] or "und" for d in docs}:
        f, n = Counter(), 0
        for own, text in docs:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(best)[:keep], 1)]
    return out


def made_up_texts(seed, count):
    rng = random.Random(seed)
    words = ["the", "Of", "a", "über", "x|y", "new", "york", "\x00", "ça"]
    end = [" ", " ", "  ", "\t", ", ", ".\n", " new york ", " NEW york times "]
    return ["".join(rng.choice(words) + rng.choice(end) for _ in range(rng.randrange(40))) for _ in range(count)]


def test_phrases_match_a_plain_version(spark):
    docs = [(lang, text) for lang in ("en", "de", None) for text in [*made_up_texts(lang or "", 60), None, "", "the " * 500]]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, row int, block int").repartition(3)
    expected = plain_phrases(docs, 5, 40)
    assert len(expected) > 60
    assert sorted(map(tuple, phrases.mine_phrases(table, least=5, keep=40).collect())) == sorted(expected)
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_large_rows_are_held_one_at_a_time(spark):
    [file] = stored(spark.range(0, 5, 1, 1), "numbers", large_rows=True).inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups == 5


def test_pairs_in_tiles_and_outside_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    sequence = np.minimum(rng.geometric(0.01, 200_000), 5000) * 7 - 8
    monkeypatch.setattr(phrases, "TILE", 32)
    monkeypatch.setattr(phrases, "DENSE", 64)
    at, which, keys, counts = phrases.count_pairs(sequence)
    pairs = [(a, b) for a, b in zip(sequence[:-1].tolist(), sequence[1:].tolist()) if a >= 0 and b >= 0]
    assert [(k >> 32, k & 0xFFFFFFFF) for k in keys[which].tolist()] == pairs
    assert {(k >> 32, k & 0xFFFFFFFF): n for k, n in zip(keys.tolist(), counts.tolist())} == Counter(pairs)


class PlainKatz:
    """The model with dictionaries of words; ``None`` stands for all unknown words and ``''`` for a text's edge."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order + 1)]
        for words in texts:
            words = [""] * (order - 1) + words + [""]
            for end in range(order - 1, len(words)):
                for size in range(1, order + 1):
                    self.counts[size][tuple(words[end - size + 1:end + 1])] += 1
        spread = [np.bincount(list(c.values()) or [0], minlength=9).astype(float) for c in self.counts]
        self.kept = [katz.discounts(n) for n in spread]
        self.words = {k[0] for k in self.counts[1]}

    def share(self, history, word):
        size = len(history) + 1
        followers = {k[-1]: c for k, c in self.counts[size].items() if k[:-1] == history}
        if size > 1 and not followers:
            return self.share(history[1:], word)
        keep = {w: katz.discounted(np.array([c]), self.kept[size])[0] for w, c in followers.items()}
        total, lost = sum(followers.values()), sum(followers.values()) - sum(keep.values())
        if not lost > 1e-12:
            total, lost = total + 1, 1
        if word in followers:
            return keep[word] / total
        return lost / total * (self.share(history[1:], word) / (1 - sum(self.share(history[1:], w) for w in followers)) if size > 1 else 1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_back_off_model_matches_a_plain_version_and_sums_to_one(spark, order):
    texts = [*made_up_texts(3, 50), None, "", "the " * 90, "Never seen before", "the of"]
    rows = [(i, t, i % 7 != 2, 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, own boolean, trains int").repartition(3)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    model = PlainKatz([t for t, r in zip(tokens, rows) if r[2]], order)
    histories = {tuple(([""] * order + t)[-order + 1:]) if order > 1 else () for t in tokens[:12]}
    for history in histories:
        assert math.isclose(sum(model.share(history, w) for w in [*model.words, None]), 1, rel_tol=1e-9)
    found = {r.doc_id: r for r in katz.score_texts(table, F.col("own"), order).collect()}
    n, v = sum(model.counts[1].values()), len(model.words)
    for i, words in enumerate(tokens):
        padded = [""] * (order - 1) + [w if w in model.words else None for w in words] + [""]
        score = sum(math.log10(model.share(tuple(padded[j - order + 1:j]), padded[j])) for j in range(order - 1, len(padded)))
        assert (found[i].n_tokens, found[i].train_tokens, found[i].trained) == (len(words) + 1, n, i % 7 != 2)
        assert found[i].n_known == sum(w in model.words for w in [*words, ""])
        assert math.isclose(found[i].score, score, rel_tol=1e-9)
        assert math.isclose(found[i].base_score, sum(math.log10((model.counts[1][w,] + 1) / (n + v + 1)) for w in [*words, ""]), rel_tol=1e-9)


def test_back_off_model_without_training_texts_or_rows(spark):
    table = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.score) for r in katz.score_texts(table, F.lit(None).cast("boolean")).collect()} == {(1, 3, 0.0), (None, 1, 0.0)}
    assert katz.score_texts(table.limit(0), F.lit(True)).count() == 0

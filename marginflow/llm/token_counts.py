"""Token counts of whole texts by rank-synchronous byte-pair merging.

All pre-tokens of a batch lie side by side in one array of symbols.  In each
round every pre-token finds its own lowest-ranked neighbouring pair and all
pre-tokens merge theirs at once; those without a known pair are finished and
leave the array.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginflow.llm.pieces import MAX_PIECES, Pieces, byte_letters, drops_spaces, plain_piece
from marginflow.llm.texts import text_slices

NO_PAIR = np.iinfo(np.int32).max


class MergeRanks:
    """The merge list of a tokenizer file as arrays: ranks of symbol pairs and the symbols they make."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        first, second, made = (np.array([vocab[x] for x in col], np.int64)
                               for col in (*zip(*merges, strict=True), [a + b for a, b in merges]))
        if len(np.unique(made)) < len(made):
            raise ValueError("merge lists that make one symbol in two ways need an order within a round")
        self.size = len(vocab)
        key = first * self.size + second
        self.bits = int(np.ceil(np.log2(len(key)))) + 3
        self.made = made
        self._hash(key)
        self.letters = np.full(512, -1, np.int64)
        for letter in byte_letters():
            self.letters[letter] = vocab[chr(letter)]

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _hash(self, key: np.ndarray) -> None:
        """Lay the pairs out in an open-addressed table; ``probes`` is the longest way to one."""
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_PAIR, np.int32)
        left, self.probes = np.arange(len(key)), 0
        while len(left):
            slot = (self._slot(key[left]) + self.probes) & ((1 << self.bits) - 1)
            free = np.flatnonzero(self.keys[slot] < 0)
            _, once = np.unique(slot[free], return_index=True)
            put = free[once]
            self.keys[slot[put]], self.ranks[slot[put]] = key[left[put]], left[put]
            left, self.probes = np.delete(left, put), self.probes + 1

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_PAIR`` for those that never merge."""
        key = first * self.size + second
        slot = self._slot(key)
        out = np.where(self.keys[slot] == key, self.ranks[slot], NO_PAIR)
        left = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] >= 0))
        for step in range(1, self.probes):
            if not len(left):
                break
            at = (slot[left] + step) & ((1 << self.bits) - 1)
            hit = self.keys[at] == key[left]
            out[left[hit]] = self.ranks[at[hit]]
            left = left[~hit & (self.keys[at] >= 0)]
        return out

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of symbols left of each sequence once no pair in it can merge."""
        left = lengths.copy()
        alive = np.flatnonzero(lengths > 1)
        symbols = symbols[np.repeat(lengths > 1, lengths)]
        sizes = lengths[alive]
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(sizes) - 1] = True
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        inner = np.flatnonzero(~last)
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(alive):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_PAIR
            if done.any():
                left[alive[done]] = sizes[done]
                keep = np.repeat(~done, sizes)
                symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
                alive, sizes, lowest = alive[~done], sizes[~done], lowest[~done]
                if not len(alive):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # in a run of one repeated symbol, pairs overlap and every second one merges
            begins = np.diff(hits, prepend=-2) != 1
            if not begins.all():
                run = np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.made[ranks[hits]]
            last[hits] = last[hits + 1]
            owner = np.searchsorted(np.cumsum(sizes), hits, side="right")
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))  # where the merged symbols stand after the removal
            symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            ranks[at[last[at]]] = NO_PAIR
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return left


class TokenCounter:
    """Counts tokens of texts; pieces seen before keep their count."""

    def __init__(self, spec: str) -> None:
        config = json.loads(spec)
        if drops_spaces(spec) is not False or config["normalizer"] or config["model"]["type"] != "BPE":
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        self.ranks = MergeRanks(config["model"])
        self.split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        letters = byte_letters()
        self.spelled = {c: "".join(chr(letters[b]) for b in chr(c).encode()) for c in (ord(" "), *range(0xC0, 0x100))}
        self.clear()

    def clear(self) -> None:
        self.pieces, self.counts, self.loose = Pieces(), np.zeros(0, np.int64), np.zeros(0, bool)

    def merged(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text: its special strings, and what is left of the pre-tokens between them."""
        words, owner, out = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if plain := plain_piece(text):
                parts = [p.translate(self.spelled) for p in plain.groups() if p]
                words += parts
                owner += [i] * len(parts)
                continue
            parts = self.special.split(text)
            out[i] = len(parts) - 1
            for part in parts:
                found = self.split(part)
                words += [w for w, _ in found]
                owner += [i] * len(found)
        if words:
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            left = self.ranks.merge(self.ranks.letters[letters], np.fromiter(map(len, words), np.int64, len(words)))
            out += np.bincount(owner, weights=left, minlength=len(texts)).astype(np.int64)
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self.pieces) > MAX_PIECES:
            self.clear()
        numbers, per_text = self.pieces.numbers(texts)
        fresh, loose = self.pieces.take_fresh(spaces_dropped=False)
        self.counts = np.append(self.counts, self.merged(fresh))
        self.loose = np.append(self.loose, loose)
        at = np.cumsum(per_text) - per_text
        out = np.add.reduceat(self.counts[numbers], at)
        again = np.flatnonzero(np.logical_or.reduceat(self.loose[numbers], at))
        out[again] = self.merged([texts[i] for i in again])
        return out


@lru_cache(maxsize=2)
def counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_json: str, max_tokens: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether those exceed ``max_tokens``.

    A null or empty text has no bytes and no tokens; repeated rows are counted each; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_json)
        for part, texts in text_slices(batches):
            n = tokens.count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.binary_length(texts).cast("int64"), pa.array(n), pa.array(n > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    sized = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

"""Tokenizing of whole texts through a cache of their space-separated pieces.

Most words of a corpus are repeats.  A text is cut at its spaces, each distinct
piece is tokenized once, and the tokens of the text are gathered from those of
its pieces.  This gives the tokenizer's own result because a single space
between two other characters always begins a new pre-token; a text with any
other kind of space run is tokenized whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from marginflow.llm.texts import ragged

#: Distinct pieces that a Python worker keeps before it starts anew; bounds its memory.
MAX_PIECES = 800_000

#: The letters of Latin-1, which every Unicode version classes alike.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word with marks after it: every split pattern in use makes it one pre-token of letters and one of marks.
plain_piece = re.compile(f"( ?[{LATIN}]+)([.,;:!?]*)").fullmatch


def read_tokenizer(path: str) -> str:
    """The JSON of a tokenizer file, which tasks get instead of a path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def drops_spaces(spec: str) -> bool | None:
    """Whether the tokenizer removes white space; None if it may not be cut at spaces at all."""
    step = json.loads(spec).get("pre_tokenizer") or {}
    if step.get("type") == "ByteLevel" and step.get("use_regex") and not step.get("add_prefix_space"):
        return False
    first = (step.get("pretokenizers") or [{}])[0]
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") \
            and " " not in first["pattern"].get("Regex", " "):
        return True
    return None


def byte_letters() -> list[int]:
    """The code point that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [b if b in printable else next(others) for b in range(256)]


class Pieces(dict):
    """Numbers distinct pieces; ``fresh`` holds those that have no tokens yet.

    A key is the piece without the space before it; the first piece of a text,
    which has none, is told apart by a space in front.
    """

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.fresh.append(piece)
        return number

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all texts, and how many pieces each text has."""
        cut = [(" " + text).split(" ") for text in texts]
        for pieces in cut:
            del pieces[0]
            pieces[0] = " " + pieces[0]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        flat = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        return flat, counts

    def take_fresh(self, spaces_dropped: bool) -> tuple[list[str], np.ndarray]:
        """The new pieces as they stand in texts, and which of them may not be tokenized alone."""
        loose = np.fromiter((not spaces_dropped and (not p or p[0].isspace() and p[0] != " ") for p in self.fresh),
                            bool, len(self.fresh))
        real = [p[1:] if p[:1] == " " else " " + p for p in self.fresh]
        self.fresh = []
        return real, loose


class TokenEncoder:
    """Token ids of whole texts, equal to those that the tokenizers library gives for each text."""

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaces_dropped = drops_spaces(spec)
        letters = byte_letters()
        self.spelled = {c: "".join(chr(letters[b]) for b in chr(c).encode()) for c in (ord(" "), *range(0xC0, 0x100))}
        self.clear()

    def clear(self) -> None:
        self.pieces = Pieces()
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.loose = np.zeros(0, bool)

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        found = []
        for i in range(0, len(texts), 1000):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False)]
        return found

    def piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; plain words go straight to the tokenizer's model, without its pattern matching."""
        tokenize, found, rest = self.tokenizer.model.tokenize, [], []
        for i, piece in enumerate(pieces):
            if plain := plain_piece(piece):
                word, marks = plain.groups()
                if self.spaces_dropped:
                    word = word.lstrip(" ").lower()
                ids = [t.id for t in tokenize(word.translate(self.spelled))]
                found.append(ids + [t.id for t in tokenize(marks)] if marks else ids)
            else:
                found.append([])
                rest.append(i)
        for i, ids in zip(rest, self.library_ids([pieces[i] for i in rest]), strict=True):
            found[i] = ids
        return found

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, ``end_id`` after each text, and the number of ids of each."""
        if self.spaces_dropped is None:
            whole = [np.array([*ids, end_id], np.uint32) for ids in self.library_ids(texts)]
            return np.concatenate([np.zeros(0, np.uint32), *whole]), np.array([len(x) for x in whole], np.int64)
        if len(self.pieces) > MAX_PIECES:
            self.clear()
        numbers, counts = self.pieces.numbers(texts)
        fresh, loose = self.pieces.take_fresh(self.spaces_dropped)
        if fresh:
            found = self.piece_ids(fresh)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
            self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
            self.loose = np.append(self.loose, loose)
        ids = self.ids[ragged(self.starts[numbers], self.lengths[numbers])]
        at = np.cumsum(counts) - counts
        sizes = np.add.reduceat(self.lengths[numbers], at) if len(at) else counts
        ids = np.insert(ids, np.cumsum(sizes), end_id)
        sizes = sizes + 1
        again = np.flatnonzero(np.logical_or.reduceat(self.loose[numbers], at)) if len(at) else at
        if len(again):
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i, whole in zip(again, self.library_ids([texts[i] for i in again]), strict=True):
                parts[i] = np.array([*whole, end_id], np.uint32)
                sizes[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, sizes


@lru_cache(maxsize=2)
def encoder(spec: str) -> TokenEncoder:
    """The encoder of this Python worker, whose cache outlives a task."""
    return TokenEncoder(spec)

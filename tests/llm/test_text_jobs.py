"""The text jobs against brute-force versions over a small table with odd rows."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations, groupby

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from marginflow.llm import queries as jobs

#: Besides what the jobs read, columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, host string, spans int"
ITEM = "the quick brown fox jumps over the lazy dog while twelve grey geese look on"


def made_up_texts() -> list[str | None]:
    """Made up for the tests: random words, copies, near copies, shared passages, empty, odd and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    some = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    edited = some[3].split()
    edited[5] = "edited"
    return [*some, None, None, "", " \t\n", "one", "Zwei \u00c4pfel", some[0], some[0], some[1] + " more", " ".join(edited),
            some[4] + "\n" + passage, passage + some[5], "x" * 300, "x" * 120, "\U0001f600 \u4f60\u597d" * 40, "a line\n\na line\nb\na line",
            f"Before it, {ITEM.upper()} and after.", ITEM[10:], "short item here", "mark <|endoftext|> inside </s> text #*$",
            " ".join(rng.choices(words, k=5000)), "same three words " * 40]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    table = [(i * 3 % 101, t, "en", f"site{i % 3}.example", len(t or ""), "f", "h", 1) for i, t in enumerate(texts)]
    return [*table, table[7]]   # one row twice


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [("b2", ITEM), ("a1", "Short item, here"), ("c3", None), ("d4", ""), ("a1", ITEM)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def found(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_token_counts(spark, data_dir, rows):
    library = tokenizer("byte_bpe_50k.json")
    expected = []
    for row in rows:
        n = len(library.encode(row[1] or "", add_special_tokens=False).ids)
        expected.append((row[0], len((row[1] or "").encode()), n, n > 512))
    assert found(jobs.document_token_counts(spark, data_dir), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected)


def test_token_files_give_all_ids_back_in_order(spark, data_dir, rows):
    library = tokenizer("word_bpe_49k.json")
    start, expected = 0, []
    for row in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(row[1] or "", add_special_tokens=False).ids, 1]
        expected.append((row[0], start, len(ids), crc(ids)))
        start += len(ids)
    assert found(jobs.token_file_contents(spark, data_dir), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(expected)


def test_packing_places_every_piece_once_without_gaps(spark, data_dir, rows):
    library = tokenizer("byte_bpe_50k.json")
    ids = [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows]
    places = jobs.packed_documents(spark, data_dir).collect()
    assert sum(p.length for p in places) == sum(len(x) for _, x in ids)
    by_id = dict(ids)
    for p in places:
        assert crc(by_id[p.doc_id][p.start:p.start + p.length]) == p.ids_crc32
        assert p.length == 1024 or p.piece == 0
    assert sum(p.piece == 0 for p in places) == len(rows)
    sequences = 0
    for _, group in groupby(sorted(places, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= 1024
        sequences += 1
    assert sequences <= sum(p.length for p in places) / 1024 * 1.1 + 1


def test_benchmark_overlap(spark, data_dir, rows):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {}
    for item, text in [("b2", ITEM), ("a1", "Short item, here"), ("a1", ITEM)]:
        own = words(text)
        for i in range(max(1, len(own) - 9)):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = []
    for row in rows:
        own, hit, items = words(row[1]), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((row[0], len(own), len(hit), len(items), digest, bool(hit)))
    assert sum(e[-1] for e in expected) >= 3
    assert found(jobs.benchmark_overlap(spark, data_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                 "contaminated") == sorted(expected)


def test_repeated_strings(spark, data_dir, rows):
    first = {}
    for row in rows:
        data = (row[1] or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(row[0], first.get(data[i:i + 50], row[0]))
    expected = []
    for row in rows:
        data = (row[1] or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < row[0]:
                gone[i + 1:i + 51] = True
        kept = bytes(b for b, g in zip(data, gone[1:-1], strict=True) if not g)
        expected.append((row[0], len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert sum(e[2] > 0 for e in expected) >= 5
    assert found(jobs.document_repeats(spark, data_dir), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected)


def test_near_duplicates(spark, data_dir, rows):
    def fingerprint(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(r[0], fingerprint(r[1])) for r in rows]
    component = {doc: doc for doc, _ in prints}
    links = [(a, b) for (a, x), (b, y) in combinations(prints, 2) if (x ^ y).bit_count() <= 3]
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    expected = sorted((doc, f"{x:016x}", component[doc]) for doc, x in prints)
    assert found(jobs.near_duplicate_documents(spark, data_dir), "doc_id", "fingerprint", "component_id") == expected


def test_quality_measures(spark, data_dir, rows):
    expected = []
    for row in rows:
        text = row[1] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(own) < 1000 else set()
        if len(own) >= 1000:
            places = {}
            for i, w in enumerate(windows):
                places.setdefault(w, []).append(i)
            repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        expected.append((row[0], len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         len(repeated), failed))
    result = jobs.document_quality(spark, data_dir)
    assert found(result, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected)
    assert result.where("base_failed and kept").count() == 0
    assert result.where("kept").count() > 0


@pytest.mark.parametrize("job", [jobs.document_token_counts, jobs.token_file_contents, jobs.packed_documents, jobs.benchmark_overlap,
                                 jobs.document_repeats, jobs.near_duplicate_documents, jobs.document_quality, jobs.document_languages])
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0

"""The queries over whole tables, against plain versions of what they return, on tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from tallyloom.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def made_up_documents() -> dict[int, str | None]:
    """Random prose with copies, shared passages, made-up credentials, long words, odd and missing texts."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(90)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(30), prose(200)
    texts = [prose(rng.randint(1, 90)) for _ in range(30)]
    texts += [f"{prose(9)}\n{shared}\n{prose(rng.randint(0, 40))}" for _ in range(8)]
    texts += [base, base, f"{base} end", base.upper(), "long " * 9000, "tiny", "", None, None, " \t\n", "# $ |\n# $ |\n"]
    texts += ["password = 'hunter2222' api_key:short", f"AKIA{'Q7' * 9} {'0af9' * 7}\ntoken=ab", "Toxic 😀 secret:abcdef"]
    return {3 * i + 1: text for i, text in enumerate(texts)}


ITEMS = [("q1", "the shared item one two three four five six seven eight nine ten"), ("q2", None), ("q3", "tiny"), ("q4", "?"), ("q5", "Tiny")]


@pytest.fixture(scope="module")
def docs():
    texts = made_up_documents()
    texts[2] = f"Before. {ITEMS[0][1].upper()} after, tiny."
    return texts


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, ["en", "fr", None][i % 3], f"s{i % 2}", len(text or "")) for i, text in docs.items()]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    save(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save(ITEMS, "item_id string, text string", "benchmark")
    save([(i, i % 2, int("oxic" in (text or ""))) for i, text in docs.items()], "doc_id long, quality int, toxic int", "labels")
    pages = [(None, "http://a.example/", "no id"), (4, None, None), *[(i, f"http://b.example/{i}", "<p>same page</p>" * 9) for i in (9, 7, 8)]]
    save(pages, "page_id long, url string, html string", "pages")
    return path


def by_id(df, *columns):
    rows = df.collect()
    found = {row.doc_id: tuple(row[name] for name in columns) for row in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicates(spark, folder, docs):
    def fingerprint(text):
        words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints, group = {i: fingerprint(text) for i, text in docs.items()}, {i: i for i in docs}
    for _ in docs:
        group = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 2) for i in docs}
    expected = {i: (f"{prints[i]:016x}", group[i]) for i in docs}
    assert by_id(queries.near_duplicates(spark, folder), "fingerprint", "component_id") == expected


def test_secret_report(spark, folder, docs):
    kinds = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ]
    expected = {}
    for i, text in docs.items():
        spans = sorted((m.start(), rank, f"{name}:{m.start()}:{m.end()}") for rank, (name, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(text or "") if len(m[group]) >= least)
        counts = Counter(rank for _, rank, _ in spans)
        expected[i] = (counts[0], counts[1], counts[2], sha(",".join(told for *_, told in spans)))
    assert by_id(queries.secret_report(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert sum(map(sum, (row[:3] for row in expected.values()))) >= 4


def test_toxicity_scores(spark, folder, docs):
    rows = by_id(queries.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert {i: row[0] for i, row in rows.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows.values())


def test_repeated_strings(spark, folder, docs):
    seen, expected = set(), {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                cut[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, gone in zip(data, cut, strict=True) if not gone)
        expected[i] = (len(data), sum(cut), len(re.findall(b"\1+", bytes(cut))), sha(kept))
    assert by_id(queries.without_repeated_strings(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_repeated_passages(spark, folder, docs):
    seen, expected = set(), {}
    for i in sorted(docs):
        words = SPACED.findall(docs[i] or "")
        windows = [tuple(words[at : at + 13]) for at in range(len(words) - 12)]
        cut = {at + k for at, window in enumerate(windows) if window in seen for k in range(13)}
        seen.update(windows)
        expected[i] = (len(words), len(cut), sha(" ".join(word for at, word in enumerate(words) if at not in cut)))
    assert by_id(queries.without_repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_leaks(spark, folder, docs):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for i, text in docs.items():
        words, hit, items = words_of(text), set(), set()
        for item, own in ((item, words_of(text)) for item, text in ITEMS):
            size = min(10, len(own))
            windows = {tuple(own[at : at + size]) for at in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    items.add(item)
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert by_id(queries.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert expected[2][1:3] == (14, 3)


def test_archived_pages(spark, folder):
    same, digest = "<p>same page</p>" * 9, lambda text: (len(text), sha(text))
    expected = {(None, *digest("no id"), "response", None), (4, *digest(""), "response", None), (7, *digest(same), "response", None)}
    expected |= {(i, *digest(same), "revisit", 7) for i in (8, 9)}
    rows = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == 5


def test_main_texts(spark, folder):
    rows = {(row.page_id, row.url): (row.text, row.n_chars) for row in queries.main_texts(spark, folder).collect()}
    same = "\n".join(["same page"] * 9)
    assert rows == {(None, "http://a.example/"): ("no id", 5), (4, None): ("", 0)} | {(i, f"http://b.example/{i}"): (same, 89) for i in (7, 8, 9)}


def test_quality_report(spark, folder, docs):
    expected = {}
    for i, text in docs.items():
        words = SPACED.findall(text or "")
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        found = Counter(windows)
        repeated = len({at + k for at, window in enumerate(windows) if found[window] > 1 for k in range(5)})
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
                       len(words) < 10 or 100 * repeated > 20 * len(words))
    rows = by_id(queries.quality_report(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: row[:-1] for i, row in rows.items()} == expected
    assert not any(row[-1] and row[-2] for row in rows.values()) and any(row[-1] for row in rows.values())


def test_packed_sequences(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        pieces[row.doc_id].append((row.start, row.length, row.ids_crc32, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == docs.keys()
    for i, text in docs.items():
        ids, end = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for start, length, crc, total in sorted(pieces[i]):
            assert (start, total) == (end, len(ids)) and crc == zlib.crc32(struct.pack(f"<{length}I", *ids[start : start + length]))
            end += length
        assert end == len(ids)
    for parts in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(parts)]]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_stored_tokens(spark, folder, docs):
    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, {}
    for i in sorted(docs):
        ids = [*tokenizer.encode(docs[i] or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert by_id(queries.stored_tokens(spark, folder), "start", "n_tokens", "ids_crc32") == expected

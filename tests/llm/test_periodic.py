"""Periodic runs against a version that compares every word at every distance."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tallyloom.llm import periodic, queries


def runs_of(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(6, 4 * lag):
                found.setdefault((start, end + lag - start), lag)
            start = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def collapsed(words, runs):
    repeats = {i for start, length, lag in runs for i in range(start + lag, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeats)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", " x\ta b a b a b a b\x0by ", "é 😀 " * 5, "a b " * 6, "a b " * 3000]
    for _ in range(300):
        letters, words = "abcdefgh"[: rng.randint(1, 6)], []
        while len(words) < rng.randint(0, 150):
            period = rng.choices(letters, k=rng.randint(1, 9))
            words += rng.choices("abcdefghxyz", k=rng.randint(0, 4)) + (period * rng.randint(1, 9))[: rng.randint(1, 60)]
        texts.append(rng.choice([" ", "\n ", "  "]).join(words))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i // 2 if i < 8 else i, text, "x") for i, text in enumerate(made_up_texts())] + [(None, "a " * 9, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, Runs string").repartition(3)


@pytest.mark.parametrize("chars_at_once", [periodic.CHARS_AT_ONCE, 500])
def test_runs_and_what_is_left(documents, chars_at_once):
    found = periodic.find_periodic_runs(documents, chars_at_once=chars_at_once)
    assert found.columns == [*documents.columns, "periodic"]
    rows = found.collect()
    assert len(rows) == documents.count()
    for row in rows:
        words = (row.text or "").encode().split()
        words = [word.decode() for word in words]
        runs = runs_of(words)
        assert (row.periodic.n_words, [tuple(run) for run in row.periodic.runs]) == (len(words), runs), row.text
        assert row.periodic.collapsed == collapsed(words, runs)


def test_report(documents):
    def expected(row):
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = runs_of(words)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None, None, None))
        exponent = 1000 * longest[1] // longest[2] if runs else None
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (lines, collapsed(words, runs))]
        return row.doc_id, len(runs), *longest, exponent, *digests

    assert Counter(map(tuple, queries.run_report(documents).collect())) == Counter(map(expected, documents.collect()))


def test_no_documents_and_an_existing_column(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert queries.run_report(empty).count() == 0
    again = periodic.find_periodic_runs(periodic.find_periodic_runs(spark.createDataFrame([(1, "a " * 6)], empty.schema)))
    assert [tuple(run) for run in again.first().periodic.runs] == [(0, 6, 1)]

"""Every batch job over whole test tables, against the brute-force model or an exact law."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import model
from tallyloom.plans import batch

FEEDS = ("issue_feed_a", "issue_feed_b")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def feed_rows(folder):
    rows = []
    for name in FEEDS:
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=["topic", "partition", "offset", "key", "value", "timestamp"])
        rows.extend(table.to_pylist())
    return rows


def dump_rows(folder):
    return pq.read_table(os.path.join(folder, "issue_dump.parquet")).to_pylist()


def lineage(row):
    return (row["topic"], row["partition"], row["offset"])


def as_counter(rows, *key):
    return Counter({tuple(r[k] for k in key): r["count"] for r in rows})


def test_dual_count_job(spark, tables):
    expected = model.dual_counts(model.decode(r["value"]) for r in feed_rows(tables))
    got = as_counter(batch.dual_count_job(spark, tables).collect(), "metric", "token")
    assert got == expected


def test_single_metric_jobs_match_dual(spark, tables):
    dual = as_counter(batch.dual_count_job(spark, tables).collect(), "metric", "token")
    words = {("word", r.word): r["count"] for r in batch.word_count_job(spark, tables).collect()}
    names = {("commenter", r.commenter): r["count"] for r in batch.commenter_count_job(spark, tables).collect()}
    assert Counter({**words, **names}) == dual


def test_per_topic_counts_sum_to_totals(spark, tables):
    rows = feed_rows(tables)
    for metric, job, name in (("word", batch.word_counts_per_topic, "word"), ("commenter", batch.commenter_counts_per_topic, "commenter")):
        expected = Counter()
        for r in rows:
            body, names = model.texts_of(model.decode(r["value"]))
            tokens = model.words(body) if metric == "word" else model.names(names)
            for t in tokens:
                expected[(r["topic"], t)] += 1
        got = Counter({(row.topic, row[name]): row["count"] for row in job(spark, tables).collect()})
        assert got == expected


def test_exactly_once_and_without_empty(spark, tables):
    rows = feed_rows(tables)
    distinct = {lineage(r): r for r in rows}
    expected = model.dual_counts(model.decode(r["value"]) for r in distinct.values())
    assert as_counter(batch.dual_counts_exactly_once(spark, tables).collect(), "metric", "token") == expected
    full = model.dual_counts(model.decode(r["value"]) for r in rows)
    without = as_counter(batch.dual_counts_without_empty(spark, tables).collect(), "metric", "token")
    assert without == Counter({k: v for k, v in full.items() if k[1] != ""})


def test_rankings_and_summary(spark, tables):
    full = model.dual_counts(model.decode(r["value"]) for r in feed_rows(tables))
    words = sorted(((t, c) for (m, t), c in full.items() if m == "word"), key=lambda x: (-x[1], x[0].encode("utf-8")))
    got = [(r["rank"], r.word, r["count"]) for r in batch.top_words(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, t, c) for i, (t, c) in enumerate(words[:100])]
    names = sorted(((t, c) for (m, t), c in full.items() if m == "commenter"), key=lambda x: (-x[1], x[0].encode("utf-8")))
    top = batch.top_commenters(spark, tables).collect()
    every = [(r["rank"], r.commenter, r["count"]) for r in sorted(top, key=lambda r: r["rank"]) if r.variant == "all"]
    named = [(r["rank"], r.commenter, r["count"]) for r in sorted(top, key=lambda r: r["rank"]) if r.variant == "named"]
    assert every == [(i + 1, t, c) for i, (t, c) in enumerate(names[:50])]
    assert named == [(i + 1, t, c) for i, (t, c) in enumerate([n for n in names if n[0] != ""][:50])]
    summary = {r.metric: r for r in batch.count_summary(spark, tables).collect()}
    for metric in ("word", "commenter"):
        counts = {t: c for (m, t), c in full.items() if m == metric}
        row = summary[metric]
        assert (row.distinct_tokens, row.occurrences, row.empty_occurrences, row.top_count) == (
            len(counts), sum(counts.values()), counts.get("", 0), max(counts.values()))


def test_texts_and_tokens(spark, tables):
    rows = feed_rows(tables)
    body = Counter()
    names = Counter()
    word_rows = Counter()
    name_rows = Counter()
    for r in rows:
        b, n = model.texts_of(model.decode(r["value"]))
        if b is not None:
            body[(lineage(r), b)] += 1
            for pos, w in enumerate(model.words(b)):
                word_rows[(lineage(r), pos, w)] += 1
        if n is not None:
            names[(lineage(r), n)] += 1
            for pos, c in enumerate(model.names(n)):
                name_rows[(lineage(r), pos, c)] += 1
    assert Counter((lineage(r), r.text) for r in batch.body_text(spark, tables).collect()) == body
    assert Counter((lineage(r), r.text) for r in batch.commenter_text(spark, tables).collect()) == names
    assert Counter((lineage(r), r.pos, r.word) for r in batch.word_tokens_of_messages(spark, tables).collect()) == word_rows
    assert Counter((lineage(r), r.pos, r.commenter) for r in batch.commenter_tokens_of_messages(spark, tables).collect()) == name_rows


def test_items_and_filters(spark, tables):
    rows = feed_rows(tables)
    items = Counter()
    bodies = Counter()
    records = Counter()
    for r in rows:
        text = model.decode(r["value"])
        found = model.message_items(text)
        for item in found:
            items[(lineage(r), *item)] += 1
        text_fields = sum((b is not None) + (c is not None) for _, _, b, c, _ in found)
        if text_fields:
            bodies[(lineage(r), len(found), text_fields)] += 1
        ok, value = model.parse(text)
        if ok and model.records_of(value) is not None:
            records[(lineage(r), len(found), sum(n is not None for *_, n in found))] += 1
    got_items = Counter(
        (lineage(r), r.group_pos, r.item_pos, r.body, r.comment_body, r.commenter) for r in batch.message_items(spark, tables).collect()
    )
    assert got_items == items
    assert Counter((lineage(r), r.item_count, r.text_fields) for r in batch.body_messages(spark, tables).collect()) == bodies
    assert Counter((lineage(r), r.item_count, r.commenter_fields) for r in batch.record_messages(spark, tables).collect()) == records


def test_rejects_and_diagnostics(spark, tables):
    rows = feed_rows(tables)
    expected = Counter()
    for r in rows:
        reason = model.reject_reason(r["value"])
        if reason:
            expected[(lineage(r), reason, model.decode(r["value"]))] += 1
    got = Counter((lineage(r), r.reason, r.value_text) for r in batch.rejected_messages(spark, tables).collect())
    assert got == expected
    diagnostics = {r.topic: r for r in batch.input_diagnostics(spark, tables).collect()}
    for topic in {r["topic"] for r in rows}:
        mine = [r for r in rows if r["topic"] == topic]
        texts = [model.texts_of(model.decode(r["value"])) for r in mine]
        d = diagnostics[topic]
        assert d.messages == len(mine)
        assert d.null_values == sum(r["value"] is None for r in mine)
        assert d.parsed == sum(model.parse(model.decode(r["value"]))[0] for r in mine)
        assert d.with_records == sum(n is not None for _, n in texts)
        assert d.with_text == sum(b is not None for b, _ in texts)
        assert d.rejected == d.messages - d.with_records


def test_keys_and_values(spark, tables):
    rows = feed_rows(tables)
    kinds = Counter((r["topic"], model.key_kind(r["key"])) for r in rows)
    got = Counter({(r.topic, r.kind): r.rows for r in batch.key_validation(spark, tables).collect()})
    assert got == kinds
    bad = Counter(
        (lineage(r), model.bad_utf8_sequences(r["value"]), model.decode(r["value"]))
        for r in rows if r["value"] is not None and model.bad_utf8_sequences(r["value"]) > 0
    )
    got_bad = Counter((lineage(r), r.bad_sequences, r.value_text) for r in batch.invalid_utf8_values(spark, tables).collect())
    assert got_bad == bad
    import json

    decoded = batch.decoded_messages(spark, tables).collect()
    assert len(decoded) == len(rows)
    expected_keys = Counter()
    for r in rows:
        kind = model.key_kind(r["key"])
        expected_keys[(lineage(r), None if kind in ("null", "blank") else json.dumps(model.parse(model.decode(r["key"]))[1], sort_keys=True))] += 1
    got_keys = Counter((lineage(r), None if r.key_json is None else json.dumps(json.loads(r.key_json), sort_keys=True)) for r in decoded)
    assert got_keys == expected_keys
    encoded = Counter((lineage(r), r.key_text) for r in batch.encoded_keys(spark, tables).collect())
    assert sum(n for (_, text), n in encoded.items() if text == "null") == sum(
        1 for r in rows if model.key_kind(r["key"]) in ("null", "blank", "json_null"))


def test_parsed_payloads_round_trip(spark, tables):
    import json

    rows = feed_rows(tables)
    expected = Counter()
    for r in rows:
        ok, value = model.parse(model.decode(r["value"]))
        expected[(lineage(r), json.dumps(value, sort_keys=True) if ok else None)] += 1
    got = Counter(
        (lineage(r), None if r.payload_json is None else json.dumps(json.loads(r.payload_json), sort_keys=True))
        for r in batch.parsed_payloads(spark, tables).collect()
    )
    # Numbers such as 1.0 are written back as 1; compare after normalising them alike.
    def normal(counter):
        return Counter({(k, None if v is None else json.dumps(json.loads(v, parse_float=float, parse_int=float), sort_keys=True)): n
                        for (k, v), n in counter.items()})

    assert normal(got) == normal(expected)


def test_redelivery_and_tokens_per_message(spark, tables):
    rows = feed_rows(tables)
    report = {r.topic: r for r in batch.redelivery_report(spark, tables).collect()}
    for topic in {r["topic"] for r in rows}:
        mine = [r for r in rows if r["topic"] == topic]
        records = {(r["partition"], r["offset"]): r for r in mine}
        with_value = [r for r in records.values() if r["value"] is not None]
        pairs = {(r["key"], r["value"]) for r in with_value}
        got = report[topic]
        assert (got.rows, got.records, got.copies, got.resent) == (
            len(mine), len(records), len(mine) - len(records), len(with_value) - len(pairs))
    copies = Counter(lineage(r) for r in rows)
    per_message = {lineage(r): r for r in batch.tokens_per_message(spark, tables).collect()}
    assert set(per_message) == set(copies)
    for r in {lineage(r): r for r in rows}.values():
        b, n = model.texts_of(model.decode(r["value"]))
        got = per_message[lineage(r)]
        words, names = model.words(b), model.names(n)
        assert (got.copies, got.words, got.commenters, got.empty_words, got.empty_commenters) == (
            copies[lineage(r)], len(words), len(names), words.count(""), names.count(""))


def test_field_kinds(spark, tables):
    expected = Counter()
    for r in feed_rows(tables):
        ok, value = model.parse(model.decode(r["value"]))
        for _, _, item in model.items_of(model.records_of(value) if ok else None):
            for field in ("Body", "Comment Body", "Commenter"):
                if field in item:
                    expected[(r["topic"], field, model.field_kind(item[field]))] += 1
    got = Counter({(r.topic, r.field, r.kind): r["items"] for r in batch.field_kind_profile(spark, tables).collect()})
    assert got == expected


def dump_text(line):
    return line[1:] if line.startswith("﻿") else line


def test_backfill_counts(spark, tables):
    lines = dump_rows(tables)
    expected = model.dual_counts(dump_text(r["text"]) for r in lines)
    assert as_counter(batch.backfill_dump_counts(spark, tables).collect(), "metric", "token") == expected
    live = model.dual_counts(model.decode(r["value"]) for r in feed_rows(tables))
    combined = as_counter(batch.backfill_and_live_counts(spark, tables).collect(), "metric", "token")
    assert combined == live + expected


def test_dump_checks(spark, tables):
    lines = dump_rows(tables)
    status = Counter()
    for r in lines:
        text = dump_text(r["text"])
        ok, value = model.parse(text)
        s = "blank" if text.strip(" \t\n\r") == "" else "unparseable" if not ok else "no_records" if model.records_of(value) is None else "ok"
        status[(r["path"], r["line_no"], text, s)] += 1
    got = Counter((r.path, r.line_no, r.value_text, r.status) for r in batch.dump_messages(spark, tables).collect())
    assert got == status
    checks = {r.path: r for r in batch.dump_line_checks(spark, tables).collect()}
    for path in {r["path"] for r in lines}:
        mine = [r for r in lines if r["path"] == path]
        blank = [r["text"].strip(" \t\n\r") == "" for r in mine]
        parsed = [model.parse(dump_text(r["text"])) for r in mine]
        c = checks[path]
        assert c.lines == len(mine)
        assert c.blank == sum(blank)
        assert c.bom == sum(r["text"].startswith("﻿") for r in mine)
        assert c.cr == sum(r["text"].endswith("\r") for r in mine)
        assert c.unparseable == sum((not b) and (not ok) for b, (ok, _) in zip(blank, parsed))
        assert c.with_records == sum(ok and model.records_of(v) is not None for ok, v in parsed)
        assert c.max_line_no == max(r["line_no"] for r in mine)


def test_publish_count_messages(spark, tables):
    full = model.dual_counts(model.decode(r["value"]) for r in feed_rows(tables))
    topics = {"word": "streams-wordcount-output", "commenter": "streams-active-commenter-output"}
    expected = {(topics[m], t.encode("utf-8").hex().upper()): f"{c:016X}" for (m, t), c in full.items()}
    got = {(r.topic, r.key_hex): r.value_hex for r in batch.publish_count_messages(spark, tables).collect()}
    assert got == expected


def test_exactly_once_strategies_agree(spark, tables):
    from tallyloom.plans.tables import feeds

    expected = as_counter(batch.dual_counts_exactly_once(spark, tables).collect(), "metric", "token")
    broadcast = as_counter(batch.counts_once_per_record(feeds(spark, tables)).collect(), "metric", "token")
    shuffled = as_counter(batch.counts_once_per_record(feeds(spark, tables), max_broadcast_records=0).collect(), "metric", "token")
    assert broadcast == expected
    assert shuffled == expected


def test_word_counts_by_event(spark, tables):
    expected = Counter()
    for r in feed_rows(tables):
        text = model.decode(r["value"])
        ok, value = model.parse(text)
        event = value.get("event") if ok and isinstance(value, dict) and isinstance(value.get("event"), str) else None
        body, _ = model.texts_of(text)
        for w in model.words(body):
            expected[(event, w)] += 1
    got = Counter({(r.event, r.word): r["count"] for r in batch.word_counts_by_event(spark, tables).collect()})
    assert got == expected

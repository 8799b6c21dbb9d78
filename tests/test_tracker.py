"""Current issues and comments, and what is derived from them, against brute force."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from tallyloom.operators import search, tracker, trends
from tallyloom.plans import tracker as plans
from tallyloom.sources.topics import RECORD_SCHEMA, read_topic_stream
from tallyloom.streaming import jobs, keyed_table, runs

COLUMNS = ["kind", "id", "issue", "title", "text", "author", "state", "created_at", "updated_at"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def feed_rows(folder):
    return [row for name in ("issue_feed_a", "issue_feed_b") for row in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def micros(moment):
    return None if moment is None else (moment.replace(tzinfo=moment.tzinfo or timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def current_rows(df) -> dict[tuple, tuple]:
    rows = [tuple(row) for row in df.select(*COLUMNS[:-1], F.unix_micros("updated_at")).collect()]
    found = {row[:2]: row[2:] for row in rows}
    assert len(found) == len(rows)
    return found


def expected_current(folder):
    return {key: (*row[:-1], micros(row[-1])) for key, row in model.latest_versions(feed_rows(folder)).items()}


def test_current_issues_and_comments(spark, tables):
    expected = expected_current(tables)
    assert current_rows(plans.current_versions(spark, tables)) == expected
    assert current_rows(runs.current_issues_and_comments(spark, tables)) == expected
    assert current_rows(runs.current_issues_and_comments(spark, tables, files_per_batch=1)) == expected


# Made-up messages about one issue and its comments.
def message(offset, minute, value, key='{"id":1}'):
    stamp = datetime(2026, 3, 1, 12, minute, tzinfo=timezone.utc)
    return (bytearray(key.encode()), bytearray(value.encode()), "A", 0, offset, stamp, 0, None)


def issue_message(offset, minute, title):
    return message(offset, minute, f'{{"records":[[{{"Issue Number":1,"Title":"{title}","State":"open"}}]]}}')


def test_table_survives_restarts_late_versions_and_repeated_batches(spark, tmp_path):
    incoming, table = f"{tmp_path}/incoming", f"{tmp_path}/table"

    def deliver(step, messages):
        spark.createDataFrame(messages, RECORD_SCHEMA).coalesce(1).write.parquet(f"{incoming}/step={step}")
        stream = read_topic_stream(spark, incoming)
        runs.wait(jobs.start_tracker_table(stream, jobs.tracker_table(spark, table, 4), checkpoint=f"{tmp_path}/checkpoint", trigger=runs.UNTIL_DONE))
        return {(row.kind, row.id): row.title or row.text for row in jobs.tracker_table(spark, table).read().collect()}

    comment = '{"records":[[{"Comment Id":9,"Comment Body":"me too","Commenter":"Bo"}]]}'
    assert deliver(1, [issue_message(0, 5, "second")]) == {("issue", 1): "second"}
    assert deliver(2, [issue_message(1, 1, "first, but late"), message(2, 6, comment)]) == {("issue", 1): "second", ("comment", 9): "me too"}
    assert deliver(3, [issue_message(3, 9, "third")]) == {("issue", 1): "third", ("comment", 9): "me too"}

    versions = jobs.tracker.tracker_versions(spark.createDataFrame([issue_message(4, 20, "repeated batch")], RECORD_SCHEMA))
    stored = jobs.tracker_table(spark, table, 4)
    assert not stored.merge(versions, 2)
    assert {row.title for row in stored.read().where("kind = 'issue'").collect()} == {"third"}


@pytest.mark.parametrize("broken_write", [0, 1])
def test_a_merge_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch, broken_write):
    def table():
        return keyed_table.KeyedTable(spark, f"{tmp_path}/table", "k BIGINT, v BIGINT", ["k"], lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), 4)

    rows = lambda first, v: spark.range(first, first + 20).select(F.col("id").alias("k"), F.lit(v).cast("long").alias("v"))
    content = lambda: {row.k: row.v for row in table().read().collect()}
    assert table().read().count() == 0
    assert table().merge(rows(0, 1), 0)
    before = content()
    writes, write_batch = [], keyed_table.write_batch

    def fails_once(*args):
        writes.append(args)
        if len(writes) == broken_write + 1:
            raise OSError("made-up failure")
        write_batch(*args)

    monkeypatch.setattr(keyed_table, "write_batch", fails_once)
    with pytest.raises(OSError):
        table().merge(rows(10, 2), 1)
    assert content() == before == {k: 1 for k in range(20)}
    assert table().merge(rows(10, 2), 1)
    assert content() == {k: 1 if k < 10 else 2 for k in range(30)}
    assert table().merge(rows(0, 3).limit(0), 2) and not table().merge(rows(0, 3), 2)


def issue_word_counts(folder):
    words = defaultdict(Counter)
    for (_, _), (issue, title, text, *_) in model.latest_versions(feed_rows(folder)).items():
        if issue is not None:
            words[issue].update(word for part in (title, text) for word in model.words(part) if word)
    return {issue: counts for issue, counts in words.items() if counts}


def test_search_index(spark, tables):
    words = issue_word_counts(tables)
    spread = Counter(word for counts in words.values() for word in counts)
    expected = {(word, issue): (n, spread[word], n * math.log(len(words) / spread[word])) for issue, counts in words.items() for word, n in counts.items()}
    rows = plans.issue_search_index(spark, tables).collect()
    assert len(rows) == len(expected)
    for word, issue, occurrences, issues, weight in rows:
        assert (occurrences, issues) == expected[word, issue][:2]
        assert weight == pytest.approx(expected[word, issue][2], abs=1e-9)


def test_one_word_is_found_without_reading_the_index(spark, tmp_path):
    # Made-up words; "common" is in every issue and fills several shelves.
    rows = spark.range(4000).selectExpr("explode(array('common', concat('w', lpad(id % 500, 4, '0')))) AS word", "id AS issue", "1L AS occurrences")
    index = search.weighted(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        search.write_index(index, f"{tmp_path}/index")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    everything = search.read_index(spark, f"{tmp_path}/index").inputFiles()
    found = search.look_up(spark, f"{tmp_path}/index", ["w0123"])
    assert {row.issue for row in found.collect()} == set(range(123, 4000, 500))
    partitions = re.search(r"PartitionFilters: \[(.*?)\]", found._jdf.queryExecution().simpleString()).group(1)
    assert "shelf" in partitions and len(everything) > 4
    assert len(found.select(F.input_file_name()).distinct().collect()) == 1
    assert search.look_up(spark, f"{tmp_path}/index", ["common"]).count() == 4000
    assert search.look_up(spark, f"{tmp_path}/index", ["absent", "zzz"]).count() == 0
    best = search.search_issues(spark, f"{tmp_path}/index", "W0007, common!", k=3).collect()
    assert [row.issue for row in best] == [7, 507, 1007] and best[0].score == pytest.approx(math.log(500))


def score(count, previous, a, b):
    t = (count + previous) / (a + b)
    return 2 * (count * math.log(count / (a * t)) + (previous * math.log(previous / (b * t)) if previous else 0))


def expected_trends(weekly, k=20):
    rows = []
    for week in weekly:
        now, before = weekly[week], weekly.get(week - timedelta(7), Counter())
        a, b = sum(now.values()), sum(before.values())
        risen = [(-score(n, before[w], a, b), w, n, before[w]) for w, n in now.items() if b and n * b > before[w] * a]
        rows += [(week, rank, w, n, m, -s) for rank, (s, w, n, m) in enumerate(sorted(risen)[:k], 1)]
    return sorted(rows)


def same_trends(got, expected):
    assert [tuple(row)[:2] for row in got] == [row[:2] for row in expected]
    for row, wanted in zip(got, expected, strict=True):
        assert row.score == pytest.approx(wanted[5], rel=1e-9)
    # Equal scores may differ in their last digit, so words are compared within each score.
    by_score = lambda rows: Counter((row[0], round(row[5], 6), row[2], row[3], row[4]) for row in rows)
    last = {row[0]: round(row[5], 6) for row in expected}
    inner = lambda rows: by_score([row for row in rows if round(row[5], 6) != last[row[0]]])
    assert inner(got) == inner(expected)


def test_trending_words(spark, tables):
    seen, weekly = set(), defaultdict(Counter)
    for row in feed_rows(tables):
        place = (row["topic"], row["partition"], row["offset"])
        if place not in seen:
            seen.add(place)
            day = row["timestamp"].date()
            body, _ = model.texts_of(model.decode(row["value"]))
            weekly[day - timedelta(day.weekday())].update(word for word in model.words(body) if word)
    same_trends(plans.trending_words(spark, tables).orderBy("week", "rank").collect(), expected_trends(weekly))


def test_trends_with_ties_and_empty_weeks(spark):
    # Made-up counts: equal rises, a week without words, and words that fall or stay away.
    weeks = [date(2026, 3, 2) + timedelta(7 * i) for i in (0, 1, 3)]
    counts = [{"a": 4, "b": 4}, {"a": 1, "b": 4, "é": 3, "z": 3, "d": 3}, {"a": 5}]
    weekly = dict(zip(weeks, map(Counter, counts), strict=True))
    rows = [(week, word, n) for week, words in weekly.items() for word, n in words.items()]
    got = trends.rising_words(spark.createDataFrame(rows, "week DATE, word STRING, count BIGINT"), k=2).orderBy("week", "rank").collect()
    assert [(row.week, row.rank, row.word) for row in got] == [(weeks[1], 1, "d"), (weeks[1], 2, "z")]
    assert got[0].score == pytest.approx(score(3, 0, 14, 8))
    days = spark.createDataFrame([(datetime(2026, 3, day, hour, tzinfo=timezone.utc),) for day, hour in ((1, 23), (2, 0), (8, 23), (9, 0))], "t TIMESTAMP")
    assert [row[0].day for row in days.select(trends.week_of(F.col("t"))).collect()] == [23, 2, 2, 9]


def test_commenter_profiles(spark, tables):
    comments = defaultdict(list)
    for (kind, _), row in model.latest_versions(feed_rows(tables)).items():
        if kind == "comment":
            comments[model.person(row[3])].append((row[0], micros(row[-1])))
    expected = {
        who: (len(rows), len({issue for issue, _ in rows if issue is not None}), min(at for _, at in rows), max(at for _, at in rows))
        for who, rows in comments.items()
    }
    got = plans.commenter_profiles(spark, tables).select("commenter", "comments", "issues", F.unix_micros("first_at"), F.unix_micros("last_at")).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == expected and len(got) == len(expected)


def utc_seconds(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text, re.ASCII):
        return None
    try:
        return int(datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp())
    except ValueError:
        return None


def test_first_responses(spark, tables):
    current = model.latest_versions(feed_rows(tables))
    comments = defaultdict(list)
    for (kind, number), row in current.items():
        if kind == "comment" and row[0] is not None and utc_seconds(row[5]) is not None:
            comments[row[0]].append((utc_seconds(row[5]), number, model.person(row[3])))
    expected = {}
    for (kind, number), row in current.items():
        if kind == "issue":
            opened = utc_seconds(row[5])
            later = [c for c in comments[number] if opened is not None and c[0] >= opened and c[2] != model.person(row[3])]
            at, _, who = min(later, default=(None, None, None))
            expected[number] = (opened, at, who, None if at is None else at - opened)
    got = plans.first_responses(spark, tables).select("issue", F.unix_seconds("opened_at"), F.unix_seconds("answered_at"), "responder", "wait_seconds").collect()
    assert {row[0]: tuple(row)[1:] for row in got} == expected and len(got) == len(expected)


def expected_history(folder) -> dict[tuple, list[tuple]]:
    """(kind, id) to its periods (content, from, to), in order."""
    versions = defaultdict(dict)
    for record in feed_rows(folder):
        for identity, place, content in model.item_versions(record):
            versions[identity][place] = content
    history = {}
    for identity, own in versions.items():
        by_time = {micros(place[0]): own[place] for place in sorted(own)}
        periods = []
        for at, content in by_time.items():
            if not periods or periods[-1][0] != content:
                periods.append((content, at))
        history[identity] = [(content, at, end) for (content, at), end in zip(periods, [at for _, at in periods[1:]] + [None], strict=True)]
    return history


def history_rows(df) -> dict[tuple, list[tuple]]:
    found = defaultdict(list)
    for row in df.select(*COLUMNS[:-1], F.unix_micros("valid_from").alias("a"), F.unix_micros("valid_to").alias("b")).orderBy("a").collect():
        found[row[:2]].append((tuple(row[2:-2]), row.a, row.b))
    return found


def test_issue_history(spark, tables):
    expected = expected_history(tables)
    assert history_rows(runs.issue_history(spark, tables)) == expected
    assert history_rows(runs.issue_history(spark, tables, files_per_batch=1)) == expected


def test_late_versions_fit_into_the_history(spark, tmp_path):
    incoming, table = f"{tmp_path}/incoming", jobs.history_table(spark, f"{tmp_path}/table", 4)
    steps = [[(0, 5, "A"), (1, 9, "A"), (2, 50, None)], [(3, 7, "B")], [(4, 9, "C"), (5, 3, "A"), (0, 5, "A")]]
    for step, messages in enumerate(steps):
        rows = [issue_message(offset, minute, title) if title else message(offset, minute, '{"records":[[{"Issue Number":1}]]}') for offset, minute, title in messages]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{incoming}/step={step}")
        runs.wait(jobs.start_tracker_table(read_topic_stream(spark, incoming), table, checkpoint=f"{tmp_path}/checkpoint", trigger=runs.UNTIL_DONE))
    history = tracker.version_history(table.read()).orderBy("valid_from").collect()
    assert [(row.title, row.valid_from.minute, row.valid_to and row.valid_to.minute) for row in history] == [("A", 3, 7), ("B", 7, 9), ("C", 9, 50), (None, 50, None)]


def test_open_issues_by_day(spark, tables):
    ends = defaultdict(dict)
    for (kind, number), periods in expected_history(tables).items():
        for content, at, _ in periods if kind == "issue" else ():
            ends[number][at // 86_400_000_000] = (content[4] or "").lower() == "closed"
    expected = []
    for day in range(min(map(min, ends.values())), max(map(max, ends.values())) + 1):
        state = lambda own, last: next((own[d] for d in sorted(own, reverse=True) if d <= last), None)
        pairs = Counter((state(own, day - 1), state(own, day)) for own in ends.values())
        count = lambda *wanted: sum(n for pair, n in pairs.items() if pair in wanted)
        expected.append((day, sum(n for (_, now), n in pairs.items() if now is False), count((None, False)), count((False, True)), count((True, False))))
    rows = plans.open_issues_by_day(spark, tables).orderBy("day").select(F.unix_date("day"), "open", "opened", "closed", "reopened").collect()
    assert [tuple(row) for row in rows] == expected


def test_a_first_batch_is_reduced_once(spark, tmp_path):
    calls = []

    def keep(rows):
        calls.append(rows)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = keyed_table.KeyedTable(spark, str(tmp_path / "table"), "k BIGINT, v BIGINT", ["k"], keep, buckets=2)
    table.merge(spark.createDataFrame([(1, 1), (1, 3), (2, 2)], "k long, v long"), 0)
    assert len(calls) == 1 and sorted(map(tuple, table.read().collect())) == [(1, 3), (2, 2)]
    table.merge(spark.createDataFrame([(1, 2), (2, 5)], "k long, v long"), 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 3), (2, 5)]


def test_contents_that_differ_only_in_nulls_or_borders_are_told_apart(spark):
    texts = [("ab", ""), ("a", "b"), ("-", None), (None, "-"), (None, "-"), ("", None), (None, None), ("1:a", None)]
    rows = [("issue", 7, 7, title, text, None, None, None, day) for day, (title, text) in enumerate(texts)]
    columns = "kind string, id long, issue long, title string, text string, author string, state string, created_at string, day long"
    versions = spark.createDataFrame(rows, columns).withColumn("updated_at", F.timestamp_seconds(F.col("day") * 86_400))
    history = tracker.version_history(versions).orderBy("valid_from").select("title", "text")
    assert [tuple(row) for row in history.collect()] == [text for i, text in enumerate(texts) if i != 4]

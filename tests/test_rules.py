"""Golden cases for the rules that decide the counts: tokenizing, envelope reading, wire form."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.json import field_text, use_json_settings
from tallyloom.functions.text import invalid_utf8_sequences, split_names, split_words, utf8_text
from tallyloom.functions.wire import count_hex, encode_key, parse_key, text_hex
from tallyloom.operators.envelope import message_texts
from tallyloom.operators.messages import decoded_messages, key_kinds
from tallyloom.operators.updates import daily_counts
from tallyloom.plans.batch import dual_counts_for

# (text, words, commenter tokens)
TOKEN_CASES = [
    ("", [""], [""]),
    (" ", [], []),
    ("!!!", [], ["!!!"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  b ", ["a", "b"], ["a", "", "b"]),
    ("#1 Bug!!", ["", "1", "bug"], ["#1", "bug!!"]),
    ("don't snake_case", ["don", "t", "snake_case"], ["don't", "snake_case"]),
    ("Build-Bot[bot]", ["build", "bot", "bot"], ["build-bot[bot]"]),
    ("a\r\nb\n", ["a", "b"], ["a", "", "b"]),
    ("Café naïve", ["caf", "na", "ve"], ["café", "naïve"]),
    ("你好", [], ["你好"]),
    ("a\x0bb\u00a0c", ["a", "b", "c"], ["a", "b\u00a0c"]),
    ("a \u2028", ["a"], ["a", "\u2028"]),
    ("\u0130X", ["i", "x"], ["i\u0307x"]),
    ("\u039f\u0394\u039f\u03a3 \u03a3", [], ["\u03bf\u03b4\u03bf\u03c2", "\u03c3"]),
    ("-" * 40000 + "x" + "-" * 40000, ["", "x"], ["-" * 40000 + "x" + "-" * 40000]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    got = df.select(split_words(F.col("t")).alias("w"), split_names(F.col("t")).alias("n")).collect()
    for (text, words, names), row in zip(TOKEN_CASES, got):
        assert row.w == words, repr(text[:40])
        assert row.n == names, repr(text[:40])


def test_tokenizers_keep_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(split_words(F.col("t")).alias("w"), split_names(F.col("t")).alias("n")).first()
    assert row.w is None and row.n is None


DROP = object()

# (message value, body text, commenter text); DROP where that branch rejects the message.
ENVELOPE_CASES = [
    ('{"records":[[{"Body":"Fix it"}],[{"Comment Body":"Done","Commenter":"Ann"}]]}', "Fix it Done", "Ann"),
    ('{"records":[[{"Comment Body":"b","Body":"a"},{"Body":"c"}]]}', "a b c", ""),
    ('{"records":[[{"Commenter":"Ann Lee"},{"Commenter":"ANN"}]]}', DROP, "Ann Lee ANN"),
    ('{"records":[]}', DROP, ""),
    ('{"records":[{"Body":"x","Commenter":"y"}]}', DROP, ""),
    ('{"records":[[[{"Body":"x"}]]]}', DROP, ""),
    ('{"records":[1,null,{"Body":"no"},[7,null,"s",{"Body":"yes"}]]}', "yes", ""),
    ('{"records":[[{"Body":null,"Commenter":null}]]}', "null", "null"),
    ('{"records":[[{"Body":42,"Comment Body":true,"Commenter":1.50}]]}', "42 true", "1.5"),
    ('{"records":[[{"Body":1.0,"Comment Body":12345678.9,"Commenter":1e3}]]}', "1.0 1.23456789E7", "1000.0"),
    ('{"records":[[{"Body":{"a":1},"Comment Body":"x","Commenter":["y"]}]]}', " x", ""),
    ('{"records":[[{"Body":"{\\"a\\":1}"}]]}', '{"a":1}', ""),
    ('{"records":[[{"Body":""}]]}', "", ""),
    ('{"records":[[{"Body":""},{"Body":""}]]}', " ", ""),
    ('{"records":[[{"body":"x","commenter":"y"}]]}', DROP, ""),
    ('{"records":[[{"Body":"a","Body":"b"}]]}', "b", ""),
    ('{"records":[[{"Body":"t"}]]} junk', "t", ""),
    ('{"records":"[[{\\"Body\\":\\"s\\"}]]"}', DROP, DROP),
    ('{"records":null}', DROP, DROP),
    ('{"records":{}}', DROP, DROP),
    ('{"Body":"x"}', DROP, DROP),
    ('[{"records":[[{"Body":"x"}]]}]', DROP, DROP),
    ("{'records':[[{'Body':'x'}]]}", DROP, DROP),
    ("{bad", DROP, DROP),
    ("", DROP, DROP),
    ("  \r\n", DROP, DROP),
    (None, DROP, DROP),
    ('{"records":[[{"Body":12345678901234567890,"Commenter":1E+2}]]}', "12345678901234567890", "100.0"),
]


def test_envelope_texts(spark):
    use_json_settings(spark)
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (v, _, _) in enumerate(ENVELOPE_CASES)]
    df = spark.createDataFrame(rows, "id int, value binary")
    got = {r.id: r for r in message_texts(df, keep=["id"]).collect()}
    for i, (value, body, names) in enumerate(ENVELOPE_CASES):
        assert got[i].body_text == (None if body is DROP else body), value
        assert got[i].commenter_text == (None if names is DROP else names), value


def test_utf8_repair_and_bad_sequences(spark):
    values = [b"a\xffb", b"a\xed\xa0\x80b", b"\xc0\xafx", b"ok\xe2\x82\xac", b"a\xef\xbf\xbdb\xff\xe2", b"\xf0\x9f\x98"]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    got = df.select(utf8_text(F.col("value")).alias("t"), invalid_utf8_sequences(F.col("value")).alias("n")).collect()
    for value, row in zip(values, got):
        assert row.t == value.decode("utf-8", "replace")
        assert row.n == value.decode("utf-8", "replace").count("�") - value.count(b"\xef\xbf\xbd")


def test_keys_round_trip(spark):
    use_json_settings(spark)
    keys = [None, b"", b"  ", b'{"id":7}', b"7", b'"k"']
    df = spark.createDataFrame([(bytearray(k) if k is not None else None,) for k in keys], "key binary")
    got = df.select(encode_key(parse_key(F.col("key"))).cast("string").alias("wire")).collect()
    assert [r.wire for r in got] == ["null", "null", "null", '{"id":7}', "7", '"k"']


def test_bad_key_fails_the_job(spark):
    use_json_settings(spark)
    rows = [("t", 0, 1, bytearray(b"abc"), bytearray(b"{}"))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    with pytest.raises(Exception):
        decoded_messages(df).collect()


def test_count_and_key_bytes(spark):
    df = spark.createDataFrame([("bug", 258), ("", 1)], "token string, count bigint")
    got = df.select(text_hex(F.col("token")).alias("k"), count_hex(F.col("count")).alias("v")).collect()
    assert [(r.k, r.v) for r in got] == [("627567", "0000000000000102"), ("", "0000000000000001")]


def test_kafka_options_subscribe_all_topics():
    from tallyloom.sources.topics import kafka_options

    options = kafka_options("broker:9092", ["t1", "t2"], min_partitions=64)
    assert options["subscribe"] == "t1,t2"
    assert options["startingOffsets"] == "earliest"
    assert options["minPartitions"] == "64"


def test_count_messages_wire_form(spark):
    from tallyloom.streaming.sinks import count_messages

    totals = spark.createDataFrame([("word", "bug", 258), ("commenter", "", 1)], "metric string, token string, count bigint")
    rows = {r.topic: (bytes(r.key), bytes(r.value)) for r in count_messages(totals).collect()}
    assert rows["streams-wordcount-output"] == (b"bug", bytes([0, 0, 0, 0, 0, 0, 1, 2]))
    assert rows["streams-active-commenter-output"] == (b"", bytes([0, 0, 0, 0, 0, 0, 0, 1]))


def test_numbers_print_as_java_prints_doubles(spark):
    use_json_settings(spark)
    numbers = {"1.50": "1.5", "1e3": "1000.0", "12345678.9": "1.23456789E7", "2e23": "1.9999999999999998E23", "1e-5": "1.0E-5", "0.001": "0.001", "7": "7"}
    df = spark.createDataFrame([(k,) for k in numbers], "t string")
    got = {r.t: r.text for r in df.select("t", field_text(F.parse_json("t")).alias("text")).collect()}
    assert got == numbers


def test_broker_source_names_the_missing_package(spark):
    from tallyloom.sources.topics import kafka_options, read_kafka

    try:
        read_kafka(spark, kafka_options("localhost:1", ["t"]))
    except RuntimeError as error:
        assert "spark-sql-kafka-0-10" in str(error)
    else:
        pytest.skip("a Kafka source is installed here")


def test_jobs_pin_the_duplicate_key_setting(spark, small):
    from tallyloom.functions.json import DUPLICATE_KEYS_SETTING
    from tallyloom.plans import batch

    spark.conf.set(DUPLICATE_KEYS_SETTING, "false")
    job = batch.dual_count_job(spark, small)
    assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "true"
    assert job.count() > 0


@pytest.mark.parametrize("key", [b"abc", b'{"id": "\xff"}'])
def test_bad_key_fails_every_job(spark, key):
    use_json_settings(spark)
    rows = [("t", 0, 1, bytearray(key), bytearray(b'{"records":[]}'), datetime(2026, 3, 1))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    for job in (lambda: dual_counts_for(spark, df), lambda: daily_counts(df), lambda: decoded_messages(df)):
        with pytest.raises(Exception, match="not JSON"):
            job().count()


def test_key_report_names_everything_that_is_not_one_value(spark):
    use_json_settings(spark)
    keys = {b"7 junk": "invalid", b'{"a":1}{"b":2}': "invalid", b'"\xff"': "invalid", b"1,2": "invalid", b'{"id":7} ': "object", b"null": "json_null", b" ": "blank"}
    for key, kind in keys.items():
        df = spark.createDataFrame([("t", bytearray(key))], "topic string, key binary")
        assert key_kinds(df).first().kind == kind, key


BIG = "123456789" * 4 + "012"  # 39 digits

# (number in JSON, its text, its kind)
NUMBER_CASES = [
    ("-0.0", "-0.0", "decimal"),
    ("-0", "0", "integer"),
    ("0.000", "0.0", "decimal"),
    ("1.50", "1.5", "decimal"),
    ("1e3", "1000.0", "decimal"),
    ("12345678.9", "1.23456789E7", "decimal"),
    ("1234567890123456789", "1234567890123456789", "integer"),
    ("1234567890123456789.0", "1.23456789012345677E18", "decimal"),
    ("99999999999999999999.25", "1.0E20", "decimal"),
    (BIG, BIG, "integer"),
    ("-" + BIG, "-" + BIG, "integer"),
    (BIG + "e0", "1.234567891234568E38", "decimal"),
]


def test_numbers_keep_what_was_written(spark):
    import json

    from tallyloom.operators import envelope

    use_json_settings(spark)
    stamp = datetime(2026, 3, 1)
    values = [f'{{"other":{n},"records":[{n},[{n} , {{"Commenter":"a\\": {BIG}","Body" : {n}}}],{{"Body":{n}}}]}} x:{BIG}' for n, _, _ in NUMBER_CASES]
    rows = [(None, bytearray(value.encode()), "A", 0, i, stamp, 0) for i, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    texts = {i: text for i, (_, text, _) in enumerate(NUMBER_CASES)}
    items = {row.offset: (row.group_pos, row.item_pos, row.body, row.commenter) for row in envelope.message_items(messages).collect()}
    assert items == {i: (1, 1, text, f'a": {BIG}') for i, text in texts.items()}
    assert {row.offset: row.body_text for row in message_texts(messages).collect()} == texts
    kinds = envelope.field_kinds(messages).where("field = 'Body'").groupBy("kind").count().collect()
    assert {row.kind: row["count"] for row in kinds} == {kind: sum(case[2] == kind for case in NUMBER_CASES) for kind in ("integer", "decimal")}
    parsed = {row.offset: row.payload_json for row in envelope.parsed_payloads(messages).collect()}
    for i, value in enumerate(values):
        assert json.loads(parsed[i]) == json.JSONDecoder().raw_decode(value)[0]


def test_long_texts_with_long_numbers(spark):
    value = '{"records":[[{"Body":"' + f"\\\\n: {BIG} " * 20_000 + '","Commenter":-0.0}]]}'
    texts = message_texts(spark.createDataFrame([(value,)], "t STRING"), keep=[], text_column="t").first()
    assert len(texts.body_text) == 20_000 * (len(BIG) + 5) and texts.commenter_text == "-0.0"

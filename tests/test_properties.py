"""Generated envelopes through the Spark jobs, against the brute-force model and count laws.

Every message here is made up by the generator; some are deliberately malformed.
"""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tallyloom.functions.json import use_json_settings
from tallyloom.functions.text import split_names, split_words
from tallyloom.operators.counts import dual_counts
from tallyloom.operators.envelope import message_texts

# Letters with stable case mappings, separators the tokenizers treat differently, and
# characters that change length or class when lower-cased.
ALPHABET = (
    "abcXYZ019_-'!#.:[] "
    "\t\n\r\x0b\x0c\u00a0\u2028"
    "\u00e9\u00c9\u00ef\u00c7"
    "\u03a3\u039f\u0394\u03c3\u03c2"
    "\u0130\u212a"
    "\u4f60\u597d"
    "\U0001f642"
)

texts = st.text(alphabet=ALPHABET, max_size=24)
numbers = st.one_of(
    st.integers(min_value=-10**20, max_value=10**20),
    # 12 significant digits keep one shortest form; + 0.0 folds -0.0, whose sign VARIANT drops.
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(lambda x: float(f"{x:.12g}") + 0.0),
)
scalars = st.one_of(st.none(), st.booleans(), numbers, texts)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), scalars, max_size=2))
field_names = st.sampled_from(["Body", "Comment Body", "Commenter", "body", "Title"])
items = st.dictionaries(field_names, values, max_size=3)
groups = st.lists(st.one_of(items, scalars), max_size=3)
records = st.lists(st.one_of(groups, items, scalars), max_size=3)
envelopes = st.one_of(
    st.builds(lambda r: {"records": r}, records),
    st.builds(lambda r: {"event": "x", "records": r}, records),
    st.builds(lambda v: {"records": v}, scalars),
    st.builds(lambda r: [{"records": r}], records),
)


def render(envelope, style: int) -> str:
    """One of several spellings of the same JSON value, or a broken one for style 3."""
    if style == 0:
        return json.dumps(envelope, separators=(",", ":"), ensure_ascii=False)
    if style == 1:
        return json.dumps(envelope, ensure_ascii=True) + "  \r\n"
    if style == 2:
        return json.dumps(envelope) + " trailing text"
    return json.dumps(envelope)[:-1]


messages = st.lists(st.tuples(envelopes, st.integers(min_value=0, max_value=3)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(messages)
def test_generated_messages_match_the_model(spark, batch):
    use_json_settings(spark)
    rendered = [render(envelope, style) for envelope, style in batch]
    df = spark.createDataFrame([(i, text.encode("utf-8")) for i, text in enumerate(rendered)], "id int, value binary")
    texts = {r.id: (r.body_text, r.commenter_text) for r in message_texts(df, keep=["id"]).collect()}
    for i, text in enumerate(rendered):
        assert texts[i] == model.texts_of(text), text
    got = Counter({(r.metric, r.token): r["count"] for r in dual_counts(message_texts(df, keep=[])).collect()})
    assert got == model.dual_counts(rendered)
    doubled = df.unionByName(df)
    twice = Counter({(r.metric, r.token): r["count"] for r in dual_counts(message_texts(doubled, keep=[])).collect()})
    assert twice == Counter({key: 2 * n for key, n in got.items()})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=200))
def test_generated_texts_tokenize_like_the_model(spark, samples):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "id int, t string")
    rows = df.select("id", split_words(F.col("t")).alias("w"), split_names(F.col("t")).alias("n")).collect()
    for row in rows:
        text = samples[row.id]
        assert row.w == model.words(text), repr(text)
        assert row.n == model.names(text), repr(text)

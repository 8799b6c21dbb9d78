"""Plan shape of the jobs: one payload parse, no Python evaluation, few shuffles."""

from __future__ import annotations

import pytest

from tallyloom.plans import batch

VALUE_PARSE = "parseJson(CASE WHEN RLIKE(invoke(cast(value"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        "dual_count_job", "word_count_job", "commenter_count_job", "dual_counts_exactly_once",
        "tokens_per_message", "body_text", "commenter_text", "body_messages", "record_messages",
        "rejected_messages", "message_items", "field_kind_profile", "count_updates_by_day",
        "input_diagnostics", "parsed_payloads", "word_counts_by_event",
    ],
)
def test_one_parse_and_no_python(spark, small, job):
    plan = physical_plan(getattr(batch, job)(spark, small))
    parses = plan.count(VALUE_PARSE) + plan.count("parseJson(CASE WHEN RLIKE(value_text")
    assert 1 <= parses <= plan.count("FileScan"), plan  # each table's rows are parsed once
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_items_are_taken_from_a_payload_in_one_navigation(spark, small):
    plan = physical_plan(batch.dual_count_job(spark, small))
    # Going down level by level, which the path "$" does, copies every field at each level.
    assert ", $.records, " in plan
    assert ", $, " not in plan


def test_counts_shuffle_once_after_spreading(spark, small):
    plan = physical_plan(batch.dual_count_job(spark, small))
    # one exchange spreads a single-split input over the cores, one feeds the final count
    assert plan.count("Exchange ") <= 2
    assert "partial_count" in plan


def test_inputs_are_spread_only_on_request(spark, small):
    from tallyloom.plans.tables import feeds
    from tallyloom.sources.topics import SPREAD_SETTING, spread_for_parsing

    raw = feeds(spark, small)
    assert "Exchange" not in physical_plan(spread_for_parsing(raw))
    spark.conf.set(SPREAD_SETTING, "4")
    try:
        assert "REPARTITION_BY_NUM" in physical_plan(spread_for_parsing(raw))
    finally:
        spark.conf.unset(SPREAD_SETTING)


def test_resuming_moves_no_payloads(spark, small):
    from tallyloom.operators.offsets import group_positions, pending_messages
    from tallyloom.plans.tables import COUNTING_GROUP, feeds, offset_commits

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        pending = pending_messages(feeds(spark, small), group_positions(offset_commits(spark, small), COUNTING_GROUP))
        plan = physical_plan(pending)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan

"""The tracker's issues and comments, as the messages tell them.

Messages repeat an issue or comment each time it changes, so every item is one version of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import json as J
from tallyloom.functions.text import name_core, utf8_text
from tallyloom.functions.wire import parse_key
from tallyloom.operators.envelope import require_valid_keys
from tallyloom.operators.updates import utc_date
from tallyloom.sources.topics import LINEAGE

ISSUE, COMMENT = "issue", "comment"
IDENTITY = ["kind", "id"]
CONTENT = ["issue", "title", "text", "author", "state", "created_at"]
# Of two versions the one with the greater values here, taken in this order, is the later one.
VERSION = ["updated_at", *LINEAGE, "group_pos", "item_pos"]
VERSION_SCHEMA = (
    "kind STRING, id BIGINT, issue BIGINT, title STRING, text STRING, author STRING, state STRING, created_at STRING, "
    "updated_at TIMESTAMP, topic STRING, partition INT, offset BIGINT, group_pos INT, item_pos INT"
)
FIELDS = ["Issue Number", "Comment Id", "Title", J.BODY, J.COMMENT_BODY, "Author", J.COMMENTER, "State", "Created At"]
_ITEM = f"struct<{', '.join(f'`{name}`: variant' for name in FIELDS)}>"


def issue_of_key(root: Column) -> Column:
    """The issue number in a parsed message key, written ``{"id":N}``, ``N`` or ``"N"``; NULL for other keys."""
    kind = F.schema_of_variant(root)
    number = F.when(kind.startswith("OBJECT"), J.integer(F.try_variant_get(root, "$.id", "variant"))).otherwise(J.integer(root))
    written = root.try_cast("string")
    return F.when(kind == "STRING", F.when(written.rlike(r"^-?(0|[1-9][0-9]*)\z"), written.try_cast("bigint"))).otherwise(number)


def tracker_versions(messages: DataFrame) -> DataFrame:
    """One row per version of an issue or comment: what it is, its content, and its place in time.

    An item whose ``Comment Id`` is an integer is a comment; any other whose ``Issue Number`` is one is
    an issue; the rest are left out.  A comment belongs to the issue that its message's key names.
    """
    place = [*LINEAGE, "updated_at", "key_issue"]
    parsed = require_valid_keys(messages).select(
        *LINEAGE, F.col("timestamp").alias("updated_at"), parse_key(F.col("key")).alias("key"),
        J.records_array(J.parse_payload(utf8_text(F.col("value")))).alias("records"),
    )
    keyed = parsed.select(*LINEAGE, "updated_at", issue_of_key(F.col("key")).alias("key_issue"), "records")
    groups = keyed.select(*place, F.posexplode_outer("records").alias("group_pos", "group"))
    entries = groups.select(*place, "group_pos", F.posexplode_outer(J.as_array(F.col("group"))).alias("item_pos", "entry"))
    items = entries.select(*place, "group_pos", "item_pos", F.try_variant_get("entry", "$", _ITEM).alias("item"))
    item = F.col("item")
    known = items.select("*", J.integer(item["Comment Id"]).alias("comment_id"), J.integer(item["Issue Number"]).alias("number"))
    is_comment = F.col("comment_id").isNotNull()
    either = lambda comment, issue: J.field_text(F.when(is_comment, item[comment]).otherwise(item[issue]))
    return known.where(is_comment | F.col("number").isNotNull()).select(
        F.when(is_comment, F.lit(COMMENT)).otherwise(F.lit(ISSUE)).alias("kind"),
        F.coalesce("comment_id", "number").alias("id"),
        F.when(is_comment, F.col("key_issue")).otherwise(F.col("number")).alias("issue"),
        J.field_text(item["Title"]).alias("title"),
        either(J.COMMENT_BODY, J.BODY).alias("text"),
        either(J.COMMENTER, "Author").alias("author"),
        J.field_text(item["State"]).alias("state"),
        J.field_text(item["Created At"]).alias("created_at"),
        "updated_at", *LINEAGE, "group_pos", "item_pos",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The last version of each issue and comment.  Copies and the order of arrival change nothing."""
    rest = [*CONTENT, *VERSION]
    last = F.max_by(F.struct(*rest), F.struct(*VERSION)).alias("last")
    return versions.groupBy(*IDENTITY).agg(last).select(*IDENTITY, *[F.col("last")[name].alias(name) for name in rest])


def versions_by_time(versions: DataFrame) -> DataFrame:
    """Of the versions of an issue or comment with one timestamp, the last one."""
    rest = [*CONTENT, *VERSION[1:]]
    last = F.max_by(F.struct(*rest), F.struct(*VERSION[1:])).alias("last")
    grouped = versions.groupBy(*IDENTITY, "updated_at").agg(last)
    return grouped.select(*IDENTITY, "updated_at", *[F.col("last")[name].alias(name) for name in rest])


def _neighbour(rows: DataFrame, value: Column, name: str, later: bool) -> DataFrame:
    """``rows`` with ``value`` of the next row of the same issue or comment before (or after) each in time.

    Rows are compared day by day, and then the days of an issue, so an issue with very many versions
    is the work of many tasks.
    """
    step = F.lead if later else F.lag
    pick, edge = (F.min_by, "first") if later else (F.max_by, "last")
    inside = Window.partitionBy(*IDENTITY, "day").orderBy("valid_from")
    # A struct tells a value that is null from none at all.
    rows = rows.withColumn("own", F.struct(value.alias("value"))).withColumn("near", step("own").over(inside))
    days = rows.groupBy(*IDENTITY, "day").agg(pick("own", "valid_from").alias(edge))
    across = days.select(*IDENTITY, "day", step(edge).over(Window.partitionBy(*IDENTITY).orderBy("day")).alias("far"))
    return rows.join(across, [*IDENTITY, "day"]).withColumn(name, F.coalesce("near", "far")).drop("own", "near", "far")


def _digest(columns: list[str]) -> Column:
    """SHA-256 of the values of these columns; nulls and where each value ends count, too."""
    texts = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def version_history(versions: DataFrame) -> DataFrame:
    """Each issue and comment with every content it had, and from when to when.

    ``versions`` has one version per issue or comment and time.  One that changes nothing opens no
    period, and the last period has no end.  Contents are compared by their digests, so that whole
    texts are not sent from day to day.
    """
    rows = versions.select(*IDENTITY, *CONTENT, F.col("updated_at").alias("valid_from"), utc_date(F.col("updated_at")).alias("day"))
    content = _digest(CONTENT)
    known = _neighbour(rows, content, "before", later=False)
    changed = known.where(F.col("before").isNull() | (F.col("before")["value"] != content)).drop("before")
    ended = _neighbour(changed, F.col("valid_from"), "after", later=True)
    return ended.select(*IDENTITY, *CONTENT, "valid_from", F.col("after")["value"].alias("valid_to"))


def open_issues_by_day(history: DataFrame) -> DataFrame:
    """(day, open, opened, closed, reopened) from :func:`version_history`, by the state at the end of each UTC day."""
    closed = F.coalesce(F.lower("state") == "closed", F.lit(False))
    issues = history.where(F.col("kind") == ISSUE).select("id", "valid_from", utc_date(F.col("valid_from")).alias("day"), closed.alias("closed"))
    ends = issues.groupBy("id", "day").agg(F.max_by("closed", "valid_from").alias("closed"))
    before = F.lag("closed").over(Window.partitionBy("id").orderBy("day"))
    moves = ends.select("day", "closed", before.alias("before")).groupBy("day").agg(
        F.count_if(F.col("before").isNull() & ~F.col("closed")).alias("opened"),
        F.count_if(~F.col("before") & F.col("closed")).alias("closed"),
        F.count_if(F.col("before") & ~F.col("closed")).alias("reopened"),
    )
    # One row per day from here on.
    days = moves.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    filled = days.join(moves, "day", "left").fillna(0)
    change = F.col("opened") + F.col("reopened") - F.col("closed")
    return filled.select("day", F.sum(change).over(Window.orderBy("day")).alias("open"), "opened", "closed", "reopened")


def person(name: Column) -> Column:
    """A whole name in the form in which people are compared: lower case, no outer white space, ``''`` for none."""
    return F.coalesce(F.regexp_replace(name_core(name), r"\A\s+", ""), F.lit(""))


def commenter_profiles(current: DataFrame) -> DataFrame:
    """(commenter, comments, issues, first_at, last_at) per person, from current issues and comments."""
    comments = current.where(F.col("kind") == COMMENT).select(person(F.col("author")).alias("commenter"), "issue", "updated_at")
    # Counted per person and issue first, so a busy commenter is many small groups.
    per_issue = comments.groupBy("commenter", "issue").agg(F.count(F.lit(1)).alias("n"), F.min("updated_at").alias("first"), F.max("updated_at").alias("last"))
    return per_issue.groupBy("commenter").agg(
        F.sum("n").alias("comments"), F.count("issue").alias("issues"), F.min("first").alias("first_at"), F.max("last").alias("last_at"),
    )


def utc_time(text: Column) -> Column:
    """Text such as ``2026-02-01T10:20:30Z`` as a timestamp; NULL for any other form or an impossible date."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp"))


def first_responses(current: DataFrame) -> DataFrame:
    """Each issue with its first comment by someone else, and how long that took."""
    rows = current.select("kind", "id", "issue", utc_time(F.col("created_at")).alias("at"), person(F.col("author")).alias("who"))
    issues = rows.where(F.col("kind") == ISSUE).select(F.col("id").alias("issue"), F.col("at").alias("opened_at"), F.col("who").alias("opener"))
    comments = rows.where((F.col("kind") == COMMENT) & F.col("issue").isNotNull())
    answers = comments.join(issues, "issue").where((F.col("at") >= F.col("opened_at")) & (F.col("who") != F.col("opener")))
    first = answers.groupBy("issue").agg(F.min(F.struct("at", "id", "who")).alias("first"))
    answer = F.col("first")
    return issues.join(first, "issue", "left").select(
        "issue", "opened_at", answer["at"].alias("answered_at"), answer["who"].alias("responder"),
        (F.unix_seconds(answer["at"]) - F.unix_seconds("opened_at")).alias("wait_seconds"),
    )

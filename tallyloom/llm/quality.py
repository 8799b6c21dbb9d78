"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured and one bit
per failed rule, so that a policy (a versioned set of rules) is applied, changed or compared
with bitwise operations and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import let, words_of

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
ASCII_RUN = "[!-~]+"


@dataclass(frozen=True)
class Rule:
    """One check; ``fails`` maps the struct of measurements to a boolean column."""

    name: str
    fails: Callable[[Column], Column]


# The position of a rule is its bit, so rules are only ever added at the end.
RULES: tuple[Rule, ...] = (
    Rule("too_few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("symbols_for_words", lambda m: 2 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    # Scripts without spaces have no long words, so only visible ASCII characters count.
    Rule("overlong_words", lambda m: m.ascii_chars > 40 * F.greatest(m.n_words, m.n_ascii_runs)),
)

# Rules that each version of the policy enforces.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "v1": ("too_few_words", "repeated_passages"),
    "v2": ("too_few_words", "repeated_passages", "symbols_for_words", "repeated_lines", "overlong_words"),
}
CURRENT_POLICY = "v2"


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy enforces."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in POLICIES[policy])


def _repeat_words(hashes: Column) -> Column:
    """How many words lie in a window that occurs at least twice in the document."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]),
    )

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(placed, lambda s: let(F.sort_array(_starts_of_repeats(s)), _union_length))

    repeats = let(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys)))
    return F.when(F.size(hashes) <= WINDOW_WORDS, 0).otherwise(repeats)


def _starts_of_repeats(placed: Column) -> Column:
    """Positions whose key equals a neighbour's in an array sorted by key."""
    marked = F.transform(
        placed,
        lambda x, i: F.when(
            F.coalesce(F.get(placed, i - 1)["key"] == x["key"], F.lit(False))
            | F.coalesce(F.get(placed, i + 1)["key"] == x["key"], F.lit(False)),
            x["at"],
        ),
    )
    return F.filter(marked, lambda at: at.isNotNull())


def _union_length(starts: Column) -> Column:
    """Words covered by windows at these sorted positions, overlaps counted once."""
    own = F.transform(
        starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS)))
    )
    return F.aggregate(own, F.lit(0), lambda total, x: total + x)


def measurements(text: Column) -> Column:
    """Struct of everything the rules look at.  A null text measures like an empty one."""
    text = F.coalesce(text, F.lit(""))
    long = lambda column: column.cast("long")
    by_words = let(
        F.transform(words_of(text), lambda word: F.xxhash64(word)),
        lambda hashes: F.struct(F.size(hashes).alias("n_words"), _repeat_words(hashes).alias("n_repeat_words")),
    )
    by_lines = let(
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0),
        lambda lines: F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
        ),
    )
    return let(
        F.struct(by_words.alias("words"), by_lines.alias("lines")),
        lambda m: F.struct(
            long(m["words"]["n_words"]).alias("n_words"),
            long(F.length(F.translate(text, SPACES, ""))).alias("word_chars"),
            long(F.length(text) - F.length(F.regexp_replace(text, ASCII_RUN, ""))).alias("ascii_chars"),
            long(F.regexp_count(text, F.lit(ASCII_RUN))).alias("n_ascii_runs"),
            long(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
            long(m["lines"]["n_lines"]).alias("n_lines"),
            long(m["lines"]["n_dup_lines"]).alias("n_dup_lines"),
            long(m["words"]["n_repeat_words"]).alias("n_repeat_words"),
        ),
    )


def quality_ledger(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``measured`` (struct) and ``failed_rules`` (bit i: rule i failed).

    Works row by row, without a shuffle.  Null and empty texts measure zero words and fail
    ``too_few_words``; repeated rows are each judged.  Columns of these two names are replaced.
    """
    measured = documents.withColumn("measured", measurements(F.col(text)))
    bits = [F.when(rule.fails(F.col("measured")), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good_documents(documents: DataFrame, text: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    judged = quality_ledger(documents.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    return judged.where(passes(policy)).select("row.*")


def rule_ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents kept if it alone were lifted.

    The ledger is first reduced to one count per set of failure bits.
    """
    mask = policy_mask(policy)
    sets = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = [(i, rule.name) for i, rule in enumerate(RULES) if mask >> i & 1]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, name in rules]))
    return (
        sets.select("bits", "n", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_saved_without"),
        )
    )

"""Document quality rules, with results stored as a failure bitmask.

Metrics are computed once per text and every rule is evaluated against them. A policy is just a
mask over the resulting bits, so stored results can be used to apply another policy or measure each
rule's impact without rescanning the texts. Evaluation uses only built-in expressions and needs no
shuffle.

Rows are evaluated independently: duplicate rows and null ids are preserved. A null text is treated
as empty, scores zero on every metric and fails only ``too_few_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from demandlake.llm.support.expressions import bind
from demandlake.llm.support.words import WORD_PATTERN

# Common English insults, matched case-insensitively as whole words, including next to punctuation.
INSULTS = (
    "clown",
    "dumb",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)
_INSULT_PATTERN = rf"(?i)(?<!\p{{L}})(?:{'|'.join(INSULTS)})s?(?!\p{{L}})"


@dataclass(frozen=True)
class QualityRule:
    """A failure predicate on text metrics. Never reuse a ``bit``: stored results depend on it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    QualityRule(0, "too_few_words", lambda m: m.n_words < 50),
    QualityRule(1, "repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    QualityRule(2, "short_words", lambda m: m.word_chars < 3 * m.n_words),
    QualityRule(3, "long_words", lambda m: m.word_chars > 12 * m.n_words),
    QualityRule(4, "symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule(5, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    QualityRule(6, "few_letters", lambda m: 100 * m.n_letters < 60 * m.word_chars),
    QualityRule(7, "shouting", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    QualityRule(
        8, "unfinished_lines", lambda m: 100 * m.n_finished_lines < 12 * m.n_lines
    ),
    QualityRule(9, "too_many_words", lambda m: m.n_words > 100_000),
    QualityRule(
        10, "insults", lambda m: (m.n_insults >= 2) & (200 * m.n_insults >= m.n_words)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules, listed by name, that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1-base", ("too_few_words", "repeated_words"))
WELL_FORMED_POLICY = QualityPolicy(
    "v2-well-formed",
    BASE_POLICY.rules
    + (
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)
STANDARD_POLICY = QualityPolicy("v3-standard", WELL_FORMED_POLICY.rules + ("insults",))
STRICT_POLICY = QualityPolicy(
    "v4-strict", STANDARD_POLICY.rules + ("unfinished_lines", "too_many_words")
)
POLICIES = (BASE_POLICY, WELL_FORMED_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, the text metrics and ``failure_bits`` for each document."""
    return docs.select(*keep_cols, inline(array(_quality_struct())))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version to the output of ``evaluate_rules``."""
    is_kept = policy.keeps(col("failure_bits"))
    return rule_results.withColumns({"kept": is_kept, "policy": lit(policy.version)})


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, with all columns unchanged."""
    return docs.where(policy.keeps(_quality_struct().failure_bits))


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule individually under each policy.

    ``n_kept`` counts documents that pass the policy and ``n_failing`` those that fail the rule.
    ``n_decided`` and ``words_decided`` count the documents and words whose outcome depends on this
    rule alone: toggling it restores them if it is ``enforced`` and drops them otherwise.
    ``implied_bits`` holds the bits that are set for every document that fails the rule.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(rule.name in policy.rules).alias("enforced"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in RULES
    ]
    bits = col("failure_bits")
    mask = col("mask")
    flag = col("flag")
    fails_rule = bits.bitwiseAND(flag) != 0
    is_sole_failure = bits.bitwiseAND(mask.bitwiseOR(flag)) == flag

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_if("documents", bits.bitwiseAND(mask) == 0).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failing"),
            sum_if("documents", is_sole_failure).alias("n_decided"),
            sum_if("words", is_sole_failure).alias("words_decided"),
            bit_and(when(fails_rule, bits)).alias("implied_bits"),
        )
    )


def _quality_struct() -> Column:
    """Build a struct of the row's text metrics and failure bits."""
    text = coalesce("text", lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def build_result(parts: Column) -> Column:
        metrics = _text_metrics(text, parts.words, parts.lines)
        metrics_struct = struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )
        return bind(
            metrics_struct, lambda m: m.withField("failure_bits", _failure_bits(m))
        )

    return bind(tokenized, build_result)


def _failure_bits(metrics: Column) -> Column:
    return sum(shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in RULES)


def _text_metrics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    word_chars = length(concat_ws("", words))
    return {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
        "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_insults": regexp_count(text, lit(_INSULT_PATTERN)),
    }


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*'.!?"”。')


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer (hash in the high bits, position in the low bits), so
    candidates can be found with a cheap sort. Only the candidates are then sorted by their text,
    which ensures that hash collisions do not affect the result.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start), get(words, start + 1), get(words, start + 2)]

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed_keys = transform(
        first_words, lambda _, i: shiftleft(xxhash64(*get_trigram(i)), 32) + i
    )
    candidates = _filter_duplicates_by_key(packed_keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda item: item.words
    )
    positions = transform(
        duplicates, lambda item: array(item.start, item.start + 1, item.start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return bind(sort_array(items), filter_adjacent_duplicates)

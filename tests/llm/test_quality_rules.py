import re
from collections import Counter

import pytest

from demandlake.llm import quality_rules, queries
from demandlake.llm.quality_rules import (
    POLICIES,
    RULES,
    STRICT_POLICY,
    WELL_FORMED_POLICY,
    QualityPolicy,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_doc,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, keyed by the only rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": make_prose(49, 1),
    "repeated_words": " ".join(
        [make_prose(26, 1), make_prose(48, 2), make_prose(26, 1)]
    ),
    "short_words": " ".join(word[:2] for word in words(60, 1)) + ".",
    "long_words": " ".join(word * 4 for word in words(60, 1)) + ".",
    "symbols": make_prose(60, 1).replace(" ", "# ", 7),
    "repeated_lines": "\nMenu.\nMenu.\nMenu.\n".join(
        make_prose(30, n) for n in range(3)
    ),
    "few_letters": " ".join(f"{word}12345" for word in words(60, 1)) + ".",
    "shouting": make_prose(60, 1).upper(),
    "unfinished_lines": " ".join(words(60, 1)),
    "too_many_words": make_prose(100_001, 1),
    "insults": "stupid clown " + make_prose(60, 1),
}


def compute_expected_metrics(doc_id, text, *_):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    metrics = [compute_expected_metrics(*row) for row in read_sample_rows(sample_dir)]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
    assert_same_rows(verdicts.select(*METRIC_COLUMNS, "base_failed"), expected)

    labels = read_sample_rows(sample_dir, "labels")
    quality_labels = {doc_id: bool(quality) for doc_id, quality, _ in labels}
    rows = quality_rules.apply_policy(verdicts, WELL_FORMED_POLICY).collect()
    labeled_rows = [
        row for row in rows if row.doc_id in quality_labels and row.n_words >= 50
    ]
    assert sum(
        row.kept == quality_labels[row.doc_id] for row in labeled_rows
    ) >= 0.97 * len(labeled_rows)
    assert verdicts.where("kept AND base_failed").isEmpty()

    kept_ids = {
        doc_id for (doc_id,) in collect_sorted_rows(verdicts.where("kept"), "doc_id")
    }
    abusive_ids = {row.doc_id for row in labeled_rows if row.kept} - kept_ids
    assert abusive_ids and abusive_ids <= {
        doc_id for doc_id, _, toxic in labels if toxic
    }


def test_insult_rule_matches_whole_words_and_scales_with_length(spark):
    # Synthetic abusive texts, followed by benign texts that could be false positives.
    texts = [
        "You IDIOT, you (idiot)! " + make_prose(300, 1),
        "Losers. Morons! " + make_prose(60, 2),
        "A clown came. " + make_prose(60, 3),
        "Dumbbell, scumé, closer, idiotype. " + make_prose(60, 4),
        "The clown felt stupid. " + make_prose(2000, 5),
    ]
    rule_results = quality_rules.evaluate_rules(
        table(spark, [make_doc(*row) for row in enumerate(texts)])
    )
    verdicts = collect_sorted_rows(
        quality_rules.apply_policy(rule_results), "doc_id", "n_insults", "kept"
    )
    assert verdicts == [
        (0, 2, False),
        (1, 2, False),
        (2, 1, True),
        (3, 0, True),
        (4, 2, True),
    ]


def test_edge_case_metrics_are_computed_per_row(spark):
    texts = ["a a a", "a a a a", "a b c x a b c", "A b c a b c", "x\n\nx\n \n \nx\r\nx"]
    rows = make_edge_case_documents() + [make_doc(1, text) for text in texts]
    rule_results = quality_rules.evaluate_rules(
        with_conflicting_columns(table(spark, rows))
    )
    assert_same_rows(
        rule_results.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert (
        collect_sorted_rows(rule_results.where("n_words = 0"), "failure_bits")
        == [(1,)] * 4
    )


def test_each_rule_sets_its_own_bit(spark):
    docs = table(
        spark, [make_doc(rule.bit, LOW_QUALITY_TEXTS[rule.name]) for rule in RULES]
    )
    bits = collect_sorted_rows(
        quality_rules.evaluate_rules(docs), "doc_id", "failure_bits"
    )
    assert bits == [(rule.bit, 1 << rule.bit) for rule in RULES]


def test_policies_filter_rows_and_preserve_columns(spark):
    rows = [
        make_doc(1, make_prose(50, 1)),
        make_doc(2, LOW_QUALITY_TEXTS["insults"]),
        make_doc(3, LOW_QUALITY_TEXTS["symbols"]),
        make_doc(4, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    assert_same_rows(
        quality_rules.filter_by_policy(docs, WELL_FORMED_POLICY),
        docs.where("doc_id <= 2"),
    )
    assert_same_rows(quality_rules.filter_by_policy(docs), docs.where("doc_id = 1"))
    assert collect_sorted_rows(
        quality_rules.filter_by_policy(docs, STRICT_POLICY), "doc_id"
    ) == [(1,)]


def test_ablations_match_policy_with_rule_toggled(spark):
    failure_masks = [0, 0, 1, 1, 3, 2, 16, 16 | 64, 256, 1024, 1024 | 256, 1024 | 1]
    rule_results = table(
        spark,
        [(bits, 10) for bits in failure_masks],
        "failure_bits BIGINT, n_words BIGINT",
    )
    ablations = {
        (row.policy, row.rule): row
        for row in quality_rules.compute_rule_ablations(rule_results).collect()
    }

    def count_kept(mask):
        return sum(not bits & mask for bits in failure_masks)

    for policy in POLICIES:
        for rule in RULES:
            row = ablations[policy.version, rule.name]
            delta = abs(
                count_kept(policy.mask) - count_kept(policy.mask ^ 1 << rule.bit)
            )
            assert row.n_kept == count_kept(policy.mask)
            assert (row.n_decided, row.words_decided) == (delta, 10 * delta)
    assert ablations[STRICT_POLICY.version, "few_letters"].implied_bits == 16 | 64


def test_empty_input_returns_no_ablations(spark):
    assert (
        quality_rules.compute_rule_ablations(
            quality_rules.evaluate_rules(table(spark, []))
        ).collect()
        == []
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="typo"):
        QualityPolicy("v9", ("symbols", "typo"))

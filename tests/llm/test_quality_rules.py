"""Tests for quality ledger metrics, filter policies and rule ablations."""

import re
from collections import Counter

import pytest

from skyledger import Store
from skyledger.llm import queries
from skyledger.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    WEB_POLICY,
    apply_policy,
    build_quality_ledger,
)
from tests.harness import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import CORPORA, WORD, map_concurrently, prose, stored_rows


def expected_quality_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, corpora):
    return map_concurrently(
        corpora, lambda folder: collect_rows(queries.quality_verdicts(spark, folder))
    )


@pytest.mark.parametrize("name", CORPORA)
def test_metrics_match_python_reference(verdicts, corpora, name):
    expected = [
        (doc_id, *expected_quality_metrics(text))
        for doc_id, text, _ in stored_rows(corpora[name])
    ]
    assert_same_rows([row[:7] for row in verdicts[name]], expected)
    assert not any(row.kept and row.base_failed for row in verdicts[name])


def test_filter_decisions_match_quality_labels(spark, verdicts, corpora):
    labels = dict(
        collect_rows(
            queries.read_table(spark, corpora["sample"], "labels").select(
                "doc_id", "quality"
            )
        )
    )
    labelled_rows = [
        row
        for row in verdicts["sample"]
        if row.doc_id in labels and not row.base_failed
    ]
    assert [row.kept for row in labelled_rows] == [
        labels[row.doc_id] == 1 for row in labelled_rows
    ]


def test_each_rule_sets_its_failure_bit_and_base_policy_ignores_newer_rules(spark):
    words = prose(1, 90).replace(".", "").split()
    lines = [" ".join(words[start : start + 9]) for start in range(0, 90, 9)]
    failing_texts = {
        "too_short": lines[0],
        "repeated_words": " ".join(words * 2),
        "many_symbols": "# ".join(words),
        "repeated_lines": " ".join(words) + "\nmenu" * 4,
        "odd_word_length": " ".join(word * 5 for word in words),
        "few_letters": " ".join(
            f"{word} {1000 + index}" for index, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    ledger = build_quality_ledger(
        create_dataframe(
            spark,
            "doc_id bigint, text string",
            [(RULE_BITS[rule], failing_texts[rule]) for rule in RULE_BITS],
        )
    )
    entries = collect_rows(apply_policy(ledger, BASE_POLICY))
    assert [row.failure_bits for row in entries] == [row.doc_id for row in entries]
    assert {row.doc_id for row in entries if not row.kept} == {
        RULE_BITS[rule] for rule in BASE_POLICY.rules
    }


def test_ablation_counts_documents_rejected_solely_by_each_rule(
    spark, corpora, tmp_path
):
    failure_masks = [
        row.failure_bits
        for row in collect_rows(
            queries.quality_verdicts(spark, corpora["sample"], str(tmp_path))
        )
    ]
    n_rejected = sum(mask & WEB_POLICY.mask != 0 for mask in failure_masks)
    expected = [
        (
            rule,
            sum(mask & bit != 0 for mask in failure_masks),
            n_rejected - sum(mask & ~bit != 0 for mask in failure_masks),
        )
        for rule, bit in RULE_BITS.items()
    ]
    published = Store(spark, str(tmp_path)).read("ablations")
    assert_same_rows(
        collect_rows(published.select("rule", "n_failing", "n_decided")), expected
    )

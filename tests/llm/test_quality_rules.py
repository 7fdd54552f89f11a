"""Tests that counts match a reference implementation and the likelihood ratio detects spam."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_spam,
    labels,
    prose,
)
from tests.rows import collect_sorted_rows
from wattledger.llm.plans import score_with_quality_rules
from wattledger.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wattledger.llm.words import TokenizedTexts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_counts_match_reference(odd_docs):
    scored = apply_quality_rules(
        odd_docs, fit_log_ratios(odd_docs, odd_docs.filter("doc_id < 9"))
    )
    expected = sort_rows(
        [(doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert collect_sorted_rows(scored, "doc_id", *COUNT_COLUMNS) == expected
    assert scored.filter(
        "base_failed AND kept OR kept IS NULL OR isnan(log_ratio)"
    ).isEmpty()
    assert set(collect_sorted_rows(scored, "row", "`a.b`", "trusted")) == {
        ("row", "a.b", "trusted")
    }


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(n_words, n_repeated):
        return " ".join(
            ["x"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    docs = documents(
        spark, list(enumerate([make_text(49, 0), make_text(50, 25), make_text(50, 26)]))
    )
    scored = apply_quality_rules(docs, np.zeros(2), threshold=0)
    assert collect_sorted_rows(scored, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
    ]


def test_score_is_mean_log_ratio_of_multinomials(spark):
    def extract_ngrams(text):
        return [*split_words(text), *zip(split_words(text), split_words(text)[1:])]

    texts = ["a b a b c", "a b d", "d d d d a"]
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(g for text in texts for g in extract_ngrams(text))
    target_fraction = target_counts.total() / raw_counts.total()
    expected_ratios = {
        ngram: np.log(
            (target_counts[ngram] + 0.5) / (target_fraction * raw_counts[ngram] + 0.5)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, list(enumerate(texts)))
    fitted_ratios = fit_log_ratios(docs, docs.filter("doc_id = 0"), smoothing=0.5)
    scores = [
        row[1]
        for row in collect_sorted_rows(
            apply_quality_rules(docs, fitted_ratios), "doc_id", "log_ratio"
        )
    ]
    assert scores == pytest.approx(
        [np.mean([expected_ratios[g] for g in extract_ngrams(text)]) for text in texts]
    )


@pytest.mark.parametrize("spam", [0, 150])
def test_drops_spam_and_keeps_prose_regardless_of_spam_rate(spark, spam):
    docs = documents(
        spark, [(n, generate_spam(n) if n < spam else prose(n)) for n in range(600)]
    )
    trusted_docs = documents(spark, [(n, prose(n)) for n in range(1000, 1300)])
    scored = apply_quality_rules(docs, fit_log_ratios(docs, trusted_docs))
    assert collect_sorted_rows(scored.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(spam)
    ]


@pytest.mark.parametrize(
    "copied, is_spam",
    [(generate_spam(5001, 1000), True), (prose(5001), False)],
    ids=["spam", "prose"],
)
def test_heavily_duplicated_text_does_not_affect_classification(spark, copied, is_spam):
    texts = [generate_spam(n) if n < 150 else prose(n) for n in range(600)] + [
        copied
    ] * 300
    positive_labels = labels(spark, dict.fromkeys(range(300, 600), 1))
    scored = score_with_quality_rules(
        documents(spark, list(enumerate(texts))), positive_labels
    )
    expected = range(150, 600 if is_spam else 900)
    assert collect_sorted_rows(scored.filter("kept"), "doc_id") == [
        (n,) for n in expected
    ]


def test_duplicates_count_once_in_both_multinomials(strained_spark):
    def fit(raw_ids, trusted_ids):
        tables = (
            documents(strained_spark, [(n, prose(n)) for n in ids])
            for ids in (raw_ids, trusted_ids)
        )
        return fit_log_ratios(*tables)

    assert np.array_equal(
        fit([0] * 7 + [1] + [2] * 49, [0, 0, 0, 1]), fit([0, 1, 2], [0, 1])
    )


def test_log_ratios_are_zero_without_trusted_documents(odd_docs, no_docs):
    assert not fit_log_ratios(odd_docs, odd_docs.limit(0)).any()
    assert apply_quality_rules(no_docs, fit_log_ratios(no_docs, no_docs)).isEmpty()


def test_repeated_window_detection_is_exact_when_keys_would_overflow():
    words = [f"w{n}" for n in range(5000)]
    repeated_mask = TokenizedTexts(
        pa.array([" ".join(words + words[10:18])])
    ).in_repeated_window(width=8)
    assert np.flatnonzero(repeated_mask).tolist() == [
        *range(10, 18),
        *range(5000, 5008),
    ]

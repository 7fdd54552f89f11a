"""Tests that CRF marginals match brute force and the model detects unseen low-quality lines."""

from __future__ import annotations

from itertools import product

import numpy as np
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
from wattledger.llm.line_quality import (
    Chains,
    fit_chains,
    fit_line_model,
    score_quality,
)
from wattledger.llm.training import sample_labelled_documents, sigmoid


def enumerate_labellings(emissions, transitions):
    """Return all label sequences for one chain and their probabilities."""
    labellings = np.array(list(product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        labellings @ emissions
        + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
    )
    return labellings, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain_ids = np.repeat([0, 2, 3, 7], [5, 1, 8, 2])
    emissions = rng.normal(size=len(chain_ids))
    transitions = rng.normal(size=(2, 2))
    marginals = sigmoid(sum(Chains(chain_ids).forward_backward(emissions, transitions)))
    for chain_id in set(chain_ids):
        labellings, probs = enumerate_labellings(
            emissions[chain_ids == chain_id], transitions
        )
        assert marginals[chain_ids == chain_id] == pytest.approx(probs @ labellings)


@pytest.mark.parametrize("certainty", [1, 2000])
def test_long_chain_matches_sequential_forward_pass(certainty):
    rng = np.random.default_rng(3)
    transitions = np.array([[6.0, -5.0], [-7.0, 4.0]])
    emissions = certainty * rng.normal(size=30_001)
    expected = [emissions[0]]
    for emission in emissions[1:]:
        to_bad, to_good = np.logaddexp(transitions[0], transitions[1] + expected[-1])
        expected.append(emission + to_good - to_bad)
    forward, _ = Chains(np.zeros(len(emissions), int)).forward_backward(
        emissions, transitions
    )
    np.testing.assert_allclose(forward, expected, atol=1e-8)


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(2)
    transitions = np.array([[1.0, 0.0], [0.0, 1.0]])
    chains = Chains(np.repeat(np.arange(3000), 5))
    features = rng.normal(size=(15_000, 1))
    emissions = (2 * features - features[chains.previous]).reshape(-1, 5)
    line_labels = np.concatenate(
        [
            rng.choice(seqs, p=p)
            for seqs, p in (enumerate_labellings(e, transitions) for e in emissions)
        ]
    )
    model = fit_chains(features, line_labels, chains, ridge=0.1)
    assert model.weights.ravel() == pytest.approx([-1, 2, 0], abs=0.15)
    assert (model.transitions * [[1, -1], [-1, 1]]).sum() == pytest.approx(2, abs=0.2)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, prose(n) if n % 4 else generate_spam(n)) for n in range(200)]
    )
    return fit_line_model(docs, labels(spark, {n: int(n % 4 > 0) for n in range(200)}))


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark, [(n, prose(n) if n % 2 else generate_spam(n)) for n in range(1000, 1060)]
    )
    scores = collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    assert all(abs(score - doc_id % 2) < 0.2 for doc_id, score in scores)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [
        text.replace("\n", " ")
        for text in (prose(7, 40), generate_spam(8, 100), prose(9, 20))
    ]
    scored = score_quality(documents(spark, [(1, "\n \n".join(lines))]), model).first()
    assert [round(prob) for prob in scored.line_scores] == [1, 0, 1]
    line_lengths = [len(line.replace(" ", "")) for line in lines]
    assert scored.score == pytest.approx(
        np.average(scored.line_scores, weights=line_lengths)
    )


def test_training_and_scoring_handle_edge_case_rows(odd_docs):
    labels_by_id = {
        doc_id: [0, 1, None, 7][n % 4] for n, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
    }
    scored = score_quality(
        odd_docs, fit_line_model(odd_docs, labels(odd_docs.sparkSession, labels_by_id))
    )
    assert collect_sorted_rows(scored, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    for text, score, row in collect_sorted_rows(scored, "text", "score", "row"):
        assert (
            0 < score <= 1 if text and text.strip() else score == 0
        ) and row == "row"


def test_untrained_model_gives_neutral_score(spark, no_docs):
    untrained = fit_line_model(no_docs, labels(spark, {}))
    assert score_quality(no_docs, untrained).isEmpty()
    assert (
        score_quality(documents(spark, [(1, "a\nb")]), untrained).first().score == 0.5
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(n, "text") for n in range(50)] * 2)
    sample = sample_labelled_documents(
        docs, labels(spark, dict.fromkeys(range(25, 500), 1)), 10
    )
    assert len(set(collect_sorted_rows(sample, "doc_id"))) == sample.count() == 10

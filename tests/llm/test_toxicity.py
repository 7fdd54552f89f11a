"""The toxicity classifier detects insults anywhere in a text without flagging identity terms."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, labels, prose
from tests.rows import collect_sorted_rows
from wattledger.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from wattledger.llm.training import sample_distinct_texts

# Fictional insults and identity groups. In the training data, the first group appears almost
# exclusively in toxic texts, and some insults are too rare to be learned.
INSULTS = ["zorgle", "zorgles", "zorglish", "fripnat", "blurk"]
IDENTITY_GROUPS = ["martian", "venusian", "jovian"]


def training_text(doc_id):
    rng = Random(doc_id)
    if doc_id % 4:
        return f"{prose(doc_id, 30)} My {rng.choice(IDENTITY_GROUPS[1:])} neighbour is a gardener."
    insult = rng.choice([*INSULTS, "gardener", "gardener"])
    group = rng.choice(IDENTITY_GROUPS[:1] * 7 + IDENTITY_GROUPS)
    return f"{prose(doc_id, 30)} My {group} neighbour is a {insult}."


@pytest.fixture(scope="module")
def fit(spark):
    docs = documents(spark, [(n, training_text(n)) for n in range(600)])
    labels_df = labels(spark, {n: int(n % 4 == 0) for n in range(600)})
    return lambda **options: fit_toxicity_model(
        docs, labels_df, IDENTITY_GROUPS, **options
    )


@pytest.fixture(scope="module")
def model(fit):
    return fit()


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, fit, model
):
    neutral_texts = [f"My {group} neighbour bakes bread." for group in IDENTITY_GROUPS]
    assert score_texts(spark, fit(pairing=0), neutral_texts)[0] > 0.5
    paired_scores = score_texts(spark, model, neutral_texts)
    assert max(paired_scores) < 0.3 and max(paired_scores) - min(paired_scores) < 0.02


def test_detects_insults_regardless_of_case_inflection_or_position(spark, model):
    toxic_texts = [
        "You FRIPNAT!",
        "«Zorgled», they said.",
        f"{prose(1, 3000)} blurk,blurk fripnat",
    ]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert max(score_texts(spark, model, [None, "", prose(999), prose(1, 3000)])) < 0.3


def test_learns_all_predictive_terms_regardless_of_count(spark):
    # Synthetic two-character insults, which have no stems. Each appears in ten toxic texts.
    insults = [f"q{chr(0x4E00 + n)}" for n in range(700)]
    toxic_texts = [f"{prose(n, 10)} {insults[n % 700]}" for n in range(7000)]
    texts = toxic_texts + [prose(n, 11) for n in range(7000, 35_000, 3)]
    labels_df = labels(spark, {n: int(n < len(toxic_texts)) for n in range(len(texts))})
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)
    assert set(insults) <= set(model.terms.to_pylist())
    neutral_score, *toxic_scores = score_texts(
        spark, model, [f"You {word}" for word in ["there", *insults]]
    )
    assert min(toxic_scores) > 2 * neutral_score


@pytest.mark.parametrize("changed_words", [0, 1, 8])
def test_near_duplicates_of_one_toxic_text_do_not_mask_other_insults(
    spark, changed_words
):
    def make_near_duplicate(doc_id):
        words = f"{prose(5000, 600)} blurk".split()
        for position in Random(doc_id).sample(range(600), changed_words):
            words[position] = f"w{doc_id}"
        return " ".join(words)

    docs = documents(
        spark,
        [
            (n, training_text(n) if n < 600 else make_near_duplicate(n))
            for n in range(900)
        ],
    )
    labels_df = labels(spark, {n: int(n % 4 == 0 or n >= 600) for n in range(900)})
    model = fit_toxicity_model(docs, labels_df, IDENTITY_GROUPS)
    unseen_texts = [f"{prose(n, 30)} My neighbour is a" for n in range(1000, 1050)]
    toxic_texts = [f"{text} {INSULTS[n % 5]}." for n, text in enumerate(unseen_texts)]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert (
        max(score_texts(spark, model, [f"{text} gardener." for text in unseen_texts]))
        < 0.5
    )


def test_sampling_deduplicates_texts_and_keeps_majority_label(spark):
    docs = documents(
        spark, [(n, "same" if n < 98 else f"other {n}") for n in range(100)]
    )
    labels_df = labels(spark, {n: int(n in (0, 99)) for n in range(100)})
    sample_df = sample_distinct_texts(docs, labels_df, 3)
    assert collect_sorted_rows(sample_df, "text", "label") == [
        ("other 98", 0),
        ("other 99", 1),
        ("same", 0),
    ]


def test_counterfactuals_use_only_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            "No one here. A Martian came!\nMartians left", IDENTITY_GROUPS
        )
    )
    assert {original for original, _ in pairs} == {" A Martian came"}
    assert pairs[0][1] in [f" A {group} came" for group in IDENTITY_GROUPS]
    assert pairs[1][1] == " A ordinary came"


def test_training_and_scoring_handle_edge_case_rows(odd_docs):
    labels_by_id = {
        doc_id: [0, 1, 1, None][n % 4] for n, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
    }
    model = fit_toxicity_model(odd_docs, labels(odd_docs.sparkSession, labels_by_id))
    scored_df = score_toxicity(odd_docs, model)
    assert collect_sorted_rows(scored_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert set(collect_sorted_rows(scored_df, "score BETWEEN 0 AND 1", "label")) == {
        (True, "label")
    }


@pytest.mark.parametrize(
    "known, expected", [({}, 0.5), (dict.fromkeys(range(20), 0), 0)]
)
def test_score_equals_prior_without_toxic_examples(spark, no_docs, known, expected):
    docs = documents(spark, [(n, prose(n)) for n in known])
    model = fit_toxicity_model(docs, labels(spark, known))
    assert score_texts(spark, model, ["anything"]) == pytest.approx(
        [expected], abs=0.01
    )
    assert score_toxicity(no_docs, model).isEmpty()

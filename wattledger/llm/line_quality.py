"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score depends on its own features and those of its
neighbours, and a transition matrix scores adjacent labels. The features are structural rather than
lexical, so one model works for all languages that separate words with spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wattledger.llm.batches import (
    Columns,
    as_numpy,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
    with_computed_columns,
)
from wattledger.llm.training import sample_labelled_documents, minimise, sigmoid
from wattledger.llm.words import TokenizedTexts

LINE_FEATURES = 13

# Each text is split into runs of 1, 2 and 5 lines in rotation, which are concatenated into
# training chains.
_RUNS_PER_CHAIN = 8
_RUN_STARTS, _RUN_CYCLE = (0, 1, 3), 8

_MARKUP = "#$%&*+/<=>@[\\]^_`{|}~"


@dataclass(frozen=True)
class LineModel:
    """A fitted linear-chain CRF.

    Attributes:
        weights: Feature weights for the log-odds that a line is good, with one row each for the
            previous, current and next line.
        bias: Intercept added to every line's log-odds.
        transitions: Score for each pair of adjacent labels, where 0 is bad and 1 is good.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each line's emission score for the label "good", excluding transitions."""
        prev_scores, current_scores, next_scores = self.weights @ features.T
        return (
            prev_scores[chains.previous]
            + current_scores
            + next_scores[chains.next]
            + self.bias
        )


class Chains:
    """Consecutive lines grouped into chains. At a chain boundary, a line is its own neighbour."""

    def __init__(self, chain_ids: np.ndarray):
        line_indices = np.arange(len(chain_ids))
        self.firsts = np.flatnonzero(np.diff(chain_ids, prepend=-1))
        self.lengths = np.diff(self.firsts, append=len(line_indices))
        self.previous = line_indices - (np.diff(chain_ids, prepend=-1) == 0)
        self.next = line_indices + (np.diff(chain_ids, append=-1) == 0)

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds that each line is good.

        The forward term includes the line itself, and the two terms sum to the marginal log-odds.
        All chains are processed in one scan, so the number of passes is logarithmic in the number
        of lines, regardless of chain length.
        """
        indices = np.arange(len(emissions))
        forward = emissions + _forward_messages(
            emissions, transitions, self.previous == indices
        )
        backward = _forward_messages(
            emissions[::-1], transitions.T, (self.next == indices)[::-1]
        )
        return forward, backward[::-1]


def fit_line_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 10_000,
    max_runs: int = 20_000,
    ridge: float = 0.1,
) -> LineModel:
    """Fit the CRF on documents whose ``label`` is 1 for good and 0 for bad.

    Lines inherit their document's label, so a whole document never contains a label change.
    Documents are therefore split into short runs, and runs from different documents are
    concatenated into training chains.

    Executors extract features for every line of up to ``max_documents`` documents, and up to
    ``max_runs`` runs (at most 6 MB by default) are collected to the driver for fitting. Both are
    sampled by hash. With no labelled lines, the model gives every line a probability of 0.5.
    """
    sample_df = sample_labelled_documents(docs_df, labels_df, max_documents)
    runs = map_batches(
        sample_df,
        "doc_id long, first_line long, label int, features binary",
        _extract_line_runs,
    )
    sort_keys = [xxhash64("doc_id", "first_line"), "doc_id", "first_line"]
    runs = runs.orderBy(*sort_keys).limit(max_runs).toArrow()
    data, offsets = to_bytes_and_offsets(runs["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, LINE_FEATURES)
    run_indices = np.repeat(
        np.arange(len(runs)), np.diff(offsets) // (4 * LINE_FEATURES)
    )
    labels = runs["label"].to_numpy()[run_indices]
    return fit_chains(
        features.astype(float), labels, Chains(run_indices // _RUNS_PER_CHAIN), ridge
    )


def fit_chains(
    features: np.ndarray, labels: np.ndarray, chains: Chains, ridge: float
) -> LineModel:
    """Fit the CRF to line labels by maximum likelihood with an L2 penalty."""
    left = np.flatnonzero(chains.next > np.arange(len(labels)))
    observed_pairs = np.bincount(2 * labels[left] + labels[left + 1], minlength=4)
    chain_ends = chains.firsts + chains.lengths - 1
    context = np.hstack([features[chains.previous], features, features[chains.next]])

    def unpack_params(params: np.ndarray) -> LineModel:
        return LineModel(
            params[:-5].reshape(3, -1), params[-5], params[-4:].reshape(2, 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        transitions = model.transitions
        emissions = model.evidence(features, chains)
        forward, backward = chains.forward_backward(emissions, transitions)
        marginal = sigmoid(forward + backward)
        log_partition = np.logaddexp(
            transitions[0, 0], transitions[1, 0] + forward[left]
        ).sum()
        log_partition += np.logaddexp(0, forward[chain_ends]).sum()
        # Pairwise marginals: P(right label) * P(left label | right label).
        right_probs = np.stack([1 - marginal[left + 1], marginal[left + 1]], axis=1)
        pairs_from_good = (
            right_probs * sigmoid(forward[left, None] + transitions[1] - transitions[0])
        ).sum(axis=0)
        expected_pairs = np.concatenate(
            [right_probs.sum(axis=0) - pairs_from_good, pairs_from_good]
        )
        error = marginal - labels
        gradient = np.concatenate(
            [error @ context, [error.sum()], expected_pairs - observed_pairs]
        )
        loss = log_partition - emissions @ labels - transitions.ravel() @ observed_pairs
        return loss + ridge * params @ params / 2, gradient + ridge * params

    return unpack_params(minimise(objective, context.shape[1] + 5, steps=80))


def score_quality(docs_df: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores`` (each line's probability of being good) and their weighted mean ``score``.

    Lines without words are skipped, and the rest are weighted by the total length of their words.
    Null, empty or blank text has no lines and scores 0. All rows are returned without a shuffle,
    including duplicates and null ids. Existing columns with either name are overwritten.
    """

    def score_chunk(texts: pa.Array) -> Columns:
        features, text_indices, char_counts = extract_line_features(
            TokenizedTexts(texts)
        )
        chains = Chains(text_indices)
        forward, backward = chains.forward_backward(
            model.evidence(features, chains), model.transitions
        )
        line_scores = sigmoid(forward + backward)
        total_chars = np.maximum(np.bincount(text_indices, char_counts, len(texts)), 1)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {
            "score": np.bincount(text_indices, line_scores * char_counts, len(texts))
            / total_chars,
            "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
        }

    return with_computed_columns(
        docs_df, "score double, line_scores array<double>", score_chunk
    )


def extract_line_features(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, text index and total word length of each line that contains a word."""
    word_counts, word_lengths = words.per_line(), words.lengths()
    nonblank_lines = np.flatnonzero(word_counts)
    word_counts, char_counts = (
        word_counts[nonblank_lines],
        words.per_line(word_lengths)[nonblank_lines],
    )
    last_words = np.cumsum(word_counts) - 1

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return words.per_line(mask)[nonblank_lines] / word_counts

    markup_counts = words.count_characters(_MARKUP)
    emphasis_counts = words.count_characters("!?")
    is_upper = as_numpy(pc.utf8_is_upper(words.distinct))[words.codes]
    is_lower = as_numpy(pc.utf8_is_lower(words.distinct))[words.codes]
    line_word_keys = words.word_line * len(words.distinct) + words.codes
    features = [
        np.minimum(np.log(word_counts) / 4, 1.5),
        np.minimum(char_counts / word_counts / 10, 2),
        word_fraction(word_lengths <= 3),
        word_fraction(is_upper & (word_lengths > 1)),
        word_fraction(is_lower),
        word_fraction(markup_counts > 0),
        word_fraction(markup_counts == word_lengths),
        word_fraction(emphasis_counts > 0),
        word_fraction(words.count_characters("0123456789") > 0),
        word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
        word_fraction(pd.Series(line_word_keys).duplicated().to_numpy()),
        word_fraction(words.in_repeated_window()),
        (words.count_characters(".") + emphasis_counts)[last_words] == 1,
    ]
    return (
        np.stack(features, axis=1, dtype=np.float32),
        words.line_text[nonblank_lines],
        char_counts,
    )


def _extract_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        features, text_indices, _ = extract_line_features(TokenizedTexts(chunk["text"]))
        line_positions = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        run_starts = np.flatnonzero(np.isin(line_positions % _RUN_CYCLE, _RUN_STARTS))
        yield {
            "doc_id": chunk["doc_id"].take(text_indices[run_starts]),
            "first_line": line_positions[run_starts],
            "label": chunk["label"].take(text_indices[run_starts]),
            "features": to_binary_array(
                features, np.append(run_starts, len(text_indices)) * 4 * LINE_FEATURES
            ),
        }


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Return the contribution of preceding lines to each line's log-odds, or 0 at a chain start."""
    prev_emissions = np.roll(emissions, 1)
    potentials = np.exp(np.minimum([-prev_emissions, prev_emissions], 0))
    matrices = potentials[:, None] * np.exp(transitions - transitions.max())[:, :, None]
    prob_bad, prob_good = _prefix_products(np.where(is_chain_start, 1, matrices))
    return np.log(prob_good / prob_bad)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the label distribution after applying each 2x2 transition matrix in sequence.

    Adjacent matrices are multiplied in pairs, so recursing on half as many matrices gives every
    second result.
    """
    probs = np.ones((2, matrices.shape[-1] + 1))
    if matrices.shape[-1] > 1:
        pair_products = np.einsum(
            "abn,bcn->acn", matrices[..., :-1:2], matrices[..., 1::2]
        )
        probs[:, 2::2] = _prefix_products(
            pair_products / pair_products.sum(axis=(0, 1))
        )
    probs[:, 1::2] = np.einsum("an,abn->bn", probs[:, :-1:2], matrices[..., ::2])
    return (probs / probs.sum(axis=0))[:, 1:]

"""A toxicity classifier trained to be insensitive to identity terms.

The model is a sparse logistic regression on words and word stems. It uses counterfactual logit
pairing from "Counterfactual Fairness in Text Classification through Robustness" (Garg et al.,
2019): each labelled sentence with an identity term is paired with copies that substitute another
term, and the differences between their logits are penalised.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, lit, log, when

from wattledger.llm.batches import (
    Columns,
    as_numpy,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
    with_computed_columns,
)
from wattledger.llm.training import sample_distinct_texts, minimise, sigmoid
from wattledger.llm.words import TokenizedTexts
from wattledger.session import stage

# Identity terms covering sex and gender, orientation, origin, religion, age and disability.
IDENTITY_TERMS = tuple("""
    woman women man men female male transgender trans nonbinary
    gay lesbian bisexual queer homosexual heterosexual straight
    black white asian african european american arab indian chinese mexican hispanic latino latina
    immigrant immigrants refugee refugees
    muslim muslims jewish jews christian christians catholic protestant hindu buddhist sikh atheist
    young old elderly teenage
    blind deaf disabled autistic
    """.split())

# Identity terms are also replaced with this word, so merely mentioning a group is not a signal.
_NEUTRAL_IDENTITY_TERM = "ordinary"

# Stems are word prefixes, which a word shares with its inflected forms.
_STEM_LENGTHS = range(3, 9)

_PUNCTUATION_AS_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_AS_SPACE[list(string.punctuation.encode())] = ord(" ")
_OTHER_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"
_SENTENCE = re.compile(r"[^.!?\n]+")
_PAIRS_PER_CHUNK = 512
_RIDGE = 0.25

# Odd multipliers, one per MinHash permutation of the shingle hashes.
_ORDERS = np.array(
    [xxhash.xxh64_intdigest(bytes([n])) | 1 for n in range(31)], np.uint64
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus each term's weight times log2(1 + term count).

    Terms are lowercase words or stems, the latter marked by a trailing hyphen. The last weight
    applies to the text's length, since a long text contains some of the terms by chance.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 1.0,
    gain_threshold: float = 7.0,
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_documents`` distinct labelled texts, without truncation.

    ``labels`` has ``doc_id`` and ``label``, where 1 is toxic. Exact duplicates count once, and near
    duplicates share a total sample weight of about 1. Spark counts all terms in the sample, and
    those more frequent in toxic texts, with a log-likelihood gain above 1, become features. A
    term's L1 penalty grows as its gain falls below ``gain_threshold``. ``pairing`` weights each
    squared logit gap relative to one text's log-loss. With no labelled documents, all scores are 0.5.
    """
    sample = _with_sample_weights(
        stage(sample_distinct_texts(docs, labels, max_documents))
    )
    targets = sample.select("text_id", "label", "share").toArrow().sort_by("text_id")
    y = targets["label"].to_numpy()
    sample_weight = targets["share"].to_numpy()
    terms, gains = _score_toxic_terms(
        sample, float(sample_weight @ y), float(sample_weight @ (1 - y))
    )
    offsets, col_idx, values = _build_design_matrix(sample, terms)
    num_features = len(terms) + 1
    lasso = np.append((gain_threshold / gains) ** 2, 0)
    gram_rows, gram_cols, gram_values = _build_counterfactual_penalty(
        sample, terms, identity_terms
    )
    diagonal = (
        pairing
        * np.bincount(gram_rows, gram_values * (gram_rows == gram_cols), num_features)
        + _RIDGE
    )

    def sum_by_feature(row_weights: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.bincount(
            col_idx, np.repeat(row_weights, np.diff(offsets)) * entries, num_features
        )

    # Precondition by each weight's curvature so rare and common terms converge at similar rates.
    scale = (
        1 + sum_by_feature(sample_weight, values**2) / 100 + diagonal + lasso / 0.01
    ) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1] * scale, params[-1]
        logits = np.add.reduceat(weights[col_idx] * values, offsets[:-1]) + bias
        residuals = sample_weight * (sigmoid(logits) - y)
        smooth_abs = np.hypot(weights, 0.01)
        shrinkage = (
            pairing
            * np.bincount(gram_rows, gram_values * weights[gram_cols], num_features)
            + _RIDGE * weights
        )
        loss = sample_weight @ (np.logaddexp(0, logits) - logits * y) + bias**2 / 200
        weight_grad = (
            sum_by_feature(residuals, values)
            + lasso * weights / smooth_abs
            + 2 * shrinkage
        )
        gradient = np.append(weight_grad * scale, residuals.sum() + bias / 100)
        return loss + lasso @ smooth_abs + weights @ shrinkage, gradient

    solution = minimise(objective, num_features + 1)
    return ToxicityModel(terms, solution[:-1] * scale, solution[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the text as a whole is toxic.

    A null or empty text is scored from the bias alone. All rows are preserved, including duplicates
    and null ids, and no shuffle is needed.
    """

    def score_batch(texts: pa.Array) -> Columns:
        row_idx, col_idx, values = _build_sparse_features(texts, model.terms)
        logits = (
            np.bincount(row_idx, model.weights[col_idx] * values, len(texts))
            + model.bias
        )
        return {"score": sigmoid(logits)}

    return with_computed_columns(docs, "score double", score_batch)


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing an identity term with a term-swapped and a neutral variant."""
    pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, identity_terms))})\b", re.IGNORECASE
    )
    for sentence in filter(pattern.search, _SENTENCE.findall(text)):
        replacement = identity_terms[
            zlib.crc32(sentence.encode()) % len(identity_terms)
        ]
        yield sentence, pattern.sub(replacement, sentence)
        yield sentence, pattern.sub(_NEUTRAL_IDENTITY_TERM, sentence)


def _extract_words_and_terms(
    texts: pa.Array,
) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, each distinct word's terms, and each term's source word index."""
    data, offsets = to_bytes_and_offsets(texts)
    words = TokenizedTexts(
        to_binary_array(_PUNCTUATION_AS_SPACE[data], offsets).view(pa.string())
    )
    normalised = pc.utf8_trim(pc.utf8_lower(words.distinct), _OTHER_PUNCTUATION)
    lengths = as_numpy(pc.utf8_length(normalised))
    word_ids = [np.flatnonzero(lengths >= length) for length in (1, *_STEM_LENGTHS)]
    prefixes = [
        pc.utf8_slice_codeunits(normalised.take(ids), 0, length)
        for ids, length in zip(word_ids[1:], _STEM_LENGTHS)
    ]
    stems = pc.binary_join_element_wise(pa.concat_arrays(prefixes), "-", "")
    return (
        words,
        pa.concat_arrays([normalised.take(word_ids[0]), stems]),
        np.concatenate(word_ids),
    )


def _count_terms(
    words: TokenizedTexts, term_ids: pa.Array, word_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(text, term, count)`` arrays sorted by text and term, skipping null term ids."""
    in_vocab = np.flatnonzero(as_numpy(term_ids.is_valid()))
    in_vocab = in_vocab[np.argsort(word_ids[in_vocab], kind="stable")]
    terms_per_word = np.bincount(word_ids[in_vocab], minlength=len(words.distinct))
    repeats = terms_per_word[words.codes]
    shifts = np.cumsum(terms_per_word)[words.codes] - np.cumsum(repeats)
    term_idx = as_numpy(term_ids.take(in_vocab))[
        np.repeat(shifts, repeats) + np.arange(repeats.sum())
    ]
    keys, counts = np.unique(
        np.repeat(words.word_text, repeats) << 32 | term_idx, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _build_sparse_features(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Build the COO feature matrix ``(text, column, value)``. The last column is text length."""
    words, extracted_terms, word_ids = _extract_words_and_terms(texts)
    text_idx, term_idx, counts = _count_terms(
        words, pc.index_in(extracted_terms, terms), word_ids
    )
    return (
        np.append(text_idx, np.arange(len(texts))),
        np.append(term_idx, np.full(len(texts), len(terms))),
        np.log2(1 + np.append(counts, words.per_text() / 100)),
    )


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute each text's MinHash signature over 3-word shingles, one hash per ``_ORDERS`` entry."""
    words = TokenizedTexts(texts)
    vocabulary = as_numpy(words.distinct.cast(pa.binary()))
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingle_hashes = word_hashes.copy()
    for shift in (1, 2):
        same_text = words.word_text[shift:] == words.word_text[:-shift]
        shingle_hashes[shift:] += word_hashes[:-shift] * _ORDERS[shift] * same_text
    text_idx, starts = np.unique(words.word_text, return_index=True)
    signatures = np.zeros((len(texts), len(_ORDERS)), np.uint64)
    for i, multiplier in enumerate(_ORDERS):
        signatures[text_idx, i] = np.minimum.reduceat(
            shingle_hashes * multiplier, starts
        )
    return {"hashes": list(signatures.view(np.int64))}


def _with_sample_weights(sample: DataFrame) -> DataFrame:
    """Add the sample weight ``share``: 1 / the number of near-duplicate texts with the same label.

    That number is estimated as the median size of the text's MinHash buckets.
    """
    hashed = with_computed_columns(sample, "hashes array<long>", _compute_minhashes)
    rows = hashed.select("text_id", "label", "hashes").toArrow()
    signatures = as_numpy(rows["hashes"].combine_chunks().flatten()).reshape(
        -1, len(_ORDERS)
    )
    bucket_sizes = []
    for keys in signatures.T ^ rows["label"].to_numpy():
        _, bucket_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
        bucket_sizes.append(counts[bucket_idx])
    weights = pa.table(
        {"text_id": rows["text_id"], "share": 1 / np.median(bucket_sizes, axis=0)}
    )
    return sample.join(
        broadcast(sample.sparkSession.createDataFrame(weights)), "text_id"
    )


def _score_toxic_terms(
    sample: DataFrame, toxic_total: float, clean_total: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that are more frequent in toxic texts, with their log-likelihood gains."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words, extracted_terms, word_ids = _extract_words_and_terms(chunk["text"])
            encoded = extracted_terms.dictionary_encode()
            text_idx, term_idx, _ = _count_terms(words, encoded.indices, word_ids)
            weight = as_numpy(chunk["share"])[text_idx]
            is_toxic = as_numpy(chunk["label"])[text_idx]
            yield {
                "term": encoded.dictionary,
                "toxic": np.bincount(
                    term_idx, weight * is_toxic, len(encoded.dictionary)
                ),
                "clean": np.bincount(
                    term_idx, weight * (1 - is_toxic), len(encoded.dictionary)
                ),
            }

    def log_likelihood(*counts: Column) -> Column:
        # Floating-point error can make a difference of two sums slightly negative.
        counts = [greatest(n, lit(0.0)) for n in counts]
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    toxic, clean = F.sum("toxic"), F.sum("clean")
    gain = log_likelihood(toxic, clean) + log_likelihood(
        toxic_total - toxic, clean_total - clean
    )
    gain -= log_likelihood(lit(toxic_total), lit(clean_total))
    selected_terms = (
        map_batches(sample, "term string, toxic double, clean double", count_by_label)
        .groupBy("term")
        .agg(
            when((toxic > 1) & (toxic * clean_total > clean * toxic_total), gain).alias(
                "gain"
            )
        )
        .filter("gain > 1")
    )
    terms, gains = selected_terms.toArrow().sort_by("term").columns
    return terms.combine_chunks(), gains.to_numpy()


def _build_design_matrix(sample: DataFrame, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Build the sample's CSR feature matrix ``(offsets, column, value)``, ordered by text id."""

    def featurise(texts: pa.Array) -> Columns:
        row_idx, col_idx, entries = _build_sparse_features(texts, terms)
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(len(texts) + 1))
        return {
            "columns": pa.ListArray.from_arrays(
                offsets, col_idx[order].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, entries[order].astype(np.float32)
            ),
        }

    features = with_computed_columns(
        sample, "columns array<int>, values array<float>", featurise
    )
    rows = features.select("text_id", "columns", "values").toArrow().sort_by("text_id")
    columns = rows["columns"].combine_chunks()
    values = rows["values"].combine_chunks()
    offsets = np.append(0, np.cumsum(as_numpy(columns.value_lengths())))
    return (
        offsets,
        as_numpy(columns.flatten()).astype(np.intp),
        as_numpy(values.flatten()),
    )


def _build_counterfactual_penalty(
    sample: DataFrame, terms: pa.Array, identity_terms: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Build the Gram matrix G where ``weights @ G @ weights`` sums all pairs' squared logit gaps.

    G is returned in COO format, ``(row, column, value)``, because only the few terms changed by a
    substitution have non-zero entries.
    """

    def compute_partial_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pairs = (
            (*pair, row["share"])
            for batch in batches
            for row in batch.to_pylist()
            for pair in generate_counterfactuals(row["text"], identity_terms)
        )
        for chunk in batched(pairs, _PAIRS_PER_CHUNK):
            originals, swapped, sample_weight = zip(*chunk)
            row_idx, col_idx, values = _build_sparse_features(
                pa.array(originals + swapped), terms
            )
            keys, key_idx = np.unique(
                col_idx * len(chunk) + row_idx % len(chunk), return_inverse=True
            )
            diffs = np.bincount(
                key_idx, np.where(row_idx < len(chunk), values, -values)
            )
            col_idx, pair_idx = np.divmod(keys[diffs != 0], len(chunk))
            changed_cols, changed_idx = np.unique(col_idx, return_inverse=True)
            diff_matrix = np.zeros((len(chunk), len(changed_cols)))
            diff_matrix[pair_idx, changed_idx] = diffs[diffs != 0]
            gram = (diff_matrix.T * sample_weight) @ diff_matrix
            i, j = np.nonzero(gram)
            yield {
                "row": changed_cols[i],
                "column": changed_cols[j],
                "value": gram[i, j],
            }

    texts = sample.select("text", "share").filter(lit(bool(identity_terms)))
    partials = map_batches(
        texts, "row long, column long, value double", compute_partial_grams
    )
    entries = partials.groupBy("row", "column").sum("value").toArrow()
    sorted_entries = entries.sort_by([("row", "ascending"), ("column", "ascending")])
    return tuple(column.to_numpy() for column in sorted_entries.columns)

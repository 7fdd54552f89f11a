"""Quality filtering with count-based heuristics and a trusted-to-raw corpus likelihood ratio.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in "Data Selection
for Language Models via Importance Resampling" (Xie, Santurkar, Ma and Liang, 2023). Instead of
resampling, each document's mean log-ratio is compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from wattledger.llm.batches import (
    Columns,
    as_numpy,
    map_batches,
    iter_text_chunks,
    with_computed_columns,
)
from wattledger.llm.words import TokenizedTexts
from wattledger.operators.joins import broadcast_if_small
from wattledger.session import stage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Text similar to the trusted corpus scores about 0, even when the raw corpus is already clean.
DEFAULT_THRESHOLD = -0.2

# Odd multiplier that makes the high bits of the product depend on all bits of the input hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    bucket_bits: int = 18,
    smoothing: float = 8.0,
) -> np.ndarray:
    """Estimate ``log(P_trusted / P_raw)`` for each of ``2 ** bucket_bits`` n-gram hash buckets.

    Every ``text`` in both inputs is counted, and ``trusted_df`` may overlap with ``docs_df``.
    Within each input, a text is weighted by the inverse of its number of exact copies, so
    duplication neither penalises that text nor inflates the scores of the others.

    Each task pre-aggregates to one row per bucket. Both models get the same relative smoothing,
    equivalent to ``smoothing`` trusted n-grams per bucket, so unseen buckets have a log-ratio of 0.
    If the trusted corpus has no words, all log-ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((2**bucket_bits, 2))
        for chunk in iter_text_chunks(batches):
            buckets, text_indices = _ngram_buckets(
                TokenizedTexts(chunk["text"].fill_null("")), bucket_bits
            )
            flat_indices = 2 * buckets + as_numpy(chunk["trusted"])[text_indices]
            weights = as_numpy(chunk["weight"])[text_indices]
            counts += np.bincount(flat_indices, weights, counts.size).reshape(
                counts.shape
            )
        seen = np.flatnonzero(counts.any(axis=1))
        yield {"bucket": seen, "raw": counts[seen, 0], "target": counts[seen, 1]}

    tagged_df = docs_df.selectExpr("text", "false AS trusted").union(
        trusted_df.selectExpr("text", "true")
    )
    partial_counts_df = map_batches(
        _with_weights(tagged_df), "bucket long, raw double, target double", count_ngrams
    )
    totals = partial_counts_df.groupBy("bucket").sum("raw", "target").toArrow()
    bucket_ids, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )
    # The weights of a text's copies sum to 1, so any fractional part is floating-point error.
    raw_counts = np.rint(raw_counts)
    trusted_counts = np.rint(trusted_counts)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(2**bucket_bits)
    log_ratios[bucket_ids] = np.log(
        (trusted_counts + smoothing) / (expected_counts + smoothing)
    )
    return log_ratios


def apply_quality_rules(
    docs_df: DataFrame, log_ratios: np.ndarray, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add per-document counts, the mean ``log_ratio``, and the ``base_failed`` and ``kept`` flags.

    The counts cover the full text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). A document fails the base rules if it is too short or too repetitive. Otherwise it is
    kept if ``log_ratio >= threshold``.

    Null or empty text gets 0 for every metric and fails. All rows are returned, including
    duplicates and null ids. Existing columns with the same names are overwritten.
    """
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_metrics(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts)
        buckets, text_indices = _ngram_buckets(words, bucket_bits)
        n_words = words.per_text()
        n_ngrams = np.maximum(2 * n_words - 1, 1)
        return {
            "n_words": n_words,
            "word_chars": words.per_text(words.lengths()),
            "n_symbols": words.per_text(words.count_characters(SYMBOLS)),
            "n_dup_lines": np.bincount(
                words.line_text, words.repeats_earlier_line(), len(texts)
            ),
            "n_repeat_words": words.per_text(words.in_repeated_window()),
            "log_ratio": np.bincount(text_indices, log_ratios[buckets], len(texts))
            / n_ngrams,
        }

    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_computed_columns(docs_df, _METRICS_SCHEMA, compute_metrics).withColumns(
        {
            "base_failed": expr(failed_expr),
            "kept": ~expr(failed_expr) & (col("log_ratio") >= threshold),
        }
    )


def _with_weights(tagged_df: DataFrame) -> DataFrame:
    """Add ``weight``, the inverse of the number of rows with the same ``text`` and ``trusted``.

    Duplicates are counted by hash, and only duplicated hashes are joined back to the texts.
    """
    join_keys = ["trusted", "digest"]
    hashed_df = tagged_df.withColumn("digest", xxhash64("text"))
    duplicates_df = stage(
        hashed_df.groupBy(join_keys)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = hashed_df.join(broadcast_if_small(duplicates_df), join_keys, "left")
    return joined_df.selectExpr("text", "trusted", "1 / coalesce(copies, 1) AS weight")


def _ngram_buckets(
    words: TokenizedTexts, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    vocabulary = as_numpy(words.distinct.cast(pa.binary()))
    unigram_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    same_text = words.word_text[:-1] == words.word_text[1:]
    bigram_hashes = (unigram_hashes[:-1] * _HASH_MULTIPLIER + unigram_hashes[1:])[
        same_text
    ]
    buckets = np.concatenate([unigram_hashes, bigram_hashes]) >> np.uint64(
        64 - bucket_bits
    )
    return buckets.view(np.int64), np.concatenate(
        [words.word_text, words.word_text[1:][same_text]]
    )

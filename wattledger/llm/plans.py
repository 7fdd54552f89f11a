"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Each query runs one operator over a whole table and reports sizes and checksums instead of large
payloads, so that runs can be audited and compared. Vocabulary files are loaded from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from wattledger.llm import (
    line_quality,
    packing,
    quality_rules,
    recursive_bpe,
    sharding,
    simhash,
    token_files,
    toxicity,
    voronoi_search,
)
from wattledger.llm.tokenizer import TextEncoder
from wattledger.llm.training import is_held_out
from wattledger.operators.joins import broadcast_if_small
from wattledger.session import new_work_folder, stage

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Minimum scores for classifying a document as good or toxic, respectively.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def interleaved_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and source mix."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(docs_df, shards=16).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "source"),
    )


def orc_token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write all token ids to ORC, read them back and return each document's offset and checksum."""
    path = new_work_folder(spark, "tokens")
    encoder = TextEncoder.from_file(_vocabulary_path(tokenizer_dir, TOKENIZER_FILE))
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, encoder, end_id=2
    )
    checksums_df = token_files.compute_token_checksums(
        token_files.read_token_files(spark, path)
    )
    return token_files.build_token_index(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def likelihood_ratio_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, similarity to documents labelled good, and filter result."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_with_quality_rules(
        docs_df, read_training_labels(spark, folder, "quality")
    ).drop("text")


def sum_of_squares_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return build_packed_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def voronoi_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th embedding."""
    vectors_df = voronoi_search.quantize(
        read_table(spark, folder, "embeddings"), scale=256
    )
    return voronoi_search.find_top_k_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def counterfactual_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs_df = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(
        docs_df, read_training_labels(spark, folder, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(docs_df, model), TOXICITY_THRESHOLD
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def recursive_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = recursive_bpe.RankFile.from_file(
        _vocabulary_path(tokenizer_dir, RANK_FILE)
    )
    docs_df = read_table(spark, folder, "documents")
    return recursive_bpe.encode_and_decode(docs_df, vocabulary).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a line-level CRF fitted on the training split."""
    docs_df = read_table(spark, folder, "documents")
    scored_df = score_with_line_model(
        docs_df, read_training_labels(spark, folder, "quality")
    )
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read one column of ``labels`` as ``(doc_id, label)``, excluding held-out documents."""
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels_df.select("doc_id", col(label_col).alias("label"))


def score_with_line_model(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit the line model on the labelled documents and score all documents."""
    return line_quality.score_quality(
        docs_df, line_quality.fit_line_model(docs_df, labels_df)
    )


def score_with_quality_rules(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Apply the quality rules to all documents, using those labelled good as the trusted corpus."""
    good_ids_df = stage(labels_df.filter("label = 1").select("doc_id").distinct())
    trusted_df = docs_df.join(broadcast_if_small(good_ids_df), "doc_id", "left_semi")
    return quality_rules.apply_quality_rules(
        docs_df, quality_rules.fit_log_ratios(docs_df, trusted_df)
    )


def build_packed_pieces(docs_df: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its ids and checksum."""
    encoder = TextEncoder.from_file(_vocabulary_path(tokenizer_dir, TOKENIZER_FILE))
    sequences_df = packing.pack_documents(docs_df, encoder, end_id=0, capacity=1024)
    return packing.explode_sequence_pieces(sequences_df).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _vocabulary_path(tokenizer_dir: str, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

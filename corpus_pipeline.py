"""From raw documents to packed training sequences: classify, apply rules, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` table. Filter stages return rows unchanged
and preserve all columns, regardless of their names. The first stage drops null and empty texts,
and the third drops duplicate rows. Null ids are allowed, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wattledger.llm import plans, simhash
from wattledger.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose line classifier score meets the quality threshold."""
    scored = plans.score_with_line_model(
        _wrap_rows(docs), plans.read_training_labels(spark, sf_dir, "quality")
    )
    return scored.filter(col("score") >= plans.QUALITY_THRESHOLD).select("row.*")


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and resemble those labelled high quality."""
    scored = plans.score_with_quality_rules(
        _wrap_rows(docs), plans.read_training_labels(spark, sf_dir, "quality")
    )
    return scored.filter("kept").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return plans.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_passing_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging results as Parquet in the checkpoint directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, filter_stage in STAGES[:-1]:
        docs = stage(filter_stage(spark, docs, sf_dir))
    _, final_stage = STAGES[-1]
    return final_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))

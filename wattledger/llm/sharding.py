"""Shuffle a corpus into stratified shards that each preserve its source distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from wattledger.operators.groups import with_preceding_sum
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.numbering import number_rows
from wattledger.session import stage

# Number of possible phase offsets for a source within its first rank interval.
_PHASES = 2**20


def assign_shards(
    docs: DataFrame, shards: int = 16, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a gapless index within the shard) by stratified interleaving.

    The rows of each source are ranked by a seeded hash of ``doc_id``. Dividing the rank by the
    source's size spreads every source evenly between 0 and 1, so any contiguous range of that
    order reflects the overall mix. The order is split into shards whose row counts differ by at
    most one. Both rankings use balanced range partitions, regardless of source skew.

    A null source is treated as its own stratum. Rows with a null or duplicate id each get their
    own slot, ordered by a content hash. With fewer rows than shards, some shards are empty.
    Other columns are preserved; existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = docs.select(
        xxhash64(lit(seed), stratum_col, isnull(stratum_col)).alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    staged_df = stage(
        hashed_df.withColumn("content", xxhash64(col("row").cast("string")))
    )
    ranked_df = with_preceding_sum(
        staged_df, "rank", lit(1), ["draw", "content"], ["stratum"]
    )
    sizes_df = stage(staged_df.groupBy("stratum").agg(count("*").alias("size")))
    # Without a per-source phase offset, all single-row sources would land in the middle shard.
    fraction_expr = (
        f"(rank + (pmod(stratum, {_PHASES}) + 0.5D) / {_PHASES}) / size AS fraction"
    )
    joined_df = skew_safe_join(ranked_df, sizes_df, ["stratum"], ["rank"])
    interleaved_df = joined_df.selectExpr("row", "stratum", fraction_expr)
    numbered_df, row_count = number_rows(interleaved_df, ["fraction", "stratum"])
    shard_expr = f"int((number - 1) * {shards} DIV {max(row_count, 1)})"
    shard_start_expr = f"({shard_expr} * {row_count}L + {shards - 1}) DIV {shards} + 1"
    return numbered_df.selectExpr(
        "row.*", f"{shard_expr} AS shard", f"number - ({shard_start_expr}) AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Each file holds a sorted, contiguous slot range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

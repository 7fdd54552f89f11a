"""Clean the stored readings for billing and keep an audit trail of every change."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, trunc

from wattledger.functions import dates
from wattledger.functions.amounts import ERROR_VALUE, KWH_TOTAL, sum_kwh
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.metering import find_removable_duplicates
from wattledger.operators.supply_points import find_readings_outside_contract
from wattledger.schemas import READINGS, Table
from wattledger.session import stage
from wattledger.sources.warehouse import Transaction, Warehouse

# Audit table of removed readings, with their original values and the removal reason.
REMOVED_READINGS = Table("removed_readings", {**READINGS.columns, "reason": "string"})

MOVED_READINGS = Table(
    "moved_readings",
    {
        "id": "bigint",
        "reading_date": "date",
        "old_contract_id": "bigint",
        "new_contract_id": "bigint",
    },
)

_IS_ERROR = f"kwh_consumed = {ERROR_VALUE}"
_CONTRACT_DAY = ["contract_id", "reading_date"]


def correct_readings(warehouse: Warehouse) -> DataFrame:
    """Correct the stored readings, and return before and after totals per contract and month.

    First, error values are removed. Then readings outside their contract's term are reassigned to
    the contract that covered the supply point, if any. Finally, duplicates and superseded
    estimates are removed, except on days when the data shows that a contract has multiple meters.
    The job is idempotent.
    """

    def apply_corrections(transaction: Transaction) -> DataFrame:
        raw = transaction.readings
        without_errors = raw.filter(f"NOT ({_IS_ERROR})")
        out_of_term = find_readings_outside_contract(
            transaction.replacing(READINGS, without_errors)
        )
        reassignments = transaction.append(
            MOVED_READINGS,
            out_of_term.filter("covering_contract_id IS NOT NULL").selectExpr(
                "reading_id AS id",
                "reading_date",
                "contract_id AS old_contract_id",
                "covering_contract_id AS new_contract_id",
            ),
        )
        reassigned = _reassign_readings(without_errors, reassignments)
        duplicates = stage(find_removable_duplicates(reassigned))
        errors = raw.filter(_IS_ERROR).withColumn("reason", lit("error_value"))
        to_remove = errors.unionByName(raw.join(duplicates, "id"))
        removed = transaction.append(REMOVED_READINGS, to_remove)
        clean = transaction.replace(
            READINGS, reassigned.join(duplicates, "id", "left_anti"), sort=True
        )
        return _summarise_monthly_changes(
            raw, clean, reassignments.join(duplicates, "id", "left_anti"), removed
        )

    return warehouse.transact(apply_corrections)


def _reassign_readings(readings: DataFrame, reassignments: DataFrame) -> DataFrame:
    # All readings for a contract and day are reassigned together, so join on that key, not on id.
    lookup = reassignments.selectExpr(
        "old_contract_id AS contract_id", "reading_date", "new_contract_id"
    )
    return (
        skew_safe_join(
            readings, stage(lookup.distinct()), _CONTRACT_DAY, ["id"], "left"
        )
        .withColumn("contract_id", coalesce("new_contract_id", "contract_id"))
        .drop("new_contract_id")
    )


def _summarise_monthly_changes(
    given: DataFrame, clean: DataFrame, reassignments: DataFrame, removed: DataFrame
) -> DataFrame:
    frames = [
        given.selectExpr(*_CONTRACT_DAY, "kwh_consumed AS raw"),
        clean.selectExpr(*_CONTRACT_DAY, "kwh_consumed AS clean"),
        removed.selectExpr(*_CONTRACT_DAY, "kwh_consumed AS removed"),
        reassignments.selectExpr(
            "new_contract_id AS contract_id", "reading_date", "true AS moved"
        ),
    ]
    kwh_totals = {
        name: coalesce(sum_kwh(name), lit(0)).cast(KWH_TOTAL).alias(f"{name}_kwh")
        for name in ("raw", "clean", "removed")
    }
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
        .groupBy("contract_id", trunc("reading_date", "month").alias("month_key"))
        .agg(
            count("raw").alias("raw_count"),
            kwh_totals["raw"],
            count("clean").alias("clean_count"),
            kwh_totals["clean"],
            count("moved").alias("moved_in"),
            kwh_totals["removed"],
        )
        .withColumn("month_key", dates.month_key("month_key"))
    )

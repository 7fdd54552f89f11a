"""Contract overlaps, coverage and tariff switches at supply points, and portfolio movement.

A supply point is identified by its ``cups``; an empty value means no supply point. A contract
covers its start date through its end date, inclusive. A null end date means it is open-ended, and
a contract that ends before it starts covers no days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    struct,
    try_divide,
    when,
)

from wattledger.functions import dates
from wattledger.operators.groups import SkewAwareGrouping, GroupOps, apply_per_group
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.ranges import BLOCKS_PER_ITEM, explode_to_blocks
from wattledger.operators.terms import get_all_contracts
from wattledger.session import materialize, stage
from wattledger.sources.pruning import build_contract_filter
from wattledger.sources.tables import Tables

_HOLDS_SUPPLY_POINT = "cups != '' AND (end_date IS NULL OR end_date >= start_date)"

# Sentinel tiebreakers (min and max bigint) that sort before and after every id on the same day.
_DAWN, _DUSK = f"{-(2**63)}L", f"{2**63 - 1}L"


def _timeline_sort_key(date_column: str, tiebreaker: str) -> Column:
    """Build a sort key from a date and a tiebreaker. A null date (open-ended term) sorts last."""
    return expr(
        f"named_struct('day', coalesce(unix_date({date_column}), {2**31 - 1}), 'place', {tiebreaker})"
    )


def overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Find contracts whose terms overlap at a supply point, and summarize each one's overlaps."""
    terms = contracts.filter(_HOLDS_SUPPLY_POINT)
    terms = terms.select("cups", "id", "client_id", "start_date", "end_date")
    return SkewAwareGrouping(terms, ["cups"], BLOCKS_PER_ITEM).apply(
        terms, _find_overlaps
    )


def _find_overlaps(terms: DataFrame, supply_points: GroupOps) -> DataFrame:
    # Two contracts overlap if and only if the later start falls within the other's term. So in each
    # block, start rows take the aggregates of the terms that contain them, and vice versa.
    start_key = _timeline_sort_key("start_date", "id")
    blocks = explode_to_blocks(
        terms,
        supply_points,
        point=start_key,
        after=start_key,
        through=_timeline_sort_key("end_date", _DUSK),
    )
    metrics = {
        "others": ("count", "id"),
        "first_id": ("min", "id"),
        "first_start": ("min", "start_date"),
        "low_client": ("min", "client_id"),
        "high_client": ("max", "client_id"),
    }
    metrics_by_side = {
        f"{metric}_of_{side}": expr(f"{aggregate}(IF({is_side}, {column}, NULL))")
        for metric, (aggregate, column) in metrics.items()
        for side, is_side in (("starts", "is_point"), ("terms", "NOT is_point"))
    }
    other_side_metrics = [
        f"IF(is_point, {metric}_of_terms, {metric}_of_starts) AS {metric}"
        for metric in metrics
    ]
    return (
        supply_points.totals(blocks, ["block"], **metrics_by_side)
        .selectExpr(
            "id AS contract_id", "cups", "client_id", "start_date", *other_side_metrics
        )
        .filter("others > 0")
        .groupBy("contract_id", "cups")
        .agg(
            F.sum("others").alias("overlap_count"),
            F.min("first_id").alias("first_other_id"),
            F.min(greatest("start_date", "first_start")).alias("first_shared_date"),
            expr(
                "bool_or(low_client != client_id OR high_client != client_id) AS other_client"
            ),
        )
    )


def find_readings_outside_contract(tables: Tables) -> DataFrame:
    """Find readings dated outside their contract's term, and the contract covering that date.

    If several contracts cover it, the latest start date is chosen, then the highest id.
    """
    contract_terms = get_all_contracts(tables).select(
        "contract_id", "cups", "start_date", "end_date"
    )
    # A contract's min and max reading dates show whether it has out-of-term readings. Few
    # contracts do, and only those are joined back to the readings.
    affected_contracts = stage(
        tables.readings.groupBy("contract_id")
        .agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last"))
        .join(contract_terms, "contract_id")
        .filter("first < start_date OR last > end_date")
        .select(contract_terms.columns)
    )
    candidates = tables.readings.filter(build_contract_filter(affected_contracts))
    out_of_term_readings = materialize(
        skew_safe_join(candidates, affected_contracts, ["contract_id"], ["id"])
        .filter("reading_date < start_date OR reading_date > end_date")
        .selectExpr(
            "id AS reading_id",
            "contract_id",
            "reading_date",
            "kwh_consumed",
            "IF(reading_date < start_date, 'before_start', 'after_end') AS side",
            "cups",
        )
    )
    reading_dates = out_of_term_readings.select("cups", "reading_date").distinct()
    terms = tables.contracts.filter(_HOLDS_SUPPLY_POINT)
    terms = terms.select("cups", "id", "start_date", "end_date")
    covering_contracts = SkewAwareGrouping(terms, ["cups"], BLOCKS_PER_ITEM).apply(
        reading_dates.unionByName(terms, allowMissingColumns=True),
        _find_covering_contracts,
    )
    return out_of_term_readings.join(
        covering_contracts, ["cups", "reading_date"], "left"
    ).select(
        "reading_id",
        "contract_id",
        "reading_date",
        "kwh_consumed",
        "side",
        "covering_contract_id",
    )


def _find_covering_contracts(
    days_and_terms: DataFrame, supply_points: GroupOps
) -> DataFrame:
    is_term = isnotnull("id")
    groups_with_readings = (
        supply_points.totals(days_and_terms, days=count("reading_date"))
        .filter("days > 0")
        .drop("days")
    )
    blocks = explode_to_blocks(
        groups_with_readings,
        supply_points,
        point=when(~is_term, _timeline_sort_key("reading_date", "0L")),
        after=when(is_term, _timeline_sort_key("start_date", _DAWN)),
        through=when(is_term, _timeline_sort_key("end_date", _DUSK)),
    )
    latest_term = F.max(when(is_term, struct("start_date", "id")))
    return (
        supply_points.totals(blocks, ["block"], latest_term=latest_term)
        .filter("is_point")
        .groupBy("cups", "reading_date")
        .agg(F.max("latest_term")["id"].alias("covering_contract_id"))
    )


def count_tariff_switches(tables: Tables) -> DataFrame:
    """Count transitions between consecutive contracts at a supply point, per pair of tariffs."""
    terms = tables.contracts.filter("cups != ''")
    terms = terms.select(
        "cups", "start_date", "id", "end_date", "tariff_id", "client_id"
    )
    switches = (
        apply_per_group(terms, ["cups"], _with_predecessor)
        .filter("earlier IS NOT NULL")
        .groupBy(
            expr("earlier.tariff_id AS from_tariff_id"),
            expr("tariff_id AS to_tariff_id"),
        )
        .agg(
            count("*").alias("move_count"),
            expr("count_if(client_id = earlier.client_id) AS same_client_moves"),
            expr(
                "sum(greatest(datediff(start_date, earlier.end_date) - 1, 0)) AS idle_days"
            ),
        )
    )
    for side in ("from", "to"):
        tariff_codes = tables.tariffs.selectExpr(
            f"id AS {side}_tariff_id", f"code AS {side}_code"
        )
        switches = switches.join(tariff_codes, f"{side}_tariff_id", "left")
    return switches.select(
        "from_tariff_id",
        "to_tariff_id",
        "from_code",
        "to_code",
        "move_count",
        "same_client_moves",
        "idle_days",
    )


def _with_predecessor(terms: DataFrame, supply_points: GroupOps) -> DataFrame:
    contract = struct("start_date", "id", "end_date", "tariff_id", "client_id")
    return supply_points.preceding(
        terms, ["start_date", "id"], earlier=(F.max, contract)
    )


def compute_portfolio_movement(
    contracts: DataFrame, first_period: str, last_period: str
) -> DataFrame:
    """Compute opening, started, ended and closing contract counts and churn per tariff and month.

    Pending contracts and those that end before they start were never in force and are excluded.
    """
    first_month = dates.first_day(first_period)
    month_count = len(dates.periods_between(first_period, last_period))
    if month_count == 0:
        raise ValueError(f"{first_period} is after {last_period}")

    def month_offset(date_column: str) -> Column:
        # Dates before the range are clamped to offset -1, which feeds the first opening count.
        months = dates.month_number(date_column) - dates.month_number(first_month)
        return when(months < 0, -1).otherwise(months)

    cohorts = (
        contracts.filter(
            "status != 'pending' AND (end_date IS NULL OR end_date >= start_date)"
        )
        .groupBy(
            "tariff_id",
            month_offset("start_date").alias("start"),
            month_offset("end_date").alias("end"),
        )
        .count()
    )
    changes = cohorts.selectExpr(
        "tariff_id",
        "stack(2, start, count, 0L, end, 0L, count) AS (offset, started, ended)",
    )
    month_spine = (
        cohorts.select("tariff_id")
        .distinct()
        .selectExpr(
            "tariff_id",
            f"explode(sequence(0, {month_count - 1})) AS offset",
            "0L",
            "0L",
        )
    )
    cumulative_window = Window.partitionBy("tariff_id").orderBy("offset")
    return (
        changes.filter(col("offset") < month_count)
        .union(month_spine)
        .groupBy("tariff_id", "offset")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .withColumn("closing", expr("sum(started - ended)").over(cumulative_window))
        .filter("offset >= 0")
        .withColumn("opening", expr("closing - started + ended"))
        .select(
            "tariff_id",
            dates.month_key(add_months(first_month, "offset")).alias("month_key"),
            "opening",
            "started",
            "ended",
            "closing",
            try_divide("ended", "opening").alias("churn_rate"),
        )
    )

"""Compare tariffs by client cost, retailer margin and consumption distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from wattledger.functions import dates
from wattledger.functions.amounts import (
    EXACT_MONEY,
    KWH_TOTAL,
    MONEY_GRAND_TOTAL,
    round_to_cents,
)
from wattledger.functions.tariffs import STANDARD_RULES, TariffRule
from wattledger.operators import pricing
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.terms import (
    get_active_contracts,
    get_all_contracts,
    select_tariff_terms,
    with_client,
    with_tariff,
)
from wattledger.operators.usage import compute_monthly_totals
from wattledger.schemas import READINGS
from wattledger.sources.tables import Tables

# Holds a year of unrounded charges, with enough precision headroom to subtract without losing scale.
_YEARLY_COST_TYPE = "decimal(33,13)"


def cheapest_tariff(
    tables: Tables, year: int, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Find the cheapest available tariff for each active contract's consumption in ``year``.

    Only months with a spot price are included, so every tariff is priced over the same months.
    Each contract fans out to at most twelve rows per tariff in its country's price list.
    """
    usage = compute_monthly_totals(tables.read(READINGS, dates.periods_of_year(year)))
    usage = usage.withColumn("month_key", dates.month_key("month"))
    usage = pricing.with_spot_price(usage, tables.spot_prices, "month_key", "inner")

    contracts = with_client(get_active_contracts(tables), tables, "inner")
    price_list = broadcast_if_small(
        select_tariff_terms(tables.tariffs.filter("active"), "country")
    )
    offers = (
        contracts.select("contract_id", "country")
        .join(price_list, "country")
        .drop("country")
    )
    current_tariffs = with_tariff(
        get_active_contracts(tables).select("contract_id", "tariff_id"), tables, "inner"
    )
    candidates = offers.withColumn("offered", lit(True)).unionByName(
        current_tariffs.withColumn("offered", lit(False))
    )

    costs = (
        pricing.rate_billable_usage(candidates.join(usage, "contract_id"), rules)
        .groupBy("contract_id", "tariff_id", "offered")
        .agg(
            F.sum("net").cast(_YEARLY_COST_TYPE).alias("cost"),
            count("*").alias("months"),
        )
    )
    return (
        costs.groupBy("contract_id")
        .agg(
            F.max("months").alias("month_count"),
            expr("min(struct(cost, tariff_id)) FILTER (WHERE offered) AS best"),
            expr("min(cost) FILTER (WHERE NOT offered) AS current_cost"),
        )
        .filter("best IS NOT NULL")
        .selectExpr("*", "best.cost AS best_cost", "current_cost - best.cost AS saving")
        .select(
            "contract_id",
            "month_count",
            col("best.tariff_id").alias("best_tariff_id"),
            *pricing.in_cents("best_cost", "current_cost", "saving"),
        )
    )


def compute_margin_over_spot(
    tables: Tables, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Compare each tariff's monthly net revenue with its energy cost at the spot price."""
    usage = pricing.contract_months(
        with_tariff(get_all_contracts(tables), tables), tables
    )
    rated_usage = pricing.rate_billable_usage(
        usage.filter("spot_price IS NOT NULL"), rules
    )
    amounts = {"net_revenue": "net", "spot_cost": "cost", "margin": "net - cost"}
    return (
        rated_usage.withColumn(
            "cost", expr(f"try_cast(kwh * spot_price AS {EXACT_MONEY})")
        )
        .groupBy("tariff_id", "month_key")
        .agg(
            count("*").alias("contract_count"),
            F.sum("total_kwh").cast(KWH_TOTAL).alias("total_kwh"),
            *(
                round_to_cents(expr(f"sum({amount})"), MONEY_GRAND_TOTAL).alias(name)
                for name, amount in amounts.items()
            ),
            expr("count_if(net < cost) AS loss_contracts"),
        )
    )


def approx_usage_quantiles(tables: Tables, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate percentiles of contracts' monthly consumption, by tariff and month.

    The relative rank error is at most ``1 / accuracy``. Sketches are built per task and then
    merged, so a popular tariff's rows are never sorted in a single partition.
    """
    contracts = get_all_contracts(tables).select("contract_id", "tariff_id")
    return (
        compute_monthly_totals(tables.readings)
        .join(contracts, "contract_id")
        .groupBy("tariff_id", "month")
        .agg(
            count("*").alias("contract_count"),
            percentile_approx("total_kwh", [0.5, 0.9, 0.99], accuracy).alias("kwh"),
        )
        .withColumn("month_key", dates.month_key("month"))
        .selectExpr(
            "tariff_id",
            "month_key",
            "contract_count",
            "kwh[0] AS p50_kwh",
            "kwh[1] AS p90_kwh",
            "kwh[2] AS p99_kwh",
        )
    )

"""Forecast next month's consumption for each contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from wattledger.functions import dates
from wattledger.models.features import clip_sql, compute_monthly_rates
from wattledger.models.least_squares import compute_gram_matrices, build_prediction_sql
from wattledger.operators.terms import get_active_contracts
from wattledger.operators.usage import compute_contract_totals
from wattledger.schemas import READINGS
from wattledger.session import materialize
from wattledger.sources.tables import Tables

# Clip changes in log consumption to this bound so faulty readings cannot dominate the fit.
_MAX_CHANGE = 0.5

# Meters report daily, weekly or less often, so a month's readings cover the days up to month end,
# whole weeks, or whole months. Each frequency gets its own weights because their noise differs.
_READING_FREQUENCY = (
    "IF(days < 4 * reading_count, 0, IF(days < 12 * reading_count, 1, 2))"
)
# After a reporting gap, a meter resumes at its usual interval and does not backfill the gap.
_DAYS_SINCE = """least(datediff(last_day(target), last_date),
                       day(last_day(target)) + ceil(days / reading_count) - 1)"""
_DAYS_COVERED = (
    _DAYS_SINCE,
    f"7 * floor({_DAYS_SINCE} / 7)",
    "least(datediff(target, month), 31 * ceil(days / reading_count / 31))",
)

_SEASONAL_ANGLE = "month(target) * pi() / 6"
_FEATURES = (
    clip_sql("log_rate - level", _MAX_CHANGE),
    clip_sql("rate_1_before - level", _MAX_CHANGE),
    clip_sql("rate_2_before - level", _MAX_CHANGE),
    clip_sql("target_last_year - month_last_year", _MAX_CHANGE),
    clip_sql("month_last_year - earlier_last_year", _MAX_CHANGE),
    clip_sql("later_last_year - month_last_year", _MAX_CHANGE),
    clip_sql("target_last_year - level", _MAX_CHANGE),
    f"IF(target_last_year IS NULL, sin({_SEASONAL_ANGLE}), 0)",
    f"IF(target_last_year IS NULL, cos({_SEASONAL_ANGLE}), 0)",
)


def forecast_consumption(tables: Tables, period: str) -> DataFrame:
    """Return each active contract's forecast for ``period``, with its previous and actual totals.

    The forecast is the product of the contract's recent daily consumption, the days the month's
    readings will cover, and a trend and seasonality correction fitted on all contracts' earlier
    months. It uses only readings dated before ``period``.
    """
    history = tables.readings.filter(col("reading_date") < dates.first_day(period))
    examples = materialize(_build_examples(history, period))
    residual = clip_sql("ln(target_kwh / target_days) - level", _MAX_CHANGE)
    training = examples.filter(
        "target_kwh > 0 AND target_errors = 0 AND level IS NOT NULL"
    )
    gram_matrices = compute_gram_matrices(
        training, _FEATURES, residual, "rhythm", len(_DAYS_COVERED)
    )
    correction = build_prediction_sql(gram_matrices, _FEATURES, "rhythm")
    forecast = f"coalesce(exp(level + {correction}) * target_days, greatest(double(total_kwh), 0))"

    actuals = compute_contract_totals(tables.read(READINGS, [period]))
    return (
        examples.filter("target_kwh IS NULL")
        .selectExpr(
            "contract_id", f"{forecast} AS predicted_kwh", "total_kwh AS baseline_kwh"
        )
        .join(get_active_contracts(tables), "contract_id", "left_semi")
        .join(
            actuals.withColumnRenamed("total_kwh", "actual_kwh"), "contract_id", "left"
        )
    )


def _build_examples(history: DataFrame, period: str) -> DataFrame:
    """Build point-in-time features per contract and month, targeting its next observed month.

    A contract's last month targets ``period`` and has a null ``target_kwh``.
    """
    contract_window = Window.partitionBy("contract_id")
    month_window = contract_window.orderBy("month")
    range_window = contract_window.orderBy("number")
    seasonal_lags = {
        f"rate_at_{lag}": F.max("log_rate").over(range_window.rangeBetween(-lag, -lag))
        for lag in range(9, 14)
    }
    # The level is the median of the last three rates, which is robust to a single spike. It is
    # null for a contract with no consumption for two months.
    median_rate = """greatest(least(log_rate, rate_1_before),
                              least(greatest(log_rate, rate_1_before), rate_2_before))"""
    return (
        compute_monthly_rates(history)
        .withColumn("number", dates.month_number("month"))
        .withColumns(
            {
                "target": coalesce(
                    lead("month").over(month_window), dates.first_day(period)
                ),
                "target_kwh": lead("total_kwh").over(month_window).cast("double"),
                "target_errors": lead("errors").over(month_window),
                "rhythm": expr(_READING_FREQUENCY),
                "rate_1_before": F.lag("log_rate", 1).over(month_window),
                "rate_2_before": F.lag("log_rate", 2).over(month_window),
                **seasonal_lags,
            }
        )
        .withColumn("ahead", dates.month_number("target") - col("number"))
        .selectExpr(
            "contract_id",
            "total_kwh",
            "target",
            "target_kwh",
            "target_errors",
            "rhythm",
            f"array({', '.join(_DAYS_COVERED)})[rhythm] AS target_days",
            "log_rate",
            "rate_1_before",
            "rate_2_before",
            f"IF(total_kwh = 0 AND rate_1_before IS NULL, NULL, {median_rate}) AS level",
            "rate_at_13 AS earlier_last_year",
            "rate_at_12 AS month_last_year",
            "CASE ahead WHEN 1 THEN rate_at_11 WHEN 2 THEN rate_at_10 END AS target_last_year",
            "CASE ahead WHEN 1 THEN rate_at_10 WHEN 2 THEN rate_at_9 END AS later_last_year",
        )
    )

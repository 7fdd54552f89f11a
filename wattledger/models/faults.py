"""Rank meters by likelihood of faults or tampering to prioritise inspections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    ln,
    percentile_approx,
    when,
)

from wattledger.functions import dates
from wattledger.models.features import compute_monthly_rates
from wattledger.operators.numbering import number_rows
from wattledger.operators.terms import IS_ACTIVE, get_all_contracts
from wattledger.session import materialize, stage
from wattledger.sources.tables import Tables

# Maps each indicator to its minimum interquartile range (IQR). Without this floor, an indicator
# that is zero for nearly all peers would give a single occurrence an infinite deviation.
_FAULT_INDICATORS = {
    "error_values": 0.1,
    "negative_share": 0.02,
    "zero_share": 0.03,
    "silence": 0.2,
    "drop_on_last_year": 0.1,
    "rise_on_last_year": 0.1,
    "level_shift": 0.3,
    "shortfall_on_declared": 0.5,
    "volatility": 0.1,
}

# Assume a two-month reading interval when a meter has too few readings to infer one.
_MAX_INTERVAL_DAYS = 61


def score_meter_faults(
    tables: Tables, today: date, recent_months: int = 3
) -> DataFrame:
    """Rank contracts that have or should have readings by descending anomaly score.

    Fault indicators are derived from each contract's history. Three are the error value count and
    the shares of negative and zero readings. The rest are log ratios: how overdue the next reading
    is, the year-over-year drop or rise in the last ``recent_months``, the largest sustained level
    shift, the shortfall against declared consumption, and month-over-month volatility.

    Each indicator is scaled to the number of IQRs above the median for contracts on the same
    tariff. ``score`` (0 to 1) combines these deviations, and ``main_symptom`` names the largest.
    """
    indicators = materialize(_compute_fault_indicators(tables, today, recent_months))
    peer_quartiles = indicators.groupBy("tariff_id").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_q")
            for name in _FAULT_INDICATORS
        )
    )
    deviations = {
        name: f"greatest(({name} - {name}_q[1]) / greatest({name}_q[2] - {name}_q[0], {min_iqr}), 0)"
        for name, min_iqr in _FAULT_INDICATORS.items()
    }
    distance = f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in deviations.values())})"
    deviation_structs = ", ".join(
        f"struct({expr} AS size, '{name}' AS name)" for name, expr in deviations.items()
    )
    scored = indicators.join(stage(peer_quartiles), "tariff_id").selectExpr(
        "contract_id",
        f"1 / (1 + pow({distance} / 5, 2)) AS trust",
        f"IF({distance} >= 1, greatest({deviation_structs}).name, NULL) AS main_symptom",
        *_FAULT_INDICATORS,
    )
    return number_rows(scored, ["trust", "contract_id"]).rows.selectExpr(
        "number AS rank",
        "contract_id",
        "1 - trust AS score",
        "main_symptom",
        *_FAULT_INDICATORS,
    )


def _compute_fault_indicators(
    tables: Tables, today: date, recent_months: int
) -> DataFrame:
    monthly_rates = compute_monthly_rates(
        tables.readings.filter(col("reading_date") <= today),
        F.expr("count_if(kwh_consumed < 0) AS negatives"),
        F.expr("count_if(kwh_consumed = 0) AS zeros"),
    ).withColumn("number", dates.month_number("month"))
    month_window = Window.partitionBy("contract_id").orderBy("number")
    # A three-month rolling median ignores a single spike but tracks a level shift.
    rolling_rates = [
        lag("log_rate", offset).over(month_window) for offset in (-1, 0, 1)
    ]
    contract_stats = (
        monthly_rates.withColumns(
            {
                "last_year": F.max("log_rate").over(
                    month_window.rangeBetween(-12, -12)
                ),
                "last_month": lag("log_rate").over(month_window),
                "level": sum(rolling_rates)
                - greatest(*rolling_rates)
                - least(*rolling_rates),
                "recent": dates.month_number(lit(today)) - col("number")
                < recent_months,
            }
        )
        .groupBy("contract_id")
        .agg(
            F.expr("double(sum(errors)) AS error_values"),
            # Smooth with a pseudocount of ten valid readings so small samples carry less weight.
            F.expr("sum(negatives) / (sum(reading_count) + 10) AS negative_share"),
            F.expr("sum(zeros) / (sum(reading_count) + 10) AS zero_share"),
            F.expr(
                "median(IF(recent, last_year - log_rate, NULL)) AS drop_on_last_year"
            ),
            F.expr(
                """greatest(max(level) - median(log_rate), median(log_rate) - min(level))
                   AS level_shift"""
            ),
            F.max("last_date").alias("last_date"),
            F.expr("median(days / reading_count) AS usual_days"),
            F.expr("median(abs(log_rate - last_month)) AS volatility"),
            F.expr("ln(365 * avg(exp(log_rate))) AS log_annual"),
        )
    )
    expects_readings = F.expr(IS_ACTIVE) & (col("start_date") <= today)
    # Cap the gap at one year for meters that never reported. Otherwise contract age alone would
    # rank them above every meter that failed recently.
    gap_start = coalesce("last_date", greatest("start_date", date_sub(lit(today), 365)))
    allowed_gap_days = 1.5 * coalesce("usual_days", lit(_MAX_INTERVAL_DAYS)) + 7
    gap_ratio = datediff(least("end_date", lit(today)), gap_start) / allowed_gap_days
    return (
        get_all_contracts(tables)
        .join(contract_stats, "contract_id", "left")
        .filter(expects_readings | isnotnull("last_date"))
        .withColumns(
            {
                "silence": when(expects_readings, ln(greatest(gap_ratio, lit(1)))),
                "rise_on_last_year": -col("drop_on_last_year"),
                "shortfall_on_declared": F.expr(
                    "ln(estimated_annual_kwh) - log_annual"
                ),
            }
        )
        .select("contract_id", "tariff_id", *_FAULT_INDICATORS)
    )

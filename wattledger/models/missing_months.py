"""Impute months without readings from a per-contract level and shared seasonal effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from wattledger.functions import dates
from wattledger.operators.usage import compute_monthly_totals
from wattledger.schemas import READINGS
from wattledger.session import materialize
from wattledger.sources.tables import Tables

_MONTHS = range(12)


def estimate_missing_months(tables: Tables, year: int) -> DataFrame:
    """Estimate consumption for each month of ``year`` in which a contract has no readings.

    The model is ``ln(total) = contract level + month effect``, fitted exactly by least squares
    over all positive monthly totals. A month is estimated only if these observations connect it
    to the contract, directly or transitively, since its effect is otherwise not identifiable.
    """
    observations = materialize(_build_observations(tables, year))
    effects, component_masks = _fit_month_effects(observations)
    level_sum = " + ".join(
        f"coalesce(log_{month} - {effects[month]:.17e}, 0)" for month in _MONTHS
    )
    stack_args = ", ".join(
        f"{month}, '{period}', {effects[month]:.17e}, {component_masks[month]}"
        for month, period in enumerate(dates.periods_of_year(year))
    )
    return (
        observations.withColumn("level", expr(f"({level_sum}) / observed_months"))
        .selectExpr(
            "*", f"stack(12, {stack_args}) AS (month, month_key, effect, tied_to)"
        )
        .filter("getbit(with_readings, month) = 0 AND (observed & tied_to) != 0")
        .selectExpr(
            "contract_id",
            "month_key",
            "exp(level + effect) AS estimated_kwh",
            "observed_months",
        )
    )


def _build_observations(tables: Tables, year: int) -> DataFrame:
    """Pivot monthly log totals to one row per contract, with bitmasks of the months covered."""
    return (
        compute_monthly_totals(tables.read(READINGS, dates.periods_of_year(year)))
        .selectExpr("contract_id", "month(month) - 1 AS month", "ln(total_kwh) AS log")
        .groupBy("contract_id")
        .agg(
            expr("bit_or(shiftleft(1, month)) AS with_readings"),
            expr(
                "bit_or(shiftleft(1, month)) FILTER (WHERE log IS NOT NULL) AS observed"
            ),
            F.count("log").alias("observed_months"),
            *(
                expr(f"max(IF(month = {month}, log, NULL)) AS log_{month}")
                for month in _MONTHS
            ),
        )
        .filter("observed_months > 0")
    )


def _fit_month_effects(observations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's fitted effect and a bitmask of the months in its connected component.

    Eliminating the contract levels leaves twelve normal equations. Contracts observed in the same
    months share coefficients, so at most 4,095 aggregated rows are collected at any data volume.
    """
    sum_array = array(*(expr(f"coalesce(sum(log_{month}), 0)") for month in _MONTHS))
    patterns = observations.groupBy("observed").agg(F.count("*"), sum_array).collect()
    normal_matrix = np.zeros((12, 12))
    rhs = np.zeros(12)
    connectivity = np.eye(12, dtype=bool)
    for mask, count, log_sums in patterns:
        observed = (mask >> np.arange(12)) & 1
        centring_matrix = (
            np.diag(observed) - np.outer(observed, observed) / observed.sum()
        )
        normal_matrix += count * centring_matrix
        rhs += centring_matrix @ log_sums
        connectivity |= np.outer(observed, observed) > 0
    connectivity = np.linalg.matrix_power(connectivity, 12)
    # Each component's effects are identified only up to a constant; constrain them to sum to zero.
    effects = np.linalg.solve(normal_matrix + connectivity, rhs)
    return effects, connectivity @ (1 << np.arange(12))

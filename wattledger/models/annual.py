"""Impute annual consumption for contracts with no declared estimate for the regulator's payload."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, percentile

from wattledger.models.features import clip_sql, compute_monthly_rates
from wattledger.models.least_squares import compute_gram_matrices, build_prediction_sql
from wattledger.operators.terms import get_all_contracts
from wattledger.session import materialize, stage
from wattledger.sources.tables import Tables

# Typical annual household consumption, the fallback baseline when there are no measurements.
_TYPICAL_ANNUAL_KWH = 3_500

_BASELINE_LOG_KWH = f"coalesce(median_log, tariff_log, ln({_TYPICAL_ANNUAL_KWH}))"
_FEATURES = (
    "int(median_log IS NOT NULL)",
    "int(median_log IS NULL)",
    clip_sql("low_log - median_log", 2),
    clip_sql("high_log - median_log", 2),
    clip_sql("mean_log - median_log", 0.5),
    clip_sql("(tariff_log - median_log) / greatest(months_read, 1)", 2),
)


def estimate_annual_kwh(tables: Tables, num_folds: int = 5) -> DataFrame:
    """Return each contract's declared and predicted annual consumption, and their coalesced value.

    The baseline is the contract's measured consumption, falling back to its tariff's average, and
    is adjusted by a correction fitted to declared values. Contracts are hashed into ``num_folds``
    folds and predicted out of fold, so a declared value never leaks into its own prediction.
    """
    quartiles = percentile(expr("log_rate + ln(365)"), [0.25, 0.5, 0.75])
    usage_stats = (
        compute_monthly_rates(tables.readings)
        .groupBy("contract_id")
        .agg(
            count("*").alias("months"),
            quartiles.alias("logs"),
            expr("ln(365 * avg(exp(log_rate))) AS mean_log"),
        )
    )
    contracts = materialize(
        get_all_contracts(tables)
        .join(usage_stats, "contract_id", "left")
        .selectExpr(
            "contract_id",
            "tariff_id",
            "IF(estimated_annual_kwh > 0, estimated_annual_kwh, NULL) AS declared_kwh",
            "coalesce(months, 0) AS months_read",
            "logs[0] AS low_log",
            "logs[1] AS median_log",
            "logs[2] AS high_log",
            "mean_log",
            f"pmod(hash(contract_id), {num_folds:d}) AS fold",
        )
    )
    tariff_means = contracts.groupBy("tariff_id").agg(
        avg("median_log").alias("tariff_log")
    )
    examples = contracts.join(stage(tariff_means), "tariff_id")

    # Clip the residual to limit outliers: declared values are sometimes ten times too high.
    residual = clip_sql(f"ln(declared_kwh) - {_BASELINE_LOG_KWH}", 1)
    labelled = examples.filter("declared_kwh IS NOT NULL")
    grams = compute_gram_matrices(labelled, _FEATURES, residual, "fold", num_folds)
    out_of_fold_grams = (
        np.delete(grams, fold, axis=0).sum(axis=0) for fold in range(num_folds)
    )
    correction = build_prediction_sql(out_of_fold_grams, _FEATURES, "fold")
    return examples.selectExpr(
        "contract_id",
        "declared_kwh",
        "months_read",
        f"exp({_BASELINE_LOG_KWH} + {correction}) AS predicted_kwh",
    ).withColumn("filled_kwh", expr("coalesce(double(declared_kwh), predicted_kwh)"))

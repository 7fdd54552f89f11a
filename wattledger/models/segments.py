"""Cluster contracts by seasonal usage profile, such as winter heating or holiday homes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wattledger.functions import dates
from wattledger.functions.amounts import KWH_TOTAL
from wattledger.operators.usage import compute_monthly_totals
from wattledger.schemas import READINGS
from wattledger.session import materialize
from wattledger.sources.tables import Tables

# Annual consumption concentrated in one month indicates a faulty meter rather than real usage.
# Down-weight these outliers so that a few of them do not form their own clusters.
_WEIGHT = "pow(1 - peak_share, 2) + 1e-9"

_NUM_INITIALISATIONS = 3


def segment_usage_profiles(
    tables: Tables, year: int, num_segments: int = 4
) -> DataFrame:
    """Return the ``segment`` and peak month of contracts with usage in every month of ``year``.

    Profiles are monthly shares of annual consumption, so they are scale-invariant. Weighted k-means
    is fitted to all profiles with several seeds, keeping the fit that explains the most variance.
    """
    profiles = materialize(
        _build_usage_profiles(tables, year).withColumn("weight", expr(_WEIGHT))
    )
    if profiles.isEmpty():
        segmented = profiles.withColumn("segment", lit(0))
    else:
        # The default block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(k=num_segments, tol=1e-3, solver="row", predictionCol="segment")
        kmeans.setWeightCol("weight")
        models = (
            kmeans.fit(profiles, {kmeans.seed: seed})
            for seed in range(_NUM_INITIALISATIONS)
        )
        segmented = max(
            (model.transform(profiles) for model in models), key=_explained_variance
        )
    return segmented.select("contract_id", "annual_kwh", "peak_month", "segment")


def _build_usage_profiles(tables: Tables, year: int) -> DataFrame:
    totals = ", ".join(
        f"max(IF(month(month) = {n}, total_kwh, NULL))" for n in range(1, 13)
    )
    shares = expr("transform(totals, kwh -> double(kwh / annual_kwh))")
    return (
        compute_monthly_totals(tables.read(READINGS, dates.periods_of_year(year)))
        .filter("total_kwh > 0")
        .groupBy("contract_id")
        .agg(
            F.sum("total_kwh").cast(KWH_TOTAL).alias("annual_kwh"),
            expr(f"array({totals}) AS totals"),
            count("*").alias("months"),
        )
        .filter("months = 12")
        .select(
            "contract_id",
            "annual_kwh",
            expr("int(array_position(totals, array_max(totals))) AS peak_month"),
            expr("double(array_max(totals) / annual_kwh) AS peak_share"),
            array_to_vector(shares).alias("features"),
        )
    )


def _explained_variance(segmented: DataFrame) -> float:
    """Return the ratio of between-segment variance to total profile variance."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(col("features"))
    segment_stats = (
        segmented.groupBy("segment").agg(summary.alias("of")).select("of.*").collect()
    )
    counts, means, variances = (np.array(values) for values in zip(*segment_stats))
    ss_within = (counts - 1) @ variances.sum(axis=1)
    ss_between = counts @ (
        (means - np.average(means, axis=0, weights=counts)) ** 2
    ).sum(axis=1)
    return ss_between / (ss_between + ss_within) if ss_within > 0 else 1.0

"""Energy consumption reports by client, contract and country."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    make_ym_interval,
    min_by,
    row_number,
    sequence,
    when,
)

from wattledger.functions import dates
from wattledger.functions.amounts import KWH_TOTAL, safe_ratio, sum_kwh
from wattledger.operators.groups import SkewAwareGrouping
from wattledger.operators.terms import (
    get_active_contracts,
    get_all_contracts,
    with_client,
    with_tariff,
)
from wattledger.operators.usage import compute_contract_totals, compute_monthly_totals
from wattledger.schemas import READINGS
from wattledger.sources.tables import Tables

# Target number of readings each task aggregates and sorts when computing the daily load.
READINGS_PER_TASK = 400_000


def yearly_consumption(tables: Tables, now: datetime) -> DataFrame:
    """Sum this calendar year's consumption of active contracts by client name and tariff code.

    Clients with the same name are combined. The total is null, not 0, when there are no readings.
    Results are sorted by total in descending order.
    """
    return (
        _aggregate_annual_usage(tables, now.year)
        .groupBy("full_name", "code")
        .agg(F.sum("total_kwh").cast(KWH_TOTAL).alias("total_kwh"))
        .orderBy(desc_nulls_last("total_kwh"), "full_name", "code")
    )


def yearly_consumption_by_contract(tables: Tables, now: datetime) -> DataFrame:
    """Like :func:`yearly_consumption`, with one row for each contract."""
    return _aggregate_annual_usage(tables, now.year).orderBy(
        desc_nulls_last("total_kwh"), "full_name", "code", "contract_id"
    )


def _aggregate_annual_usage(tables: Tables, year: int) -> DataFrame:
    totals = compute_contract_totals(tables.read(READINGS, dates.periods_of_year(year)))
    contracts = with_client(
        with_tariff(get_active_contracts(tables), tables, "inner"), tables, "inner"
    )
    return contracts.join(totals, "contract_id", "left").selectExpr(
        "contract_id", "full_name", "tariff_code AS code", "total_kwh"
    )


def country_consumption(
    tables: Tables,
    now: datetime,
    months: int = 6,
    countries: Sequence[str] = ("ES", "PT"),
) -> DataFrame:
    """Return active contract counts and mean monthly usage by country over the last ``months``.

    The cutoff retains the time of day, so the cutoff date is included only if ``now`` is midnight.
    Partial months count as full months, and months without readings are excluded.
    """
    cutoff = dates.utc_ntz_literal(now) - make_ym_interval(months=lit(months))
    first_date = date_add((cutoff - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)
    usage = (
        compute_monthly_totals(
            tables.readings.filter(col("reading_date") >= first_date)
        )
        .groupBy("contract_id")
        .agg(F.sum("total_kwh").alias("kwh"), count("*").alias("months"))
    )
    # Reduce the sum's precision so the quotient keeps enough scale to avoid double rounding.
    mean_sql = "CAST(CAST(sum(kwh) AS DECIMAL(24,3)) / sum(months) AS DECIMAL(25,6))"
    return (
        with_client(get_active_contracts(tables), tables, "inner")
        .filter(col("country").isin(*countries))
        .join(usage, "contract_id", "left")
        .groupBy("country")
        .agg(
            count("*").alias("total_active_contracts"),
            expr(mean_sql).alias("avg_monthly_consumption"),
        )
    )


def top_consumers(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` consumers in each country and month, with their share of the total."""
    contract_clients = get_all_contracts(tables).select("contract_id", "client_id")
    client_totals = (
        compute_monthly_totals(tables.readings)
        .join(contract_clients, "contract_id")
        .groupBy("client_id", "month")
        .agg(
            F.sum("total_kwh").cast(KWH_TOTAL).alias("total_kwh"),
            count("*").alias("contract_count"),
        )
    )
    clients = with_client(client_totals, tables, "inner")
    market_keys = ["country", "month"]
    market_totals = clients.groupBy(market_keys).agg(
        F.sum("total_kwh").alias("market_kwh")
    )
    # Filtering on the rank lets Spark keep only each task's top rows per market before the shuffle.
    rank_window = Window.partitionBy(market_keys).orderBy(
        desc("total_kwh"), "client_id"
    )
    return (
        clients.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(market_totals, market_keys)
        .select(
            "country",
            dates.month_key("month").alias("month_key"),
            "place",
            "client_id",
            "total_kwh",
            "contract_count",
            safe_ratio(col("total_kwh"), col("market_kwh")).alias("share"),
        )
    )


def compute_daily_portfolio_load(
    tables: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily load by country, prorating each reading over the days since the previous one.

    Readings are pre-aggregated by country and date interval, so the number of rows to explode
    depends on the date range rather than on the number of contracts.
    """
    previous_date = lag("reading_date").over(
        Window.partitionBy("contract_id").orderBy("reading_date")
    )
    intervals = (
        _get_daily_totals_with_boundaries(tables.readings, first_day, last_day)
        .withColumn("covers_from", coalesce(date_add(previous_date, 1), "reading_date"))
        .filter((col("reading_date") >= first_day) & (col("covers_from") <= last_day))
    )
    countries = with_client(get_all_contracts(tables), tables, "inner").select(
        "contract_id", "country"
    )
    covered_dates = sequence(
        greatest("covers_from", lit(first_day)), least("reading_date", lit(last_day))
    )
    return (
        intervals.join(countries, "contract_id")
        .groupBy("country", "covers_from", "reading_date")
        .agg(F.sum("kwh").alias("kwh"), count("*").alias("contracts"))
        .withColumn("load_date", explode(covered_dates))
        .groupBy("country", "load_date")
        .agg(
            expr(
                f"double(sum(CAST(kwh AS {KWH_TOTAL}) / (datediff(reading_date, covers_from) + 1)))"
            ).alias("load_kwh"),
            F.sum("contracts").alias("contract_count"),
        )
    )


def _get_daily_totals_with_boundaries(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Sum ``kwh`` per contract for each reading date in the range and the nearest on either side.

    The result is partitioned by contract. Few readings are shuffled twice, since only those of
    hot (skewed) contracts and those outside the range are pre-aggregated.

    The partition count is derived from the row count. Adaptive execution would size partitions by
    shuffle bytes, but these narrow rows take over 20x that in a task's hash tables and sort.
    """
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, readings.count() // READINGS_PER_TASK + 1)
    reading_date = col("reading_date")
    group_keys = ["contract_id", "reading_date"]
    in_range = reading_date.between(first_day, last_day)
    kwh_sum = sum_kwh("kwh_consumed").alias("kwh")
    readings_in_range = readings.filter(in_range)
    grouping = SkewAwareGrouping(readings_in_range, ["contract_id"])
    # Readings before the range form one group per contract, since only their last date is needed.
    boundary_readings = (
        readings.filter(~in_range)
        .groupBy("contract_id", when(reading_date > last_day, reading_date))
        .agg(F.max(reading_date).alias("reading_date"), kwh_sum)
        .groupBy("contract_id", (reading_date > last_day).alias("is_later"))
        .agg(F.min(reading_date), min_by("kwh", reading_date))
        .drop("is_later")
    )
    return (
        grouping.ordinary_rows(readings_in_range)
        .selectExpr(*group_keys, "kwh_consumed AS kwh")
        .union(grouping.hot_rows(readings_in_range).groupBy(group_keys).agg(kwh_sum))
        .union(boundary_readings)
        .repartition(num_partitions, "contract_id")
        .groupBy(group_keys)
        .agg(F.sum("kwh").cast(KWH_TOTAL).alias("kwh"))
    )


def annual_estimate_review(
    tables: Tables, now: datetime, min_months: int = 6
) -> DataFrame:
    """Compare declared annual consumption with the last twelve complete months of readings.

    Includes active contracts that had started by the beginning of that range. An estimate is
    plausible if the measured consumption is within 25% of it.
    """
    last_period = dates.previous_period(now)
    periods = dates.periods_between(dates.shift_period(last_period, -11), last_period)
    measured_usage = (
        tables.read(READINGS, periods)
        .groupBy("contract_id")
        .agg(
            sum_kwh("kwh_consumed").alias("measured_kwh"),
            # Count distinct months with a bitmask to avoid a second shuffle.
            expr(
                "bigint(bit_count(bit_or(shiftleft(1, month(reading_date))))) AS months_read"
            ),
        )
    )
    return (
        get_active_contracts(tables)
        .filter(col("start_date") <= dates.first_day(periods[0]))
        .join(measured_usage, "contract_id", "left")
        .fillna({"months_read": 0})
        .selectExpr(
            "contract_id",
            "estimated_annual_kwh",
            "measured_kwh",
            "months_read",
            f"""CASE WHEN months_read < {min_months:d} THEN 'too_few_readings'
                     WHEN coalesce(estimated_annual_kwh, 0) <= 0 THEN 'no_estimate'
                     WHEN measured_kwh > 1.25 * estimated_annual_kwh THEN 'estimate_low'
                     WHEN measured_kwh < 0.75 * estimated_annual_kwh THEN 'estimate_high'
                     ELSE 'plausible' END AS verdict""",
        )
    )

"""Test approximate aggregations and ML models against exact results and held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparison import as_tuples, run_sql
from tests.rows import collect_sorted_rows
from wattledger import Tables
from wattledger.operators.metering import approx_reporting_contracts
from wattledger.plans import metering, models, pricing, sync
from wattledger.plans.common_sql import USAGE
from wattledger.schemas import CONTRACTS, INVOICES, READINGS


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(value, values, quantile, tolerance):
    min_rank = max(math.floor((quantile - tolerance) * len(values)), 1)
    assert (
        value
        in sorted(values)[
            min_rank - 1 : math.ceil((quantile + tolerance) * len(values))
        ]
    )


def test_usage_quantiles_are_within_rank_tolerance(spark, folder):
    query = f"""WITH {USAGE} SELECT tariff_id, month_key, list(kwh)
                FROM usage JOIN contracts ON id = contract_id GROUP BY ALL ORDER BY 1, 2"""
    actual = collect_sorted_rows(pricing.approx_usage_quantiles(spark, folder))
    for row, (*key, totals) in zip(
        actual, as_tuples(run_sql(query, folder)), strict=True
    ):
        assert row[:3] == (*key, len(totals))
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_quantile(value, totals, quantile, 0.005)


def test_reply_latency_quantiles_are_within_rank_tolerance(strained_spark, folder):
    query = """SELECT requested_at::DATE, list(epoch_us(responded_at) - epoch_us(requested_at))
               FROM (SELECT DISTINCT * FROM sync_requests)
               JOIN (SELECT DISTINCT * FROM sync_responses) USING (request_id)
               WHERE responded_at >= requested_at GROUP BY ALL ORDER BY 1"""
    actual = collect_sorted_rows(sync.approx_reply_latency(strained_spark, folder))
    for row, (day, latencies) in zip(
        actual, as_tuples(run_sql(query, folder)), strict=True
    ):
        assert (row[0], row[1], row[4]) == (day, len(latencies), max(latencies))
        assert_near_quantile(row[2], latencies, 0.5, 0.01)
        assert_near_quantile(row[3], latencies, 0.95, 0.01)


def test_approx_contract_counts_are_within_tolerance(spark, folder):
    query = """SELECT reading_date, count(*), count(DISTINCT contract_id),
                      (SELECT count(DISTINCT contract_id) FROM meter_readings other
                       WHERE r.reading_date - other.reading_date BETWEEN 0 AND 29)
               FROM meter_readings r GROUP BY reading_date ORDER BY 1"""
    actual = collect_sorted_rows(metering.approx_reporting_contracts(spark, folder))
    for row, expected in zip(actual, as_tuples(run_sql(query, folder)), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_approx_contract_counts_ignore_duplicates_and_row_order(spark):
    readings = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id AS contract_id",
        "date_add(DATE '2026-01-01', int(log2(id + 1))) AS reading_date",
    )
    with_duplicates = readings.union(
        readings.filter("contract_id % 3 = 0")
    ).repartition(7)
    columns = ("reading_date", "contracts_day", "contracts_30_days")
    estimates = collect_sorted_rows(approx_reporting_contracts(readings), *columns)
    assert (
        collect_sorted_rows(approx_reporting_contracts(with_duplicates), *columns)
        == estimates
    )
    assert estimates[-1][1:] == pytest.approx((60_000 - 2**15 + 1, 60_000), rel=0.03)


def test_imputed_months_match_direct_least_squares_fit(spark, make_tables):
    rng = Random(8)
    # Two groups of contracts with disjoint months. December has only a negative total.
    totals = {(1, 12): -5, (2, 1): 0, (99, 3): -1}
    for contract in range(3, 30):
        for month in rng.sample(
            range(1, 8) if contract % 3 else range(8, 12), rng.randint(1, 3)
        ):
            totals[contract, month] = rng.randint(1, 900)
    totals[4, 7] = 0
    tables = make_tables(
        meter_readings=[
            {
                "contract_id": contract,
                "reading_date": f"2025-{month:02}-05",
                "kwh_consumed": kwh,
            }
            for (contract, month), kwh in totals.items()
        ]
    )

    def build_design_matrix(keys):
        return np.array(
            [
                np.eye(112)[contract] + np.eye(112)[99 + month]
                for contract, month in keys
            ]
        )

    observed = [key for key, kwh in totals.items() if kwh > 0]
    pseudoinverse = np.linalg.pinv(build_design_matrix(observed))
    coefficients = pseudoinverse @ np.log([totals[key] for key in observed])
    missing = [(c, m) for c in range(100) for m in range(1, 13) if (c, m) not in totals]
    expected = {
        (contract, f"2025-{month:02}"): math.exp(row @ coefficients)
        for (contract, month), row in zip(missing, build_design_matrix(missing))
        if np.allclose(row @ pseudoinverse @ build_design_matrix(observed), row)
    }
    actual = collect_sorted_rows(models.estimate_missing_months(spark, tables))
    assert len(expected) > 50
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_forecast_outperforms_last_month_baseline(spark, sample_folder):
    scored = models.consumption_forecast(spark, sample_folder).filter(
        "actual_kwh IS NOT NULL"
    )
    metrics = [
        f"median(abs({name} - actual_kwh))"
        for name in ("predicted_kwh", "baseline_kwh")
    ]
    ((model_error, baseline_error),) = collect_sorted_rows(scored, *metrics)
    assert model_error < 0.85 * baseline_error


def test_forecast_covers_eligible_contracts_without_target_leakage(
    spark, awkward_folder
):
    tables = Tables.from_folder(spark, awkward_folder)
    history_only = tables.replacing(
        READINGS, tables.readings.filter("reading_date < '2026-02-01'")
    )
    forecast = collect_sorted_rows(models.consumption_forecast(spark, tables))
    query = f"""WITH {USAGE}
                SELECT contract_id, arg_max(kwh, month_key) FILTER (month_key < '2026-02') AS last,
                       max(kwh) FILTER (month_key = '2026-02')
                FROM usage JOIN contracts ON id = contract_id AND status = 'active'
                GROUP BY ALL HAVING last IS NOT NULL ORDER BY 1"""
    assert [(row[0], *row[2:]) for row in forecast] == as_tuples(
        run_sql(query, awkward_folder)
    )
    assert all(math.isfinite(row[1]) for row in forecast)
    holdout_forecast = collect_sorted_rows(
        models.consumption_forecast(spark, history_only)
    )
    assert [row[1] for row in forecast] == pytest.approx(
        [row[1] for row in holdout_forecast]
    )


def test_forecast_scales_constant_usage_by_days_covered_by_readings(spark, make_tables):
    last_day = date(2026, 1, 31)
    readings = [
        {
            "contract_id": step,
            "reading_date": last_day - timedelta(lag),
            "kwh_consumed": 10 * step,
        }
        for step in (1, 7)
        for lag in range(0, 200, step)
    ]
    readings.append(
        {"contract_id": 7, "reading_date": last_day, "kwh_consumed": "999999999.999"}
    )
    readings.append({"contract_id": 9, "reading_date": last_day, "kwh_consumed": -4})
    tables = make_tables(
        contracts=[{"id": n} for n in (1, 7, 9, 10)], meter_readings=readings
    )
    forecast = collect_sorted_rows(
        models.consumption_forecast(spark, tables), "contract_id", "predicted_kwh"
    )
    assert dict(forecast) == pytest.approx({1: 280, 7: 280, 9: 0})


def test_segments_recover_seasonal_profiles_despite_faulty_meter(spark, make_tables):
    rng = Random(10)

    def simulate_usage(contract, month):
        in_season = (month - 1) // 3 == contract % 4
        return round(contract * (400 if in_season else 100) * rng.uniform(0.95, 1.05))

    readings = [
        {
            "contract_id": n,
            "reading_date": f"2025-{month:02}-05",
            "kwh_consumed": simulate_usage(n, month),
        }
        for n in range(1, 62)
        for month in range(1, 13)
    ]
    readings[-1]["kwh_consumed"] = "999999999.999"
    segments = models.usage_profile_segments(
        spark, make_tables(meter_readings=readings)
    )
    pairs = set(
        collect_sorted_rows(
            segments.filter("contract_id < 61"), "contract_id % 4", "segment"
        )
    )
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]


@pytest.mark.parametrize("interval", [1, 7])
def test_forecast_excludes_reporting_gap_from_next_month(spark, make_tables, interval):
    days = (
        date(2025, 1, 1) + timedelta(days=offset) for offset in range(0, 270, interval)
    )
    readings = [{"reading_date": day, "kwh_consumed": 10 * interval} for day in days]
    tables = make_tables(contracts=[{}], meter_readings=readings)
    ((predicted,),) = collect_sorted_rows(
        models.consumption_forecast(spark, tables), "predicted_kwh"
    )
    assert predicted == pytest.approx(280, rel=0.1)


def test_segments_explain_usage_profile_variance(spark, sample_folder):
    query = f"""WITH {USAGE} SELECT contract_id, list(kwh ORDER BY month_key) FROM usage
                WHERE month_key LIKE '2025-%' AND kwh > 0
                GROUP BY ALL HAVING count(*) = 12 ORDER BY 1"""
    monthly_usage = as_tuples(run_sql(query, sample_folder))
    actual = collect_sorted_rows(models.usage_profile_segments(spark, sample_folder))
    expected = [
        (contract, sum(kwh), kwh.index(max(kwh)) + 1) for contract, kwh in monthly_usage
    ]
    assert [row[:3] for row in actual] == expected
    profiles = np.array(
        [[float(value / sum(kwh)) for value in kwh] for _, kwh in monthly_usage]
    )
    segments = np.array([row[3] for row in actual])
    assert set(segments) == {0, 1, 2, 3}
    within_segment_variance = sum(
        profiles[segments == s].var(axis=0).sum() * (segments == s).mean()
        for s in range(4)
    )
    assert within_segment_variance < 0.6 * profiles.var(axis=0).sum()


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(
    spark, make_tables
):
    readings = [
        {
            "contract_id": scale,
            "reading_date": f"2025-{month:02}-05",
            "kwh_consumed": scale * month,
        }
        for scale in (1, 3, 7)
        for month in range(1, 13)
    ]
    segments = models.usage_profile_segments(
        spark, make_tables(meter_readings=readings)
    )
    assert collect_sorted_rows(segments, "peak_month", "segment") == [(12, 0)] * 3


def test_overdue_invoices_rank_above_paid_invoices(spark, sample_folder):
    scored = collect_sorted_rows(
        models.overdue_risk(spark, sample_folder), "is_overdue", "risk"
    )
    overdue_risks, paid_risks = (
        np.array([risk for is_overdue, risk in scored if is_overdue is label])
        for label in (True, False)
    )
    assert (overdue_risks[:, None] > paid_risks).mean() > 0.72
    assert all(0 <= risk <= 1 for _, risk in scored)


def test_risk_ignores_status_of_scored_invoices(spark, awkward_folder):
    tables = Tables.from_folder(spark, awkward_folder)
    status = expr("IF(billing_period >= '2025-10', 'overdue', status)")
    modified_tables = tables.replacing(
        INVOICES, tables.invoices.withColumn("status", status)
    )
    risks = [
        dict(collect_sorted_rows(models.overdue_risk(spark, t), "invoice_id", "risk"))
        for t in (tables, modified_tables)
    ]
    assert risks[0] == pytest.approx(risks[1])


def test_overdue_history_increases_risk_across_client_contracts(spark, make_tables):
    history = [
        {"contract_id": n, "billing_period": f"2025-0{month}", "status": status}
        for n, status in enumerate(["overdue", "paid"] * 3, start=1)
        for month in range(1, 10)
    ]
    tables = make_tables(
        contracts=[{"client_id": client} for client in (1, 2, 3, 4, 5, 6, 1, 2)],
        invoices=[
            *history,
            *({"contract_id": n, "status": "issued"} for n in (7, 8, 99)),
        ],
    )
    risk = dict(
        collect_sorted_rows(models.overdue_risk(spark, tables), "contract_id", "risk")
    )
    assert risk[8] < risk[99] < risk[7]


def test_risk_defaults_to_half_without_training_data(spark, make_tables):
    assert collect_sorted_rows(
        models.overdue_risk(spark, make_tables(invoices=[{}])), "risk"
    ) == [(0.5,)]


def test_annual_estimates_are_close_to_held_out_declared_kwh(spark, sample_folder):
    labelled = models.annual_kwh_model(spark, sample_folder).filter("months_read >= 6")
    ((error,),) = collect_sorted_rows(
        labelled, "median(abs(predicted_kwh - declared_kwh) / declared_kwh)"
    )
    assert error < 0.22


def test_annual_estimate_has_no_target_leakage(spark, awkward_folder):
    tables = Tables.from_folder(spark, awkward_folder)

    def get_estimates(declared_kwh):
        value = expr(f"IF(id = 5, {declared_kwh}, estimated_annual_kwh)")
        modified_tables = tables.replacing(
            CONTRACTS, tables.contracts.withColumn("estimated_annual_kwh", value)
        )
        return {
            row[0]: row[3:]
            for row in collect_sorted_rows(
                models.annual_kwh_model(spark, modified_tables)
            )
        }

    unlabelled = get_estimates("0")
    labelled = get_estimates("900000")
    assert labelled[5] == pytest.approx((unlabelled[5][0], 900_000))
    assert unlabelled[5][0] == unlabelled[5][1]
    assert len(labelled) == tables.contracts.count()
    assert all(0 < predicted < math.inf for predicted, _ in labelled.values())


def test_injected_faults_rank_highest(spark, make_tables):
    rng = Random(9)
    faults = {
        1: lambda week, kwh: kwh // 4 if week > 58 else kwh,
        2: lambda week, kwh: 0 if week > 40 else kwh,
        3: lambda week, kwh: -kwh if week % 4 == 0 else kwh,
        4: lambda week, kwh: "999999999.999" if week == 30 else kwh,
        5: lambda week, kwh: None if week > 53 else kwh,
        6: lambda week, kwh: 100 * kwh if week > 64 else kwh,
        7: lambda week, kwh: 100 * kwh if 30 < week < 44 else kwh,
    }

    def simulate_reading(contract, week):
        kwh = round(
            (50 + contract) * (1 + 0.3 * math.sin(week / 8.3)) * rng.uniform(0.9, 1.1)
        )
        return faults[contract](week, kwh) if contract in faults else kwh

    readings = [
        {
            "contract_id": contract,
            "reading_date": date(2024, 9, 1) + timedelta(weeks=week),
            "kwh_consumed": simulate_reading(contract, week),
        }
        for contract in range(1, 41)
        for week in range(78)
    ]
    non_null_readings = [
        reading for reading in readings if reading["kwh_consumed"] is not None
    ]
    contracts = [*[{}] * 41, {"status": "pending"}, {"start_date": "2026-04-01"}]
    tables = make_tables(contracts=contracts, meter_readings=non_null_readings)
    ranked = collect_sorted_rows(
        models.meter_fault_scores(spark, tables),
        "rank",
        "contract_id",
        "main_symptom",
        "score",
    )
    assert [row[0] for row in ranked] == list(range(1, 42))
    assert sorted(row[1:3] for row in ranked[:8]) == [
        (1, "drop_on_last_year"),
        (2, "zero_share"),
        (3, "negative_share"),
        (4, "error_values"),
        (5, "silence"),
        (6, "rise_on_last_year"),
        (7, "level_shift"),
        (41, "silence"),
    ]
    assert ranked[7][3] > 0.5 > 0.1 > ranked[8][3]


def test_fault_scores_are_in_range_for_edge_case_meters(spark, awkward_folder):
    scores = collect_sorted_rows(
        models.meter_fault_scores(spark, awkward_folder), "score"
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)

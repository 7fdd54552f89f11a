"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_matches_sql, pushed_filters
from tests.rows import collect_sorted_rows
from wattledger import Tables
from wattledger.operators import consumption, invoicing, joins, sync
from wattledger.plans.billing_sql import RULE_INVOICES
from wattledger.plans.catalog import PLANS
from wattledger.session import get_checkpoint_folder, new_work_folder, stage


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large_scale_spark(spark):
    """Return a session with auto-broadcast disabled and skew join thresholds sized for tests."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("name", "first_day"),
    [
        ("yearly_consumption", "2026-01-01"),
        ("country_consumption", "2025-09-16"),
        ("billing_run_summary", "2026-02-01"),
        ("billing_eligibility", "2026-02-01"),
        ("invoice_breakdown", "2026-02-01"),
        ("invoice_variant_comparison", "2026-02-01"),
        ("cheapest_tariff", "2025-01-01"),
        ("annual_estimate_review", "2025-03-01"),
    ],
)
def test_readings_are_scanned_once_with_column_pruning_and_date_pushdown(
    large_scale_spark, sample_folder, name, first_day
):
    plan = physical_plan(PLANS[name](large_scale_spark, sample_folder))
    (scan,) = [line for line in plan.splitlines() if "meter_readings.parquet" in line]
    assert f"GreaterThanOrEqual(reading_date,{first_day})" in scan
    assert (
        "struct<contract_id:bigint,reading_date:date,kwh_consumed:decimal(12,3)>"
        in scan
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, plan in PLANS.items()
        if re.search("pricing|accounts|metering", plan.__module__)
    ],
)
def test_reports_avoid_forced_broadcasts_cross_joins_single_partitions_and_python_udfs(
    large_scale_spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 0)
    plan = physical_plan(PLANS[name](large_scale_spark, awkward_folder))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|EvalPython|InPandas", plan
    )


def test_only_small_price_and_rate_tables_are_broadcast(
    large_scale_spark, sample_folder
):
    plan = physical_plan(PLANS["apply_dated_vat"](large_scale_spark, sample_folder))
    join_keys = re.findall(r"BroadcastHashJoin \[(\w+)", plan)
    assert sorted(join_keys) == ["country", "month_key", "tariff_id"]


def test_readings_are_pruned_only_when_requests_can_be_broadcast(
    spark, large_scale_spark, sample_folder
):
    def count_remaining_readings(session):
        tables = Tables.from_folder(session, sample_folder)
        requests = tables.billing_requests.where("billing_period = '2025-05'")
        return invoicing.prune_tables_to_requests(
            requests, tables, {"2025-05": requests.count()}
        ).readings.count()

    assert (
        0
        < count_remaining_readings(spark)
        < count_remaining_readings(large_scale_spark) / 20
    )
    result = PLANS["rule_invoices"](large_scale_spark, sample_folder)
    assert_matches_sql(result, RULE_INVOICES, sample_folder)


def test_contract_filter_is_pushed_down_only_for_months_with_few_requests(make_tables):
    days = ("2026-01-10", "2026-02-10")
    tables = make_tables(
        meter_readings=[
            {"contract_id": n, "reading_date": day} for day in days for n in (1, 2)
        ],
        billing_requests=[{"contract_id": 2, "billing_period": "2026-01"}, {}],
    )
    request_counts = {"2026-01": 1, "2026-02": 10**9}
    readings = invoicing.prune_tables_to_requests(
        tables.billing_requests, tables, request_counts
    ).readings
    assert collect_sorted_rows(readings, "id") == [(2,), (3,), (4,)]
    assert "EqualTo(contract_id,2)" in pushed_filters(readings)


def test_hot_key_rows_are_extracted_from_readings_once(strained_spark, awkward_folder):
    plan = physical_plan(PLANS["reading_outliers"](strained_spark, awkward_folder))
    assert len(re.findall("FileScan parquet .*kwh_consumed", plan)) == 1


@pytest.mark.parametrize(
    "name", ["reading_outliers", "repeated_readings", "overlapping_contracts"]
)
def test_non_skewed_groups_are_shuffled_once(large_scale_spark, sample_folder, name):
    assert (
        physical_plan(PLANS[name](large_scale_spark, sample_folder)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("contracts_per_core", [200, 800])
def test_daily_load_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, contracts_per_core
):
    monkeypatch.setattr(consumption, "READINGS_PER_TASK", 1000)
    row_count = 10 * contracts_per_core * spark.sparkContext.defaultParallelism
    readings = spark.range(row_count).selectExpr(
        "id DIV 10 AS contract_id",
        "date_add(DATE '2025-01-01', int(id % 10)) AS reading_date",
        "CAST(1 AS DECIMAL(12,3)) AS kwh_consumed",
    )
    daily_totals = consumption._get_daily_totals_with_boundaries(
        readings, date(2025, 1, 1), date(2025, 12, 31)
    )
    partitions = (
        daily_totals.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for (size,) in collect_sorted_rows(partitions, "count")]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < 1500


def test_top_consumers_applies_window_group_limit_before_shuffle(
    large_scale_spark, sample_folder
):
    plan = physical_plan(PLANS["top_consumers"](large_scale_spark, sample_folder))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["admit_sync_requests", "open_sync_attempts", "check_columns"]
)
def test_json_body_is_parsed_once(large_scale_spark, sample_folder, name):
    plan = physical_plan(PLANS[name](large_scale_spark, sample_folder))
    assert len(re.findall("from_json|JsonToStructsEvaluator", plan)) == 1


def test_hot_contract_key_triggers_skew_join(large_scale_spark, sample_folder):
    requests = large_scale_spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id) AS requested_at",
        "to_json(struct(IF(id % 2 = 0, 1, id) AS contract_id)) AS body",
    )
    tables = Tables.from_folder(large_scale_spark, sample_folder)
    result = sync.admit_sync_requests(sync.parse_sync_requests(stage(requests)), tables)
    assert len(result.collect()) == 20_000
    assert re.search(r"Join\(skew=true\) \[contract_id", physical_plan(result))


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "test") for _ in range(2))
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir", "wattledger-") in first


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

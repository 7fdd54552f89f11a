"""Test CLI commands run sequentially against one warehouse, as a scheduler would run them."""

from __future__ import annotations

import json
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparison import as_tuples
from tests.rows import staged, write_tables
from wattledger import cli
from wattledger.plans.catalog import PLANS


@pytest.fixture
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        energy_clients=[{"country": "PT"}],
        tariffs=[{"code": "NIGHT"}],
        contracts=[{}],
        meter_readings=[{}],
        billing_requests=[{}],
        sync_requests=[{}],
        vat_rates=[{"country": "PT", "valid_from": "2025-01-01", "rate": "0.06"}],
        staged_rows=[staged("energy_clients", {})],
    )


@pytest.fixture
def run(spark, tables, tmp_path, tmp_path_factory):
    def run_command(*args):
        output = tmp_path_factory.mktemp("command") / "result"
        options = [
            "--tables",
            tables,
            "--warehouse",
            tmp_path / "warehouse",
            "--output",
            output,
        ]
        cli.main([str(arg) for arg in (*args, *options, "--now", "2026-03-15")])
        return sorted(as_tuples(pq.read_table(output))) if output.exists() else None

    return run_command


def test_billing_with_rules_file_updates_downstream_reports(run, tmp_path):
    rules = tmp_path / "rules.json"
    rules.write_text(
        json.dumps(
            [{"name": "n", "condition": "tariff_code = 'NIGHT'", "formula": "kwh"}]
        )
    )
    assert run("nightly") == [("UNKNOWN_TARIFF", 1, 1, None, None)]
    assert run("report", "unbilled_contracts") == [(1, "2026-02", 1, 1)]
    assert run("bill-month", "--rules", rules) == [
        ("SUCCESS", 1, 1, 100, Decimal("123.00"))
    ]
    assert run("report", "unbilled_contracts") == []
    assert run("bill-requests", "--calculator", "linear")[0][-1] == "ALREADY_INVOICED"
    assert run("backfill", "--since", "2026-01", "--rules", rules) == [
        ("SUCCESS", 1, 1, 0, 0)
    ]
    invoice = run(
        "bill-requests", "--only", 1, "2025-12", "--rules", rules, "--dated-vat"
    )
    assert invoice == [(1, "2025-12", 3, 0, Decimal("0.06"), 0, "draft", None)]
    assert run("refresh-drafts", "--rules", rules) == [("unchanged", 3)]
    assert run("advance-invoices") == [("issued", 3)]


def test_load_and_sync_commands(run, tables, tmp_path):
    queue_dir = tmp_path / "queues" / "sync_requests"
    queue_dir.mkdir(parents=True)
    shutil.copy(f"{tables}/sync_requests.parquet", queue_dir)
    run("stream", "sync", "--queues", queue_dir.parent)
    assert run("sync") == [
        (1, 1, 200, "Sync process completed for contract 1", "pending", None)
    ]
    assert run("sync", "--guarded") == [(1, 1, "sent", None, 1, "pending", None)]
    assert run("correct-readings") == [(1, "2026-02", 1, 100, 1, 100, 0, 0)]
    assert run("publish") == []
    assert run("expire-attempts") == []
    assert run("import", "clients") == [("MISSING_VALUE", 1)]
    assert run("load-prices") == []
    totals = run(
        "load-export",
        "tariffs",
        "--format",
        "parquet",
        "--source",
        f"{tables}/tariffs.parquet",
    )
    assert ("tariffs", "code", 1, 0, 5) in totals
    run("compact", "sync_log")
    assert run("report", "contract_sync_status")[0][:2] == (1, 1)


def test_deliver_requires_token(run, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_ENV_VAR):
        run("deliver", "--url", "https://regulator.example/contracts")


def test_list_prints_one_line_per_plan(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )

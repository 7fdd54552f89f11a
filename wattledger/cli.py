"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from wattledger import schemas
from wattledger.functions.dates import to_utc, previous_period
from wattledger.functions.tariffs import TariffRule
from wattledger.functions.vat import DatedVatRates
from wattledger.jobs import (
    billing,
    corrections,
    delivery,
    imports,
    loading,
    nightly,
    publishing,
    sync,
    usage,
)
from wattledger.operators.invoicing import (
    CALCULATORS,
    STANDARD,
    Calculator,
    billing_run_summary,
)
from wattledger.plans.catalog import PLANS
from wattledger.session import build_session
from wattledger.sources.database import load_database_table
from wattledger.sources.regulator import HttpTransport
from wattledger.sources.tables import Tables
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import billing as billing_streams
from wattledger.streaming import replies as reply_streams
from wattledger.streaming import requests as request_streams
from wattledger.streaming import usage as usage_streams
from wattledger.streaming.runner import read_queue

# Read secrets from the environment to keep them out of process lists and scheduler logs.
TOKEN_ENV_VAR = "WATTLEDGER_REGULATOR_TOKEN"
PASSWORD_ENV_VAR = "WATTLEDGER_DATABASE_PASSWORD"

_CALCULATORS = {calculator.name: calculator for calculator in CALCULATORS}

_BATCH_MODULES = (billing, corrections, imports, sync, delivery, usage)
_TABLES = {
    table.name: table
    for module in (
        schemas,
        *_BATCH_MODULES,
        reply_streams,
        request_streams,
        usage_streams,
    )
    for table in vars(module).values()
    if isinstance(table, schemas.Table)
}

_IMPORTS = {
    "clients": imports.import_clients,
    "readings": imports.import_readings,
    "invoices": imports.append_invoices,
}

# Maps each streaming job name to its start function and input queues.
_STREAMS = {
    "billing": (billing_streams.stream_billing_queue, [schemas.BILLING_REQUESTS]),
    "usage": (usage_streams.stream_monthly_usage, [schemas.READINGS]),
    "discounts": (usage_streams.stream_discount_alerts, [schemas.READINGS]),
    "sync": (request_streams.stream_sync_requests, [schemas.SYNC_REQUESTS]),
    "bursts": (request_streams.stream_request_bursts, [schemas.SYNC_REQUESTS]),
    "outcomes": (
        reply_streams.stream_sync_outcomes,
        [schemas.SYNC_REQUESTS, schemas.SYNC_RESPONSES],
    ),
    "error-rate": (reply_streams.stream_sync_error_rate, [schemas.SYNC_RESPONSES]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output`` or show its first rows."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:36}{inspect.getdoc(plan)}")
        return
    logging.basicConfig()
    logging.getLogger("wattledger").setLevel(logging.INFO)
    inputs = Tables.from_folder(build_session(), options.tables)
    result = options.run(inputs, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wattledger", description="Billing and regulator sync on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the plans that 'report' can run.")

    def add_command(
        name: str, handler: Callable, writes: bool = True
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--tables", required=True, help="folder of input tables; only read"
        )
        sub.add_argument(
            "--warehouse", required=writes, help="folder of the stored tables"
        )
        sub.add_argument("--output", help="new folder for the result, as Parquet")
        sub.add_argument(
            "--now",
            type=_parse_timestamp,
            default=datetime.now(timezone.utc),
            help="ISO time to run as of",
        )
        return sub

    def add_billing_command(name: str, handler: Callable) -> ArgumentParser:
        sub = add_command(name, handler)
        sub.add_argument("--calculator", choices=_CALCULATORS, default=STANDARD.name)
        sub.add_argument(
            "--rules", type=Path, help="JSON list of tariff rules to try first"
        )
        sub.add_argument(
            "--dated-vat", action="store_true", help="take VAT from vat_rates"
        )
        return sub

    add_command("report", _run_report, writes=False).add_argument(
        "plan", choices=PLANS, metavar="plan"
    )
    add_billing_command("nightly", _run_nightly)
    add_billing_command("bill-month", _bill_month).add_argument(
        "--instalments", type=int, default=1
    )
    add_billing_command("bill-requests", _bill_requests).add_argument(
        "--only",
        nargs=2,
        metavar=("CONTRACT", "PERIOD"),
        help="bill this instead of the queue",
    )
    add_billing_command("backfill", _backfill).add_argument(
        "--since", required=True, help="yyyy-MM"
    )
    add_billing_command("refresh-drafts", _refresh_drafts)
    add_command("advance-invoices", _advance_statuses).add_argument(
        "--payment-days", type=int, default=30
    )
    add_command("import", _import).add_argument(
        "kind", choices=[*_IMPORTS, "contracts"]
    )
    add_command("load-prices", _load_prices)
    add_command("publish", _publish)
    add_command("correct-readings", _correct_readings)
    add_command("sync", _sync).add_argument(
        "--guarded",
        action="store_true",
        help="skip contracts that are registered or being sent",
    )
    add_command("expire-attempts", _expire_attempts)
    add_command("compact", _compact).add_argument(
        "table", choices=_TABLES, metavar="table"
    )

    deliver = add_command("deliver", _deliver)
    deliver.add_argument("--url", required=True, help="where to post")
    deliver.add_argument(
        "--connections", type=int, default=8, help="calls in flight at once"
    )
    deliver.add_argument(
        "--passes", type=int, help="fail if so many passes leave messages over"
    )

    export = add_command("load-export", _load_export)
    export.add_argument("table", choices=_TABLES, metavar="table")
    export.add_argument("--format", choices=["csv", "json", "parquet"], required=True)
    export.add_argument("--source", required=True, help="folder of exported files")

    database = add_command("load-database", _load_database)
    database.add_argument("table", choices=_TABLES, metavar="table")
    database.add_argument("--url", required=True, help="JDBC address")
    database.add_argument("--user", help=f"whose password is in {PASSWORD_ENV_VAR}")
    database.add_argument("--connections", type=int, default=8)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--queues", required=True, help="folder with a subfolder for each queue"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _build_calculator(inputs: Tables, options: Namespace) -> Calculator:
    calculator = _CALCULATORS[options.calculator]
    if options.dated_vat:
        rates = Warehouse(options.warehouse, inputs).read(schemas.VAT_RATES)
        calculator = replace(calculator, vat=DatedVatRates(rates))
    custom_rules = json.loads(options.rules.read_text()) if options.rules else []
    return replace(
        calculator,
        rules=[*(TariffRule(**rule) for rule in custom_rules), *calculator.rules],
    )


def _run_report(inputs: Tables, options: Namespace) -> DataFrame:
    """Run a read-only plan on the input tables, or on the warehouse if one is given."""
    plan = PLANS[options.plan]
    tables = (
        Warehouse(options.warehouse, inputs).snapshot() if options.warehouse else inputs
    )
    plan_kwargs = (
        {"now": options.now} if "now" in inspect.signature(plan).parameters else {}
    )
    return plan(inputs.spark, tables, **plan_kwargs)


def _run_nightly(inputs: Tables, options: Namespace) -> DataFrame:
    """Load prices, contract changes and readings, then bill last month."""
    warehouse = Warehouse(options.warehouse, inputs)
    calculator = _build_calculator(inputs, options)
    return billing_run_summary(
        nightly.load_and_bill(warehouse, options.now, calculator)
    )


def _bill_month(inputs: Tables, options: Namespace) -> DataFrame:
    """Bill every active contract that has no invoice for last month."""
    warehouse = Warehouse(options.warehouse, inputs)
    calculator = _build_calculator(inputs, options)
    result = billing.run_monthly_billing(
        warehouse, options.now, calculator, options.instalments
    )
    return billing_run_summary(result.quotes)


def _bill_requests(inputs: Tables, options: Namespace) -> DataFrame:
    """Process queued billing requests and return the invoice or rejection for each."""
    warehouse = Warehouse(options.warehouse, inputs)
    calculator = _build_calculator(inputs, options)
    if options.only:
        requests = billing.create_single_request(inputs.spark, *options.only)
    else:
        requests = inputs.billing_requests
    return billing.bill_requests(warehouse, requests, options.now, calculator).answers()


def _backfill(inputs: Tables, options: Namespace) -> DataFrame:
    """Backfill missing monthly invoices for active contracts."""
    warehouse = Warehouse(options.warehouse, inputs)
    calculator = _build_calculator(inputs, options)
    period_range = options.since, previous_period(options.now)
    result = billing.backfill(warehouse, *period_range, options.now, calculator)
    return billing_run_summary(result.quotes)


def _refresh_drafts(inputs: Tables, options: Namespace) -> DataFrame:
    """Recalculate stored draft invoices from the current readings."""
    warehouse = Warehouse(options.warehouse, inputs)
    calculator = _build_calculator(inputs, options)
    return billing.refresh_drafts(warehouse, calculator).groupBy("action").count()


def _advance_statuses(inputs: Tables, options: Namespace) -> DataFrame:
    """Issue valid drafts for past months and mark unpaid invoices overdue."""
    warehouse = Warehouse(options.warehouse, inputs)
    updated = billing.advance_statuses(warehouse, options.now, options.payment_days)
    return updated.groupBy("status").count()


def _import(inputs: Tables, options: Namespace) -> DataFrame:
    """Import staged records of one type and quarantine the invalid ones."""
    job_args = (Warehouse(options.warehouse, inputs), inputs.staged_rows, options.now)
    if options.kind == "contracts":
        return imports.upsert_contracts(*job_args).groupBy("action").count()
    return _IMPORTS[options.kind](*job_args).records.groupBy("outcome").count()


def _load_prices(inputs: Tables, options: Namespace) -> DataFrame:
    """Load valid monthly spot prices from the price feed."""
    return loading.load_spot_prices(
        Warehouse(options.warehouse, inputs), inputs.spot_documents
    )


def _load_export(inputs: Tables, options: Namespace) -> DataFrame:
    """Load a table from exported files and return its control totals."""
    warehouse = Warehouse(options.warehouse, inputs)
    return loading.load_export(
        warehouse, _TABLES[options.table], options.format, options.source
    )


def _load_database(inputs: Tables, options: Namespace) -> DataFrame:
    """Load a table from a relational database and return its control totals."""
    table = _TABLES[options.table]
    credentials = (
        {"user": options.user, "password": _get_secret(PASSWORD_ENV_VAR)}
        if options.user
        else {}
    )
    df = load_database_table(
        inputs.spark,
        options.url,
        table,
        connections=options.connections,
        properties=credentials,
    )
    return loading.overwrite_table(Warehouse(options.warehouse, inputs), table, df)


def _publish(inputs: Tables, options: Namespace) -> DataFrame:
    """Repair invalid statuses and quarantine stored rows that violate an integrity constraint."""
    return publishing.publish_valid_tables(Warehouse(options.warehouse, inputs))


def _correct_readings(inputs: Tables, options: Namespace) -> DataFrame:
    """Drop meter error values and duplicates, and reassign out-of-contract readings."""
    return corrections.correct_readings(Warehouse(options.warehouse, inputs))


def _sync(inputs: Tables, options: Namespace) -> DataFrame:
    """Log and export queued sync requests, apply responses, and return each request's result."""
    sync_fn = sync.run_guarded_sync if options.guarded else sync.run_sync
    return sync_fn(
        Warehouse(options.warehouse, inputs),
        inputs.sync_requests,
        inputs.sync_responses,
    )


def _expire_attempts(inputs: Tables, options: Namespace) -> DataFrame:
    """Mark sync attempts with no response after a day as failed so they can be retried."""
    warehouse = Warehouse(options.warehouse, inputs)
    expired = sync.expire_attempts(warehouse, inputs.sync_responses, options.now)
    return expired.select("id", "contract_id", "created_at")


def _deliver(inputs: Tables, options: Namespace) -> DataFrame:
    """Requeue syncs that failed during an outage and send the outbox to the regulator."""
    transport = HttpTransport(
        options.url, _get_secret(TOKEN_ENV_VAR), options.connections
    )
    warehouse = Warehouse(options.warehouse, inputs)
    sync.requeue_failed(warehouse, options.now)
    policy = delivery.RetryPolicy(passes=options.passes)
    backoff = delivery.get_remaining_backoff(
        warehouse.read(schemas.SYNC_LOG), options.now, policy
    )
    time.sleep(backoff.total_seconds())
    delivered = delivery.deliver_outbox(warehouse, transport, policy)
    return delivered.groupBy("status", "http_status").count()


def _stream(inputs: Tables, options: Namespace) -> None:
    """Run a streaming job over the files in its input queues."""
    start_query, tables = _STREAMS[options.job]
    queues = [
        read_queue(inputs.spark, table, f"{options.queues}/{table.name}")
        for table in tables
    ]
    start_query(
        Warehouse(options.warehouse, inputs), *queues, every=options.every
    ).awaitTermination()


def _compact(inputs: Tables, options: Namespace) -> None:
    """Compact a stored table's small folders and print the folders it no longer uses."""
    warehouse = Warehouse(options.warehouse, inputs)
    table = _TABLES[options.table]
    loading.compact(warehouse, table)
    print(*warehouse.unused_folders(table), sep="\n")


def _get_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"Set the environment variable {env_var}")
    return os.environ[env_var]

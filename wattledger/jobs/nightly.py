"""The nightly pipeline, from raw input to invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wattledger.functions import dates
from wattledger.jobs.billing import run_monthly_billing
from wattledger.jobs.imports import import_readings, upsert_contracts
from wattledger.jobs.loading import load_spot_prices
from wattledger.operators.invoicing import STANDARD, Calculator
from wattledger.schemas import READINGS
from wattledger.sources.warehouse import Warehouse


def load_and_bill(
    warehouse: Warehouse, now: datetime, calculator: Calculator = STANDARD
) -> DataFrame:
    """Load spot prices, upsert contracts, import readings, then bill the previous month.

    Each step is idempotent and commits before the next starts, so the pipeline can be rerun after
    a failure at any point. Returns each contract due, with its totals or rejection reason and the
    number of readings this run imported for the billed month.
    """
    inputs = warehouse.inputs
    load_spot_prices(warehouse, inputs.spot_documents)
    upsert_contracts(warehouse, inputs.staged_rows, now)
    readings = import_readings(warehouse, inputs.staged_rows, now).created
    quotes = run_monthly_billing(warehouse, now, calculator).quotes

    period_readings = readings.filter(READINGS.in_months([dates.previous_period(now)]))
    return quotes.join(
        period_readings.groupBy("contract_id").count(), "contract_id", "left"
    ).selectExpr(
        "contract_id",
        "tariff_id",
        "coalesce(count, 0) AS imported_readings",
        "total_kwh",
        "total_amount",
        "reason",
    )

"""Ingestion plans for table exports, the spot price feed and staged records."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.jobs import imports, loading
from wattledger.operators import numbering, staging, usage
from wattledger.operators.control_totals import compute_control_totals
from wattledger.plans.common import (
    AS_OF,
    Source,
    resolve_tables,
    create_scratch_warehouse,
)
from wattledger.schemas import DATABASE_TABLES, READINGS, Table
from wattledger.session import new_work_folder
from wattledger.sources.exports import TEXT_FORMATS


def load_table(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Read the six database tables with their declared schemas and return control totals."""
    tables = resolve_tables(spark, sf_dir)
    totals = (
        compute_control_totals(tables.read(table), table) for table in DATABASE_TABLES
    )
    return reduce(DataFrame.union, totals)


def load_table_exports(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Export the database tables as CSV and JSON, reload them and return control totals."""

    def export_and_load(job: tuple[Table, str]) -> DataFrame:
        table, file_format = job
        warehouse = create_scratch_warehouse(spark, sf_dir)
        export_dir = new_work_folder(spark, "export")
        loading.export_table(warehouse.inputs, table, file_format, export_dir)
        totals = loading.load_export(warehouse, table, file_format, export_dir)
        return totals.select(lit(file_format).alias("file_format"), "*")

    # Run the loads concurrently: they are independent and mostly too small to saturate a cluster.
    jobs = list(product(DATABASE_TABLES, TEXT_FORMATS))
    with ThreadPoolExecutor(len(jobs)) as pool:
        totals = pool.map(inheritable_thread_target(spark)(export_and_load), jobs)
        return reduce(DataFrame.union, totals)


def load_spot_prices(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Store the feed's valid monthly prices and return each month's price, or null if invalid."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    return loading.load_spot_prices(warehouse, warehouse.inputs.spot_documents)


def store_readings_by_month(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Write the readings partitioned by month and return a summary of each partition."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    loading.store_readings_by_month(warehouse, warehouse.inputs.readings)
    return usage.summarise_readings_by_month(warehouse.read(READINGS))


def import_meter_readings(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Import staged readings and return each record's outcome and, if accepted, its values."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    records = imports.import_readings(
        warehouse, warehouse.inputs.staged_rows, now
    ).records
    values = ["contract_id", "reading_date", "kwh_consumed", "source", "created_at"]
    return _select_outcomes(records, "reading_id", values)


def import_clients(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Import staged clients and return each record's outcome and, if accepted, its values."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    records = imports.import_clients(
        warehouse, warehouse.inputs.staged_rows, now
    ).records
    return _select_outcomes(
        records, "client_id", ["fiscal_id", "full_name", "email", "country"]
    )


def append_invoices(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Append staged invoices, deduplicated by contract and month, and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    result = imports.append_invoices(warehouse, warehouse.inputs.staged_rows, now)
    source_record_ids = result.records.select("id", "record_id")
    return result.created.drop("issued_at", "created_at").join(source_record_ids, "id")


def upsert_contracts(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Upsert staged contracts and return all contracts, marked inserted, updated or unchanged."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    merged = imports.upsert_contracts(warehouse, warehouse.inputs.staged_rows, now)
    return merged.select("id", *staging.CONTRACT_VALUE_COLUMNS, "action")


def apply_defaults(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Apply column defaults to staged records and return each supplied or defaulted value."""
    staged = resolve_tables(spark, sf_dir).staged_rows
    with_defaults = imports.write_rows_with_defaults(
        staged, new_work_folder(spark, "completed"), now
    )
    return with_defaults.selectExpr(
        "*", "explode(defaulted) AS (name, taken)"
    ).selectExpr(
        "record_id",
        "target_table AS table_name",
        "name AS column_name",
        "fields[name] AS column_value",
        "taken AS defaulted",
    )


def assign_ids(spark: SparkSession, sf_dir: Source, now: datetime = AS_OF) -> DataFrame:
    """Return the ID that each valid staged reading would be assigned, without writing anything."""
    tables = resolve_tables(spark, sf_dir)
    accepted = staging.validate_staged_records(
        tables.staged_rows, READINGS, tables, now
    ).filter(staging.IS_ACCEPTED)
    sort_columns = staging.ARRIVAL_ORDER
    return numbering.assign_ids(
        accepted.select(sort_columns), tables.readings, sort_columns
    )


def _select_outcomes(records: DataFrame, id_alias: str, values: list[str]) -> DataFrame:
    value_exprs = [
        f"IF({staging.IS_ACCEPTED}, {name}, NULL) AS {name}" for name in values
    ]
    return records.selectExpr("record_id", "outcome", f"id AS {id_alias}", *value_exprs)

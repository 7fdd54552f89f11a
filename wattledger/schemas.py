"""Explicit schemas for the retailer's tables. Types are never inferred from files.

Tables written by only one group of jobs are declared alongside those jobs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, last_day, lit, trunc, when

from wattledger.functions import dates
from wattledger.functions.amounts import KWH, MONEY, RATE, UNIT_PRICE

# Fallback partition for rows with a malformed period. Keeps arbitrary strings out of paths.
OTHER_MONTH = "other"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        month_column: Optional date, timestamp or period column used to partition rows by month.
        sort_columns: Optional sort order within each partition, chosen to speed up reads.
        file_format: The table's file format in the warehouse.
    """

    name: str
    columns: Mapping[str, str]
    month_column: str | None = None
    sort_columns: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer can eliminate joins to it."""
        nulls = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        return spark.range(0).selectExpr(*nulls).filter("false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order and cast to their declared types."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the current rows of ``df``. In an unversioned table, every row is current."""
        return df

    def month(self) -> Column:
        """Return the expression for a row's month partition key."""
        column = col(self.month_column)
        data_type = self.columns[self.month_column]
        if data_type == "string":
            return when(dates.is_period(column), column).otherwise(OTHER_MONTH)
        day = (
            dates.utc_date(column) if data_type == "timestamp" else column.cast("date")
        )
        return coalesce(dates.month_key(day), lit(OTHER_MONTH))

    def months_of(self, df: DataFrame) -> list[str] | None:
        """Return the sorted month partitions of ``df``, or None if the table is unpartitioned.

        Triggers a Spark job. The result is small, with at most one value per month.
        """
        if self.month_column is None:
            return None
        if self.columns[self.month_column] == "date":
            truncated_df = df.select(
                trunc(self.month_column, "month").alias(self.month_column)
            )
            months_df = truncated_df.distinct().select(self.month())
        else:
            months_df = df.select(self.month()).distinct()
        return sorted(month for (month,) in months_df.collect())

    def in_months(self, months: Collection[str]) -> Column:
        """Build a filter for the given month partitions, allowing pushdown where possible."""
        column = col(self.month_column)
        data_type = self.columns[self.month_column]
        if data_type == "string" and OTHER_MONTH not in months:
            return column.isin(*months)
        if data_type != "date" or set(months) <= {OTHER_MONTH}:
            return self.month().isin(*months)
        months = set(months) - {OTHER_MONTH}
        span = dates.periods_between(min(months), max(months))
        in_span = column.between(
            dates.first_day(span[0]), last_day(dates.first_day(span[-1]))
        )
        return in_span if set(span) == months else in_span & self.month().isin(*months)


CLIENTS = Table(
    "energy_clients",
    {
        "id": "bigint",
        "fiscal_id": "string",
        "full_name": "string",
        "email": "string",
        "country": "string",
        "created_at": "timestamp_ntz",
    },
)

TARIFFS = Table(
    "tariffs",
    {
        "id": "bigint",
        "code": "string",
        "description": "string",
        "price_per_kwh": UNIT_PRICE,
        "fixed_monthly": MONEY,
        "country": "string",
        "active": "boolean",
        "discount_pct": "decimal(5,2)",
    },
)

CONTRACTS = Table(
    "contracts",
    {
        "id": "bigint",
        "client_id": "bigint",
        "tariff_id": "bigint",
        "cups": "string",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "created_at": "timestamp_ntz",
        "street": "string",
        "city": "string",
        "postal_code": "string",
        "estimated_annual_kwh": KWH,
    },
)

READINGS = Table(
    "meter_readings",
    {
        "id": "bigint",
        "contract_id": "bigint",
        "reading_date": "date",
        "kwh_consumed": KWH,
        "source": "string",
        "created_at": "timestamp_ntz",
    },
    month_column="reading_date",
    sort_columns=("contract_id", "id"),
)

INVOICES = Table(
    "invoices",
    {
        "id": "bigint",
        "contract_id": "bigint",
        "billing_period": "string",
        "total_kwh": KWH,
        "total_amount": MONEY,
        "status": "string",
        "issued_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    month_column="billing_period",
    sort_columns=("contract_id", "id"),
)

SYNC_LOG = Table(
    "sync_log",
    {
        "id": "bigint",
        "contract_id": "bigint",
        "external_id": "string",
        "status": "string",
        "response_payload": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "http_status": "int",
    },
    month_column="created_at",
)

SPOT_DOCUMENTS = Table("spot_documents", {"spot_month": "string", "body": "string"})

SPOT_PRICES = Table("spot_prices", {"spot_month": "string", "avg_price": UNIT_PRICE})

VAT_RATES = Table(
    "vat_rates", {"country": "string", "valid_from": "date", "rate": RATE}
)

BILLING_REQUESTS = Table(
    "billing_requests",
    {
        "request_id": "bigint",
        "contract_id": "bigint",
        "billing_period": "string",
        "requested_at": "timestamp",
    },
)

SYNC_REQUESTS = Table(
    "sync_requests",
    {"request_id": "bigint", "requested_at": "timestamp", "body": "string"},
    month_column="requested_at",
)

SYNC_RESPONSES = Table(
    "sync_responses",
    {
        "request_id": "bigint",
        "responded_at": "timestamp",
        "http_status": "int",
        "body": "string",
        "error": "string",
    },
    month_column="responded_at",
)

STAGED_ROWS = Table(
    "staged_rows",
    {
        "record_id": "bigint",
        "target_table": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
)

# The billing database tables, and the full set of external inputs.
DATABASE_TABLES = (CLIENTS, TARIFFS, CONTRACTS, READINGS, INVOICES, SYNC_LOG)
INPUT_TABLES = (
    *DATABASE_TABLES,
    SPOT_DOCUMENTS,
    VAT_RATES,
    BILLING_REQUESTS,
    SYNC_REQUESTS,
    SYNC_RESPONSES,
    STAGED_ROWS,
)

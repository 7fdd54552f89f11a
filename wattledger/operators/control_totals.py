"""Control totals for reconciling a table between source and target after a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.schemas import Table

# SQL templates, by data type, that convert a value to a number for its column's control total.
_CHECKSUM_EXPRESSIONS = {
    "string": "length({})",
    "boolean": "int({})",
    "date": "unix_date({})",
    "timestamp": "CAST(unix_micros({}) AS DECIMAL(20,0))",
    "timestamp_ntz": "CAST({} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20,6)) * 1000000",
    "bigint": "CAST({} AS DECIMAL(20,0))",
}


def compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute each column's row count, null count and checksum to detect lost or altered values.

    The checksum sums numeric values, string lengths, epoch days or microseconds, or true values.
    """
    column_stats = [f"""named_struct(
                'column_name', '{name}',
                'row_count', count(*),
                'null_count', count(*) - count({name}),
                'control_total', CAST(
                    coalesce(sum({_CHECKSUM_EXPRESSIONS.get(data_type, "{}").format(name)}), 0)
                    AS DECIMAL(38,6)))""" for name, data_type in table.columns.items()]
    return df.selectExpr(f"array({', '.join(column_stats)}) AS totals").selectExpr(
        f"'{table.name}' AS table_name", "inline(totals)"
    )

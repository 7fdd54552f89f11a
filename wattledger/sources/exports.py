"""Lossless reading and writing of tables as CSV, JSON Lines or Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wattledger.schemas import Table

TEXT_FORMATS = ("csv", "json")

# Spark's default timestamp formats only have millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Quotes are doubled as in RFC 4180. Null is an empty field, and an empty string is "".
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": {**_CSV, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "parquet": {},
}

_READ_OPTIONS = {
    "csv": {
        **_CSV,
        "multiLine": "true",
        # If unset, the parser defaults this to NUL and drops that character from the data.
        "charToEscapeQuoteEscaping": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # A string equal to nullValue is read as null even when quoted, and the default is the
        # empty string. With a unique sentinel, only unquoted empty fields are null.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def writer_for(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer that round-trips with :func:`read_files`. It fails if the path exists."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def read_files(
    spark: SparkSession, table: Table, file_format: str, paths: str | list[str]
) -> DataFrame:
    """Read files using the table's declared schema. Malformed values fail the scan."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(table.ddl).load(paths)

"""Parsing for the wholesale spot price feed, which returns one JSON document per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from wattledger.functions.amounts import UNIT_PRICE
from wattledger.functions.json_text import prevent_inlining, parse_object_fields
from wattledger.functions.text import parse_number


def parse_spot_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into ``(spot_month, avg_price, usable)``.

    The price is the top-level ``avg_price``, quoted or not. Zero and negative prices do occur on
    the market and are usable; error pages and prices that do not fit the column type are not.
    """
    raw_price = prevent_inlining(parse_object_fields(col("body"))["avg_price"])
    return (
        documents.select("spot_month", raw_price.alias("text"))
        .select("spot_month", parse_number(col("text"), UNIT_PRICE).alias("avg_price"))
        .withColumn("usable", isnotnull("avg_price"))
    )


def get_usable_prices(documents: DataFrame) -> DataFrame:
    """Return ``(spot_month, avg_price)`` for the months in which indexed tariffs can be billed."""
    return parse_spot_documents(documents).filter("usable").drop("usable")

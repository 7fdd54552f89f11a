"""Test strict JSON and text parsing. The malformed documents are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import collect_sorted_rows
from wattledger.functions.json_text import (
    get_integer_field,
    is_object_or_array,
    parse_object_fields,
)
from wattledger.functions.text import parse_as
from wattledger.sources.spot_feed import parse_spot_documents

VALID_DOCUMENTS = [
    '{"a": 7}',
    '{"a": -7.50, "b": 1e5}',
    '{"b": "x\\"1.5,", "a": 12345678901.2345}',
    ' {\n"b": {"a": 3, "c": [1.0, null]}, "a": "7"}\t',
    '{"a": 9223372036854775807, "b": true}',
    '{"b": "\\\\", "a": 0.10E-2}',
    '{"a": null}',
    '[{"a": 7}, 2.5, "x"]',
    "502 Bad Gateway",
]


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def generate_mutations(count):
    rng = Random(5)
    tokens = [*"{}[]\",:'\\.-+0e7 x\t", "", "", "null", "NaN", ",null]"]
    for _ in range(count):
        text = rng.choice(VALID_DOCUMENTS)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(tokens)
                + text[pos + rng.choice([0, 0, 1, 99]) :]
            )
        yield text


def test_json_functions_match_strict_parser(spark):
    texts = sorted({*VALID_DOCUMENTS, *generate_mutations(6000)})
    text = col("text")
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        text,
        parse_object_fields(text),
        get_integer_field(text, "a"),
        is_object_or_array(text),
    )
    for text, fields, integer, is_container in parsed.collect():
        document = parse_strict_json(text)
        assert is_container == isinstance(document, (dict, list)), text
        assert (fields is not None) == isinstance(document, dict), text
        value = document.get("a") if fields is not None else None
        if fields is not None and (value is None or isinstance(value, str)):
            assert (fields.get("a"), set(fields)) == (value, set(document)), text
        is_integer = isinstance(value, RawJsonNumber) and value.lstrip("-").isdigit()
        assert integer == (
            int(value) if is_integer and abs(int(value)) < 2**63 else None
        ), text


def test_lossless_number_parsing_preserves_nested_values(spark):
    body = '{"status":[1.5],"x":2.50,"inner":{"y":0.5},"text":"[1.5]"}'
    fields = spark.range(1).select(parse_object_fields(lit(body))).first()[0]
    assert fields == {
        "status": "[1.5]",
        "x": "2.50",
        "inner": '{"y":0.5}',
        "text": "[1.5]",
    }


def test_large_documents_are_parsed_without_truncation(spark):
    body = json.dumps(
        {"note": 'say "1.5", ' * 100_000, "list": [0.5, 1] * 50_000, "a": 1.25}
    )
    parsed = spark.createDataFrame([(body,)], "body string").select(
        parse_object_fields(col("body"))["a"]
    )
    assert collect_sorted_rows(parsed) == [("1.25",)]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"7": 7, "-9223372036854775808": -(2**63)},
            [" 7", "7\n", "7.0", str(2**63), "７"],
        ),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999.994": Decimal("999.99"),
            },
            ["999.995", "1e2", "1,5", "NaN", "", ".", "1 "],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-29", "2026-3-1", "2026-03", "0000-01-01", "2026-03-01 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30)},
            [
                "2026-03-01",
                "2026-03-01T00:00:00",
                "2026-03-01 24:00:00",
                "2026-03-01 23:59:60",
            ],
        ),
    ],
)
def test_parse_as_enforces_strict_formats(spark, data_type, readable, unreadable):
    df = spark.createDataFrame(
        [(text,) for text in [*readable, *unreadable]], "text string"
    )
    parsed = dict(
        collect_sorted_rows(df.withColumn("value", parse_as(col("text"), data_type)))
    )
    assert parsed == {**readable, **dict.fromkeys(unreadable)}


def test_spot_prices_are_rounded_without_floating_point_error(make_tables):
    prices = {
        "0.1234565": "0.123457",
        "0.12345649999999999999": "0.123456",
        '"-0.0000005"': "-0.000001",
        "12.270e-2": "0.122700",
        "0": "0.000000",
        "9999.9999995": None,
        '" 0.1"': None,
        "true": None,
        "[0.1]": None,
    }
    documents = [
        {"spot_month": text, "body": f'{{"avg_price": {text}}}'} for text in prices
    ]
    parsed = parse_spot_documents(make_tables(spot_documents=documents).spot_documents)
    assert (
        dict(collect_sorted_rows(parsed, "spot_month", "string(avg_price)")) == prices
    )

"""Registering Portuguese contracts with the regulator: requests, payloads, responses and attempts.

Each request is parsed, then admitted or rejected. An admitted request opens an attempt with the
same id, and its payload is sent. The response with that id closes the attempt.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from wattledger.functions import dates, replies
from wattledger.functions.choice import first_match
from wattledger.functions.json_text import (
    prevent_inlining,
    get_integer_field,
    is_object_or_array,
)
from wattledger.operators.joins import anti_join
from wattledger.operators.terms import get_all_contracts, with_client, with_tariff
from wattledger.schemas import SYNC_LOG
from wattledger.sources.tables import Tables

IS_REGULATED = "country = 'PT'"
IS_ADMITTED = "result_code = 200"

# Error messages returned to the caller for rejected requests, by result code.
_REJECTION_MESSAGES = {
    400: "Invalid or missing contract_id",
    404: "Contract not found",
    422: "Invalid Market",
}
_COMPLETED_MESSAGE_PREFIX = "Sync process completed for contract "

_PAYLOAD = """struct(fiscal_id AS nif,
                     cups,
                     struct(street, city, postal_code) AS supply_address,
                     tariff_code,
                     string(start_date) AS start_date,
                     estimated_annual_kwh) AS payload"""


def parse_sync_requests(requests: DataFrame) -> DataFrame:
    """Extract each distinct request's ``contract_id``, which is null unless a non-zero integer.

    Bodies are parsed before deduplication, so they are never shuffled.
    """
    contract_id = prevent_inlining(get_integer_field(col("body"), "contract_id"))
    return (
        requests.select("request_id", "requested_at", contract_id.alias("number"))
        .selectExpr("request_id", "requested_at", "nullif(number, 0) AS contract_id")
        .distinct()
    )


def admit_sync_requests(parsed: DataFrame, tables: Tables) -> DataFrame:
    """Add ``result_code``: 200 if admitted, otherwise an error code. Contract status is ignored."""
    return _admit(parsed, with_client(get_all_contracts(tables), tables))


def admit_with_payloads(parsed: DataFrame, tables: Tables) -> DataFrame:
    """Like :func:`admit_sync_requests`, with each known contract's ``payload`` from the same join.

    Only the requested contracts are joined to their clients and tariffs.
    """
    requested_contracts = get_all_contracts(tables).join(
        parsed.select("contract_id").distinct(), "contract_id"
    )
    return _admit(
        parsed, with_tariff(with_client(requested_contracts, tables), tables), _PAYLOAD
    )


def _admit(parsed: DataFrame, contracts: DataFrame, *extra_exprs: str) -> DataFrame:
    contract_lookup = contracts.selectExpr(
        "contract_id", f"({IS_REGULATED}) IS TRUE AS regulated", *extra_exprs
    )
    return parsed.join(contract_lookup, "contract_id", "left").selectExpr(
        *parsed.columns,
        *contract_lookup.columns[2:],
        """CASE WHEN contract_id IS NULL THEN 400
                WHEN regulated IS NULL THEN 404
                WHEN NOT regulated THEN 422
                ELSE 200 END AS result_code""",
    )


def get_admitted_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return ``(request_id, requested_at, contract_id)`` for each distinct admitted request."""
    regulated_ids = get_regulated_contracts(tables).select("contract_id")
    return parse_sync_requests(requests).join(regulated_ids, "contract_id", "left_semi")


def get_regulated_contracts(tables: Tables) -> DataFrame:
    """Return contracts of any status whose client is in the regulator's country."""
    return with_client(get_all_contracts(tables), tables, "inner").filter(IS_REGULATED)


def build_regulator_payloads(df: DataFrame, tables: Tables) -> DataFrame:
    """Filter to rows with a regulated ``contract_id`` and add the registration ``payload``."""
    contracts = with_tariff(get_regulated_contracts(tables), tables)
    return df.join(contracts.selectExpr("contract_id", _PAYLOAD), "contract_id")


def payload_json() -> Column:
    """Serialize ``payload`` to JSON for sending, including null fields."""
    return to_json("payload", {"ignoreNullFields": "false"})


def open_sync_attempts(admitted: DataFrame) -> DataFrame:
    """Build a pending sync log row for each admitted request."""
    return SYNC_LOG.conform(
        admitted.selectExpr(
            "request_id AS id",
            "contract_id",
            "NULL AS external_id",
            "'pending' AS status",
            "NULL AS response_payload",
            "requested_at AS created_at",
            "requested_at AS updated_at",
            "NULL AS http_status",
        )
    )


def decode_sync_responses(responses: DataFrame) -> DataFrame:
    """Add the ``response_payload`` to log for each response, and its ``payload_kind``.

    A transport error is wrapped as ``exception``. A body that is not a JSON object or array, such
    as a proxy's error page, is wrapped as ``raw_response``.
    """
    payload_kind = first_match(
        [("error IS NOT NULL", "exception"), (is_object_or_array(col("body")), "json")],
        otherwise="raw_response",
    )
    wrapped_payload = "to_json(map(payload_kind, coalesce(error, body, '')))"
    return responses.withColumn("payload_kind", payload_kind).withColumn(
        "response_payload", expr(f"IF(payload_kind = 'json', body, {wrapped_payload})")
    )


def classify_sync_responses(decoded: DataFrame) -> DataFrame:
    """Derive the attempt's ``status`` and ``external_id`` from each response.

    After a transport error the response is incomplete, so its ``http_status`` is set to null.
    """
    return decoded.withColumns(
        {
            "status": when(replies.is_success(), "success").otherwise("failed"),
            "external_id": replies.extract_registration_number(),
            "http_status": expr("IF(error IS NULL, http_status, NULL)"),
        }
    )


def close_sync_attempts(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the final version and ``payload_kind`` of each pending attempt with a response."""
    pending = attempts.filter("status = 'pending'").select(
        "id", "contract_id", "created_at"
    )
    column_mapping = {"request_id": "id", "responded_at": "updated_at"}
    matched = pending.join(
        responses.withColumnsRenamed(column_mapping).distinct(), "id"
    )
    closed = classify_sync_responses(decode_sync_responses(matched))
    return closed.select(*SYNC_LOG.columns, "payload_kind")


def build_timeout_responses(
    attempts: DataFrame, responses: DataFrame, now: datetime, timeout: timedelta
) -> DataFrame:
    """Build a transport error at ``now`` for each pending attempt unanswered after ``timeout``."""
    overdue = (
        attempts.filter("status = 'pending'")
        .filter(col("created_at") <= dates.instant(now - timeout))
        .selectExpr("id AS request_id")
    )
    return anti_join(overdue, responses, ["request_id"]).withColumns(
        {
            "responded_at": dates.instant(now),
            "http_status": expr("int(NULL)"),
            "body": expr("string(NULL)"),
            "error": lit("No reply"),
        }
    )


def build_sync_request_results(
    admission_results: DataFrame, sync_log: DataFrame
) -> DataFrame:
    """Return each request's result code and message, with the status of the attempt it opened.

    An admitted request gets 200 regardless of the regulator's response; ``sync_status`` holds
    the actual outcome.
    """
    attempts = sync_log.selectExpr(
        "id AS request_id", "200 AS result_code", "status AS sync_status", "external_id"
    )
    message = first_match(
        ((f"result_code = {code}", text) for code, text in _REJECTION_MESSAGES.items()),
        otherwise=concat(lit(_COMPLETED_MESSAGE_PREFIX), "contract_id"),
    )
    return admission_results.join(
        attempts, ["request_id", "result_code"], "left"
    ).select(
        "request_id",
        "contract_id",
        "result_code",
        message.alias("message"),
        "sync_status",
        "external_id",
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return each attempt's current version and ``version_count`` from an append-only log.

    A final version takes precedence over the pending one, even if clock skew at the regulator
    gave it an earlier timestamp.
    """
    version_order = expr("struct(status != 'pending', updated_at)")
    return (
        versions.groupBy(col("id").alias("attempt"))
        .agg(
            max_by(struct("*"), version_order).alias("current"),
            count("*").alias("version_count"),
        )
        .select("current.*", "version_count")
    )

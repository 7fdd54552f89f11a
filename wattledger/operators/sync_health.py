"""Health metrics for the regulator's service, derived from its responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    unix_micros,
)

from wattledger.functions import dates, replies
from wattledger.operators.numbering import number_rows
from wattledger.operators.sync_status import RETRY_DELAY

SLOT_LENGTH = timedelta(minutes=5)
REPLY_TIMEOUT = timedelta(minutes=5)

IS_MAJORITY_OUTAGE = "2 * outage_replies > replies"


def extract_response_facts(responses: DataFrame) -> DataFrame:
    """Return distinct responses with ``success`` and ``outage`` flags in place of their text."""
    return responses.select(
        "request_id",
        "responded_at",
        "http_status",
        replies.is_success().alias("success"),
        replies.is_outage().alias("outage"),
    ).distinct()


def reply_slots(
    response_facts: DataFrame, slot_length: timedelta = SLOT_LENGTH
) -> DataFrame:
    """Count responses, successes and outages per time slot."""
    return response_facts.groupBy(
        dates.slot_start("responded_at", slot_length).alias("slot_start")
    ).agg(
        count("*").alias("replies"),
        count_if("success").alias("successes"),
        count_if("outage").alias("outage_replies"),
        expr("max(responded_at) FILTER (WHERE outage) AS last_outage_at"),
    )


def find_sync_outage_windows(
    responses: DataFrame,
    slot_length: timedelta = SLOT_LENGTH,
    min_outage_replies: int = 3,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Merge consecutive slots with mostly outage responses into windows with a resume time."""
    outage_slots = reply_slots(extract_response_facts(responses), slot_length).filter(
        IS_MAJORITY_OUTAGE
    )
    # Gaps and islands: slot start minus row number * slot length is constant for consecutive slots.
    island_key = unix_micros("slot_start") - col("number") * dates.micros(slot_length)
    return (
        number_rows(outage_slots, ["slot_start"])
        .rows.groupBy(island_key.alias("run"))
        .agg(
            F.min("slot_start").alias("started_at"),
            dates.add_duration(F.max("slot_start"), slot_length).alias("ended_at"),
            F.sum("replies").alias("replies"),
            F.sum("outage_replies").alias("outage_replies"),
            dates.add_duration(F.max("last_outage_at"), retry_delay).alias("resume_at"),
        )
        .filter(col("outage_replies") >= min_outage_replies)
        .drop("run")
    )


def classify_request_outcomes(
    admitted: DataFrame, response_facts: DataFrame, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Add each request's ``outcome``: ``timed_out`` unless it has a response within ``timeout``.

    The regulator's clock may lag, so responses up to ``timeout`` before the request also match.
    """
    latency = "unix_micros(responded_at) - unix_micros(requested_at)"
    join_condition = expr(
        f"request_id = answers AND abs({latency}) <= {dates.micros(timeout)}"
    )
    return admitted.join(
        response_facts.withColumnRenamed("request_id", "answers"),
        join_condition,
        "left",
    ).selectExpr(
        *admitted.columns,
        """CASE WHEN success THEN 'success'
                WHEN NOT success THEN 'failed'
                ELSE 'timed_out' END AS outcome""",
        "http_status",
        f"{latency} AS latency_micros",
    )


def approx_reply_latency(
    requests: DataFrame, responses: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate daily latency percentiles, with a relative rank error of at most ``1 / accuracy``.

    Responses timestamped before their request have no meaningful latency and are excluded.
    """
    request_times = requests.select("request_id", "requested_at").dropDuplicates(
        ["request_id"]
    )
    response_times = responses.select("request_id", "responded_at").dropDuplicates(
        ["request_id"]
    )
    return (
        request_times.join(response_times, "request_id")
        .withColumn(
            "latency", unix_micros("responded_at") - unix_micros("requested_at")
        )
        .filter("latency >= 0")
        .groupBy(dates.utc_date("requested_at").alias("request_date"))
        .agg(
            count("*").alias("replies"),
            percentile_approx("latency", [0.5, 0.95], accuracy).alias("micros"),
            F.max("latency").alias("max_micros"),
        )
        .selectExpr(
            "request_date",
            "replies",
            "micros[0] AS p50_micros",
            "micros[1] AS p95_micros",
            "max_micros",
        )
    )

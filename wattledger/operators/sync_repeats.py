"""Detect redundant sync requests: already synced, blocked by a lock, or repeated in a burst."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    least,
    struct,
)

from wattledger.functions import dates
from wattledger.operators.graphs import find_reachable_nodes
from wattledger.operators.groups import SkewAwareGrouping, GroupOps, apply_per_group
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.sync import classify_sync_responses
from wattledger.session import materialize, stage

LOCK_TIMEOUT = timedelta(minutes=5)
BURST_GAP = timedelta(seconds=60)

_REQUEST_ORDER = ["requested_at", "request_id"]


def find_already_synced_requests(
    admitted_requests: DataFrame, log: DataFrame
) -> DataFrame:
    """Match each request to its contract's latest successful sync as of the request time, if any.

    The as-of join unions both sides into one timeline per contract to avoid a pairwise join.
    """
    successes = log.filter("status = 'success'").selectExpr(
        "contract_id",
        "updated_at AS at",
        "struct(updated_at, id, external_id) AS success",
    )
    requests = materialize(admitted_requests.withColumnRenamed("requested_at", "at"))
    timeline = requests.unionByName(successes, allowMissingColumns=True)
    return (
        apply_per_group(timeline, ["contract_id"], _with_latest_success)
        .filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "contract_id",
            "latest IS NOT NULL AS already_synced",
            "latest.id AS attempt_id",
            "latest.updated_at AS synced_at",
            "latest.external_id AS external_id",
        )
    )


def _with_latest_success(timeline: DataFrame, contracts: GroupOps) -> DataFrame:
    order = ["at", asc_nulls_first("request_id"), "success"]
    return contracts.preceding(timeline, order, latest=(F.max, col("success")))


def resolve_sync_locks(
    requests: DataFrame, responses: DataFrame, timeout: timedelta = LOCK_TIMEOUT
) -> DataFrame:
    """Determine which requests acquire their contract's lock and which are ignored as locked.

    A lock is released when the holder's response arrives, or after ``timeout``. Acquisition
    depends on all previous holders. To avoid scanning a contract sequentially in one task, each
    request is linked to the one that would acquire the lock next. The holders are then the nodes
    reachable from an uncontended request.
    """
    return _resolve_lock_holders(requests, responses, timeout).drop("requested_at")


def apply_request_guards(
    requests: DataFrame,
    responses: DataFrame,
    log: DataFrame,
    timeout: timedelta = LOCK_TIMEOUT,
) -> DataFrame:
    """Apply the idempotency and lock guards, and return each request's ``outcome``.

    The outcome is ``already_synced``, ``locked`` or ``sent``, and ``attempt_id`` identifies the
    successful attempt, the lock holder or the request itself, respectively. Successes come from
    the log and from previously sent requests. Registration is permanent, so only the lock applies
    up to a contract's first success, and all later requests are already synced.
    """
    results = classify_sync_responses(responses).select(
        "request_id", "responded_at", "status", "external_id"
    )
    results = stage(results.distinct())
    locks = stage(
        _resolve_lock_holders(requests, results, timeout).join(
            results, "request_id", "left"
        )
    )

    def sort_key_sql(
        at: str, request_id: str = "bigint(NULL)", after: bool = False
    ) -> str:
        return f"struct({at} AS at, {request_id} AS request_id, {after} AS after)"

    # A response may be timestamped before its request, but cannot affect it or earlier requests.
    response_key = f"greatest({sort_key_sql('responded_at')}, {sort_key_sql(*_REQUEST_ORDER, after=True)})"
    logged_successes = log.filter("status = 'success'")
    is_success = "acquired AND status = 'success'"
    successes = logged_successes.selectExpr(
        "contract_id", f"{sort_key_sql('updated_at')} AS place"
    ).union(locks.filter(is_success).selectExpr("contract_id", response_key))
    first_successes = stage(
        successes.groupBy("contract_id").agg(F.min("place").alias("registered_from"))
    )
    is_already_synced = expr(
        f"({sort_key_sql(*_REQUEST_ORDER)} >= registered_from) IS TRUE"
    )
    locks = skew_safe_join(
        locks, first_successes, ["contract_id"], ["request_id"], "left"
    )
    locks = stage(locks.withColumn("late", is_already_synced).drop("registered_from"))

    column_mapping = {"request_id": "id", "responded_at": "updated_at"}
    sent_successes = locks.filter(f"{is_success} AND NOT late").withColumnsRenamed(
        column_mapping
    )
    synced_outcomes = find_already_synced_requests(
        locks.filter("late").select("contract_id", *_REQUEST_ORDER),
        logged_successes.unionByName(sent_successes, allowMissingColumns=True),
    ).selectExpr(
        "request_id", "'already_synced' AS outcome", "attempt_id", "external_id"
    )
    lock_outcomes = locks.filter("NOT late").selectExpr(
        "request_id",
        "IF(acquired, 'sent', 'locked') AS outcome",
        "holder_request_id AS attempt_id",
        "IF(acquired, coalesce(status, 'pending'), NULL) AS sync_status",
        "IF(acquired, external_id, NULL) AS external_id",
    )
    return lock_outcomes.unionByName(synced_outcomes, allowMissingColumns=True)


def _resolve_lock_holders(
    requests: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    deadline = dates.add_duration("requested_at", timeout)
    holds = materialize(
        requests.join(
            responses.select("request_id", "responded_at").distinct(),
            "request_id",
            "left",
        ).select(
            "contract_id",
            *_REQUEST_ORDER,
            greatest("requested_at", least("responded_at", deadline)).alias(
                "released_at"
            ),
        )
    )
    by_contract = SkewAwareGrouping(holds, ["contract_id"])
    successors = stage(by_contract.apply(holds, _with_successor))
    reachable_nodes = find_reachable_nodes(
        successors.filter("successor IS NOT NULL").selectExpr(
            "request_id AS node", "successor", "unopposed AS is_start"
        )
    )
    decided = successors.join(
        reachable_nodes, col("request_id") == col("node"), "left"
    ).selectExpr(*holds.columns, "unopposed OR node IS NOT NULL AS acquired")
    return by_contract.apply(decided, _with_lock_holder)


def _with_successor(holds: DataFrame, contracts: GroupOps) -> DataFrame:
    """Flag uncontended requests and add the contended request that would acquire the lock next."""
    holds = contracts.preceding(
        holds, _REQUEST_ORDER, busy_until=(F.max, col("released_at"))
    )
    holds = holds.withColumn(
        "unopposed", expr("(requested_at < busy_until) IS NOT TRUE")
    )
    # A release sorts before requests with the same timestamp, but never before its own request.
    events = holds.selectExpr(
        "*",
        """stack(2,
                 requested_at, request_id, false,
                 released_at, IF(released_at = requested_at, request_id, NULL), true)
           AS (at, place, is_release)""",
    )
    reverse_order = [desc("at"), desc_nulls_last("place"), desc("is_release")]
    request = expr("IF(is_release, NULL, struct(requested_at, request_id, unopposed))")
    return (
        contracts.preceding(events, reverse_order, next=(F.min, request))
        .filter("is_release")
        .selectExpr(
            *holds.columns, "IF(next.unopposed, NULL, next.request_id) AS successor"
        )
    )


def _with_lock_holder(decided: DataFrame, contracts: GroupOps) -> DataFrame:
    acquired_lock = expr(
        "IF(acquired, struct(requested_at, request_id, released_at), NULL)"
    )
    return (
        contracts.preceding(decided, _REQUEST_ORDER, holder=(F.max, acquired_lock))
        .withColumn("holder", coalesce(acquired_lock, "holder"))
        .selectExpr(
            "request_id",
            "contract_id",
            "acquired",
            "holder.request_id AS holder_request_id",
            "holder.released_at AS released_at",
            "requested_at",
        )
    )


def sessionise_requests(
    requests: DataFrame,
    gap: timedelta = BURST_GAP,
    existing_bursts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per burst: a contract's consecutive requests at most ``gap`` apart.

    A burst takes the ``request_id`` and time of its first request. New requests may extend or
    merge ``existing_bursts``, built from other requests. Requests in the same ``gap``-sized time
    bucket always share a burst and are pre-aggregated, so the number of buckets bounds the size
    of a contract's window partition.
    """
    singleton_bursts = requests.filter("contract_id IS NOT NULL").selectExpr(
        "request_id",
        "contract_id",
        "requested_at AS first_at",
        "requested_at AS last_at",
        "1L AS request_count",
    )
    bursts = _merge_bursts(
        singleton_bursts, dates.slot_start("first_at", max(gap, timedelta.resolution))
    )
    if existing_bursts is not None:
        bursts = bursts.unionByName(existing_bursts)
    window = Window.partitionBy("contract_id").orderBy("first_at", "request_id")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts = bursts.withColumn(
        "opens", col("first_at") > dates.add_duration(previous_end, gap)
    )
    return _merge_bursts(
        bursts.withColumn("burst", count_if("opens").over(window)), col("burst")
    )


def _merge_bursts(bursts: DataFrame, group_key: Column) -> DataFrame:
    return (
        bursts.groupBy("contract_id", group_key)
        .agg(
            F.min(struct("first_at", "request_id")).alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
        )
        .select(
            "first.request_id",
            "contract_id",
            "first.first_at",
            "last_at",
            "request_count",
        )
    )

"""DuckDB reference queries for the sync plans."""

from wattledger.plans.common_sql import SYNC

_RESULT_MESSAGE = """CASE result_code WHEN 400 THEN 'Invalid or missing contract_id'
                               WHEN 404 THEN 'Contract not found'
                               WHEN 422 THEN 'Invalid Market'
                               ELSE 'Sync process completed for contract ' || a.contract_id END"""

PARSE_SYNC_REQUESTS = f"WITH {SYNC} FROM requests"

ADMIT_SYNC_REQUESTS = f"WITH {SYNC} FROM admission"

REGULATOR_SYNC_RUN = f"""
    WITH {SYNC}
    SELECT a.request_id, contract_id, result_code, {_RESULT_MESSAGE} AS message,
           IF(result_code = 200, coalesce(verdict, 'pending'), NULL) AS sync_status,
           number AS external_id
    FROM admission a LEFT JOIN replies r ON r.request_id = a.request_id AND result_code = 200
"""

SYNC_REQUEST_RESULTS = f"""
    WITH {SYNC}
    SELECT request_id, a.contract_id, result_code, {_RESULT_MESSAGE} AS message, status AS sync_status,
           external_id
    FROM admission a LEFT JOIN sync_log ON id = request_id AND result_code = 200
"""

WRITE_OUTBOX = f"""
    WITH {SYNC}
    SELECT request_id, registrations.* EXCLUDE (contract_id)
    FROM admitted JOIN registrations USING (contract_id)
"""

REGULATOR_PAYLOADS = f"""
    WITH {SYNC}
    SELECT request_id, contract_id,
           (to_json({{nif: nif, cups: cups,
                      supply_address: {{street: street, city: city, postal_code: postal_code}},
                      tariff_code: tariff_code, start_date: start_date}})::VARCHAR)[:-2]
           || ',"estimated_annual_kwh":' || coalesce(estimated_annual_kwh::VARCHAR, 'null') || '}}'
               AS payload
    FROM admitted JOIN registrations USING (contract_id)
"""

OPEN_SYNC_ATTEMPTS = f"""
    WITH {SYNC}
    SELECT request_id AS id, contract_id, NULL::VARCHAR AS external_id, 'pending' AS status,
           NULL::VARCHAR AS response_payload, requested_at AS created_at,
           requested_at AS updated_at, NULL::INT AS http_status
    FROM admitted
"""

DECODE_SYNC_RESPONSES = f"""
    WITH {SYNC} SELECT request_id, kind AS payload_kind, logged AS response_payload FROM replies
"""

CLASSIFY_SYNC_RESPONSES = f"""
    WITH {SYNC}
    SELECT request_id, IF(error IS NULL, http_status, NULL) AS http_status, verdict AS status,
           number AS external_id
    FROM replies
"""

APPEND_SYNC_LOG = f"""
    WITH {SYNC}
    SELECT request_id AS id, contract_id, coalesce(verdict, 'pending') AS status,
           number AS external_id, requested_at AS created_at,
           coalesce(responded_at, requested_at) AS updated_at,
           IF(verdict IS NULL, 1, 2)::BIGINT AS version_count
    FROM admitted LEFT JOIN replies USING (request_id)
"""

CLOSE_SYNC_ATTEMPTS = f"""
    WITH {SYNC},
    closed AS (
        SELECT id, contract_id, verdict AS status, number AS external_id,
               IF(error IS NULL, r.http_status, NULL) AS http_status, kind AS payload_kind,
               logged AS response_payload, responded_at AS updated_at, true AS closed_now
        FROM sync_log l JOIN replies r ON request_id = id AND l.status = 'pending')
    FROM closed
    UNION ALL
    SELECT id, contract_id, status, external_id, http_status, NULL, response_payload, updated_at,
           false
    FROM sync_log ANTI JOIN closed USING (id)
"""

EXPIRE_SYNC_ATTEMPTS = """
    SELECT id, contract_id, 'failed' AS status, '{"exception":"No reply"}' AS response_payload,
           created_at, TIMESTAMPTZ '2026-03-15 12:00:00+00' AS updated_at
    FROM sync_log
    WHERE status = 'pending' AND created_at <= TIMESTAMPTZ '2026-03-14 12:00:00+00'
      AND id NOT IN (SELECT request_id FROM sync_responses)
"""

_HISTORY_CTE = """
    history AS (
        SELECT contract_id, count(*) AS attempts, last(l ORDER BY created_at, id) AS latest,
               count(*) FILTER (status = 'failed') AS failed_attempts,
               count(*) FILTER (status = 'failed' AND coalesce(http_status, 500) // 100 = 5)
                   AS outage_attempts,
               min(updated_at) FILTER (status = 'success') AS registered_at,
               last(external_id ORDER BY created_at, id)
                   FILTER (status = 'success' AND external_id IS NOT NULL) AS external_id
        FROM sync_log l GROUP BY contract_id)
"""

CONTRACT_SYNC_STATUS = f"""
    WITH {_HISTORY_CTE}
    SELECT contract_id, attempts, failed_attempts, latest.id AS latest_attempt_id,
           latest.status AS latest_status, latest.created_at AS latest_created_at,
           registered_at IS NOT NULL AS already_synced, external_id
    FROM history
"""

SYNC_RETRY_BACKLOG = f"""
    WITH {_HISTORY_CTE}
    SELECT contract_id, latest.id AS attempt_id, latest.http_status AS http_status,
           latest.updated_at + INTERVAL 5 MINUTE AS retry_at, outage_attempts
    FROM history
    WHERE registered_at IS NULL AND latest.status = 'failed'
      AND coalesce(latest.http_status, 500) // 100 = 5
      AND retry_at <= TIMESTAMPTZ '2026-03-15 12:00:00+00'
"""

REQUEUE_FAILED_SYNCS = f"""
    WITH {SYNC}
    SELECT contract_id,
           (SELECT greatest(max(id), 1000000000000000) FROM sync_log)
               + row_number() OVER (ORDER BY contract_id) AS attempt_id,
           due.attempt_id AS failed_attempt_id, 'pending' AS status,
           TIMESTAMPTZ '2026-03-15 12:00:00+00' AS created_at, nif, cups, tariff_code
    FROM ({SYNC_RETRY_BACKLOG}) due JOIN registrations USING (contract_id)
"""

REGULATOR_COVERAGE = f"""
    WITH {SYNC}, {_HISTORY_CTE}
    SELECT contract_id, coalesce(attempts, 0) AS attempts,
           CASE WHEN latest IS NULL THEN 'never_sent'
                WHEN registered_at IS NOT NULL THEN 'registered'
                WHEN latest.status = 'pending' THEN 'waiting'
                ELSE 'failing' END AS sync_state,
           registered_at,
           concat_ws(',', IF(coalesce(street, '') = '', 'street', NULL),
                          IF(coalesce(city, '') = '', 'city', NULL),
                          IF(coalesce(postal_code, '') = '', 'postal_code', NULL),
                          IF(coalesce(tariff_code, '') = '', 'tariff_code', NULL),
                          IF(estimated_annual_kwh IS NULL, 'estimated_annual_kwh', NULL))
               AS missing_fields
    FROM registrations LEFT JOIN history USING (contract_id)
    WHERE contract_id IN (SELECT id FROM contracts WHERE status = 'active')
"""

EXTERNAL_ID_CONFLICTS = """
    SELECT contract_id, external_id, count(*) OVER (PARTITION BY contract_id) AS ids_of_contract,
           count(*) OVER (PARTITION BY external_id) AS contracts_of_id, count(*) AS attempts,
           min(updated_at) AS first_seen_at
    FROM sync_log WHERE status = 'success' AND external_id IS NOT NULL
    GROUP BY contract_id, external_id QUALIFY greatest(ids_of_contract, contracts_of_id) > 1
"""

ALREADY_SYNCED_REQUESTS = f"""
    WITH {SYNC}
    SELECT request_id, a.contract_id, id IS NOT NULL AS already_synced, id AS attempt_id,
           updated_at AS synced_at, external_id
    FROM admitted a
    LEFT JOIN sync_log l
      ON l.contract_id = a.contract_id AND status = 'success' AND updated_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, id DESC) = 1
"""

SYNC_LOCK_ADMISSION = f"""
    WITH RECURSIVE {SYNC},
    turns AS MATERIALIZED (
        SELECT request_id, contract_id, requested_at,
               greatest(requested_at, least(responded_at, requested_at + INTERVAL 5 MINUTE))
                   AS done,
               row_number() OVER (PARTITION BY contract_id ORDER BY requested_at, request_id)
                   AS turn
        FROM admitted LEFT JOIN replies USING (request_id)),
    walk(request_id, contract_id, turn, holder_request_id, released_at) AS (
        SELECT request_id, contract_id, turn, request_id, done FROM turns WHERE turn = 1
        UNION ALL
        SELECT t.request_id, t.contract_id, t.turn,
               IF(requested_at >= released_at, t.request_id, holder_request_id),
               IF(requested_at >= released_at, done, released_at)
        FROM walk JOIN turns t ON t.contract_id = walk.contract_id AND t.turn = walk.turn + 1)
    SELECT request_id, contract_id, request_id = holder_request_id AS acquired, holder_request_id,
           released_at
    FROM walk
"""

SYNC_OUTAGE_WINDOWS = f"""
    WITH {SYNC},
    bad AS (FROM slots WHERE outage_replies > replies / 2),
    starts AS (
        SELECT slot_start AS started_at FROM bad
        WHERE slot_start - INTERVAL 5 MINUTE NOT IN (SELECT slot_start FROM bad))
    SELECT started_at, max(slot_start) + INTERVAL 5 MINUTE AS ended_at,
           sum(replies)::BIGINT AS replies, sum(outage_replies)::BIGINT AS outage_replies,
           max(last_outage_at) + INTERVAL 5 MINUTE AS resume_at
    FROM bad ASOF JOIN starts ON slot_start >= started_at
    GROUP BY started_at HAVING sum(bad.outage_replies) >= 3
"""

GUARDED_SYNC_RUN = f"""
    WITH RECURSIVE {SYNC},
    turns AS MATERIALIZED (
        SELECT request_id, contract_id, requested_at, verdict, number,
               least(responded_at, requested_at + INTERVAL 5 MINUTE) AS done,
               IF(verdict = 'success', responded_at, NULL) AS succeeds_at,
               row_number() OVER (PARTITION BY contract_id ORDER BY requested_at, request_id)
                   AS turn
        FROM admitted LEFT JOIN replies USING (request_id)),
    walk(contract_id, turn, outcome, holder, released_at, registered_at) AS (
        SELECT DISTINCT contract_id, 0::BIGINT, '', NULL::BIGINT, NULL::TIMESTAMPTZ,
               (SELECT min(updated_at) FROM sync_log l
                WHERE l.contract_id = turns.contract_id AND status = 'success')
        FROM turns
        UNION ALL
        SELECT t.contract_id, t.turn,
               CASE WHEN registered_at <= requested_at THEN 'already_synced'
                    WHEN released_at > requested_at THEN 'locked'
                    ELSE 'sent' END AS decided,
               IF(decided = 'sent', request_id, holder),
               IF(decided = 'sent', done, released_at),
               IF(decided = 'sent', least(registered_at, succeeds_at), registered_at)
        FROM walk JOIN turns t ON t.contract_id = walk.contract_id AND t.turn = walk.turn + 1),
    decided AS (FROM walk JOIN turns USING (contract_id, turn)),
    successes AS (
        SELECT contract_id, updated_at, id, external_id FROM sync_log WHERE status = 'success'
        UNION ALL
        SELECT contract_id, succeeds_at, request_id, number FROM decided WHERE outcome = 'sent')
    SELECT request_id, contract_id, outcome, NULL::INT AS refusal_code,
           IF(outcome = 'already_synced', latest.id, holder) AS attempt_id,
           IF(outcome = 'sent', coalesce(verdict, 'pending'), NULL) AS sync_status,
           CASE outcome WHEN 'sent' THEN number
                        WHEN 'already_synced' THEN latest.external_id END AS external_id
    FROM (SELECT *, (SELECT max(struct_pack(updated_at, id, external_id)) FROM successes s
                     WHERE s.contract_id = d.contract_id AND updated_at <= requested_at) AS latest
          FROM decided d)
    UNION ALL
    SELECT request_id, contract_id, 'refused', result_code, NULL, NULL, NULL
    FROM admission WHERE result_code != 200
"""

SYNC_RETRY_DELIVERY = f"""
    WITH {SYNC},
    queued AS (
        SELECT attempt_id, contract_id, failed_attempt_id FROM ({REQUEUE_FAILED_SYNCS})
        UNION ALL
        SELECT request_id, contract_id, NULL FROM admitted
        WHERE request_id NOT IN (SELECT id FROM sync_log WHERE status != 'pending')),
    answers AS (
        SELECT epoch_us(updated_at) - epoch_us(TIMESTAMPTZ '2026-03-15 12:00:00+00') AS moment,
               status = 'failed' AND coalesce(http_status, 500) // 100 = 5 AS outage
        FROM sync_log WHERE status IN ('success', 'failed') AND moment <= 0),
    rest AS (
        SELECT least(greatest(max(moment) - min(moment), 300000000), 3600000000) AS pause,
               IF(count(*) >= 3, greatest(max(moment) + pause, 0), 0) AS micros
        FROM answers WHERE moment > ALL (SELECT moment FROM answers WHERE NOT outage))
    SELECT attempt_id, contract_id, min(attempt_id) OVER (PARTITION BY contract_id) AS message_id,
           0::BIGINT AS sends, (SELECT micros > 0 FROM rest) AS queue_paused,
           TIMESTAMPTZ '2026-03-15 12:00:00+00' + to_microseconds((SELECT micros FROM rest))
               AS next_send_at,
           failed_attempt_id
    FROM queued
"""

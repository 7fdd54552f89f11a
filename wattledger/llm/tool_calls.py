"""Prepare tool-use conversations for training: link, order, validate and serialise their events.

Raw logs often record a result long after its call, list calls before their dependencies, and
format arguments inconsistently. This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    forall,
    lit,
    map_contains_key,
    map_keys,
    md5,
    parse_json,
    schema_of_variant,
    struct,
    to_json,
    unhex,
    when,
)

from wattledger.operators.groups import with_preceding_sum
from wattledger.operators.joins import skew_safe_join
from wattledger.session import stage

MESSAGE_COLUMNS = """
    conv_id long, turn long, role string, text string, tool_call_id string,
    tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>
"""

# A JSON Schema with the keywords type, enum, minimum, maximum, items, properties, required and
# additionalProperties (true or false), nested to any depth.
Schema = Mapping[str, Any]

# For each JSON type, a regex matching the prefix of the corresponding Spark variant type names.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "items", "properties", "required"),
    *("additionalProperties", "title", "description", "default"),
}

# For each call in a message, the 1-based positions of its dependencies within that message.
_CALL_PARENTS_SQL = """transform(calls, call -> array_remove(transform(
    coalesce(call.depends_on, array()),
    id -> int(coalesce(array_position(calls.id, id), 0))), 0))"""

# Kahn's algorithm, one level per iteration. Calls in or downstream of a cycle keep a null level.
_DEPENDENCY_LEVELS_SQL = """aggregate(
    sequence(1, 1 + size(filter(parents, own -> size(own) > 0))),
    transform(parents, own -> int(NULL)),
    (levels, level) -> zip_with(levels, parents, (known, own) -> coalesce(
        known, IF(forall(own, place -> element_at(levels, place) IS NOT NULL), level, NULL))))"""

_MAX_LEVEL = 2**31 - 1

# The SQL condition for each problem an event can have, in reporting order.
_PROBLEM_CONDITIONS = {
    "missing_id": "kind != 'message' AND link IS NULL",
    "duplicate_id": "kind = 'call' AND spot != first_call",
    "unanswered": "kind = 'call' AND spot = first_call AND first_result IS NULL",
    "cyclic_dependency": f"kind = 'call' AND spot.level = {_MAX_LEVEL}",
    "unmet_dependency": "unmet",
    "orphan_result": "kind = 'result' AND link IS NOT NULL AND first_call IS NULL",
    "duplicate_result": "kind = 'result' AND spot != first_result",
}


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return ``(conv_id, position, turn, kind, call_id, problems, json)``, one row per event.

    ``messages`` has the ``MESSAGE_COLUMNS``; other columns are ignored. An event is a ``message``,
    one of its ``call``s, or a ``result``: a message with the role "tool" or a ``tool_call_id``.

    ``position`` numbers a conversation's events from 0 in topological order. Messages are ordered
    by turn. A message's calls follow it, each after those listed in its ``depends_on``, and each
    result directly follows its call, wherever it was logged. ``json`` is canonical: sorted keys,
    no whitespace, and parsed arguments, which stay a string only if they are not valid JSON.

    Invalid events are flagged, not dropped. ``problems`` lists the matching keys of
    ``_PROBLEM_CONDITIONS`` and, for a call, ``unknown_tool``, ``malformed_arguments`` or
    ``invalid_arguments``. If an id is reused in a conversation, its first call and first result are
    linked. A dependency is unmet unless it refers to a call in the same or an earlier message.

    Identical messages are deduplicated. Rows with a null ``conv_id`` form one conversation, null
    turns sort first, ties on turn are broken by a digest, and a null role or text becomes JSON
    null. Linking and ordering use only keys: texts are shuffled once, and no conversation is ever
    collected in one place.
    """
    events = _explode_events(messages)
    keys = stage(
        events.select("event", "conv_id", "spot", "kind", "link", "needs").distinct()
    )
    positions = with_preceding_sum(
        stage(_link_results_to_calls(keys)), "position", lit(1), ["order"], ["conv_id"]
    )
    serialised = _serialise_events(events, tool_schemas).dropDuplicates(["event"])
    return positions.join(serialised, "event").select(
        *("conv_id", "position", "turn", "kind", "call_id"),
        array_compact(array_append("problems", col("fault"))).alias("problems"),
        "json",
    )


def conforms_to_schema(value: Column, schema: Schema) -> Column:
    """Check a parsed JSON value against a schema. Raises ValueError for an unsupported keyword."""
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")

    def has_type(json_type: str) -> Column:
        return schema_of_variant(value).rlike(_TYPE_PATTERNS[json_type])

    rules = [lit(True)]
    if types := schema.get("type"):
        rules.append(
            reduce(or_, map(has_type, [types] if isinstance(types, str) else types))
        )
    if "enum" in schema:
        allowed = (
            to_json(parse_json(lit(json.dumps(item)))) for item in schema["enum"]
        )
        rules.append(to_json(value).isin(*allowed))
    if "minimum" in schema:
        rules.append(
            ~has_type("number") | (value.try_cast("double") >= schema["minimum"])
        )
    if "maximum" in schema:
        rules.append(
            ~has_type("number") | (value.try_cast("double") <= schema["maximum"])
        )
    if "items" in schema:
        items = value.try_cast("array<variant>")
        rules.append(
            items.isNull()
            | forall(items, lambda item: conforms_to_schema(item, schema["items"]))
        )
    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        rules.append(fields.isNull() | map_contains_key(fields, name))
    for name, subschema in properties.items():
        rules.append(
            fields[name].isNull() | conforms_to_schema(fields[name], subschema)
        )
    if schema.get("additionalProperties") is False:
        all_keys_declared = forall(
            map_keys(fields), lambda name: name.isin(*properties)
        )
        rules.append(fields.isNull() | all_keys_declared)
    return reduce(and_, rules)


def _explode_events(messages: DataFrame) -> DataFrame:
    """Return one row per message and per tool call. ``spot`` is the event's sort key in the log."""

    def join_key_sql(call_id: str) -> str:
        return f"unhex(md5(concat(coalesce(string(conv_id), ''), ':', {call_id})))"

    external_deps = "array_except(array_compact(call.depends_on), call_ids)"
    return (
        messages.selectExpr(
            *("conv_id", "turn", "role", "text", "tool_call_id"),
            "array_compact(coalesce(tool_calls, array())) AS calls",
        )
        .withColumn("digest", unhex(md5(to_json(struct("*")))))
        .withColumn("parents", expr(_CALL_PARENTS_SQL))
        .withColumns(
            {"levels": expr(_DEPENDENCY_LEVELS_SQL), "call_ids": col("calls.id")}
        )
        .selectExpr("*", "posexplode(array_prepend(calls, NULL)) AS (place, call)")
        .withColumn("call_id", expr("IF(place = 0, tool_call_id, call.id)"))
        .selectExpr(
            *("conv_id", "turn", "role", "text", "call", "call_id"),
            "concat(digest, binary(string(place))) AS event",
            f"""struct(turn, digest,
                       IF(place = 0, 0, coalesce(levels[place - 1], {_MAX_LEVEL})) AS level,
                       place) AS spot""",
            """CASE WHEN place > 0 THEN 'call'
                    WHEN role = 'tool' OR tool_call_id IS NOT NULL THEN 'result'
                    ELSE 'message' END AS kind""",
            f"{join_key_sql('call_id')} AS link",
            f"transform({external_deps}, id -> {join_key_sql('id')}) AS needs",
        )
    )


def _link_results_to_calls(keys: DataFrame) -> DataFrame:
    """Return ``(event, conv_id, order, problems)``, ordering each result right after its call."""

    def get_first(kind: str) -> DataFrame:
        matching = keys.filter(f"kind = '{kind}' AND link IS NOT NULL")
        return matching.groupBy("link").agg(F.min("spot").alias(f"first_{kind}"))

    pairs = stage(
        get_first("call").join(get_first("result").hint("shuffle_hash"), "link", "full")
    )
    dependencies = keys.select("event", "spot", explode("needs").alias("link"))
    unmet = (
        skew_safe_join(dependencies, pairs, ["link"], ["event"], "left")
        .filter("first_call IS NULL OR first_call > spot")
        .selectExpr("event", "true AS unmet")
        .distinct()
    )
    is_paired_result = (
        "(kind = 'result' AND first_call IS NOT NULL AND spot = first_result)"
    )
    problems = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in _PROBLEM_CONDITIONS.items()
    )
    linked = skew_safe_join(keys, pairs, ["link"], ["event"], "left").join(
        unmet, "event", "left"
    )
    return linked.selectExpr(
        "event",
        "conv_id",
        f"struct(IF({is_paired_result}, first_call, spot) AS spot, {is_paired_result} AS answers) AS order",
        f"array({problems}) AS problems",
    )


def _serialise_events(
    events: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Serialise each event to ``json``, reporting an invalid call name or arguments as ``fault``."""
    # The parser ignores trailing content after a value. To detect it, wrap the text in an array
    # ending in a sentinel that the text cannot forge: its own hash.
    sentinel = "xxhash64(call.arguments)"
    wrapped = expr(f"try_parse_json(concat('[', call.arguments, ',', {sentinel}, ']'))")
    parsed = expr(
        f"IF(try_variant_get(sealed, '$[1]', 'long') = {sentinel}, variant_get(sealed, '$[0]'), NULL)"
    )
    name = col("call.name")
    arguments = col("arguments")
    error = (
        when(col("kind") != "call", None)
        .when(~coalesce(name.isin(*tool_schemas), lit(False)), "unknown_tool")
        .when(arguments.isNull(), "malformed_arguments")
    )
    for tool, schema in tool_schemas.items():
        error = error.when(
            (name == tool) & ~conforms_to_schema(arguments, schema), "invalid_arguments"
        )

    def as_json(**fields: str) -> Column:
        members = (expr(fields[key]).alias(key) for key in sorted(fields))
        return to_json(struct(*members), {"ignoreNullFields": "false"})

    depends_on = (
        "array_sort(array_distinct(array_compact(coalesce(call.depends_on, array()))))"
    )
    call_fields = {
        "type": "kind",
        "id": "call_id",
        "name": "call.name",
        "depends_on": depends_on,
    }
    event_json = (
        when(
            col("kind") == "message", as_json(type="kind", role="role", content="text")
        )
        .when(
            col("kind") == "result", as_json(type="kind", id="call_id", content="text")
        )
        .when(
            arguments.isNull(), as_json(**call_fields, raw_arguments="call.arguments")
        )
        .otherwise(as_json(**call_fields, arguments="arguments"))
    )
    with_arguments = events.withColumn("sealed", wrapped).withColumn(
        "arguments", parsed
    )
    return with_arguments.select(
        "event",
        "turn",
        "kind",
        "call_id",
        error.alias("fault"),
        event_json.alias("json"),
    )

"""Tool calls are matched to results, ordered by dependency and validated. All chats are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import physical_plan
from tests.rows import collect_sorted_rows
from wattledger.llm.tool_calls import (
    MESSAGE_COLUMNS,
    conforms_to_schema,
    link_tool_calls,
)

WEATHER = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "spots": {"type": "array", "items": {"type": "object", "required": ["lat"]}},
        "note": {"type": ["number", "null"]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER, "any": {}}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return (call_id, name, arguments, list(depends_on))


def assistant_message(turn, *calls, text="hello", conv_id=1):
    return (conv_id, turn, "assistant", text, None, list(calls))


def answers(turn, call_id, conv_id=1):
    return (conv_id, turn, "tool", "done", call_id, None)


@pytest.fixture
def link(strained_spark):
    def link_messages(*messages):
        messages_df = strained_spark.createDataFrame(
            list(messages), MESSAGE_COLUMNS
        ).coalesce(2)
        clashing_columns = dict.fromkeys(
            ("json", "kind", "calls", "position", "link"), lit(0)
        )
        return link_tool_calls(messages_df.withColumns(clashing_columns), TOOLS)

    return link_messages


def test_orders_results_after_calls_and_calls_after_dependencies(link):
    events = link(
        answers(0, "c"),
        assistant_message(1, call("c", "a", "b"), call("b", "a"), call("a")),
        answers(2, "b"),
        assistant_message(3, call("d", "c")),
        answers(4, "d"),
        answers(5, "a"),
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            events, "position", "concat_ws(' ', kind, call_id)"
        )
    ] == [
        *("message", "call a", "result a", "call b", "result b", "call c", "result c"),
        *("message", "call d", "result d"),
    ]
    assert collect_sorted_rows(events, "position", "problems") == [
        (n, []) for n in range(10)
    ]
    assert "Python" not in physical_plan(events)


def test_random_call_graph_is_topologically_sorted(link):
    rng = Random(1)
    dependencies = {
        str(n): [str(m) for m in rng.sample(range(n), min(n, 2))] for n in range(60)
    }
    calls = rng.sample(
        [call(call_id, *deps) for call_id, deps in dependencies.items()], 60
    )
    positions = dict(
        collect_sorted_rows(
            link(assistant_message(0, *calls)).filter("kind = 'call'"),
            "call_id",
            "position",
        )
    )
    assert all(
        positions[dep] < positions[call_id]
        for call_id, deps in dependencies.items()
        for dep in deps
    )


def test_broken_links_are_reported_without_dropping_events(link):
    events = link(
        assistant_message(
            0,
            call("a", "b"),
            call("b", "a"),
            call("c", "later", "c"),
            call("d", "lost"),
        ),
        *(answers(1, call_id) for call_id in "abcd"),
        assistant_message(2, call("later"), call("a"), call(None)),
        answers(3, "a"),
        answers(4, "later", conv_id=2),
        answers(5, None),
    )
    assert collect_sorted_rows(
        events.filter("size(problems) > 0"), "turn", "call_id", "problems"
    ) == [
        (0, "a", ["cyclic_dependency"]),
        (0, "b", ["cyclic_dependency"]),
        (0, "c", ["cyclic_dependency", "unmet_dependency"]),
        (0, "d", ["unmet_dependency"]),
        (2, None, ["missing_id"]),
        (2, "a", ["duplicate_id"]),
        (2, "later", ["unanswered"]),
        (3, "a", ["duplicate_result"]),
        (4, "later", ["orphan_result"]),
        (5, None, ["missing_id"]),
    ]
    assert events.count() == 16


def test_arguments_are_validated_against_tool_schema(link):
    valid = [
        '{"city": "Vigo"}',
        ' {"days": 7.0, "city": "", "unit": null, "note": 1e3, "spots": [{"lat": 1}]} ',
        '{"city": "Vigo", "note": null, "unit": "C", "spots": []}',
    ]
    invalid = [
        *(
            "{}",
            "[]",
            "null",
            '"text"',
            '{"city": 1}',
            '{"city": null}',
            '{"City": "Vigo"}',
        ),
        *(
            f'{{"city": "Vigo", {invalid_field}}}'
            for invalid_field in (
                *(
                    '"days": "2"',
                    '"days": 1.5',
                    '"days": 0',
                    '"days": 8',
                    '"unit": "K"',
                ),
                *(
                    '"spots": [{}]',
                    '"spots": [null]',
                    '"spots": {}',
                    '"note": true',
                    '"x": 1',
                ),
            )
        ),
    ]
    malformed = [
        None,
        "",
        "{",
        "{'city': 'Vigo'}",
        '{"city": "a"} x',
        "{},0]",
        '{"a": 1, "a": 2}',
    ]
    cases = [*valid, *invalid, *malformed]
    calls = [
        call(f"{n:02}", name="weather", arguments=text) for n, text in enumerate(cases)
    ]
    events = link(
        assistant_message(0, *calls, call("x", name="other"), call("y", name=None))
    )
    assert [
        row[1] for row in collect_sorted_rows(events, "call_id", "get(problems, 1)")
    ][1:] == [
        *[None] * len(valid),
        *["invalid_arguments"] * len(invalid),
        *["malformed_arguments"] * len(malformed),
        *["unknown_tool"] * 2,
    ]


def test_json_is_canonical(link):
    raw_arguments = '{ "b" : [1.50, {"z": null, "a": "\\u00e9\\n"}],\n "a": true }'
    events = link(
        assistant_message(
            0,
            call("x", "w", "v", "w", arguments=raw_arguments),
            call("y", arguments="{"),
            text=None,
        ),
        answers(1, "x"),
    )
    arguments = {"a": True, "b": [1.5, {"a": "é\n", "z": None}]}
    expected = [
        {"type": "message", "role": "assistant", "content": None},
        {
            "type": "call",
            "id": "x",
            "name": "any",
            "arguments": arguments,
            "depends_on": [*"vw"],
        },
        {"type": "result", "id": "x", "content": "done"},
        {
            "type": "call",
            "id": "y",
            "name": "any",
            "raw_arguments": "{",
            "depends_on": [],
        },
    ]
    assert [text for _, text in collect_sorted_rows(events, "position", "json")] == [
        json.dumps(event, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for event in expected
    ]


def test_handles_nulls_duplicates_ties_and_long_texts(link):
    messages = [
        (None, None, None, None, None, None),
        (
            None,
            1,
            "user",
            "",
            None,
            [None, ("a", None, None, None), ("b", "any", "1", [None])],
        ),
        answers(2, "a", conv_id=None),
        *[assistant_message(0, call("a")), answers(0, "a")] * 3,
        assistant_message(0, text="long " * 200_000),
        assistant_message(None),
    ]
    events = collect_sorted_rows(
        link(*messages), "conv_id", "position", "turn", "kind", "length(json)"
    )
    assert events == collect_sorted_rows(
        link(*messages[::-1]), "conv_id", "position", "turn", "kind", "length(json)"
    )
    assert [row[:2] for row in events] == [
        (conv_id, n) for conv_id in (None, 1) for n in range(5)
    ]
    assert [row[3] for row in events[:5]] == [
        "message",
        "message",
        "call",
        "result",
        "call",
    ]
    assert events[5][2] is None and max(row[4] for row in events) > 1_000_000


def test_conversation_positions_are_contiguous_across_partitions(link):
    events = link(
        *(assistant_message(turn) for turn in range(300)),
        assistant_message(7, conv_id=2),
    )
    expected = [*((1, turn, turn) for turn in range(300)), (2, 7, 0)]
    assert collect_sorted_rows(events, "conv_id", "turn", "position") == expected


def test_empty_input_produces_no_events(link):
    assert link().isEmpty()


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("value"), {"items": {"oneOf": []}})

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import column, rows
from tillhouse.llm.chat.arguments import violations
from tillhouse.llm.chat.tool_calls import (
    TOOL_CALLS,
    link_tool_calls,
    serialise_conversations,
)

# All conversations and tools in this module are synthetic.
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS}, tool_call_id string"
TOOLS = {"find": {"type": "object", "properties": {"q": {"type": "string"}}}}


def call(call_id, *depends_on, name="find", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def calls(conv_id, turn, *tool_calls, text=None):
    return conv_id, turn, "assistant", text, list(tool_calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"answer {call_id}", None, call_id


def test_orders_calls_after_dependencies_and_results_after_calls(frame):
    cyclic_calls = call("x", "y"), call("y", "x")
    messages = [
        (1, 0, "user", "Où?", None, None),
        calls(
            1,
            1,
            call("c", "b", "a"),
            call("b", "a"),
            None,
            call("a", arguments='{ "z": 1.50, "q": "\\u00e9" }'),
        ),
        *[
            result(1, turn, call_id)
            for turn, call_id in [(2, "c"), (3, "a"), (3, "a"), (5, "b")]
        ],
        (1, 4, "assistant", "Ici.", None, None),
        calls(
            2,
            0,
            *cyclic_calls,
            call("a", "later", name="fly"),
            call(None, arguments="{"),
            text="Wait.",
        ),
        calls(2, 1, call("a", arguments='{"q": 1}'), call("later", "x")),
        *[
            result(2, turn, call_id)
            for turn, call_id in [(2, "a"), (3, "a"), (4, "c"), (5, None)]
        ],
        (None, None, None, None, None, None),
    ]
    events_df = link_tool_calls(
        with_conflicting_columns(
            frame(messages[::-1], MESSAGES_SCHEMA), "kind", "place", "content"
        ),
        TOOLS,
    )
    assert rows(
        events_df.orderBy("conv_id", "position"),
        "conv_id",
        "position",
        "kind",
        "call_id",
        "problems",
    ) == [
        (None, 0, "text", None, []),
        (1, 0, "text", None, []),
        *[
            (1, 1 + i, ["call", "result"][i % 2], call_id, [])
            for i, call_id in enumerate("aabbcc")
        ],
        (1, 7, "text", None, []),
        (2, 0, "text", None, []),
        (2, 1, "call", "a", ["unknown_tool", "unmet_dependency"]),
        (2, 2, "result", "a", []),
        (2, 3, "result", "a", ["duplicate_result"]),
        (2, 4, "call", None, ["malformed_arguments", "missing_result"]),
        (2, 5, "call", "x", ["cyclic_dependency", "missing_result"]),
        (2, 6, "call", "y", ["cyclic_dependency", "missing_result"]),
        (2, 7, "call", "a", ["$.q: type", "duplicate_call_id"]),
        (2, 8, "call", "later", ["missing_result"]),
        (2, 9, "result", "c", ["orphan_result"]),
        (2, 10, "result", None, ["orphan_result"]),
    ]
    [json_text] = column(
        serialise_conversations(events_df).where("conv_id = 1"), "json"
    )
    assert json_text == json.dumps(
        json.loads(json_text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert json.loads(json_text)[:3] == [
        {"content": "Où?", "role": "user"},
        {
            "role": "assistant",
            "tool_call": {"arguments": {"q": "é", "z": 1.5}, "id": "a", "name": "find"},
        },
        {"content": "answer a", "name": "find", "role": "tool", "tool_call_id": "a"},
    ]


def test_splits_long_conversation_without_tools_into_parts(frame):
    texts = ["", "x" * 500_000, *map(str, range(248))]
    messages = [(1, turn // 2, "user", text) for turn, text in enumerate(texts)]
    messages_df = frame(messages, "conv_id long, turn long, role string, text string")
    parts = column(
        serialise_conversations(
            link_tool_calls(messages_df, {}), part_events=100
        ).orderBy("part"),
        "json",
    )
    actual = [event["content"] for part in parts for event in json.loads(part)]
    assert len(parts) == 3
    assert [set(actual[i : i + 2]) for i in range(0, 250, 2)] == [
        set(texts[i : i + 2]) for i in range(0, 250, 2)
    ]
    assert (
        rows(serialise_conversations(link_tool_calls(messages_df.limit(0), TOOLS)))
        == []
    )


def test_validates_nested_arguments_against_json_schema(frame):
    stop_schema = {
        "type": "object",
        "required": ["city"],
        "properties": {"city": {"minLength": 2, "pattern": "^[A-Z]"}},
    }
    schema = {
        "type": "object",
        "required": ["seats"],
        "additionalProperties": False,
        "properties": {
            "seats": {"type": "integer", "minimum": 1, "maximum": 9},
            "class": {"enum": ["first", 2, None]},
            "stops": {"type": ["array", "null"], "maxItems": 2, "items": stop_schema},
            "extras": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"seats": 2.0, "class": 2.0, "stops": null}': [],
        '{"seats": 9, "class": null, "stops": [{"city": "Abidjan"}], "extras": {"meal": true}}': [],
        "[]": ["$: type"],
        '{"Seats": 1}': ["$.seats: required", "$.Seats: additionalProperties"],
        '{"seats": "2", "class": "2"}': ["$.seats: type", "$.class: enum"],
        '{"seats": 0.5, "extras": {"meal": 1}}': [
            "$.seats: type",
            "$.seats: minimum",
            "$.extras.meal: type",
        ],
        '{"seats": null, "stops": [{}, {"city": "a"}, 3]}': [
            *["$.seats: type", "$.stops: maxItems", "$.stops[0].city: required"],
            *[
                "$.stops[1].city: pattern",
                "$.stops[1].city: minLength",
                "$.stops[2]: type",
            ],
        ],
    }
    arguments_df = frame([(text,) for text in cases], "text string")
    assert (
        dict(
            rows(
                arguments_df,
                "text",
                violations(parse_json("text"), schema, lit("$")).alias("found"),
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(parse_json("text"), {"oneOf": []}, lit("$"))

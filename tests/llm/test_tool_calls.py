"""Tests for tool call formatting and validation. All conversations are synthetic."""

import json
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from baleyard.llm.tool_arguments import canonical, parse_strict_json, violations
from baleyard.llm.tool_calls import TOOL_CALLS_SCHEMA, format_chats, topological_order
from baleyard.operators.sequences import SLICE_ROWS_SETTING
from baleyard.session import session_settings

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "number"}},
    "required": ["a"],
    "additionalProperties": False,
}
TOOLS = [
    ("add", json.dumps(ADD_TOOL_SCHEMA)),
    ("add", json.dumps(ADD_TOOL_SCHEMA)),
    ("broken", "[1"),
    (None, "{}"),
    ("blank", None),
]


def make_message_turn(turn, text, role="user"):
    return turn, role, text, None, None


def make_tool_call_turn(turn, *calls):
    return turn, "assistant", None, list(calls), None


def make_tool_result_turn(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


def add(call_id, depends_on=None):
    return (
        call_id,
        "add",
        json.dumps({"a": {"$result": depends_on} if depends_on else 1}),
    )


def run(spark, chats, **options):
    rows = [
        (conv_id, *message)
        for conv_id, messages in chats.items()
        for message in messages
    ]
    random.Random(0).shuffle(rows)
    schema = f"conv_id long, turn int, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
    conflicting_columns = dict.fromkeys(
        ["place", "call_id", "name", "json", "faults", "part"], F.lit("x")
    )
    messages = spark.createDataFrame(rows, schema).withColumns(conflicting_columns)
    return format_chats(
        messages,
        spark.createDataFrame(TOOLS, "name string, parameters string"),
        **options,
    ).collect()


def test_results_follow_their_calls_in_topological_order_as_canonical_json(spark):
    first_call = ("x", "add", '{ "b": 2.50, "a": 1e0 }')
    chat = [
        make_message_turn(0, 'Süm "it"\n'),
        make_tool_call_turn(1, add("y", "x"), first_call),
        make_tool_result_turn(2, "y", "4"),
        make_message_turn(3, None),
        make_tool_result_turn(4, "x", "3"),
    ]
    [row] = run(spark, {7: chat + chat})
    assert row.json == (
        '{"messages":[{"content":"Süm \\"it\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"a":1,"b":2.5},"id":"x","name":"add"},'
        '{"arguments":{"a":{"$result":"x"}},"id":"y","name":"add"}]},'
        '{"content":"3","role":"tool","tool_call_id":"x"},{"content":"4","role":"tool","tool_call_id":"y"},'
        '{"content":null,"role":"user"}]}'
    )
    assert row[:7] == (7, 0, 5, 2, 2, True, [])


def test_reports_each_validation_error_and_preserves_all_messages(spark):
    cases = [
        (
            [
                make_tool_call_turn(1, add("x")),
                make_tool_result_turn(2, "x"),
                make_tool_call_turn(3, add("y", "x"), None),
                make_tool_result_turn(3, "y"),
            ],
            [],
        ),
        ([make_tool_call_turn(1, add(None))], ["missing_id"]),
        (
            [
                make_tool_call_turn(1, add("x"), add("x")),
                make_tool_result_turn(2, "x"),
                make_tool_call_turn(3, add("x")),
            ],
            ["repeated_id"] * 2,
        ),
        (
            [
                make_tool_call_turn(1, ("x", "other", None), ("y", None, "")),
                make_tool_result_turn(2, "x"),
                make_tool_result_turn(2, "y"),
            ],
            ["unknown_tool"] * 2,
        ),
        (
            [
                make_tool_call_turn(1, ("x", "broken", "{}")),
                make_tool_result_turn(2, "x"),
            ],
            ["broken_schema"],
        ),
        (
            [
                make_tool_call_turn(1, ("x", "add", '{"a":NaN}')),
                make_tool_result_turn(2, "x"),
            ],
            ["malformed_arguments"],
        ),
        (
            [
                make_tool_call_turn(1, ("x", "add", "[" * 100_000)),
                make_tool_result_turn(2, "x"),
            ],
            ["malformed_arguments"],
        ),
        (
            [
                make_tool_call_turn(1, ("x", "add", '{"a":-1,"\\ud800":0}')),
                make_tool_result_turn(2, "x"),
            ],
            ["invalid_arguments"] * 2,
        ),
        ([make_tool_call_turn(1, add("x"))], ["unanswered"]),
        (
            [make_tool_result_turn(0, "x"), make_tool_call_turn(1, add("x"))],
            ["early_result"],
        ),
        (
            [make_tool_call_turn(1, add("x", "z")), make_tool_result_turn(2, "x")],
            ["unknown_reference"],
        ),
        (
            [
                make_tool_call_turn(1, add("x", "y")),
                make_tool_result_turn(2, "x"),
                make_tool_call_turn(3, add("y")),
                make_tool_result_turn(4, "y"),
            ],
            ["forward_reference"],
        ),
        (
            [
                make_tool_call_turn(1, add("x", "y"), add("y", "x")),
                make_tool_result_turn(2, "x"),
                make_tool_result_turn(3, "y"),
            ],
            ["cycle"] * 2,
        ),
        (
            [make_tool_result_turn(1, "x"), make_tool_result_turn(2, None)],
            ["orphan_result"] * 2,
        ),
        (
            [
                make_tool_call_turn(1, add("x")),
                make_tool_result_turn(2, "x"),
                make_tool_result_turn(3, "x"),
            ],
            ["repeated_result"],
        ),
    ]
    rows = sorted(run(spark, {n: chat for n, (chat, _) in enumerate(cases)}))
    assert [[error.kind for error in row.faults] for row in rows] == [
        error_kinds for _, error_kinds in cases
    ]
    assert [len(json.loads(row.json)["messages"]) for row in rows] == [
        len(chat) for chat, _ in cases
    ]
    assert all(canonical(parse_strict_json(row.json)) == row.json for row in rows)


def test_long_conversation_links_calls_to_results_in_order_across_parts(spark):
    chat = [make_tool_call_turn(n, add(f"c{n}", n and "c0")) for n in range(1200)] + [
        make_tool_result_turn(9000 - n, f"c{n}") for n in range(1200)
    ]
    with session_settings(spark, {SLICE_ROWS_SETTING: "200"}):
        parts = sorted(run(spark, {1: chat}, part_turns=500))
    assert [(row.part, row.n_linked, row.is_valid) for row in parts] == [
        (0, 500, True),
        (1, 500, True),
        (2, 200, True),
    ]
    messages = [
        message for row in parts for message in json.loads(row.json)["messages"]
    ]
    call_ids = [
        message.get("tool_call_id") or message["tool_calls"][0]["id"]
        for message in messages
    ]
    assert call_ids == [f"c{n // 2}" for n in range(2400)]


def test_handles_nulls_tied_turns_and_long_texts(spark):
    long_text = "é" * 2_000_000
    [row] = run(
        spark,
        {
            None: [
                make_message_turn(1, long_text),
                make_message_turn(1, "", "system"),
                make_message_turn(None, None, None),
            ]
        },
    )
    assert row.conv_id is None
    assert [tuple(m.values()) for m in json.loads(row.json)["messages"]] == [
        (None, None),
        ("", "system"),
        (long_text, "user"),
    ]


def test_empty_input_and_chats_without_tool_columns(spark):
    assert run(spark, {}) == []
    text_only_df = spark.createDataFrame(
        [(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string"
    )
    result = format_chats(
        text_only_df, spark.createDataFrame([], "name string, parameters string")
    )
    assert result.first().json == '{"messages":[{"content":"hi","role":"user"}]}'


@pytest.mark.parametrize("seed", range(20))
def test_topological_order_is_lexicographically_smallest(seed):
    rng = random.Random(seed)
    ranks = rng.sample(range(6), 6)
    dependencies = [
        [b for b in range(6) if ranks[b] < ranks[a] and rng.random() < 0.3]
        for a in range(6)
    ]
    valid_orders = (
        p
        for p in permutations(range(6))
        if all(set(dependencies[node]) <= set(p[:pos]) for pos, node in enumerate(p))
    )
    assert topological_order(dependencies) == (list(next(valid_orders)), [])


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (
            {"b": True, "c": 1},
            ADD_TOOL_SCHEMA,
            ["$.a: required", "$.b: type", "$.c: not allowed"],
        ),
        (
            [1, "x", None],
            {"items": {"type": ["integer", "null"]}, "maxItems": 2},
            ["$: maxItems", "$[1]: type"],
        ),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        ("abc", {"pattern": "^b", "minLength": 3, "minimum": 9}, ["$: pattern"]),
        (
            3,
            {
                "anyOf": [{"const": 3}, {"minimum": 0}],
                "oneOf": [{"const": 3}, {"minimum": 0}],
            },
            ["$: oneOf"],
        ),
        (
            2.5,
            {"allOf": [{"exclusiveMaximum": 2.5}, {"type": "number"}]},
            ["$: exclusiveMaximum"],
        ),
    ],
)
def test_validates_json_schema_keywords(value, schema, expected):
    assert list(violations(value, schema)) == expected

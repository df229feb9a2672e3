"""Test tool call linking and chat formatting. All turns, tools and results are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, lit

from tallyard.llm.json_schemas import find_schema_violations
from tallyard.llm.tool_calls import TOOL_CALLS_SCHEMA, format_chats
from tests.support import get_executed_plan, collect_rows, table

MESSAGES_SCHEMA = f"conv_id string, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"]},
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "rows": {
            "type": "array",
            "items": {"required": ["k"], "properties": {"k": {"enum": ["a", 1, None]}}},
        },
    },
}


def calls(turn, *tool_calls, text=None):
    return (
        turn,
        "assistant",
        text,
        [
            dict(zip(("id", "arguments", "name"), (*call, "find")))
            for call in tool_calls
        ],
        None,
    )


def result(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def make_message(turn, role, text):
    return turn, role, text, None, None


def uses(*call_ids):
    return json.dumps({"q": " ".join(f"${{{call_id}}}" for call_id in call_ids)})


CHATS = {
    "canonical": [
        result(0, "a", 'é "x"\n'),
        calls(1, ("a", '{ "rows": [{"z": 1.50, "k": 1}],\n"q": "\\u00e9" }')),
    ],
    "diamond": [
        make_message(0, "user", "go"),
        calls(
            1,
            ("d", uses("b", "c")),
            ("c", uses("a")),
            ("b", uses("a")),
            ("a", uses()),
            text="on it",
        ),
        *[result(9 - i, call_id) for i, call_id in enumerate("abcde")],
        calls(2, ("e", uses("d"))),
        make_message(3, "assistant", "done"),
    ],
    "cycle": [
        calls(0, ("a", uses("b")), ("b", uses("a")), ("c", uses())),
        *(result(1, i) for i in "abc"),
    ],
    "links": [
        calls(0, ("a", uses("later", "never")), ("twice", uses())),
        calls(1, ("later", uses()), ("twice", uses()), (None, uses())),
        *(result(2, call_id) for call_id in ("later", "twice", "stray", None)),
        result(3, "later", "again"),
    ],
    "arguments": [
        calls(0, ("a", "{"), ("b", None), ("c", "{}", "other"), ("d", "{}")),
        *(result(1, call_id) for call_id in "abcd"),
    ],
    "repeats": [calls(0, ("a", uses())), result(1, "a"), make_message(2, "user", "hi")]
    * 3,
    None: [
        make_message(None, "user", "last"),
        make_message(1, "assistant", "w" * 70_000),
        make_message(1, "user", ""),
        make_message(0, None, None),
    ],
}


@pytest.fixture(scope="module")
def inputs(spark):
    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [(conv_id, *row) for conv_id, rows in CHATS.items() for row in rows],
    ).repartition(3)
    messages = messages.withColumns(
        dict.fromkeys(("place", "message", "json", "link", "part", "id"), lit("theirs"))
    )
    return messages, table(
        spark, "name string, parameters string", [("find", json.dumps(TOOL_SCHEMA))] * 2
    )


@pytest.fixture(scope="module")
def chats(inputs):
    formatted = format_chats(*inputs)
    assert not re.search(
        "Python|InArrow|InPandas", get_executed_plan(formatted)
    ) and "ShuffledHashJoin" in get_executed_plan(formatted)
    return {row["conv_id"]: row for row in collect_rows(formatted)}


def summarize_chat(chat):
    """Summarize each message as its tool call IDs, `>` plus the call ID it answers, or its text."""
    return [
        "".join(call["id"] or "?" for call in message.get("tool_calls", ()))
        or (
            f">{message['tool_call_id']}"
            if "tool_call_id" in message
            else message["content"]
        )
        for message in json.loads(chat["json"])["messages"]
    ]


def test_json_is_canonical(chats):
    assert chats["canonical"]["json"] == (
        '{"messages":[{"content":null,"role":"assistant","tool_calls":[{"arguments":{"q":"é","rows":[{"k":1,"z":1.5}]},'
        '"id":"a","name":"find"}]},{"content":"é \\"x\\"\\n","role":"tool","tool_call_id":"a"}]}'
    )
    for chat in chats.values():
        parsed = json.loads(chat["json"])
        assert chat["json"] == json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert chat["n_messages"] == len(parsed["messages"])


def test_calls_are_ordered_after_their_dependencies(chats):
    assert summarize_chat(chats["diamond"]) == [
        "go",
        "a",
        ">a",
        "cb",
        ">c",
        ">b",
        "d",
        ">d",
        "e",
        ">e",
        "done",
    ]
    assert (chats["diamond"]["errors"], chats["diamond"]["n_calls"]) == ([], 5)
    assert chats["diamond"]["json"].count("on it") == 1


def test_reports_errors_without_dropping_messages(chats):
    assert summarize_chat(chats["cycle"]) == ["c", ">c", "ab", ">a", ">b"]
    assert chats["cycle"]["errors"] == ["a: cyclic_reference", "b: cyclic_reference"]
    assert chats["arguments"]["errors"] == [
        "a: malformed_arguments",
        "b: malformed_arguments",
        "c: unknown_tool",
        "d: $: required",
    ]
    assert chats["links"]["n_messages"] == len(CHATS["links"])
    assert chats["links"]["errors"] == [
        "a: missing_result",
        "later: duplicate_result",
        "later: unresolved_reference",
        "missing_result",
        "never: unresolved_reference",
        "orphan_result",
        "stray: orphan_result",
        "twice: duplicate_call",
    ]


def test_handles_duplicate_rows_nulls_and_ties(chats):
    assert (summarize_chat(chats["repeats"]), chats["repeats"]["errors"]) == (
        ["a", ">a", "hi"],
        [],
    )
    assert summarize_chat(chats[None]) == [None, "", "w" * 70_000, "last"]


def test_splits_long_conversations_into_parts(inputs, chats):
    parts = sorted(
        collect_rows(format_chats(*inputs, max_messages=3)), key=lambda row: row["part"]
    )
    assert max(row["n_messages"] for row in parts) == 3
    for conv_id, full_chat in chats.items():
        chat_parts = [row for row in parts if row["conv_id"] == conv_id]
        assert [
            message for row in chat_parts for message in summarize_chat(row)
        ] == summarize_chat(full_chat)
        assert {error for row in chat_parts for error in row["errors"]} == set(
            full_chat["errors"]
        )


def test_handles_missing_tool_columns_and_empty_tables(inputs):
    messages, tools = inputs
    text_only_messages = messages.where("conv_id IS NULL").drop(
        "tool_calls", "tool_call_id"
    )
    assert format_chats(text_only_messages, tools.limit(0)).first().n_messages == 4
    assert not format_chats(messages.limit(0), tools).collect()


def test_validates_nested_schemas(spark):
    cases = {
        '{"q": null, "n": 3.0, "rows": [{"k": null}, {"k": 1, "more": 2}]}': [],
        '{"q": 1, "n": 1.5, "x": null}': [
            "$.n: type",
            "$.q: type",
            "$.x: additionalProperties",
        ],
        '{"n": 10}': ["$: required", "$.n: maximum"],
        '{"q": "", "n": 0, "rows": [{}, {"k": "1"}]}': [
            "$.n: minimum",
            "$.rows[0]: required",
            "$.rows[1].k: enum",
        ],
        '{"q": "", "n": "5", "rows": {}}': ["$.n: type", "$.rows: type"],
        "[]": ["$: type"],
        "{": [],
        None: [],
    }
    df = table(spark, "value string", zip(cases))
    assert (
        dict(
            df.select(
                "value",
                find_schema_violations(col("value"), lit(json.dumps(TOOL_SCHEMA))),
            ).collect()
        )
        == cases
    )


def test_constraints_handle_boundary_values_and_ignore_other_types(spark):
    # Each rule is (keyword, constraint, invalid value, valid values).
    rules = [
        ("const", {"a": 1, "b": 2}, {"a": 1}, [{"b": 2, "a": 1}]),
        ("const", None, 0, [None]),
        ("exclusiveMinimum", 0, 0, [0.5, "0"]),
        ("exclusiveMaximum", 1.5, 1.5, [1, True]),
        ("minLength", 2, "😀", ["é\n", 7, None]),
        ("maxLength", 1, "ab", ["😀", 123, ["a", "b"]]),
        ("minItems", 1, [], [[None], "", {}]),
        ("maxItems", 1, [1, 2], [[[1, 2]], "[1, 2]"]),
        (
            "uniqueItems",
            True,
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            [[1, "1", None], []],
        ),
    ]
    cases = [
        (
            json.dumps({keyword: constraint}),
            json.dumps(value),
            [] if index else [f"$: {keyword}"],
        )
        for keyword, constraint, invalid_value, valid_values in rules
        for index, value in enumerate([invalid_value, *valid_values])
    ]
    df = table(spark, "schema string, value string", [case[:2] for case in cases])
    assert (
        df.select("*", find_schema_violations(col("value"), col("schema"))).collect()
        == cases
    )

"""All chat turns in these tests are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from wardline.errors import InputError
from wardline.functions.frames import local_frame
from wardline.llm.json_schemas import schema_violations
from wardline.llm.tool_calls import format_conversations

TOOLS = {"any": {}, "add": {"type": "object", "required": ["x"]}}
SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
        "s": {"type": ["string", "null"], "maxLength": 2, "pattern": "^é"},
        "e": {"enum": [1, "1", {"b": 1, "a": 2}]},
        "a.b": {"minItems": 1, "items": {"additionalProperties": {"enum": [True]}}},
    },
}


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return local_frame(spark, rows, schema).coalesce(3)


def call(call_id, name="any", **fields):
    return (
        f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields})}</tool_call>"
    )


def result(call_id, content="done"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def messages(row):
    return json.loads(row["json"])["messages"]


def test_schema_validation_reports_each_violation(spark):
    cases = {
        '{"n": 1.0, "s": "éé", "e": {"a": 2, "b": 1}, "a.b": [{"k": true}, 3]}': [],
        '{"n": 4, "s": null, "e": "1"}': [],
        '{"n": 0}': ["$.n: minimum"],
        '{"n": 5}': ["$.n: exclusiveMaximum"],
        '{"n": 1.5}': ["$.n: type"],
        '{"n": "9"}': ["$.n: type"],
        '{"n": null}': ["$.n: type"],
        '{"N": 1}': ["$: required n", "$: additionalProperties"],
        '{"n": 1, "s": "abc", "e": 2}': ["$.s: pattern", "$.s: maxLength", "$.e: enum"],
        '{"n": 1, "a.b": []}': ["$.a.b: minItems"],
        '{"n": 1, "a.b": [{"k": "true"}]}': ["$.a.b[*].*: enum"],
        "[1]": ["$: type"],
    }
    df = local_frame(spark, zip(cases), "text string")
    assert (
        dict(df.select("text", schema_violations(parse_json("text"), SCHEMA)).collect())
        == cases
    )
    with pytest.raises(InputError, match="oneOf"):
        schema_violations(col("value"), {"items": {"oneOf": []}})


def test_conversation_is_linked_ordered_and_serialised_as_canonical_json(spark):
    arguments = '{ "x": 1.50, "a": {"z": [null], "b": "é\\n"} }'
    calls = call("b", depends_on=["a"]) + call("a", "add", arguments=arguments)
    rows = [
        (1, 0, "user", "Go"),
        (1, 1, "tool", result("b", {"z": 1, "a": 2})),
        (1, 2, "assistant", f"Wait\n{calls}"),
        (1, 3, "user", "Well?"),
        (1, 4, "tool", result("a")),
    ]
    formatted = format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows * 2)), TOOLS
    )
    (row,) = formatted.collect()
    assert row[:5] == (1, 0, 5, 2, [])
    assert row.json == (
        '{"messages":[{"content":"Go","role":"user"},'
        '{"content":"Wait","role":"assistant","tool_calls":['
        '{"arguments":{"a":{"b":"é\\n","z":[null]},"x":1.5},"id":"a","name":"add"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"any"}]},'
        '{"content":"done","role":"tool","tool_call_id":"a"},'
        '{"content":{"a":2,"z":1},"role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )
    assert not re.search("Python|Arrow", physical_plan(formatted))


def test_calls_with_random_dependencies_are_topologically_sorted(spark):
    rng, rows = random.Random(8), []
    for conv_id in range(20):
        names = rng.sample("abcdefghij", 10)
        dependencies = {
            name: rng.sample(names[:i], min(i, 2)) for i, name in enumerate(names)
        }
        calls = "".join(
            call(name, depends_on=dependencies[name]) for name in sorted(names)
        )
        rows.append((conv_id, 0, "assistant", calls))
        rows += [(conv_id, rng.randrange(9), "tool", result(name)) for name in names]
    for row in collect_by_id(
        format_conversations(make_turns_df(spark, rows), TOOLS), "conv_id"
    ).values():
        assistant_message, *results = messages(row)
        order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
        assert [message["tool_call_id"] for message in results] == order and not row[
            "problems"
        ]
        for i, tool_call in enumerate(assistant_message["tool_calls"]):
            assert set(tool_call.get("depends_on", ())) <= set(order[:i])


def test_reports_problems_without_dropping_messages(spark):
    a, b = result("a"), result("b")
    cases = [
        ([call("a"), a, call("b", depends_on=["a"]), b], []),
        ([call("a", "add"), a], ["invalid_arguments add: required x"]),
        ([call("a", "other"), a], ["unknown_tool"]),
        ([call("a")], ["unanswered_call"]),
        ([call("a"), call("a"), a], ["duplicate_call"]),
        ([call("a"), a, result("a", "again")], ["duplicate_result"]),
        ([a], ["orphan_result"]),
        (["<tool_result>{</tool_result>"], ["malformed_result"]),
        (["<tool_call>{oops"], ["malformed_call"]),
        ([call(7)], ["malformed_call"]),
        ([call("a", depends_on="b"), a], ["malformed_call"]),
        ([call("a", depends_on=["gone"]), a], ["unmet_dependency"]),
        ([call("a", depends_on=["b"]), a, call("b"), b], ["unmet_dependency"]),
        (
            [call("a", depends_on=["b"]) + call("b", depends_on=["a"]), a, b],
            ["dependency_cycle"],
        ),
    ]
    rows = [
        (conv_id, turn, "tool" if "tool_result" in text else "assistant", text)
        for conv_id, (texts, _) in enumerate(cases)
        for turn, text in enumerate(texts)
    ]
    actual = collect_by_id(
        format_conversations(make_turns_df(spark, rows), TOOLS), "conv_id"
    )
    for conv_id, (texts, problems) in enumerate(cases):
        assert (actual[conv_id]["problems"], len(messages(actual[conv_id]))) == (
            problems,
            len(texts),
        )
    assert messages(actual[8])[0]["tool_calls"] == [{"raw": "{oops"}]


def test_handles_nulls_tied_turns_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), call("a user's call is only text")]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((None, None, None, None))
    rows += [(None, 5, "assistant", call("a")), (None, 5, "tool", result("a"))]
    actual = collect_by_id(
        format_conversations(make_turns_df(spark, rows), TOOLS), "conv_id"
    )
    assert [message["content"] for message in messages(actual[1])] == [
        text or "" for text in texts
    ]
    assert [message.get("role") for message in messages(actual[None])] == [
        "assistant",
        "tool",
        None,
    ]
    assert (actual[1]["problems"], actual[None]["problems"]) == ([], ["unknown_role"])


@pytest.mark.usefixtures("no_broadcast")
def test_conversation_exceeding_max_messages_is_split_into_parts(spark):
    rows = [(1, turn // 3, "assistant", call(f"c{turn % 40}")) for turn in range(100)]
    rows += [(1, None, "tool", result(f"c{number}")) for number in range(45)]
    turns_df = make_turns_df(
        spark, [*rows, *[(2, 0, "user", "Hi")] * 30, (3, 0, "user", "Hi")]
    )
    unsplit = collect_by_id(format_conversations(turns_df, TOOLS), "conv_id")
    parts = sorted(format_conversations(turns_df, TOOLS, max_messages=20).collect())
    expected = [*((1, part, 20) for part in range(7)), (1, 7, 5), (2, 0, 1), (3, 0, 1)]
    assert [row[:3] for row in parts] == expected
    assert [message for row in parts[:8] for message in messages(row)] == messages(
        unsplit[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, []), {}).isEmpty()

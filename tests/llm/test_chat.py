"""Tests for chat transcript formatting. All turns, tool calls and results are synthetic."""

import json
from functools import cache

import pytest
from pyspark.sql import functions as F

from pollhouse.llm import chat
from pollhouse.llm.chat import format_chats
from pollhouse.llm.tool_schemas import find_schema_violations
from tests.building import fail, make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}
TABLE_SCHEMAS = (
    "conv_id long, turn long, role string, text string",
    "conv_id long, turn long, call_id string, name string, arguments string, "
    "depends_on array<string>",
    "conv_id long, call_id string, content string",
)
VALID_ARGUMENTS = '{"a": 1}'


def run_format_chats(turns=(), calls=(), results=(), **options):
    tables = (
        with_conflicting_columns(make_df(*table))
        for table in zip(TABLE_SCHEMAS, (turns, calls, results))
    )
    return format_chats(*tables, TOOLS, **options)


def messages(row):
    return json.loads(row.transcript)["messages"]


def test_transcript_is_canonical_json(capsys):
    turns = [
        (1, 2, "assistant", "3"),
        (1, 0, "user", 'Añade "1"\n\\ 🙂'),
        (1, 1, "assistant", None),
    ]
    calls = [
        (
            1,
            1,
            "a",
            "add",
            '{ "z": {"y": null, "x": [2.50, 1.0]}, "a": 2 }',
            ["b", "b"],
        ),
        (1, 1, "b", "add", VALID_ARGUMENTS, None),
    ]
    result = run_format_chats(turns * 2, calls * 2, [(1, "a", "3"), (1, "b", "1")] * 2)
    arguments = {"a": 2, "z": {"x": [2.5, 1], "y": None}}
    base_call = {"role": "tool_call", "name": "add"}
    expected = [
        {"role": "user", "content": turns[1][3]},
        {"role": "assistant", "content": ""},
        {**base_call, "id": "b", "arguments": {"a": 1}},
        {"role": "tool_result", "id": "b", "content": "1"},
        {**base_call, "id": "a", "arguments": arguments, "depends_on": ["b"]},
        {"role": "tool_result", "id": "a", "content": "3"},
        {"role": "assistant", "content": "3"},
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert_rows_equal(result, [(1, 0, 7, 2, 0, f'{{"messages":{expected_json}}}')])
    result.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert not any(
        operator in plan for operator in ("EvalPython", "InArrow", "InPandas")
    )


@pytest.mark.parametrize("in_a_row", [4096, 5], ids=["in a row", "by passes"])
def test_calls_are_ordered_by_dependency_depth(draw, many_tasks, monkeypatch, in_a_row):
    monkeypatch.setattr(chat, "_WAITS_IN_A_ROW", in_a_row)
    ids = [f"c{n}" for n in draw.sample(range(100), 24)]
    dependencies = {
        call_id: draw.sample(ids[:i], min(i // 6, 2)) for i, call_id in enumerate(ids)
    }

    @cache
    def depth(call_id):
        return max(
            (depth(dependency) + 1 for dependency in dependencies[call_id]), default=0
        )

    (row,) = run_format_chats(
        calls=[
            (1, 0, call_id, "add", VALID_ARGUMENTS, dependencies[call_id])
            for call_id in ids
        ]
    ).collect()
    assert [msg["id"] for msg in messages(row)] == sorted(
        ids, key=lambda c: (depth(c), c)
    )


def test_long_call_chain_skips_iterative_passes_and_keeps_calls_with_results(
    draw, monkeypatch
):
    monkeypatch.setattr(chat, "_levels_by_passes", fail)
    ids = [f"c{n}" for n in draw.sample(range(10_000), 1000)]
    calls = [
        (1, 0, call_id, "add", VALID_ARGUMENTS, ids[:i][-1:])
        for i, call_id in enumerate(ids)
    ]
    result = run_format_chats(
        [(1, 0, "assistant", "")], calls, [(1, call_id, "ok") for call_id in ids]
    )
    rows = sorted(result.collect())
    assert [row[1:5] for row in rows] == [(0, 1001, 500, 0), (1, 1000, 500, 0)]
    actual = [
        (msg["role"], msg["id"]) for row in rows for msg in messages(row) if "id" in msg
    ]
    assert actual == [
        (role, call_id) for call_id in ids for role in ("tool_call", "tool_result")
    ]


def test_invalid_messages_are_flagged_not_dropped():
    errors_by_call = {
        (0, "fine", "add", VALID_ARGUMENTS, ()): [],
        (1, "after", "add", VALID_ARGUMENTS, ("fine",)): [],
        (0, "early", "add", VALID_ARGUMENTS, ("after",)): ["unmet_dependency"],
        (0, "lost", "add", VALID_ARGUMENTS, ("nowhere", None)): ["unmet_dependency"],
        (0, "hen", "add", VALID_ARGUMENTS, ("egg",)): ["dependency_cycle"],
        (0, "egg", "add", VALID_ARGUMENTS, ("hen", "fine")): ["dependency_cycle"],
        (0, "behind", "add", VALID_ARGUMENTS, ("egg",)): ["dependency_cycle"],
        (0, "twice", "add", VALID_ARGUMENTS, ()): ["reused_id"],
        (2, "twice", "add", '{"a": "1"}', ()): ["$.a: type", "reused_id"],
        (0, "broken", "add", '{"a": ', ()): ["malformed_arguments"],
        (0, "strange", "divide", VALID_ARGUMENTS, ()): ["unknown_tool"],
        (None, None, None, None, None): [
            *("malformed_arguments", "missing_id", "missing_result", "unknown_tool")
        ],
    }
    answered_ids = {call[1] for call in errors_by_call} - {None}
    results = [(None, call_id, "ok") for call_id in (*answered_ids, "stray", None)] + [
        (None, "fine", None)
    ]
    (row,) = run_format_chats(
        [(None,) * 4], [(None, *call) for call in errors_by_call], results
    ).collect()
    expected = [
        ("tool_call", call[1], errors) for call, errors in errors_by_call.items()
    ]
    expected += [("tool_result", call_id, []) for call_id in answered_ids - {"fine"}]
    expected += [("tool_result", "fine", ["conflicting_results"])] * 2
    expected += [
        ("tool_result", call_id, ["missing_call"]) for call_id in ("stray", None)
    ]
    expected += [(None, None, ["missing_role", "missing_turn"])]
    actual = [
        (msg.get("role"), msg.get("id"), msg.get("errors", [])) for msg in messages(row)
    ]
    assert_rows_equal(actual, expected)
    assert row.n_faulty == sum(bool(errors) for *_, errors in expected)


def test_long_conversation_is_split_into_parts(many_tasks):
    turns = [(1, turn, "user", str(turn)) for turn in range(25)]
    turns += [(2, 0, "user", str(n)) for n in range(11)]
    turns += [(3, 0, "user", "x" * 3_000_000)]
    rows = sorted(run_format_chats(turns, part_messages=10).collect())
    expected_parts = [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, 0, 10),
        (2, 1, 1),
        (3, 0, 1),
    ]
    assert [row[:3] for row in rows] == expected_parts
    contents = [msg["content"] for row in rows for msg in messages(row)]
    assert contents[:25] == [str(turn) for turn in range(25)]
    assert sorted(contents) == sorted(turn[3] for turn in turns)


def test_reports_violations_of_json_schema_keywords():
    schema = {
        "type": "object",
        "required": ["count"],
        "additionalProperties": False,
        "properties": {
            "count": {"type": "integer", "minimum": 1, "maximum": 9},
            "odd.name": {
                "type": ["string", "null"],
                "minLength": 2,
                "pattern": "^[a-z]*$",
            },
            "unit": {"enum": ["m", 1, None]},
            "rows": {"type": "array", "maxItems": 2, "items": {"required": ["id"]}},
            "tags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"count": 2.0, "odd.name": null, "unit": 1, "rows": [{"id": null}], "tags": {}}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"other": 1}': ["$.count: required", "$: additionalProperties"],
        '{"count": "2"}': ["$.count: type"],
        '{"count": null}': ["$.count: type"],
        '{"count": true}': ["$.count: type"],
        '{"count": 0.5}': ["$.count: type", "$.count: minimum"],
        '{"count": 1e3, "unit": "1"}': ["$.count: maximum", "$.unit: enum"],
        '{"count": 1, "odd.name": "É"}': [
            "$.odd.name: minLength",
            "$.odd.name: pattern",
        ],
        '{"count": 1, "rows": [{}, {}, 3]}': [
            "$.rows: maxItems",
            "$.rows[].id: required",
        ],
        '{"count": 1, "tags": {"a": true, "b": 0}}': ["$.tags.*: type"],
    }
    df = make_df("text string", zip(cases))
    assert_rows_equal(
        df.select("text", find_schema_violations(F.parse_json("text"), schema)),
        cases.items(),
    )


def test_unsupported_schema_keyword_raises():
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.col("value"), {"oneOf": []})


def test_empty_input():
    assert run_format_chats().isEmpty()

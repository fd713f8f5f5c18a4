"""Tool-call linking on small chats; all turns, tools and arguments are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from airshed.llm.tool_calls import format_chats

MESSAGES = ("conv_id long, turn long, role string, text string, "
            "tool_calls array<struct<id:string,name:string,arguments:string,needs:array<string>>>, "
            "tool_call_id string, json int, position string")
TOOLS = [
    ("weather", json.dumps({"type": "object", "required": ["city"], "additionalProperties": False,
                            "properties": {"city": {"type": "string"}, "days": {"type": "integer"},
                                           "unit": {"type": ["string", "null"], "enum": ["C", "F", None]}}})),
    ("free", "{}"),
]


@pytest.fixture(scope="module")
def chats(spark):
    tools = spark.createDataFrame(TOOLS, "name string, schema string")

    def run(*rows):
        # The last two columns have names of the result and must not disturb it.
        table = spark.createDataFrame([(*row, 1, "x") for row in rows], MESSAGES)
        return sorted(format_chats(table, tools).collect(),
                      key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.position))
    return run


def _call(name, arguments, needs=None, tool="free"):
    return (name, tool, arguments, needs)


def test_lines_are_linked_and_canonical(chats):
    rows = chats(
        (1, 0, "user", "Rain in Köln?", None, None),
        (1, 1, "tool", "wet / cold", None, "a"),  # recorded before its call
        (1, 2, "assistant", None, [_call("a", '{ "days": 2.0, "city": "Köln" }', tool="weather")], None),
        (1, 3, "assistant", "Yes.", [], None))
    assert [r.json for r in rows] == [
        '{"content":"Rain in Köln?","role":"user"}',
        '{"role":"assistant","tool_calls":[{"function":{"arguments":{"city":"Köln","days":2},'
        '"name":"weather"},"id":"a"}]}',
        '{"content":"wet / cold","name":"weather","role":"tool","tool_call_id":"a"}',
        '{"content":"Yes.","role":"assistant"}']
    assert not any(r.problems for r in rows)


@pytest.mark.parametrize("tool, arguments, problems", [
    ("weather", '{"city":"Ulm","unit":null}', []),
    ("weather", '{"days":1.5,"unit":"K","more":1}', ["missing city", "type of days", "extra more", "value of unit"]),
    ("weather", '{"city":["Ulm"]}', ["type of city"]),
    ("weather", "[1]", ["arguments are no object"]),
    ("weather", "{broken", ["arguments are no object"]),
    ("weather", None, ["arguments are no object"]),
    ("free", '{"any":{"b":1,"a":null}}', []),
    ("other", "{}", ["unknown tool"]),
    (None, "{}", ["unknown tool"]),
])
def test_arguments_are_checked(chats, tool, arguments, problems):
    call, _ = chats((1, 1, "assistant", None, [("a", tool, arguments, None)], None),
                    (1, 2, "tool", "", None, "a"))
    assert sorted(call.problems) == sorted(problems)
    if arguments == "{broken":
        assert json.loads(call.json)["tool_calls"][0]["function"]["arguments"] == arguments


def test_odd_links_are_reported_and_kept(chats):
    rows = chats(
        (1, 1, "assistant", None, [_call("a", "{}"), _call("a", "{}"), _call(None, "{}")], None),
        (1, 2, "tool", "one", None, "a"), (1, 3, "tool", "two", None, "a"),
        (1, 4, "tool", "lost", None, "z"),
        (2, 1, "assistant", None, [_call("x", "{}", ["y"]), _call("y", "{}", ["x"]),
                                   _call("w", "{}", ["gone", None])], None),
        (None, None, None, None, None, None), (None, 1, "tool", "r", None, "a"),
        (3, 1, "user", "same", None, None), (3, 1, "user", "same", None, None))
    assert [(r.conv_id, r.tool_call_id, sorted(r.problems)) for r in rows] == [
        (None, None, []), (None, "a", ["unknown call"]),
        (1, "a", []), (1, "a", []), (1, "a", ["repeated result"]), (1, "a", ["repeated id"]),
        (1, None, ["no result"]), (1, "z", ["unknown call"]),
        (2, "x", ["circular needs", "no result"]), (2, "y", ["circular needs", "no result"]),
        (2, "w", ["no result", "unknown need gone"]),
        (3, None, []), (3, None, [])]


def test_order_follows_needs(chats):
    """Random needs without circles, recorded in random order, across two conversations."""
    rng = random.Random(3)
    rows, needs = [], {}
    for conv in (1, 2):
        turns = rng.sample(range(40), 40) if conv == 1 else range(40)
        for k, turn in enumerate(turns):
            needs[conv, f"c{k}"] = [f"c{j}" for j in rng.sample(range(max(0, k - 12), k), min(k, 2))]
            rows += [(conv, turn, "assistant", "t" * 3000, [_call(f"c{k}", "{}", needs[conv, f"c{k}"])], None),
                     (conv, rng.randrange(40), "tool", "r", None, f"c{k}")]
    seen, last = set(), None
    got = [r for r in chats(*rows) if r.tool_call_id]
    for r in got:
        if r.role == "tool":
            assert last == (r.conv_id, r.tool_call_id)
            seen.add(last)
        else:
            last = (r.conv_id, r.tool_call_id)
            assert all((r.conv_id, n) in seen for n in needs[last])
    assert len(got) == 160
    assert [r.tool_call_id for r in got if r.conv_id == 2 and r.role != "tool"] == [f"c{k}" for k in range(40)]


def test_empty_table(chats, spark):
    empty = spark.createDataFrame([], MESSAGES)
    assert format_chats(empty, spark.createDataFrame([], "name string, schema string")).count() == 0

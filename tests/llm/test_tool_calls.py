"""Linked tool calls; the conversations are made up for this test."""

import json
import random

from ledgerlake.llm import tool_calls


def test_links_order_and_checks(spark):
    calls = [
        ("c", "1", "add", '{"b": 2, "a":1}', None), ("c", "2", "add", '{"a": "x"}', ["1"]), ("c", "3", "add", '{"a":1,"b":2}', ["2", "1", "gone"]),
        ("c", "4", "add", "[1", ["5"]), ("c", "5", "sub", '{"z": [1]}', ["4"]), ("d", "1", "add", '{"a":1,"b":2.5,"q":null}', []), ("d", None, "add", '{"a":1,"b":2}', []),
    ]
    calls = spark.createDataFrame(calls + calls[:2], "conv_id string, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([("c", "1", "three"), ("c", "1", "three"), ("c", "2", "é\n"), ("c", "3", None), ("d", None, "x")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("add", {"a": "integer", "b": "integer"}, ["a", "b"])], "name string, parameters map<string, string>, required array<string>")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert len(rows) == 7
    assert {k[1]: r.step for k, r in rows.items() if k[0] == "c"} == {"1": 1, "2": 2, "3": 3, "4": None, "5": None}
    assert {k: r.problems for k, r in rows.items()} == {
        ("c", "1"): [], ("c", "2"): ["missing: b", "unfit: a"], ("c", "3"): [], ("c", "4"): ["arguments are no JSON object", "no result", "circular"],
        ("c", "5"): ["unknown tool", "no result", "circular"], ("d", "1"): ["unfit: b", "unfit: q", "no result"], ("d", None): ["no result"],
    }
    assert rows["c", "1"].record == '{"arguments":{"a":1,"b":2},"id":"1","name":"add","result":"three"}'
    assert json.loads(rows["c", "2"].record)["result"] == "é\n"
    assert tool_calls.link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_numbers_and_calls_without_conversation(spark):
    calls = spark.createDataFrame(
        [(None, "1", "scale", '{"by": 2}', []), (None, "2", "scale", '{"by": 2.5}', ["1"]), ("c", "1", "scale", '{"by": "2"}', [])],
        "conv_id string, call_id string, name string, arguments string, uses array<string>",
    )
    results = spark.createDataFrame([(None, "1", "a"), (None, "2", "b"), ("c", "1", "c")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("scale", {"by": "number"}, ["by"])], "name string, parameters map<string, string>, required array<string>")
    rows = {(r.conv_id, r.call_id): (r.step, r.problems) for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert rows == {(None, "1"): (1, []), (None, "2"): (2, []), ("c", "1"): (1, ["unfit: by"])}


def test_order_equals_longest_paths(spark, monkeypatch):
    chance = random.Random(4)
    uses = {("chain", i): [i - 1] if i else [] for i in range(1000)}
    uses |= {("mixed", i): chance.sample(range(i), min(i, chance.randint(0, 3))) for i in range(60)}
    uses |= {("circle", i): [(i + 1) % 3] if i < 3 else [i - 1] if i < 5 else [] for i in range(7)}
    steps = {}
    for (conv, call), used in uses.items():
        if conv != "circle":
            steps[conv, call] = 1 + max((steps[conv, u] for u in used), default=0)
    steps |= {("circle", 5): 1, ("circle", 6): 1}
    rows = [(conv, str(call), [str(u) for u in used]) for (conv, call), used in uses.items()]
    calls = spark.createDataFrame(rows, "conv_id string, call_id string, uses array<string>")
    rounds, checkpoint = [], type(calls).checkpoint
    monkeypatch.setattr(type(calls), "checkpoint", lambda self: rounds.append(1) or checkpoint(self))
    assert {(r.conv_id, int(r.call_id)): r.step for r in tool_calls.call_order(calls).collect()} == steps
    assert len(rounds) < 40

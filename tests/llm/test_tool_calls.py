"""Linking and formatting of tool calls. All conversations, calls and results are made up for the test."""

import json
import random

from silverline.llm.tool_calls import format_tool_calls

CALLS = "conv_id long, call_id string, turn int, tool string, arguments string, needs string, level string, there string"
RESULTS, TOOLS = "conv_id long, call_id string, content string, status string", "tool string, parameters array<struct<name:string,type:string,required:boolean>>"
PARAMETERS = [("city", "string", True), ("days", "integer", False), ("deep", "object", False)]


def run(spark, calls, results):
    found = format_tool_calls(spark.createDataFrame([(*c, None, None) for c in calls], CALLS),
                              spark.createDataFrame([(*r, None) for r in results], RESULTS),
                              spark.createDataFrame([("weather", PARAMETERS)], TOOLS)).collect()
    return {(r.conv_id, r.call_id): r for r in found}, len(found)


def test_links_orders_checks_and_writes(spark):
    good = '{ "days": 2, "city": "Bonn", "deep": {"b": [1, 2], "a": null} }'
    calls = [(1, "a", 1, "weather", good, None), (1, "a", 1, "weather", good, None), (1, "b", 3, "weather", '{"days": "2"}', "a"),
             (1, "c", 5, "weather", "oops \"x\"", "b"), (1, "d", 7, "rain", "{}", "gone"), (2, "a", 1, "weather", '{"city":"é","x":1}', "b"),
             (2, "b", 1, "weather", good, "a"), (3, "a", 1, "weather", '{"city": ""}', None), (3, None, 1, "weather", good, None), (4, "a", None, None, None, None)]
    results = [(1, k, "sunny\n", ) for k in "aabcdz"] + [(2, "a", "x"), (2, "b", "x")]
    rows, n = run(spark, calls, results)
    assert n == len(rows) == 8
    assert {k: (r.level, r.status, r.problems) for k, r in rows.items()} == {
        (1, "a"): (0, "ok", []), (1, "b"): (1, "invalid", ["missing city", "wrong type days"]), (1, "c"): (2, "invalid", ["not a JSON object"]),
        (1, "d"): (0, "invalid", ["unknown tool"]), (2, "a"): (None, "circular", ["unknown x"]), (2, "b"): (None, "circular", []),
        (3, "a"): (0, "unanswered", []), (4, "a"): (0, "invalid", ["unknown tool"])}
    for r in rows.values():
        assert r.json == json.dumps(json.loads(r.json), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert rows[1, "a"].json == '{"arguments":{"city":"Bonn","days":2,"deep":{"a":null,"b":[1,2]}},"id":"a","name":"weather","result":"sunny\\n"}'


def test_long_chain_and_empty_tables(spark):
    chain = [(9, str(i), i, "weather", '{"city":"x"}', str(i - 1) if i else None) for i in range(75)] + [(9, "p", 1, "weather", "{}", "q"), (9, "q", 1, "weather", "{}", "p")]
    rows, _ = run(spark, chain, [])
    assert [rows[9, str(i)].level for i in range(75)] == list(range(75)) and rows[9, "p"].level is None
    assert run(spark, [], []) == ({}, 0)


def test_whole_numbers_and_equal_numbers(spark):
    groups = [["2", "2.0", "2e0", "20e-1"], ["12345678901234567890", "12345678901234567890.0"], ["10000000", "1e7", "1.0E7"], ["0", "-0", "0.0", "0e5"],
              ["2.5", "25e-1", "2.50"], ["0.00000015", "1.5e-7"], ["100", "1e2", "100.00"]]
    calls = [(g, str(i), 1, "weather", f'{{"city":"1.0 \\" 1E7","days":{n}}}', None) for g, same in enumerate(groups) for i, n in enumerate(same)]
    rows, _ = run(spark, calls, [])
    for g, same in enumerate(groups):
        assert len({rows[g, str(i)].json.split(',"id"')[0] for i in range(len(same))}) == 1, same
        assert {tuple(rows[g, str(i)].problems) for i in range(len(same))} == {("wrong type days",) if g in (4, 5) else ()}, same
    assert json.loads(rows[2, "1"].json)["arguments"] == {"city": '1.0 " 1E7', "days": 10000000}


def test_random_arguments_against_plain_checks(spark):
    rng = random.Random(8)
    values = ["x", "", 3, 3.0, 2.5, -1e15, 10**25, True, None, [1, 2.0], {"b": 1, "a": {"c": 4.0}}]
    texts = [json.dumps({k: rng.choice(values) for k in rng.sample(["city", "days", "deep", "other"], rng.randrange(5))}) for _ in range(300)]
    rows, _ = run(spark, [(i, "a", 1, "weather", t, None) for i, t in enumerate(texts)], [])
    right = {"string": lambda v: isinstance(v, str), "object": lambda v: isinstance(v, dict),
             "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == int(v)}
    for i, text in enumerate(texts):
        given = json.loads(text)
        problems = [f"missing {n}" for n, _, needed in PARAMETERS if needed and n not in given]
        problems += [f"wrong type {n}" for n, t, _ in PARAMETERS if n in given and not right[t](given[n])]
        assert sorted(rows[i, "a"].problems) == sorted(problems + [f"unknown {n}" for n in given if n == "other"]), text
        assert json.loads(rows[i, "a"].json)["arguments"] == given

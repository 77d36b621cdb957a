"""Formatting tool calls in chats: link calls with results, order them, check arguments, and write canonical JSON.

All of it is joins and DataFrame expressions. A conversation's calls are never gathered into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import saved

KEYS = ["conv_id", "call_id"]


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: how many calls must come before, by following ``needs``; null for calls in a circle.

    Every round doubles the distance that each call looks back, so a chain of n calls takes log2(n) rounds.
    """
    pointers = saved(calls.select(*KEYS, F.col("needs").alias("next"), F.col("needs").isNotNull().cast("long").alias("level")), "call-levels")
    remaining = None
    while True:
        before, remaining = remaining, pointers.where("next IS NOT NULL").count()
        # In a circle the pointers never end. Once every call outside of circles has ended, what is left doesn't shrink.
        if remaining in (0, before):
            break
        target = pointers.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("then"), F.col("level").alias("more"))
        pointers = saved(pointers.join(target, ["conv_id", "next"], "left").select(
            *KEYS, F.col("then").alias("next"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call-levels")
    return pointers.select(*KEYS, F.when(F.col("next").isNull(), F.col("level")).alias("level"))


def _whole(value: Column) -> Column:
    """Whether a variant is a whole number, however it is written: 2, 2.0, 2e0 or twenty digits long."""
    kind, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
    return (kind == "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$") | ((kind == "DOUBLE") & (F.abs(number) < float("inf")) & (F.rint(number) == number))


def _canonical(json: Column) -> Column:
    """JSON text in which equal numbers look alike: those that stand as doubles are written without exponent where 38 digits do."""
    found = r'"(?:[^"\\]|\\.)*+"|-?\d++(?:\.\d++)?E-?\d++|-?\d++\.0(?!\d)'

    def plain(hit: Column) -> Column:
        exact = [F.when(hit.try_cast(t).cast("double") == hit.try_cast("double"), hit.try_cast(t).cast("string")) for t in (
            "decimal(38,0)", "decimal(38,18)", "decimal(38,37)")]
        short = F.regexp_replace(F.coalesce(*exact), r"(\.\d*?)0+$", "$1")
        return F.when(hit.startswith('"'), hit).otherwise(F.coalesce(F.regexp_replace(short, r"\.$", ""), hit))

    hits = F.transform(F.regexp_extract_all(json, F.lit(found), F.lit(0)), plain)
    pairs = F.zip_with(F.split(json, found, -1), hits, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
    return F.array_join(pairs, "")


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, a map from names to variants, under its tool's parameters."""
    kind = lambda v: F.schema_of_variant(v)
    given = F.map_keys(arguments)
    fits = lambda p, value, found: F.when(p["type"] == "string", found == "STRING").when(p["type"] == "integer", _whole(value)) \
        .when(p["type"] == "number", found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")).when(p["type"] == "boolean", found == "BOOLEAN") \
        .when(p["type"] == "array", found.startswith("ARRAY")).when(p["type"] == "object", found.startswith("OBJECT")).otherwise(False)
    absent = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"])),
                         lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: F.array_contains(given, p["name"]) & ~fits(p, F.element_at(arguments, p["name"]), kind(F.element_at(arguments, p["name"])))),
                        lambda p: F.concat(F.lit("wrong type "), p["name"]))
    names = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_except(given, names), lambda name: F.concat(F.lit("unknown "), name))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(arguments.isNull(), F.array(F.lit("not a JSON object"))) \
        .otherwise(F.array_sort(F.concat(absent, wrong, extra)))


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, ready to be written into a training example.

    ``calls(conv_id, call_id, turn, tool, arguments, needs)``: ``arguments`` is JSON text, and ``needs`` names an earlier
    call of the conversation whose result this one uses, or is null. ``results(conv_id, call_id, content)``.
    ``tools(tool, parameters)`` lists each tool's parameters as ``name, type, required``, with JSON Schema's type names.

    Returns ``conv_id, level, turn, call_id, status, problems, json``. Sorting by level, turn and call_id puts every
    call after those that it needs; level is null in a circle, which has no order. ``status`` is ``ok``, ``invalid``
    (see ``problems``), ``unanswered`` or ``circular``. ``json`` has sorted keys, no spaces and one form for equal numbers; arguments that are not
    JSON stand in it as text. Of repeated calls or results of one identifier the smallest row counts. Calls without an
    identifier are left out, as are results without a call. A call that needs one that isn't there comes first.
    """
    first = lambda df, *columns: (df.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEYS)
                                  .agg(F.min(F.struct(*columns)).alias("row")).select(*KEYS, "row.*"))
    calls = first(calls, "turn", "tool", "arguments", "needs")
    there = calls.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("there"))
    calls = saved(calls.join(there, ["conv_id", "needs"], "left")
                  .withColumn("needs", F.when(F.col("there"), F.col("needs"))).drop("there"), "tool-calls")

    parsed = F.try_parse_json("arguments")
    linked = (calls.join(first(results, "content"), KEYS, "left").join(_levels(calls), KEYS)
              .join(tools.groupBy("tool").agg(F.min("parameters").alias("parameters")), "tool", "left")
              .withColumn("problems", _problems(F.try_variant_get(parsed, "$", "map<string,variant>"), F.col("parameters"))))
    status = F.when(F.col("level").isNull(), "circular").when(F.size("problems") > 0, "invalid") \
        .when(F.col("content").isNull(), "unanswered").otherwise("ok")
    # A parsed object is stored with its keys in order, at every depth.
    quoted = F.to_json(F.struct("arguments"))
    arguments = F.when(F.col("arguments").isNull(), "null").when(parsed.isNull(), F.substr(quoted, F.lit(14), F.length(quoted) - 14)) \
        .otherwise(_canonical(F.to_json(parsed)))
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")))
    return linked.select("conv_id", "level", "turn", "call_id", status.alias("status"), "problems",
                         F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.substr(rest, F.lit(2))).alias("json"))

"""Linking the tool calls of conversations to their results.

Assistant turns carry calls and tool turns carry results, both as JSON.  Calls
and results are joined by identifier, ordered so that a call follows the calls
whose results it uses, checked against the tools' parameters, and written as
canonical JSON: keys in order, no spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.llm import scratch

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string,uses:array<string>>>>"
RESULT = "struct<tool_call_id:string,content:string>"


def parse_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The calls and the results in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``)."""
    place = F.struct("turn", "position")
    calls = (
        turns.filter(F.col("role") == "assistant")
        .select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("position", "call"))
        .select("conv_id", place.alias("place"), F.col("call.id").alias("call_id"), "call.name", "call.arguments",
                F.array_distinct(F.array_compact(F.coalesce("call.uses", F.array().cast("array<string>")))).alias("uses"))
    )
    results = (
        turns.filter(F.col("role") == "tool").withColumn("result", F.from_json("text", RESULT))
        .select("conv_id", "turn", F.col("result.tool_call_id").alias("call_id"), F.col("result.content").alias("content"))
    )
    return calls, results


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for a call that uses no other
    result, else one more than the highest it uses.  Calls on a cycle, or
    behind one, are missing.  One round per level; each joins only the calls
    of the last level with those that use them."""
    key = ["conv_id", "call_id"]
    uses = calls.select(*key, F.explode("uses").alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = scratch.written(uses.join(known, ["conv_id", "used"]), "call-uses")
    waiting = uses.groupBy(key).agg(F.count("*").alias("left"))
    last = scratch.written(calls.select(key).join(waiting, key, "left_anti"), "call-level")
    waiting, levels, level = scratch.written(waiting, "call-waiting"), [], 0
    while not last.isEmpty():
        levels.append(last.withColumn("level", F.lit(level)))
        done = (uses.join(last.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"])
                .groupBy(key).agg(F.count("*").alias("done")))
        waiting = scratch.written(waiting.join(done, key, "left").select(
            *key, (F.col("left") - F.coalesce("done", F.lit(0))).alias("left")), "call-waiting")
        last = scratch.written(waiting.filter("left = 0").select(key), "call-level")
        waiting, level = waiting.filter("left > 0"), level + 1
    return reduce(DataFrame.unionByName, levels, last.withColumn("level", F.lit(0)))


def argument_errors(arguments: Column, tool: Column) -> Column:
    """What is wrong with parsed arguments; ``tool`` maps each parameter to
    its type and whether it is required."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.transform_values(given, lambda _, value: F.lower(F.schema_of_variant(value)))
    names = F.map_keys(tool)

    def wrong(name: Column) -> Column:
        kind, wanted = F.element_at(kinds, name), F.element_at(tool, name)["type"]
        fits = (
            F.when(wanted == "integer", kind == "bigint")
            .when(wanted == "number", kind.rlike("^(bigint|double|float|decimal)"))
            .when(wanted == "object", kind.startswith("object"))
            .when(wanted == "array", kind.startswith("array"))
            .otherwise(kind == wanted)
        )
        return (F.when(kind.isNull() & F.element_at(tool, name)["required"], F.concat(F.lit("missing "), name))
                .when(kind.isNotNull() & ~fits, F.concat(F.lit("type of "), name)))

    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda n: F.concat(F.lit("unknown "), n))
    return (F.when(tool.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no object")))
            .otherwise(F.array_sort(F.concat(F.array_compact(F.transform(names, wrong)), unknown))))


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call of ``turns``: ``conv_id``, ``turn``,
    ``position``, ``call_id``, ``name``, ``level``, ``result_turn``,
    ``errors`` and ``json``.

    ``tools`` has a ``name`` and ``parameters``, a map from parameter to
    ``(type, required)``.  Sorting a conversation by ``level``, ``turn`` and
    ``position`` puts every call after those it uses.  The first result at or
    after a call counts.  Errors name faulty arguments, an ``id`` that is
    missing or was used before, a missing result and a cycle; such calls are
    returned but not linked by that id.  Turns that hold no valid JSON, or a
    null in its place, have no calls.  Repeated turns count once.
    """
    calls, results = parse_turns(turns.select("conv_id", "turn", "role", "text").distinct())
    calls = scratch.written(calls, "tool-calls")
    key = ["conv_id", "call_id"]
    owners = calls.filter("call_id is not null and conv_id is not null").groupBy(key).agg(F.min("place").alias("place"))
    owned = calls.join(owners, [*key, "place"], "left_semi")
    answers = (owned.select(*key, "place").join(results, key).filter(F.col("turn") >= F.col("place.turn"))
               .groupBy(key).agg(F.min(F.struct("turn", "content")).alias("answer")))
    linked = owned.select(*key, "place").join(dependency_levels(owned), key, "left").join(answers, key, "left")
    catalogue = tools.select("name", "parameters").dropDuplicates(["name"])
    rows = (
        calls.join(linked.withColumn("owns", F.lit(True)), [*key, "place"], "left").join(catalogue, "name", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    errors = F.array_compact(F.concat(argument_errors(F.col("parsed"), F.col("parameters")), F.array(
        F.when(F.col("call_id").isNull(), "no id").when(F.col("owns").isNull(), "repeated id")
        .when(F.col("level").isNull(), "cycle"),
        F.when(F.col("owns") & F.col("answer").isNull(), "no result"))))
    return rows.select(
        "conv_id", F.col("place.turn").alias("turn"), F.col("place.position").alias("position"), "call_id", "name", "level",
        F.col("answer.turn").alias("result_turn"), errors.alias("errors"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name",
                           F.col("answer.content").alias("result"))).alias("json"))

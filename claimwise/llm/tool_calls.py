"""Tool calls of chat logs: linked to their results, ordered, validated and written as canonical JSON.

Everything is a join, an aggregation or a column expression. Calls and results
meet by conversation and call id. A call's step is 0 if it uses no other call's
result, else one more than the latest step it depends on; calls that wait for
each other in a circle have no step. Arguments are checked against the tools'
parameter tables, which are compiled into one expression. Canonical JSON has
sorted keys, no spaces and no nulls.

Defined cases: a call without a result is kept with `result` null; a result
without a call is kept with `tool` null and the error "no call"; of several
results or repeated calls with one id the earliest counts; null ids link with nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored

KEY = ["conv_id", "call_id"]

# How Spark names the JSON types that a parameter type accepts.
JSON_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DOUBLE|DECIMAL)", "boolean": "^BOOLEAN",
              "array": "^ARRAY", "object": "^OBJECT"}


@dataclass(frozen=True)
class Parameter:
    name: str
    type: str
    required: bool = True


def argument_errors(tools: dict[str, list[Parameter]]) -> Column:
    """What is wrong with `arguments` (JSON text) for `tool`, as an array of texts; empty if nothing is."""
    parsed, keys = F.col("_arguments"), F.json_object_keys("arguments")
    errors = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        found = [F.array_except(keys, F.array(*[F.lit(p.name) for p in parameters]).cast("array<string>"))]
        found[0] = F.transform(found[0], lambda k: F.concat(F.lit("unknown parameter "), k))
        for p in parameters:
            value = F.try_variant_get(parsed, f"$.{p.name}", "variant")
            kind = F.schema_of_variant(value)
            missing = F.lit(p.required) & (value.isNull() | (kind == "VOID"))
            found.append(F.when(missing, F.array(F.lit(f"missing {p.name}")))
                         .when(value.isNotNull() & (kind != "VOID") & ~kind.rlike(JSON_TYPES[p.type]),
                               F.array(F.lit(f"{p.name} is not of type {p.type}")))
                         .otherwise(F.array().cast("array<string>")))
        errors = F.when(F.col("tool") == tool, F.concat(*found)).otherwise(errors)
    return F.when(F.col("tool").isNull(), F.array(F.lit("no call"))).when(
        keys.isNull() | parsed.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(errors)


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step of every call that does not wait for itself; `after` lists the calls it needs."""
    nodes = calls.select(*KEY).distinct()
    needs = calls.select(*KEY, F.explode("after").alias("needed")).distinct()
    # Ids that name no call hold nobody up.
    waiting = stored(needs.join(nodes.toDF("conv_id", "needed"), ["conv_id", "needed"], "left_semi"), "waiting-calls")
    ready = stored(nodes.join(waiting, KEY, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    steps, step = ready, 0
    while not waiting.isEmpty():
        step += 1
        left = stored(waiting.join(ready.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"],
                                   "left_anti"), "waiting-calls")
        ready = stored(waiting.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("step", F.lit(step)),
                       "call-steps")
        if ready.isEmpty():
            break
        steps, waiting = steps.unionByName(ready), left
    return steps


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, list[Parameter]]) -> DataFrame:
    """One row per call id of a conversation.

    `calls` has conv_id, call_id, turn, tool, arguments (JSON text) and after
    (array of call ids); `results` has conv_id, call_id, turn and result."""
    call = calls.filter("conv_id is not null and call_id is not null").groupBy(*KEY).agg(
        F.min(F.struct("turn", "tool", "arguments", "after")).alias("call")).select(*KEY, "call.*")
    call = stored(call, "tool-calls")
    result = results.filter("conv_id is not null and call_id is not null").groupBy(*KEY).agg(
        F.min(F.struct(F.col("turn").alias("result_turn"), "result")).alias("r")).select(*KEY, "r.*")
    linked = (call.join(result, KEY, "full_outer").join(call_steps(call), KEY, "left")
              .withColumn("_arguments", F.try_parse_json("arguments")))
    early = F.when(F.col("result_turn") < F.col("turn"), F.array(F.lit("result before call")))
    errors = F.concat(argument_errors(tools), F.coalesce(early, F.array().cast("array<string>")))
    record = F.to_json(F.struct(F.col("_arguments").alias("arguments"), F.col("call_id").alias("id"),
                                F.col("tool").alias("name"), "result"))
    return linked.select(*KEY, "turn", "step", "tool", "result_turn", errors.alias("errors"),
                         record.alias("json")).withColumn("valid", F.size("errors") == 0)

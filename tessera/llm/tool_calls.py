"""Chat messages with tool calls, linked, ordered, checked and written as JSON.

Calls and their results meet by identifier in a hash join. A call may use the
result of another one by naming it as ``{"$result": "<call id>"}`` in its
arguments; the order of messages respects that, whatever order they came in.
Arguments are checked against the parameters of the tool, and every message
becomes one line of canonical JSON: keys sorted, no spaces.

One row stays one row. A conversation is never gathered in one place; sorting by
``(conv_id, after_turn, step, turn)`` gives its messages in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Names of the variant types that satisfy a parameter's type.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
}
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
Tools = dict[str, dict[str, tuple[str, bool]]]


def argument_problem(tool: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a call's JSON arguments, or null.

    ``tools`` gives each tool's parameters as ``name: (type, required)``. A
    reference to another call's result fits every type.
    """
    parsed = F.try_parse_json(arguments)
    kind = F.regexp_extract(F.schema_of_variant(parsed), r"^\w+", 0)
    problem = F.when(~F.coalesce(tool.isin(*tools), F.lit(False)), "unknown tool")
    problem = problem.when(parsed.isNull() | (kind != "OBJECT"), "arguments are no JSON object")
    for name, parameters in sorted(tools.items()):
        for parameter, (wanted, required) in sorted(parameters.items()):
            value = F.try_variant_get(parsed, f"$['{parameter}']", "variant")
            found = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
            missing = value.isNull() | F.is_variant_null(value)
            refers = F.try_variant_get(value, "$['$result']", "string").isNotNull()
            if required:
                problem = problem.when((tool == name) & missing, f"missing {parameter}")
            problem = problem.when((tool == name) & ~missing & ~refers & ~found.isin(JSON_TYPES[wanted]), f"{parameter} is no {wanted}")
        names = F.json_object_keys(arguments)
        unknown = F.size(F.array_except(names, F.array(*map(F.lit, parameters)).cast("array<string>"))) > 0
        problem = problem.when((tool == name) & unknown, "unknown parameter")
    return problem


def order_calls(calls: DataFrame) -> DataFrame:
    """``calls (conv_id, call_id, turn, arguments, result_turn)`` in dependency order.

    Returns ``(conv_id, call_id, after_turn, step)``: ``step`` is 0 for calls
    that use no result and otherwise one more than the largest of the calls
    used, and ``after_turn`` is the latest turn among the call, those and their
    results (``result_turn``, null if there is none). Calls
    in a cycle, or that use an unknown call, have a null step. Each round settles
    one step, so there are as many rounds as the longest chain has calls.
    """
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))
    own = ["conv_id", "call_id", "turn", "result_turn"]
    open_ = calls.select(*own, F.coalesce(uses, F.array().cast("array<string>")).alias("uses"))
    placed = ["conv_id", "call_id", "after_turn", "result_turn", "step"]
    done = open_.where(F.size("uses") == 0).withColumn("after_turn", F.col("turn")).withColumn("step", F.lit(0)).select(placed)
    last, step = done, 0
    open_ = open_.where(F.size("uses") > 0).checkpoint()
    needs = open_.select(*own, F.size("uses").alias("n"), F.explode("uses").alias("used"))
    while not open_.isEmpty():
        step += 1
        known = done.select("conv_id", F.col("call_id").alias("used"), F.greatest("after_turn", "result_turn").alias("_known"))
        ready = needs.join(known, ["conv_id", "used"]).groupBy(*own, "n")
        ready = ready.agg(F.count("*").alias("_found"), F.max("_known").alias("_after")).where("_found = n")
        last = ready.withColumn("after_turn", F.greatest("turn", "_after")).withColumn("step", F.lit(step)).select(placed)
        last = last.join(done, ["conv_id", "call_id"], "left_anti").checkpoint()
        if last.isEmpty():
            break
        done = done.union(last)
        open_ = open_.join(last, ["conv_id", "call_id"], "left_anti").checkpoint()
        needs = needs.join(last, ["conv_id", "call_id"], "left_anti")
    rest = open_.select("conv_id", "call_id", F.col("turn").alias("after_turn"), F.lit(None).cast("int").alias("step"))
    return done.drop("result_turn").union(rest)


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """Messages in canonical JSON with their place and state.

    ``messages (conv_id, turn, role, text, call_id, tool, arguments)``: a row
    with a ``tool`` is a call, a row of role ``tool`` a result, any other row
    plain text. Returns ``(conv_id, after_turn, step, turn, role, call_id,
    problem, message)``. ``problem`` is null for sound messages; results without
    a call, calls without a result, repeated identifiers, cycles and bad
    arguments are named there, and no row is dropped. A null text counts as empty.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "call_id", "tool", "arguments")
    is_call = F.col("tool").isNotNull() & F.col("call_id").isNotNull()
    calls = rows.where(is_call).groupBy("conv_id", "call_id").agg(
        F.min_by(F.struct("turn", "arguments"), F.struct("turn", "arguments")).alias("c"), F.count("*").alias("_calls")
    )
    results = rows.where((F.col("role") == "tool") & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id")
    results = results.agg(F.count("*").alias("_results"), F.max("turn").alias("result_turn"))
    calls = calls.select("conv_id", "call_id", "c.turn", "c.arguments", "_calls").join(results, ["conv_id", "call_id"], "left").checkpoint()
    links = calls.select("conv_id", "call_id", "_calls", "_results").join(order_calls(calls), ["conv_id", "call_id"])
    linked = rows.join(links, ["conv_id", "call_id"], "left")
    is_result = F.col("role") == "tool"
    problem = (
        F.when(is_result & F.col("_calls").isNull(), "no such call")
        .when((F.col("_calls") > 1) | (F.col("_results") > 1), "repeated identifier")
        .when(F.col("tool").isNotNull() & F.col("_results").isNull(), "no result")
        .when(F.col("_calls").isNotNull() & F.col("step").isNull(), "unresolvable order")
        .when(F.col("tool").isNotNull(), argument_problem(F.col("tool"), F.col("arguments"), tools))
    )
    sound = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("raw"))))
    body = F.when(
        F.col("tool").isNotNull(),
        F.concat(
            F.lit('{"arguments":'), sound, F.lit(","), F.substring(F.to_json(F.struct("call_id", "role", "text", "tool")), 2, 1 << 30)
        ),
    ).otherwise(F.to_json(F.struct("call_id", "role", "text")))
    return linked.select(
        "conv_id",
        F.greatest("turn", "after_turn").alias("after_turn"),
        (2 * F.coalesce("step", F.lit(0)) + F.when(is_result, 1).otherwise(0)).alias("step"),
        "turn",
        "role",
        "call_id",
        problem.alias("problem"),
        body.alias("message"),
    )

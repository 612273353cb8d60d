"""Chat turns with tool calls, linked, ordered, checked and written as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved

#: Types of arguments, as JSON Schema names them, and what Spark calls such a value.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*",
}


def _in_order(calls: DataFrame) -> DataFrame:
    """Add ``place``: (turn, depth), greater than that of every call whose result
    the call uses. A call stays in its turn unless one it depends on comes later.

    Calls are moved until all are in order. Each keeps the ids that it was moved
    behind, one after the other. Who would follow itself closes a ``circle`` of calls
    that need each other, and stays where it is.
    """
    needs = saved(calls.select("conv_id", "id", F.explode("uses").alias("other")).where("id != other").distinct())
    start = F.struct(F.col("turn").alias("turn"), F.lit(0).alias("depth"))
    placed = saved(calls.select("conv_id", "id", start.alias("place"), F.array().cast("array<string>").alias("behind"), F.lit(False).alias("circle")))
    while True:
        others = placed.select("conv_id", F.col("id").alias("other"), F.struct("place", F.array_append("behind", F.col("id")).alias("ids")).alias("before"))
        late = needs.join(placed.where("not circle"), ["conv_id", "id"]).join(others, ["conv_id", "other"]).where("before.place >= place")
        late = saved(late.groupBy("conv_id", "id").agg(F.max("before").alias("before")))
        if late.isEmpty():
            return placed.drop("behind")
        after = F.struct(F.col("before.place.turn").alias("turn"), (F.col("before.place.depth") + 1).alias("depth"))
        closes = F.coalesce(F.array_contains("before.ids", F.col("id")), F.lit(False))
        moves = F.col("before").isNotNull() & ~closes
        placed = saved(placed.join(late, ["conv_id", "id"], "left").select(
            "conv_id", "id", F.when(moves, after).otherwise(F.col("place")).alias("place"),
            F.when(moves, F.col("before.ids")).otherwise(F.col("behind")).alias("behind"), (F.col("circle") | closes).alias("circle"),
        ))


def _argument_problems(name: Column, arguments: Column, tools: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's arguments (a variant): texts, empty if nothing is."""
    checks = F.when(F.lit(False), F.array().cast("array<string>"))
    for tool, parameters in tools.items():
        found = []
        for parameter, kind in parameters.items():
            value = F.variant_get(arguments, f"$['{parameter}']", "variant")
            of_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
            missing = of_type == "VOID"
            if kind.endswith("?"):
                missing = F.lit(False)
            wrong = ~of_type.rlike(f"^({TYPES[kind.rstrip('?')]}{'|VOID' if kind.endswith('?') else ''})$")
            found.append(F.when(missing, F.lit(f"missing: {parameter}")).when(wrong, F.lit(f"not {kind.rstrip('?')}: {parameter}")))
        names = F.json_object_keys(arguments.cast("string"))
        extra = F.transform(F.array_except(names, F.array(*map(F.lit, parameters)).cast("array<string>")), lambda key: F.concat(F.lit("unknown: "), key))
        checks = checks.when(name == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")), F.coalesce(extra, F.array().cast("array<string>"))))
    return F.when(~F.coalesce(F.schema_of_variant(arguments), F.lit("")).startswith("OBJECT"), F.array(F.lit("arguments aren't an object"))).otherwise(
        checks.otherwise(F.array(F.lit("unknown tool")))
    )


def link_tool_calls(turns: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """Format conversations with tool calls for training, one row per message.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call`` (null, or
    ``id``, ``name``, ``arguments`` as JSON and ``uses``: ids of calls whose
    results the arguments take up) and ``call_id`` (of a result, the call it
    answers). ``tools`` gives each tool's parameters and their types, one of TYPES,
    with ``?`` for parameters that may be left out.

    Returns ``conv_id``, ``place``, ``role``, ``message`` and ``problems``. Sorting
    a conversation by ``place`` gives messages in order of turns, but with every
    result right after its call and every call after those it uses. ``message``
    is canonical JSON: keys sorted, no spaces, nulls left out. ``problems`` says
    what to drop a conversation for: calls without result, results without call,
    repeated ids, arguments that don't fit the tool, and, at one call at least of
    each, circles.

    No conversation is gathered in one place: links are joins by conversation and
    id. Nulls are kept as they are; a result with a null ``call_id`` answers no
    call. Repeated rows stay repeated. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text", "call", "call_id")
    calls = turns.where("call.id is not null").select("conv_id", "turn", "call.id", F.coalesce("call.uses", F.array().cast("array<string>")).alias("uses"))
    once = calls.groupBy("conv_id", "id").agg(F.min_by("uses", "turn").alias("uses"), F.min("turn").alias("turn"), F.count("*").alias("calls"))
    answers = turns.where("call_id is not null").groupBy("conv_id", F.col("call_id").alias("id")).agg(F.count("*").alias("answers"))
    known = _in_order(saved(once)).join(once.drop("uses", "turn"), ["conv_id", "id"]).join(answers, ["conv_id", "id"], "left")

    key = F.coalesce("call.id", "call_id")
    rows = turns.withColumn("key", key).join(known.withColumnRenamed("id", "key"), ["conv_id", "key"], "left")
    is_call, is_answer = F.col("call").isNotNull(), F.col("call_id").isNotNull() & F.col("call").isNull()
    arguments = F.try_parse_json("call.arguments")
    place = F.struct(
        F.coalesce("place.turn", "turn").alias("turn"), F.coalesce("place.depth", F.lit(0)).alias("depth"),
        F.coalesce("key", F.lit("")).alias("call"), is_answer.cast("int").alias("answer"), F.col("turn").alias("own_turn"),
    )
    message = F.struct(
        F.when(is_call, F.struct(F.coalesce(arguments, F.col("call.arguments").cast("variant")).alias("arguments"), F.col("call.id").alias("id"), F.col("call.name").alias("name"))).alias("call"),
        F.when(is_answer, F.col("call_id")).alias("call_id"), F.col("text").alias("content"), F.col("role").alias("role"),
    )
    problem = lambda when, text: F.when(F.coalesce(when, F.lit(False)), F.lit(text))
    linked = F.array_compact(F.array(
        problem(is_call & F.col("answers").isNull(), "no result"), problem(is_answer & F.col("calls").isNull(), "no call"),
        problem(F.col("calls") > 1, "repeated call id"), problem(F.col("answers") > 1, "repeated result"), problem(F.col("circle"), "circle"),
    ))
    fit = F.when(is_call, _argument_problems(F.col("call.name"), arguments, tools)).otherwise(F.array().cast("array<string>"))
    return rows.select("conv_id", place.alias("place"), "role", F.to_json(message).alias("message"), F.concat(linked, fit).alias("problems"))

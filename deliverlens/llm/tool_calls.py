"""Tool calls of chats, linked to their results, ordered, validated and serialised.

Calls and results meet by a hash join on the conversation and the call's
identifier.  A call may name another whose result it uses; calls are
ordered so that each comes after the one it needs.  Arguments are checked
against the tools' JSON schemas, and each call is written as canonical
JSON: keys sorted at every level, no white space.

Everything is done by DataFrame functions, and no step gathers a whole
conversation, so one very long conversation is spread over many tasks.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, functions as F

from deliverlens.sources.sinks import scratch_dir

#: JSON type of a variant, by the name that Spark gives to its type.
KIND = r"""case when {0} like 'OBJECT%' then 'object' when {0} like 'ARRAY%' then 'array' when {0} = 'STRING' then 'string'
    when {0} = 'BOOLEAN' then 'boolean' when {0} = 'VOID' then 'null' when {0} rlike '^(BIGINT|DECIMAL[(][0-9]+,0[)])$' then 'integer' else 'number' end"""

#: What a JSON schema says of one value, read from the variant ``part``.
RULE = """named_struct(
    'types', coalesce(try_variant_get(part, '$.type', 'array<string>'), filter(array(try_variant_get(part, '$.type', 'string')), t -> t is not null)),
    'allowed', transform(coalesce(try_variant_get(part, '$.enum', 'array<variant>'), if(variant_get(part, '$.const') is null, null, array(variant_get(part, '$.const')))), v -> to_json(v)),
    'least', try_variant_get(part, '$.minimum', 'double'), 'most', try_variant_get(part, '$.maximum', 'double'),
    'above', try_variant_get(part, '$.exclusiveMinimum', 'double'), 'below', try_variant_get(part, '$.exclusiveMaximum', 'double'),
    'shortest', coalesce(try_variant_get(part, '$.minLength', 'int'), try_variant_get(part, '$.minItems', 'int')),
    'longest', coalesce(try_variant_get(part, '$.maxLength', 'int'), try_variant_get(part, '$.maxItems', 'int')),
    'required', coalesce(try_variant_get(part, '$.required', 'array<string>'), array()),
    'closed', coalesce(not try_variant_get(part, '$.additionalProperties', 'boolean'), false),
    'known', coalesce(map_keys(try_variant_get(part, '$.properties', 'map<string, variant>')), array()))"""

#: The parts of a schema below ``part``, and of a value below ``e``, with the path that both share.
PARTS = """concat(
    coalesce(transform(map_entries(try_variant_get(part, '$.properties', 'map<string, variant>')), p -> struct(concat(path, '/', p.key) as path, p.value as part)), array()),
    if(try_variant_get(part, '$.items', 'map<string, variant>') is null, array(), array(struct(concat(path, '//') as path, variant_get(part, '$.items') as part))))"""
VALUES = """flatten(transform(filter({0}, e -> e.kind in ('object', 'array')), e -> if(e.kind = 'object',
    transform(map_entries(try_variant_get(e.value, '$', 'map<string, variant>')), p -> struct(concat(e.path, '/', p.key) as path, concat(e.name, if(e.name = '', '', '.'), p.key) as name, p.value as value)),
    transform(try_variant_get(e.value, '$', 'array<variant>'), (v, i) -> struct(concat(e.path, '//') as path, concat(e.name, '[', i, ']') as name, v as value)))))"""

#: Problems of one value ``e`` under its rule ``r``.
PROBLEMS = """concat(
    if(size(r.types) > 0 and not array_contains(r.types, e.kind) and not (e.kind = 'integer' and array_contains(r.types, 'number')), array(concat(e.name, ' has the wrong type')), array()),
    if(not array_contains(r.allowed, to_json(e.value)), array(concat(e.name, ' is not an allowed value')), array()),
    if(e.kind in ('integer', 'number') and exists(array(e.number < r.least, e.number > r.most, e.number <= r.above, e.number >= r.below), x -> coalesce(x, false)),
        array(concat(e.name, ' is out of range')), array()),
    if(e.kind in ('string', 'array') and exists(array(e.length < r.shortest, e.length > r.longest), x -> coalesce(x, false)), array(concat(e.name, ' has the wrong length')), array()),
    if(e.kind = 'object', transform(array_except(r.required, e.keys), k -> concat('missing ', e.name, if(e.name = '', '', '.'), k)), array()),
    if(e.kind = 'object' and r.closed, transform(array_except(e.keys, r.known), k -> concat('unexpected ', e.name, if(e.name = '', '', '.'), k)), array()))"""


def schema_rules(tools: DataFrame) -> tuple[DataFrame, int]:
    """``name`` and ``rules`` (by path, a map) of every tool, and how many levels deep the schemas go.

    Each level of nesting takes a pass over the parts of schemas that it
    has.  A tool without a readable schema has one empty rule.
    """
    folder = scratch_dir(tools.sparkSession, "schemas")
    part = F.coalesce(F.try_parse_json("parameters"), F.parse_json(F.lit("{}")))
    level, depth = tools.select("name", F.lit("").alias("path"), part.alias("part")), 0
    while True:
        saved = os.path.join(folder, f"level={depth}")
        level.select("name", "path", F.expr(RULE).alias("rule"), F.expr(PARTS).alias("parts")).write.parquet(saved)
        level = tools.sparkSession.read.parquet(saved).select("name", F.explode("parts").alias("part")).select("name", "part.*")
        if level.isEmpty():
            break
        depth += 1
    rules = tools.sparkSession.read.parquet(folder).groupBy("name")
    return rules.agg(F.map_from_entries(F.collect_list(F.struct("path", "rule"))).alias("rules")), depth


def with_problems(calls: DataFrame, depth: int) -> DataFrame:
    """``calls`` with ``wrong``: what their ``value`` (a variant) breaks of ``rules``, down to ``depth`` levels."""
    kind = KIND.format("schema_of_variant(e.value)")
    detail = f"""transform({{0}}, e -> struct(e.path, e.name, e.value, {kind} as kind, try_variant_get(e.value, '$', 'double') as number,
        coalesce(size(try_variant_get(e.value, '$', 'array<variant>')), length(try_variant_get(e.value, '$', 'string'))) as length,
        coalesce(map_keys(try_variant_get(e.value, '$', 'map<string, variant>')), array()) as keys))"""
    found = calls.withColumn("level_0", F.expr(detail.format("array(struct('' as path, '' as name, value))")))
    for i in range(depth):
        found = found.withColumn(f"level_{i + 1}", F.expr(detail.format(VALUES.format(f"level_{i}"))))
    names = [f"level_{i}" for i in range(depth + 1)]
    checked = PROBLEMS.replace("r.", "rules[e.path].")
    wrong = f"flatten(transform(filter(concat({', '.join(names)}), e -> map_contains_key(rules, e.path)), e -> {checked}))"
    return found.withColumn("wrong", F.expr(wrong)).drop(*names)


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: how many calls must come before, one after another.

    ``after`` names the call that a call needs; a name that isn't in the
    conversation counts as none.  Each round doubles the distance that
    every call has followed, so a chain of n calls takes log2(n) rounds.
    Calls in a cycle, or behind one, have a null level.
    """
    spark = calls.sparkSession
    folder = scratch_dir(spark, "levels")
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    state = calls.join(ids, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("there"), F.col("after")).alias("up"), F.coalesce("there", F.lit(False)).cast("bigint").alias("steps")
    )
    for number in range(64):
        state.write.parquet(os.path.join(folder, str(number)))
        state = spark.read.parquet(os.path.join(folder, str(number)))
        left = state.agg(F.count("*").alias("all"), F.count("up").alias("open")).first()
        if not left["open"] or number > math.log2(left["all"]) + 1:
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        )
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("steps")).alias("level"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call of ``messages``, and per result without a call, in order.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (array of
    structs with ``id``, ``name``, ``arguments`` as JSON text, ``after``) and
    ``tool_call_id`` (set on a result).  ``tools`` has ``name`` and
    ``parameters``, a JSON schema.  At every level of nesting these of its
    words are checked: type (one or several), enum, const, properties,
    required, additionalProperties (if false), items, and the limits of
    numbers, texts and arrays.

    Columns: ``conv_id``, ``call_id``, ``level``, ``turn``, ``name``,
    ``result_turn``, ``problems`` (array of texts, empty if all is well) and
    ``json``.  Rows are sorted by conversation, level (null last), turn and
    id.  Of repeated calls or results with one id the earliest counts and
    the repeat is a problem.  Calls without an id are left out.  Messages
    with a null conversation are linked with nothing.  Arguments that
    aren't a JSON object are a problem and stay in ``json`` as they are.
    """
    calls = messages.select("conv_id", "turn", F.explode("tool_calls").alias("call")).where("call.id is not null")
    calls = calls.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(
        F.min(F.struct("turn", "call.name", "call.arguments", "call.after")).alias("call"), F.count("*").alias("calls")
    )
    calls = calls.select("conv_id", "call_id", "call.*", "calls")
    results = messages.where("tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id")).agg(
        F.min(F.struct("turn", "text")).alias("result"), F.count("*").alias("results")
    )
    results = results.select("conv_id", "call_id", F.col("result.turn").alias("result_turn"), F.col("result.text").alias("result"), "results")

    tools = tools.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    tools, depth = schema_rules(tools)
    linked = calls.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
    linked = linked.join(levels(calls), ["conv_id", "call_id"], "left").join(tools, "name", "left")

    linked = linked.withColumn("given", F.coalesce(F.try_parse_json("arguments"), F.expr("cast(arguments as variant)")))
    linked = linked.withColumn("value", F.when(F.expr("schema_of_variant(given) like 'OBJECT%'"), F.col("given")))
    linked = with_problems(linked, depth)
    said = F.concat(
        F.expr("filter(array(if(turn is null, 'result without a call', null), if(turn is not null and results is null, 'no result', null), "
               "if(result_turn <= turn, 'result before its call', null), if(calls > 1, 'repeated call', null), if(results > 1, 'repeated result', null), "
               "if(conv_id is not null and turn is not null and level is null, 'needs itself', null), if(turn is not null and rules is null, 'unknown tool', null), "
               "if(turn is not null and value is null, 'arguments are not a JSON object', null)), x -> x is not null)"),
        F.when(F.col("value").isNotNull() & F.col("rules").isNotNull(), F.col("wrong")).otherwise(F.array().cast("array<string>")),
    )
    text = F.to_json(F.struct(F.col("given").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    linked = linked.select("conv_id", "call_id", "level", "turn", "name", "result_turn", said.alias("problems"), text.alias("json"))
    return linked.orderBy("conv_id", F.col("level").asc_nulls_last(), F.coalesce("turn", "result_turn"), "call_id")

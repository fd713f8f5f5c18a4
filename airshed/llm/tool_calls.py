"""Chats with tool calls as canonical JSON, one line for each message or call.

Calls and results are recorded apart and not always in order. They are joined
by their identifier, calls follow the calls whose results they need, arguments
are checked against the tool's JSON Schema, and each line is written in one
fixed form: sorted keys, no blanks, equal numbers spelt alike. A conversation
is never gathered into one row or task, so it may have any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import written

_SCHEMA = ("properties map<string,struct<type:string,enum:array<variant>>>, "
           "required array<string>, additionalProperties boolean")
_CALL = ["conv_id", "id"]


def _key(turn: Column, place: Column, delay: Column) -> Column:
    return F.struct(turn.alias("turn"), place.alias("place"), delay.alias("delay"))


def _sorted_calls(calls: DataFrame) -> DataFrame:
    """One row per (conv_id, id): its first call, and ``at``, its place in the order.

    ``at`` is the call's own (turn, place), or that of the last call it needs
    with a greater ``delay`` if that one was recorded later. ``circular`` marks
    calls that need themselves, directly or through others. Needs that name no
    call of the conversation are left out here and listed in ``unknown``.
    """
    first = (calls.where("conv_id is not null and id is not null").groupBy(*_CALL)
             .agg(F.min(F.struct("turn", "place", "name", "needs")).alias("call")))
    own = _key(F.col("call.turn"), F.col("call.place"), F.lit(0))
    first = written(first.select(*_CALL, "call", own.alias("at")), "first-calls")
    needs = first.select(*_CALL, "at", F.explode(F.array_distinct("call.needs")).alias("need"))
    target = first.select("conv_id", F.col("id").alias("need"), F.col("at").alias("need_at"))
    needs = needs.join(target, ["conv_id", "need"], "left").groupBy(*_CALL).agg(
        F.collect_list(F.when(F.col("need_at").isNotNull(), F.col("need"))).alias("open"),
        F.collect_list(F.when(F.col("need_at").isNull(), F.col("need"))).alias("unknown"),
        F.max(F.coalesce(F.col("need_at") >= F.col("at"), F.lit(False))).alias("late"))
    none = F.array().cast("array<string>")
    state = written(first.join(needs, _CALL, "left").select(
        *_CALL, "call", "at", F.coalesce("open", none).alias("open"),
        F.coalesce("unknown", none).alias("unknown"), F.coalesce("late", F.lit(False)).alias("late")),
        "call-needs")
    # Where every call follows what it needs, the recorded order stands.
    mixed = state.where("late").select("conv_id").distinct()
    done = [state.join(mixed, "conv_id", "left_anti")]
    state = written(state.join(mixed, "conv_id", "left_semi"), "call-order")
    while True:  # one step of the longest chain of needs a turn
        ready, waiting = state.where(F.size("open") == 0), state.where(F.size("open") > 0)
        if ready.isEmpty():
            break
        done.append(ready)
        after = _key(F.col("at.turn"), F.col("at.place"), F.col("at.delay") + 1)
        met = (waiting.select(*_CALL, F.explode("open").alias("need"))
               .join(ready.select("conv_id", F.col("id").alias("need"), after.alias("after")),
                     ["conv_id", "need"])
               .groupBy(*_CALL).agg(F.collect_list("need").alias("met"), F.max("after").alias("after")))
        state = written(waiting.join(met, _CALL, "left").select(
            *_CALL, "call", F.greatest("at", "after").alias("at"),
            F.array_except("open", F.coalesce("met", none)).alias("open"), "unknown", "late"), "call-order")
    ordered = [part.withColumn("circular", F.lit(False)) for part in done]
    return reduce(DataFrame.unionByName, ordered, state.withColumn("circular", F.lit(True)))


def argument_problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments, as an array of short texts.

    ``arguments`` is a variant and ``schema`` a parsed JSON Schema. Checked are
    ``type``, ``enum``, ``required`` and ``additionalProperties`` of the
    top-level fields; other keywords are not.
    """
    fields = F.try_variant_get(arguments, "$", "map<string,variant>")
    known = F.coalesce(schema["properties"], F.expr("map()").cast(
        "map<string,struct<type:string,enum:array<variant>>>"))

    def fault(field: Column) -> Column:
        rule, kind = known[field["key"]], F.schema_of_variant(field["value"])
        names = (F.when(kind == "VOID", F.array(F.lit("null")))
                 .when(kind.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), F.array(F.lit("integer"), F.lit("number")))
                 .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.array(F.lit("number")))
                 .otherwise(F.array(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))))
        # The type may be one name or a list of names, still as JSON here.
        allowed = F.regexp_extract_all(rule["type"], F.lit("[a-z]+"), F.lit(0))
        value = F.to_json(field["value"])
        return (F.when(~F.map_contains_key(known, field["key"]),
                       F.when(~schema["additionalProperties"], F.concat(F.lit("extra "), field["key"])))
                .when(~F.arrays_overlap(allowed, names), F.concat(F.lit("type of "), field["key"]))
                .when(~F.exists(rule["enum"], lambda e: F.to_json(e) == value),
                      F.concat(F.lit("value of "), field["key"])))
    missing = F.transform(F.array_except(schema["required"], F.map_keys(fields)),
                          lambda name: F.concat(F.lit("missing "), name))
    none = F.array().cast("array<string>")
    faults = F.concat(F.coalesce(missing, none),
                      F.coalesce(F.array_compact(F.transform(F.map_entries(fields), fault)), none))
    return (F.when(schema.isNull(), F.array(F.lit("unknown tool")))
            .when(fields.isNull(), F.array(F.lit("arguments are no object"))).otherwise(faults))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message, call and result as a canonical JSON line with its place.

    ``messages``: conv_id, turn, role, text, tool_calls (an array of structs id,
    name, arguments, needs; arguments are JSON text, needs the ids of calls
    whose results are used) and tool_call_id (set on results). ``tools``: name
    and schema, a JSON Schema text; of several for a name, the first in text
    order counts.

    Returns conv_id, turn, role, tool_call_id, position, problems and json.
    Sorting a conversation by ``position`` puts a result right behind its call
    and a call behind the results it needs. ``problems`` is empty for sound
    lines. The first call with an id owns it: later ones are a "repeated id".
    Of several results the first is the answer. Results without a call stay at
    their own turn, calls in a circle of needs too. Arguments that are not JSON
    are kept as a string. Rows with null conv_id or id link with nothing, a null
    turn sorts first, repeated rows give repeated lines, and a message of null
    text gives a line without content, unless it only carries calls. Other
    columns are left out.
    """
    said = messages.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                           "role", "text", "tool_calls", "tool_call_id")
    calls = (said.select("conv_id", "turn", "role", F.posexplode("tool_calls").alias("place", "c"))
             .select("conv_id", "turn", "role", F.col("place").cast("long").alias("place"), "c.*"))
    results = said.where("tool_call_id is not null").withColumnRenamed("tool_call_id", "id")
    answers = results.groupBy(*_CALL).agg(F.min("turn").alias("answer_turn"))
    # Both sides have one row per id here, so no key is hot.
    links = _sorted_calls(calls).join(answers.hint("shuffle_hash"), _CALL, "left")

    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    checked = calls.join(schemas, "name", "left").withColumn(
        "value", F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")))
    checked = checked.withColumn("faults", argument_problems(F.col("value"), F.from_json("schema", _SCHEMA)))
    asked = F.array(F.struct(F.struct(F.col("value").alias("arguments"), "name").alias("function"), "id"))
    asked = checked.select("conv_id", "turn", "place", "role", "id", "faults", F.lit(0).alias("part"),
                           _line(role=F.col("role"), tool_calls=asked).alias("json"))
    replied = results.select("conv_id", "turn", F.lit(-1).cast("long").alias("place"), "role", "id",
                             F.array().cast("array<string>").alias("faults"), F.lit(1).alias("part"), "text")
    events = asked.unionByName(replied, allowMissingColumns=True)
    # Rows without an id would all meet in one partition of the join.
    linkable = F.col("id").isNotNull() & F.col("conv_id").isNotNull()
    linked = events.where(linkable).join(links, _CALL, "left").unionByName(
        events.where(~linkable), allowMissingColumns=True)

    is_call, found = F.col("part") == 0, F.col("call").isNotNull()
    owner = (F.col("call.turn") == F.col("turn")) & (F.col("call.place") == F.col("place"))
    problems = F.array_compact(F.concat(
        "faults",
        F.array(F.when(~is_call & ~found, F.lit("unknown call")),
                F.when(~is_call & (F.col("turn") > F.col("answer_turn")), F.lit("repeated result")),
                F.when(is_call & found & ~owner, F.lit("repeated id")),
                F.when(is_call & F.col("answer_turn").isNull(), F.lit("no result")),
                F.when(is_call & F.col("circular"), F.lit("circular needs"))),
        F.when(is_call & found, F.transform("unknown", lambda n: F.concat(F.lit("unknown need "), n)))
        .otherwise(F.array().cast("array<string>"))))
    own = [F.col("turn"), F.col("place"), F.lit(0), F.col("turn"), F.col("place"), F.col("part")]
    behind = [F.col("at.turn"), F.col("at.place"), F.col("at.delay"), F.col("call.turn"),
              F.col("call.place"), F.col("part")]
    reply = _line(content=F.col("text"), name=F.col("call.name"), role=F.col("role"), tool_call_id=F.col("id"))
    linked = linked.select(
        "conv_id", "turn", "role", F.col("id").alias("tool_call_id"),
        F.when(found & (owner | ~is_call), _position(behind)).otherwise(_position(own)).alias("position"),
        problems.alias("problems"), F.when(is_call, F.col("json")).otherwise(reply).alias("json"))

    plain = said.where(F.col("tool_call_id").isNull()
                       & (F.col("text").isNotNull() | (F.coalesce(F.size("tool_calls"), F.lit(0)) <= 0)))
    plain = plain.select(
        "conv_id", "turn", "role", "tool_call_id",
        _position([F.col("turn"), F.lit(-1), F.lit(0), F.col("turn"), F.lit(-1), F.lit(0)]).alias("position"),
        F.array().cast("array<string>").alias("problems"),
        _line(content=F.col("text"), role=F.col("role")).alias("json"))
    return linked.unionByName(plain)


def _position(parts: list[Column]) -> Column:
    return F.array(*[part.cast("long") for part in parts])


def _line(**fields: Column) -> Column:
    """A JSON object with sorted keys; null fields are left out."""
    return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]),
                     {"ignoreNullFields": "true"})

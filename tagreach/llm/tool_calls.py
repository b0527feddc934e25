"""Tool calls of conversations, linked with their results and put in order.

Calls and results are joined by their identifier.  A call may use the result
of another one, named in its arguments as ``{"$result": "<call id>"}``; calls are
ordered so that each comes after those it uses.  Arguments are validated
against the schema of the tool, and every call is written as canonical JSON:
sorted keys, no spare white space, characters as they are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
          "array": list, "object": dict, "null": type(None)}
_CHECKED = "conv_id long, turn long, call_id string, name string, arguments string, " \
           "errors array<string>, uses array<string>"


def canonical(value: object) -> str:
    """JSON text that is the same for equal values; whole numbers are written without a point."""
    def plain(v: object) -> object:
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def _is_result(value: object) -> bool:
    return isinstance(value, dict) and list(value) == ["$result"] and isinstance(
        value["$result"], str)


def used_results(value: object) -> set[str]:
    """Identifiers of the results that arguments refer to."""
    if _is_result(value):
        return {value["$result"]}
    parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(used_results, parts))


def violations(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema.

    Knows type, enum, const, properties, required, additionalProperties, items,
    minimum, maximum, minLength, maxLength, minItems and maxItems.  The result
    of another call may stand for a value of any type.
    """
    if _is_result(value):
        return []
    found = []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    whole = isinstance(value, float) and value.is_integer()
    if kinds and not any(isinstance(value, _KINDS[k]) and (k == "boolean" or value is not True
                                                           and value is not False)
                         or k == "integer" and whole for k in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not one of the listed values")
    if "const" in schema and value != schema["const"]:
        found.append(f"{path}: not the fixed value")
    size = value if isinstance(value, (int, float)) else None
    for low, high, amount in (("minimum", "maximum", size),
                              ("minLength", "maxLength", len(value) if isinstance(value, str) else None),
                              ("minItems", "maxItems", len(value) if isinstance(value, list) else None)):
        if amount is not None and not schema.get(low, -math.inf) <= amount <= schema.get(high, math.inf):
            found.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for key, part in value.items():
            rule = known.get(key, schema.get("additionalProperties", True))
            if rule is False:
                found.append(f"{path}.{key}: unknown")
            elif isinstance(rule, dict):
                found += violations(part, rule, f"{path}.{key}")
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        for i, part in enumerate(value):
            found += violations(part, schema["items"], f"{path}[{i}]")
    return found


def schema_violations(value: object, schema: str) -> list[str]:
    """Where ``value`` breaks a schema given as JSON text; a schema that is none is named too."""
    try:
        rule = json.loads(schema)
    except (ValueError, RecursionError):
        return ["schema is not JSON"]
    if isinstance(rule, bool):
        return [] if rule else ["$: not allowed"]
    try:
        return sorted(violations(value, rule))
    except (AttributeError, KeyError, TypeError):
        return ["schema is not valid"]


def _reject(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, errors, uses = [], [], []
        for arguments, schema in zip(batch.column("arguments").to_pylist(),
                                     batch.column("schema").to_pylist()):
            text, wrong, used = None, [], []
            try:
                value = json.loads(arguments or "", parse_constant=_reject)
                found = canonical(value)
                found.encode()  # half a surrogate pair is no text
                text, used = found, sorted(used_results(value))
                wrong = ["unknown tool"] if schema is None else schema_violations(value, schema)
            except UnicodeEncodeError:
                wrong = ["arguments are not Unicode"]
            except (ValueError, RecursionError):
                wrong = ["arguments are not JSON"]
            texts.append(text)
            errors.append(wrong)
            uses.append(used)
        yield pa.RecordBatch.from_pydict({
            **{c: batch.column(c) for c in ("conv_id", "turn", "call_id", "name")},
            "arguments": pa.array(texts, pa.string()),
            "errors": pa.array(errors, pa.list_(pa.string())),
            "uses": pa.array(uses, pa.list_(pa.string()))})


def _levels(calls: DataFrame, stage: Stage) -> DataFrame:
    """How many calls in a row must come before each call that uses another one.

    Each round takes the calls that wait for nobody out of the way.  Those that
    never get free use each other in a circle and have no level.
    """
    keys = calls.select("conv_id", F.col("call_id").alias("used")).distinct()
    waits = stage.keep(calls.select("conv_id", "call_id", F.explode("uses").alias("used")).join(
        keys, ["conv_id", "used"]).distinct())
    count, rounds = waits.count(), []
    while count:
        waiting = waits.select("conv_id", "call_id").distinct()
        rest = stage.keep(waits.join(waiting.withColumnRenamed("call_id", "used"),
                                     ["conv_id", "used"], "left_semi").select(waits.columns))
        left = rest.count()
        level = len(rounds) + 1 if left < count else None
        rounds.append(waiting.withColumn("level", F.lit(level).cast("int")))
        if left == count:
            break
        waits, count = rest, left
    found = stage.spark.createDataFrame([], "conv_id long, call_id string, level int")
    for more in rounds:
        found = found.union(more)
    return found.groupBy("conv_id", "call_id").agg(
        F.when(F.count("level") == F.count("*"), F.max("level")).alias("level"),
        F.lit(True).alias("waits"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame,
                    schemas: DataFrame) -> DataFrame:
    """Link, order, validate and serialise tool calls.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON text), ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``output``,
    ``schemas`` has ``name`` and ``schema`` (JSON schema of the arguments); other
    columns are ignored.  Returns one row per distinct call and one per result
    without a call: ``conv_id``, ``level``, ``turn``, ``call_id``, ``name``,
    ``status``, ``errors`` and ``message``.

    Sorted by ``level`` and ``turn``, the calls of a conversation come after those
    whose results they use.  ``status`` is ``linked``, ``no result``, ``no call``,
    ``repeated id`` (several different calls share it), ``circular`` or
    ``invalid``.  Of several results of a call the earliest counts.  A null id
    matches nothing.  ``message`` is canonical JSON, null without valid JSON
    arguments.
    """
    stage = Stage(spark, "tool-calls")
    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    checked = stage.keep(calls.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        "call_id", "name", "arguments").distinct().join(tools, "name", "left").select(
        "conv_id", "turn", "call_id", "name", "arguments", "schema").mapInArrow(_check, _CHECKED))
    shared = checked.groupBy("conv_id", "call_id").agg(F.count("*").alias("same_id"))
    first = results.groupBy(F.col("conv_id").cast("long").alias("conv_id"), "call_id").agg(
        F.min(F.struct("turn", "output")).alias("result"))
    linked = checked.withColumn("called", F.lit(True)).join(first, ["conv_id", "call_id"], "full")
    linked = linked.join(_levels(checked, stage), ["conv_id", "call_id"], "left").join(
        shared, ["conv_id", "call_id"], "left")
    quoted = lambda c: F.get(F.split(F.to_json(F.struct(F.array(c).alias("v"))), r'^\{"v":\[|\]\}$'), 1)
    status = (F.when(F.col("called").isNull(), "no call").when(F.col("same_id") > 1, "repeated id")
              .when(F.col("waits") & F.col("level").isNull(), "circular")
              .when(F.size("errors") > 0, "invalid")
              .when(F.col("result").isNull(), "no result").otherwise("linked"))
    message = F.concat(F.lit('{"arguments":'), "arguments", F.lit(',"id":'), quoted("call_id"),
                       F.lit(',"name":'), quoted("name"), F.lit(',"result":'),
                       F.coalesce(quoted("result.output"), F.lit("null")), F.lit("}"))
    return linked.select(
        "conv_id", F.when(F.col("called"), F.when(F.col("waits").isNull(), 0).otherwise(
            F.col("level"))).alias("level"), F.coalesce("turn", "result.turn").cast("long").alias("turn"),
        "call_id", "name", status.alias("status"), "errors", message.alias("message"))

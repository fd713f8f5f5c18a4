"""Landed NDJSON files: per-file verdicts, parsing and quarantine.

A landed file is judged whole: it is accepted unless, over its lines that
parse as JSON objects, a required field never carries a non-null value or
some line gives a field a JSON type it cannot hold (numbers fit doubles,
strings fit strings, true/false fit only ``mobile``; null fits anything).
Blank lines and lines that are not JSON objects do not count for the
verdict. Extra fields and field order do not matter.

Lines are parsed strictly into Spark VARIANT values, so the verdict is one
distributed aggregation: bit sets per line, then a group-by on the file key
that combines map-side. A file of any size never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.normalize import any_feed_field
from airshed.schemas import FEED_SCHEMA

# JSON kinds a required path must have: "string", "number", "boolean",
# "object" or "array". Sub-fields of structs use dotted paths; sub-fields
# of the attribution list's elements are checked on every element.
REQUIRED_PATHS = (
    ("attribution", "array"), ("attribution.name", "string"), ("attribution.url", "string"),
    ("averagingPeriod", "object"), ("averagingPeriod.unit", "string"),
    ("averagingPeriod.value", "number"),
    ("city", "string"),
    ("coordinates", "object"), ("coordinates.latitude", "number"),
    ("coordinates.longitude", "number"),
    ("country", "string"),
    ("date", "object"), ("date.local", "string"), ("date.utc", "string"),
    ("location", "string"), ("mobile", "boolean"), ("parameter", "string"),
    ("sourceName", "string"), ("sourceType", "string"), ("unit", "string"),
    ("value", "number"),
)

# What a JSON type name must not be, for each kind; null fits all of them.
_MISFITS = {
    "number": "{0} NOT IN ('VOID', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') "
              "AND NOT startswith({0}, 'DECIMAL')",
    "string": "{0} NOT IN ('VOID', 'STRING')",
    "boolean": "{0} NOT IN ('VOID', 'BOOLEAN')",
    "object": "{0} <> 'VOID' AND NOT startswith({0}, 'OBJECT')",
    "array": "{0} <> 'VOID' AND NOT startswith({0}, 'ARRAY')",
}
_ELEMENTS = "try_variant_get(_v, '$.attribution', 'array<variant>')"


def is_json_object(v: Column) -> Column:
    """True when a parsed VARIANT is a JSON object (false for null or other JSON).

    A cast to a map succeeds only for objects; it is cheaper than building
    the value's full schema text.
    """
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _path_checks() -> tuple[list[str], str, str]:
    """SQL of the JSON type names at each required path, and of two bit sets over
    them: paths with a non-null value, and paths with a value of a wrong type.

    This is text because every micro-batch plans it anew: as text it takes one call.
    """
    types, has, bad = [], [], []
    for place, (path, kind) in enumerate(REQUIRED_PATHS):
        name, misfit = f"_t{place}", _MISFITS[kind]
        if path.startswith("attribution."):
            field = path.split(".", 1)[1]
            types.append(f"transform({_ELEMENTS}, e -> schema_of_variant("
                         f"try_variant_get(e, '$.{field}', 'variant'))) AS {name}")
            found, wrong = f"exists({name}, t -> t <> 'VOID')", f"exists({name}, t -> {misfit.format('t')})"
        else:
            types.append(f"schema_of_variant(try_variant_get(_v, '$.{path}', 'variant')) AS {name}")
            found, wrong = f"{name} <> 'VOID'", misfit.format(name)
        if path == "attribution":
            types.append(f"exists({_ELEMENTS}, e -> {_MISFITS['object'].format('schema_of_variant(e)')}) AS _elements")
            wrong = f"{wrong} OR _elements"
        has.append(f"IF({found}, {1 << place}L, 0L)")
        bad.append(f"IF({wrong}, {1 << place}L, 0L)")
    return types, " | ".join(has), " | ".join(bad)


_TYPES, _HAS, _BAD = _path_checks()
# The schema of most lines, whose required paths all have a value of their type. It says so
# in one look. An empty attribution list has no names and no addresses.
_NUMBER = r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
_USUAL = (
    "^OBJECT<attribution: ARRAY<(VOID|OBJECT<name: STRING, url: STRING>)>, "
    f"averagingPeriod: OBJECT<unit: STRING, value: {_NUMBER}>, city: STRING, "
    f"coordinates: OBJECT<latitude: {_NUMBER}, longitude: {_NUMBER}>, country: STRING, "
    "date: OBJECT<local: STRING, utc: STRING>, location: STRING, mobile: BOOLEAN, parameter: STRING, "
    f"sourceName: STRING, sourceType: STRING, unit: STRING, value: {_NUMBER}>$")
_ALL = (1 << len(REQUIRED_PATHS)) - 1
_LISTED = sum(1 << place for place, (path, _) in enumerate(REQUIRED_PATHS) if path.startswith("attribution."))
_HAS_USUAL = (f"CASE WHEN NOT _usual THEN 0L WHEN startswith(_schema, 'OBJECT<attribution: ARRAY<VOID') "
              f"THEN {_ALL & ~_LISTED}L ELSE {_ALL}L END")
_PROBLEMS = "array_sort(filter(array({}), p -> p IS NOT NULL))".format(", ".join(
    f"IF(_has & ~_bad & {1 << place}L = 0, '{path}', NULL)" for place, (path, _) in enumerate(REQUIRED_PATHS)))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file_key: accepted, problems (sorted paths), json_lines, bad_lines."""
    return (lines.selectExpr("file_key", "try_parse_json(line) AS _v", r"line RLIKE r'^\s*$' AS _blank")
            .selectExpr("file_key", "_v", "_blank", "coalesce(schema_of_variant(_v), '') AS _schema")
            .selectExpr("file_key", "_v", "_blank", "_schema", "startswith(_schema, 'OBJECT') AS _object",
                        f"_schema RLIKE r'{_USUAL}' AS _usual")
            .selectExpr("file_key", "IF(_object AND NOT _usual, _v, NULL) AS _v", "_blank", "_object",
                        f"{_HAS_USUAL} AS _has_usual")
            .selectExpr("file_key", "_object", "_blank", "_has_usual", *_TYPES)
            .selectExpr("file_key", "_object", "_blank", f"_has_usual | {_HAS} AS _has", f"{_BAD} AS _bad")
            .groupBy("file_key")
            .agg(F.expr("bit_or(_has) AS _has"), F.expr("bit_or(_bad) AS _bad"),
                 F.expr("count_if(_object) AS json_lines"),
                 F.expr("count_if(NOT _object AND NOT _blank) AS bad_lines"))
            .selectExpr("file_key", f"{_PROBLEMS} AS problems", "json_lines", "bad_lines")
            .selectExpr("file_key", "size(problems) = 0 AS accepted", "problems", "json_lines", "bad_lines"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into nested readings under the feed schema.

    Integers become doubles, absent fields are null, extra fields drop and
    JSON escapes are decoded. Lines that are blank, broken, not objects or
    carry no non-null feed field drop; repeated lines stay repeated.
    """
    objects = lines.where(is_json_object(F.try_parse_json("line")))
    parsed = objects.select("file_key", F.from_json("line", FEED_SCHEMA).alias("_r"))
    flat = parsed.select("file_key", "_r.*")
    return drop_all_null_feed(flat)


def drop_all_null_feed(df: DataFrame) -> DataFrame:
    return df.where(any_feed_field())


def accepted_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of accepted files only (a semi-join on the file key)."""
    ok = verdicts.where(F.col("accepted")).select("file_key")
    return lines.join(ok, "file_key", "left_semi")


def rejected_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every line of each rejected file, with the file's problems."""
    bad = verdicts.where(~F.col("accepted")).select("file_key", "problems")
    return lines.join(bad, "file_key").select("file_key", "line_no", "line", "problems")


def notification_keys(notifications: DataFrame, carry: tuple[str, ...] = (), *,
                      distinct: bool = True) -> DataFrame:
    """Object keys named by file-arrival messages: (message_id, pos, key).

    The body is JSON whose ``Message`` field is a JSON string holding
    ``Records[].s3.object.key``. Bodies or messages that are not valid JSON
    yield nothing, records without a key are skipped, and redelivered
    copies of a message yield their rows once unless ``distinct`` is false.
    """
    body = F.try_parse_json(F.col("body"))
    message = F.try_parse_json(F.try_variant_get(body, "$.Message", "string"))
    records = F.try_variant_get(message, "$.Records", "array<variant>")
    once = notifications.dropDuplicates(["message_id"]) if distinct else notifications
    exploded = (once
                .select("message_id", *carry, F.posexplode(records).alias("pos", "_rec")))
    return (exploded
            .select("message_id", F.col("pos").cast("int").alias("pos"),
                    F.try_variant_get(F.col("_rec"), "$.s3.object.key", "string").alias("key"),
                    *carry)
            .where(F.col("key").isNotNull()))

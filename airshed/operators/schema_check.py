"""Check a DataFrame's schema against the required feed schema.

A reading file is accepted or rejected whole, by its schema: every required
field must be present with a compatible type. Extra fields and field order
do not matter, and whole numbers (long or int) are accepted where a double is
required, since JSON inference types ``1`` as a long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from airshed.schemas import FEED_SCHEMA

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Mismatch:
    """One failing field: its dotted path, the required and the found type."""

    path: str
    expected: str
    found: str


class SchemaMismatchError(ValueError):
    """Raised when an input does not carry the required feed schema."""

    def __init__(self, mismatches: list[Mismatch]):
        self.mismatches = mismatches
        detail = "; ".join(f"{m.path}: expected {m.expected}, found {m.found}"
                           for m in mismatches)
        super().__init__(f"input does not match the feed schema: {detail}")


def _compatible(expected: T.DataType, found: T.DataType) -> bool:
    if isinstance(expected, T.DoubleType):
        return isinstance(found, _NUMERIC)
    return type(expected) is type(found)


def _compare(expected: T.DataType, found: T.DataType, path: str,
             out: list[Mismatch]) -> None:
    if isinstance(expected, T.StructType):
        if not isinstance(found, T.StructType):
            out.append(Mismatch(path, expected.simpleString(), found.simpleString()))
            return
        present = {f.name: f.dataType for f in found.fields}
        for field in expected.fields:
            sub = f"{path}.{field.name}" if path else field.name
            if field.name not in present:
                out.append(Mismatch(sub, field.dataType.simpleString(), "missing"))
            else:
                _compare(field.dataType, present[field.name], sub, out)
    elif isinstance(expected, T.ArrayType):
        if not isinstance(found, T.ArrayType):
            out.append(Mismatch(path, expected.simpleString(), found.simpleString()))
            return
        _compare(expected.elementType, found.elementType, path, out)
    elif not _compatible(expected, found):
        out.append(Mismatch(path, expected.simpleString(), found.simpleString()))


def schema_mismatches(schema: T.StructType,
                      required: T.StructType = FEED_SCHEMA) -> list[Mismatch]:
    """All fields of ``required`` that ``schema`` lacks or types wrongly."""
    out: list[Mismatch] = []
    _compare(required, schema, "", out)
    return out


def check_feed_schema(df: DataFrame, required: T.StructType = FEED_SCHEMA) -> None:
    """Raise :class:`SchemaMismatchError` naming every failing field.

    This inspects only the schema (driver-side metadata); no data is read.
    """
    mismatches = schema_mismatches(df.schema, required)
    if mismatches:
        raise SchemaMismatchError(mismatches)


def mismatch_report(df: DataFrame) -> DataFrame:
    """The failing fields of ``df``'s schema as rows (path, expected, found)."""
    rows = [(m.path, m.expected, m.found) for m in schema_mismatches(df.schema)]
    return df.sparkSession.createDataFrame(
        rows, "path string, expected string, found string")

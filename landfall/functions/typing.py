"""Value typing: inference of column types from text and casts that rescue failures.

A text value has the first type of int, bigint, double, boolean, timestamp that it
parses as in full; columns merge int → bigint → double, and anything else to string.
The checks are regular expressions plus Spark's own casts, so they run inside
whole-stage code generation and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOL_RE = r"^(?i)(true|false)$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"

# Ranks used when merging inferred types; anything unknown or mixed becomes string.
TYPE_ORDER = ["int", "bigint", "double", "boolean", "timestamp", "string"]
_NUMERIC = {"int": 0, "bigint": 1, "double": 2}


def value_type(col: Column) -> Column:
    """Inferred type name of one text value, or NULL for NULL and empty values."""
    v = col
    return (
        F.when(v.isNull() | (v == ""), F.lit(None).cast("string"))
        .when(v.rlike(_INT_RE) & v.try_cast("int").isNotNull(), F.lit("int"))
        .when(v.rlike(_INT_RE) & v.try_cast("bigint").isNotNull(), F.lit("bigint"))
        .when(v.rlike(_DOUBLE_RE), F.lit("double"))
        .when(v.rlike(_BOOL_RE), F.lit("boolean"))
        .when(v.rlike(_TS_RE) & v.try_cast("timestamp").isNotNull(), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def merge_types(types) -> str:
    """Merge a set of inferred type names into one column type."""
    seen = {t for t in types if t}
    if not seen:
        return "string"
    if len(seen) == 1:
        return seen.pop()
    if seen <= set(_NUMERIC):
        return max(seen, key=_NUMERIC.get)
    return "string"


def parses_as(col: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """Return ``(typed value, failed)`` for a text column cast to ``data_type``.

    ``failed`` is true when a non-empty value does not convert exactly; its typed
    value is then NULL and callers may rescue the raw text.
    """
    v = F.when(col != "", col)
    if isinstance(data_type, T.StringType):
        return v, F.lit(False)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        typed = F.when(v.rlike(_INT_RE), v.try_cast(data_type))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        typed = F.when(v.rlike(_DOUBLE_RE), v.try_cast(data_type))
    elif isinstance(data_type, T.DecimalType):
        typed = F.when(v.rlike(_DOUBLE_RE), v.try_cast(data_type))
    elif isinstance(data_type, T.BooleanType):
        typed = F.when(v.rlike(_BOOL_RE), F.lower(v) == "true")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        typed = F.when(v.rlike(_TS_RE), v.try_cast(data_type))
    elif isinstance(data_type, (T.MapType, T.StructType, T.ArrayType)):
        typed = F.when(v.isNotNull(), F.from_json(v, data_type, {"mode": "PERMISSIVE"}))
    else:
        typed = v.try_cast(data_type)
    failed = v.isNotNull() & typed.isNull()
    return typed, failed


def rescue_json(pairs: list[tuple[str | Column, Column]]) -> Column:
    """Compact JSON object of raw strings for the non-NULL ``(key, value)`` pairs.

    Keys are sorted; the result is NULL when nothing is left to rescue.
    """
    if not pairs:
        return F.lit(None).cast("string")
    entries = F.array(
        *[
            F.struct((F.lit(k) if isinstance(k, str) else k).alias("k"), v.cast("string").alias("v"))
            for k, v in pairs
        ]
    )
    kept = F.array_sort(F.filter(entries, lambda e: e["v"].isNotNull()))
    return F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept)))


def spark_type(name: str) -> T.DataType:
    """Data type from a DDL type name such as ``int`` or ``map<string,string>``."""
    return T._parse_datatype_string(name)

"""JSON records as variants: case-insensitive binding, exact typing and rescue.

Records are parsed once into ``map<string,variant>``; each target field is looked up
ignoring case and converted only when its JSON type fits, so a numeric string never
passes as a number. Type inference uses ``schema_of_variant`` as an aggregate input,
which keeps inference on the JVM and distributed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.jsonparts import json_texts


def read_json_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per JSON record of the given files: ``(file_path, record)``.

    A record starts at each line beginning with ``{`` and may span lines. Files are cut at
    ``\\n{``, small ones many to a task and large ones by many tasks; the brace eaten by the cut
    is put back. A record cut off after its brace is kept. ``paths`` may name folders of files.
    """
    if not paths:
        return spark.createDataFrame([], "file_path string, record string")
    rec = F.col("value").cast("string")
    restored = F.when(rec.startswith("{"), rec).otherwise(F.concat(F.lit("{"), rec))
    cleaned = F.regexp_replace(restored, r"[\r\n]+$", "")
    # File paths are percent-encoded, as Spark's own readers give them.
    return json_texts(spark, paths).select(F.replace("path", F.lit("%"), F.lit("%25")).alias("file_path"), cleaned.alias("record"))


def parse_record(record: Column) -> Column:
    """``map<string,variant>`` of a record's top-level fields; NULL when it is not a JSON object."""
    return F.from_json(record, "map<string,variant>")


def field(fields: Column, name: str) -> Column:
    """Variant value of ``name``, matched ignoring case (first match wins)."""
    lname = name.lower()
    hit = F.map_filter(fields, lambda k, v: F.lower(k) == F.lit(lname))
    return F.try_element_at(F.map_values(hit), F.lit(1))


def field_key(fields: Column, name: str) -> Column:
    """The key as spelled in the record for ``name``, matched ignoring case."""
    lname = name.lower()
    hit = F.map_filter(fields, lambda k, v: F.lower(k) == F.lit(lname))
    return F.try_element_at(F.map_keys(hit), F.lit(1))


def typed(v: Column, data_type: T.DataType) -> tuple[Column, Column, Column]:
    """Return ``(value, failed, raw)`` for a variant converted to ``data_type``.

    Numbers convert only from JSON numbers, strings only from JSON strings (other JSON
    values become their JSON text), booleans only from JSON booleans. ``raw`` is the
    value's text: a string's content, or the JSON text of anything else.
    """
    kind = F.schema_of_variant(v)
    is_null = v.isNull() | (kind == "VOID")
    raw = F.when(is_null, F.lit(None).cast("string")).when(
        kind == "STRING", F.try_variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | kind.startswith("DECIMAL")
    if isinstance(data_type, T.StringType):
        value = raw
    elif isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        value = F.when(numeric, F.try_variant_get(v, "$", data_type.simpleString()))
    elif isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = F.when(numeric, F.try_variant_get(v, "$", data_type.simpleString()))
    elif isinstance(data_type, T.BooleanType):
        value = F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    elif isinstance(data_type, (T.TimestampType, T.DateType)):
        value = F.when(kind == "STRING", F.try_variant_get(v, "$", "string").try_cast(data_type))
    else:
        value = F.try_variant_get(v, "$", data_type.simpleString())
    failed = ~is_null & value.isNull()
    return value, failed, raw


_DECIMAL = re.compile(r"^DECIMAL\(\d+,\s*(\d+)\)$")


def variant_kind_to_type(kind: str) -> str | None:
    """Map a ``schema_of_variant`` string to the type Spark's JSON reader would infer.

    Integers are bigint, any other number double, nested objects structs whose fields
    keep their names. Returns None for JSON null.
    """
    kind = kind.strip()
    if kind == "VOID":
        return None
    if kind in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if kind in ("DOUBLE", "FLOAT"):
        return "double"
    m = _DECIMAL.match(kind)
    if m:
        return "bigint" if m.group(1) == "0" else "double"
    if kind == "STRING":
        return "string"
    if kind == "BOOLEAN":
        return "boolean"
    if kind.startswith("ARRAY<") and kind.endswith(">"):
        inner = variant_kind_to_type(kind[6:-1])
        return f"array<{inner or 'string'}>"
    if kind.startswith("OBJECT<") and kind.endswith(">"):
        parts = _split_top(kind[7:-1])
        fields = []
        for part in parts:
            name, _, sub = part.partition(":")
            t = variant_kind_to_type(sub) or "string"
            fields.append(f"{name.strip()}:{t}")
        return "struct<" + ",".join(fields) + ">"
    return "string"


def _split_top(s: str) -> list[str]:
    out, depth, cur = [], 0, []
    for ch in s:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur and "".join(cur).strip():
        out.append("".join(cur))
    return out


def merge_json_types(types: set[str]) -> str:
    """Merge the inferred types of one field across records."""
    types = {t for t in types if t}
    if not types:
        return "string"
    if len(types) == 1:
        return next(iter(types))
    if types <= {"bigint", "double"}:
        return "double"
    structs = [t for t in types if t.startswith("struct<")]
    if len(structs) == len(types):
        merged: dict[str, set[str]] = {}
        order: list[str] = []
        for t in structs:
            for part in _split_top(t[7:-1]):
                name, _, sub = part.partition(":")
                if name not in merged:
                    merged[name] = set()
                    order.append(name)
                merged[name].add(sub)
        return "struct<" + ",".join(f"{n}:{merge_json_types(merged[n])}" for n in sorted(order)) + ">"
    arrays = [t for t in types if t.startswith("array<")]
    if len(arrays) == len(types):
        return "array<" + merge_json_types({t[6:-1] for t in arrays}) + ">"
    return "string"


def infer_field_types(records: DataFrame, record_col: str = "record") -> list[tuple[str, str]]:
    """Infer ``(field, type)`` pairs from JSON records, fields in lower case.

    Each distinct (field, kind) pair is computed on executors; only that small set
    reaches the driver, where kinds merge (bigint and double to double, clashes to string).
    Fields are returned in order of first appearance by record position where known,
    else by name.
    """
    fields = parse_record(F.col(record_col))
    kinds = (
        records.select(F.explode(fields).alias("k", "v"))
        .select(F.lower("k").alias("k"), F.schema_of_variant("v").alias("kind"))
        .distinct()
        .collect()
    )
    by_field: dict[str, set[str]] = {}
    for row in kinds:
        by_field.setdefault(row["k"], set()).add(variant_kind_to_type(row["kind"]))
    return [(k, merge_json_types(v)) for k, v in sorted(by_field.items())]

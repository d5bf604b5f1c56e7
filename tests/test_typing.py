from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.typing import merge_types, parses_as, rescue_json, value_type


def test_value_types(spark):
    # made-up values for the test, including odd ones
    vals = ["1", "-5", "00123", "3000000000", "12.5", "1e3", "true", "FALSE", "2026-01-01T10:11:12Z",
            "2026/03/04 10:11", "19x7", "1,200,000", "N/A", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(value_type(F.col("v"))).collect()]
    assert got == ["int", "int", "int", "bigint", "double", "double", "boolean", "boolean", "timestamp",
                   "string", "string", "string", "string", None, None]


def test_merge_types():
    assert merge_types({"int", "bigint"}) == "bigint"
    assert merge_types({"int", "double"}) == "double"
    assert merge_types({"int", "string"}) == "string"
    assert merge_types({"boolean", "int"}) == "string"
    assert merge_types(set()) == "string"


def test_exact_cast_and_rescue(spark):
    df = spark.createDataFrame([("00123", "x"), ("five", ""), ("3.0", None), ("", "y")], "a string, b string")
    typed, failed = parses_as(F.col("a"), T.IntegerType())
    out = df.select(typed.alias("a"), rescue_json([("a", F.when(failed, F.col("a"))), ("zip", F.when(F.col("b") != "", F.col("b")))]).alias("r")).collect()
    assert [tuple(r) for r in out] == [(123, '{"zip":"x"}'), (None, '{"a":"five"}'), (None, '{"a":"3.0"}'), (None, '{"zip":"y"}')]


def test_map_hint_from_json_text(spark):
    df = spark.createDataFrame([('{"type":"sensor"}',), ('{"type":"se',), ("",)], "t string")
    typed, failed = parses_as(F.col("t"), T.MapType(T.StringType(), T.StringType()))
    rows = df.select(typed.alias("m"), failed.alias("f")).collect()
    assert rows[0]["m"] == {"type": "sensor"} and not rows[0]["f"]
    assert rows[1]["m"] is None and rows[1]["f"]
    assert rows[2]["m"] is None and not rows[2]["f"]

"""The drift set: files whose headers reorder, add, drop or re-case columns, streamed in each mode.

All rows are made up for the test.
"""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.binding import Binder
from landfall.operators.schema_store import SchemaVersion
from landfall.streaming.ingest import Ingest, IngestConfig

DRIFT = [
    ("base.csv", "id,name\n1,Ash\n"),
    ("reordered.csv", "name,id\nBirch,2\n"),
    ("added.csv", "id,zip,name\n3,00123,Cedar\n"),
    ("missing.csv", "id\n4\n"),
    ("bad_type.csv", "id,name\nfive,Elm\n"),
    ("upper.csv", "ID,Name\n6,Fir\n"),
    ("header_only.csv", "id,name,extra\n"),
    ("quoted.csv", 'id,name\n7,"Gum, ""tree""\nline"\n\n'),
    ("dup.csv", "id,name,id\n8,Hazel,9\n"),
    ("_hidden.csv", "id,name\n99,Hidden\n"),
    ("note.txt", "id,name\n98,Text\n"),
]


def _stage(folder):
    os.makedirs(folder, exist_ok=True)
    t0 = time.time() - 1000
    for i, (name, text) in enumerate(DRIFT):
        p = os.path.join(folder, name)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(p, (t0 + i, t0 + i))


def _ingest(spark, tmp_path, **kw):
    base = str(tmp_path)
    src = f"{base}/landing"
    _stage(src)
    from pyspark.sql import types as T

    cfg = IngestConfig(
        source=src,
        location=f"{base}/table",
        checkpoint=f"{base}/ck",
        schema_location=f"{base}/schema",
        schema=T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]),
        **kw,
    )
    return Ingest(spark, cfg)


def test_rescue_mode_binds_by_name_and_rescues(spark, tmp_path):
    ing = _ingest(spark, tmp_path, evolution="rescue")
    ing.run_available_now()
    rows = {r["name"]: (r["id"], r["_rescued_data"]) for r in ing.read_location().collect()}
    assert rows["Ash"] == (1, None)
    assert rows["Birch"] == (2, None)
    assert rows["Cedar"] == (3, '{"zip":"00123"}')
    assert rows["Elm"] == (None, '{"id":"five"}')
    assert rows["Fir"] == (6, None)
    assert rows['Gum, "tree"\nline'] == (7, None)
    assert (4, None) in [(r["id"], r["name"]) for r in ing.read_location().collect()]
    assert "Hidden" not in rows and "Text" not in rows and "Hazel" not in rows
    ledger = {r["path"]: r["status"] for r in ing.ledger().collect()}
    assert ledger["dup.csv"] == "rejected"
    assert ledger["header_only.csv"] == "loaded"


def test_rerun_adds_nothing(spark, tmp_path):
    ing = _ingest(spark, tmp_path, evolution="none")
    ing.run_available_now()
    n = ing.read_location().count()
    ing.run_available_now()
    assert ing.read_location().count() == n == 7


def test_fail_on_new_columns_names_the_file_and_writes_nothing(spark, tmp_path):
    ing = _ingest(spark, tmp_path, evolution="failOnNewColumns")
    with pytest.raises(StreamingQueryException):
        ing.run_available_now()
    assert ing.last_failure()["path"].endswith("added.csv")
    assert not os.path.exists(f"{tmp_path}/table/_commits") or not [n for n in os.listdir(f"{tmp_path}/table/_commits") if n.endswith(".done")]


def test_add_new_columns_evolves_one_file_at_a_time(spark, tmp_path):
    base = str(tmp_path)
    src = f"{base}/landing"
    os.makedirs(src)
    with open(f"{src}/base.csv", "w") as fh:
        fh.write("id,name\n1,Ash\n")
    os.utime(f"{src}/base.csv", (1000, 1000))
    cfg = IngestConfig(source=src, location=f"{base}/table", checkpoint=f"{base}/ck", schema_location=f"{base}/schema")
    ing = Ingest(spark, cfg)
    assert ing.run_available_now() == 0
    _stage(src)
    assert ing.run_available_now() == 2
    history = ing.store.history().where("version = 2").orderBy("position").select("column_name", "data_type").collect()
    assert [tuple(r) for r in history] == [("id", "string"), ("name", "string"), ("zip", "int"), ("extra", "string"), ("_rescued_data", "string")]
    zips = [r[0] for r in ing.read_location().where(F.col("zip").isNotNull()).select("zip").collect()]
    assert zips == [123]


def test_crash_after_write_before_progress_is_replayed_once(spark, tmp_path):
    fired = set()

    def crash(point):
        if point == "after_commit" and point not in fired:
            fired.add(point)
            raise RuntimeError("made-up crash for the test")

    ing = _ingest(spark, tmp_path, evolution="none", fault=crash)
    with pytest.raises(StreamingQueryException):
        ing.run_available_now()
    ing.run_available_now()
    assert ing.read_location().count() == 7


def test_files_with_different_headers_are_one_read(spark, tmp_path):
    texts = {"a b.csv": "id,n\n1,2\n", "[v1].csv": "N,Id,extra\nx,3,more\n", "c.csv": "ID\n4\n", "d%20.csv": "other,id\n,5,6\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    binder = Binder(spark, rescue_extras=True)
    layouts = binder.headers([f"{tmp_path}/{name}" for name in texts])
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("_rescued", T.StringType())])
    rows = binder.bind_csv_files(layouts, SchemaVersion(0, schema, "_rescued"))
    assert {(r._file.rpartition("/")[2], r.id, r.n, r._rescued) for r in rows.collect()} == {
        ("a b.csv", "1", 2, None), ("[v1].csv", "3", None, '{"N":"x","extra":"more"}'), ("c.csv", "4", None, None), ("d%20.csv", "5", None, None)}
    assert rows._jdf.queryExecution().optimizedPlan().toString().count(" csv") == 1

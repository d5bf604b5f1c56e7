"""Load batches and listings over small folders, with an empty file in each."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.operators.binding import csv_group
from landfall.sources.listing import inventory
from landfall.streaming.ingest import Ingest, IngestConfig, list_files


@pytest.fixture
def ingest(spark, tmp_path):
    os.makedirs(tmp_path / "in/_hidden")

    def make(**settings):
        return Ingest(spark, IngestConfig(source=f"{tmp_path}/in", location=f"{tmp_path}/table", checkpoint=f"{tmp_path}/checkpoint", schema_location=f"{tmp_path}/schema", **settings))

    def put(name, text, time):
        (tmp_path / "in" / name).write_text(text)
        os.utime(tmp_path / "in" / name, (time, time))

    return make, put


def test_batches_run_on_across_triggers(ingest):
    make, put = ingest
    for i in range(5):
        put(f"f{i}.csv", f"a\n{i}\n", 1000 + i)
    put("empty.csv", "", 1001)
    loader = make(max_files_per_trigger=2)
    loader.run_available_now()
    put("f5.csv", "a\n5\n", 1005)
    loader.run_available_now()
    batches = {r.path: r.batch_id for r in loader.progress_log().collect()}
    assert batches == {"f0.csv": 0, "f1.csv": 0, "f2.csv": 1, "f3.csv": 1, "f4.csv": 2, "f5.csv": 3}
    assert {r.path: r.n_rows for r in loader.ledger().collect()} == {**{f"f{i}.csv": 1 for i in range(6)}, "empty.csv": 0}
    assert loader.record_rewrites() == 0
    put("empty.csv", "", 2000)
    assert loader.record_rewrites() == 1


def test_empty_files_count_as_existing(spark, ingest):
    make, put = ingest
    put("old.csv", "a\n1\n", 1000)
    put("empty.csv", "", 1000)
    put("_hidden/x.csv", "a\n1\n", 1000)
    put("other.txt", "a\n1\n", 1000)
    loader = make(include_existing_files=False)
    assert {os.path.basename(r.path) for r in list_files(spark, loader.cfg.source, "*.csv").collect()} == {"old.csv", "empty.csv"}
    loader.run_available_now()
    put("new.csv", "a\n1\n2\n", 1000)
    loader.run_available_now()
    assert [(r.path, r.n_rows) for r in loader.ledger().collect()] == [("new.csv", 2)]


def test_inventory_deals_out_nested_folders(spark, tmp_path):
    expected = {}
    for name in ("top.csv", "only/_a.csv", "only/x=1/b c.csv", "only/x=1/empty.csv", *(f"only/x=2/{i}/deep/er/é{i}.csv" for i in range(9))):
        os.makedirs((tmp_path / name).parent, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else name)
        os.utime(tmp_path / name, ns=(1_700_000_000_123_456_789,) * 2)
        expected[name] = len((tmp_path / name).read_bytes())
    found = inventory(spark, str(tmp_path)).withColumns({"task": F.spark_partition_id(), "at": F.unix_micros("modificationTime")}).collect()
    assert {r.path: r.length for r in found} == expected and len(found) == len(expected)
    assert {r["at"] for r in found} == {1_700_000_000_123_456}
    assert len({r.task for r in found}) > 2
    assert inventory(spark, f"{tmp_path}/none").count() == 0


def test_listing_takes_few_tasks(spark, ingest, tmp_path):
    make, put = ingest
    for i in range(40):
        put(f"f{i}.csv", f"a\n{i}\n", 1000 + i)
    make()
    context = spark.sparkContext
    context.setJobGroup("named files", "read files by name")
    rows = csv_group(spark, [f"{tmp_path}/in/f{i}.csv" for i in range(40)], 1)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("named files") for stage in tracker.getJobInfo(job).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert rows.count() == 40

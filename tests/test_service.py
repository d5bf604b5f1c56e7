"""Jobs that run by themselves: streams on a trigger, feeds with backfills, several sources. All rows are made up for the test."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import types as T

from landfall.streaming.ingest import Ingest, IngestConfig

START = datetime(2026, 3, 1, 23, 59, tzinfo=UTC)


def add(folder, name, text, at=1000):
    os.makedirs(folder, exist_ok=True)
    (folder / name).write_text(text)
    os.utime(folder / name, (at, at))


def make(spark, base, **options):
    return Ingest(spark, IngestConfig(str(base / "in"), str(base / "table"), str(base / "ck"), str(base / "schema"), **options))


@pytest.mark.parametrize("trigger", ["interval", "continuous"])
def test_a_running_stream_restarts_for_new_columns(spark, tmp_path, trigger):
    ingest = make(spark, tmp_path)
    add(tmp_path / "in", "0.csv", "id\n1\n")
    later = [("1.csv", "id,name\n2,b\n"), ("2.csv", "id\n3\n")]

    def done(query):
        loaded = ingest.ledger().count() if ingest.fs.exists(ingest.ledger_location) else 0
        if loaded == 3 - len(later) and later:
            add(tmp_path / "in", *later.pop(0))
        return loaded == 3

    assert ingest.keep_running(done, trigger, "1 second") == 1
    assert sorted((r.id, r.name) for r in ingest.read_location().collect()) == [("1", None), ("2", "b"), ("3", None)]
    assert not spark.streams.active

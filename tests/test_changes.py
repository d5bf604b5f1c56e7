"""The stream of folder changes, and what the loader makes of it."""

import os

from landfall.sources.changes import names_digest
from landfall.streaming.ingest import Ingest, IngestConfig


def _loader(spark, tmp_path, **settings):
    return Ingest(spark, IngestConfig(source=f"{tmp_path}/in", location=f"{tmp_path}/table", checkpoint=f"{tmp_path}/checkpoint", schema_location=f"{tmp_path}/schema", **settings))


def test_digest_follows_names_only(tmp_path):
    os.makedirs(tmp_path / "in/x=1")
    (tmp_path / "in/x=1/a.csv").write_text("a\n")
    before = names_digest(f"{tmp_path}/in")
    (tmp_path / "in/x=1/a.csv").write_text("a\n1\n")
    (tmp_path / "in/.part").write_text("")
    assert names_digest(f"{tmp_path}/in") == before
    (tmp_path / "in/b.csv").write_text("")
    assert names_digest(f"{tmp_path}/in") != before


def test_names_with_brackets_are_listed_once(spark, tmp_path):
    """No reader may be handed each file once more for each name with brackets or braces."""
    os.makedirs(tmp_path / "in")
    for i in range(60):
        (tmp_path / "in" / (f"batch{{a,b}} [v{i}].csv" if i % 2 else f"f{i}.csv")).write_text(f"a\n{i}\n")
    store = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    store.reset()
    loader = _loader(spark, tmp_path)
    loader.run_available_now()
    assert sorted(int(r.a) for r in loader.table_df().collect()) == list(range(60))
    assert store.METRIC_FILES_DISCOVERED().getCount() < 10 * 60


def test_running_stream_takes_each_path_once(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    (tmp_path / "in/a.csv").write_text("a\n1\n")
    loader = _loader(spark, tmp_path)
    query = loader.start("continuous")
    query.processAllAvailable()
    (tmp_path / "in/a.csv").write_text("a\n7\n")
    (tmp_path / "in/b.csv").write_text("a\n2\n")
    query.processAllAvailable()
    loader.stop()
    (tmp_path / "in/c.csv").write_text("a\n3\n")
    loader.run_available_now()
    loader.run_available_now()
    assert sorted(r.a for r in loader.table_df().collect()) == ["1", "2", "3"]
    assert loader.ledger().count() == 3


def test_preview_reads_no_further_than_it_must(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    for i in range(9):
        (tmp_path / f"in/f{i}.csv").write_text(f"a\n{i}\n{i}\n")
        os.utime(tmp_path / f"in/f{i}.csv", (1000 + i, 1000 + i))
    loader = _loader(spark, tmp_path, sample_files=2)
    loader.schema_version()
    asked = []
    headers = loader.binder.headers
    loader.binder.headers = lambda paths: asked.extend(paths) or headers(paths)
    assert {r.a for r in loader.preview(5).collect()} <= {"0", "1", "2", "3"} and len(asked) == 4
    assert len(list(tmp_path.glob("checkpoint-preview-*/commits/[0-9]*"))) == 1
    assert loader.preview(5).count() == 5
    assert loader.preview(100).count() == 18 and not spark.streams.active

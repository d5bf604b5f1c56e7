"""Reading one CSV file by many tasks. All rows are made up for the test."""

import io
import random

import pytest

from landfall.operators import binding
from landfall.sources.csvparts import ends_quoted, records_from
from landfall.streaming.ingest import Ingest, IngestConfig

ODD = 'id,"na\nme",note\r\n1,"a\nb","say ""hi"",\n\n"\n\n2,5" pipe,x\n3,"",\n4,é,"ü\r\n",extra\n5\n,,\n1,"a\nb","say ""hi"",\n\n"\n6, "q,z\n7,"tail\n,"'


def cut(data: bytes, size: int) -> list[bytes]:
    """The records of ``data`` by parts, whose states are chained one by one."""
    found, quoted = [], False
    for start in range(0, len(data), size):
        stop = min(start + size, len(data))
        found += [record for _, record in records_from(io.BytesIO(data), start, stop, quoted)]
        first = 0 if not start else data.find(b"\n", start - 1, stop - 1) + 1
        if first or not start:
            end = data.find(b"\n", stop - 1) + 1 or len(data)
            quoted = ends_quoted(data[first:end], quoted)
    return found


def test_records_are_the_same_at_any_cut():
    data = ODD.encode()
    whole = cut(data, len(data))
    assert b"".join(whole) == data
    assert all(cut(data, size) == whole for size in range(1, len(data)))


def test_random_texts_are_cut_alike():
    rng = random.Random(5)
    for _ in range(300):
        data = "".join(rng.choices('a",\n', [3, 3, 2, 2], k=40)).encode()
        whole = cut(data, len(data))
        assert b"".join(whole) == data
        assert all(cut(data, size) == whole for size in (1, 2, 3, 7, 16)), data


def test_a_stream_loads_large_files_as_it_does_small_ones(spark, tmp_path, monkeypatch):
    tables = []
    for name, large in (("whole", 1 << 30), ("parts", 1)):
        monkeypatch.setattr(binding, "LARGE_FILE", large)
        source = tmp_path / name / "in"
        source.mkdir(parents=True)
        (source / "50%25 + é.csv").write_bytes(ODD.encode())
        (source / "plain.csv").write_text('note,ID\n"x\ny",8\n,9\n')
        places = [str(tmp_path / name / part) for part in ("in", "table", "checkpoint", "schema")]
        ingest = Ingest(spark, IngestConfig(*places, evolution="rescue"))
        ingest.run_available_now()
        ledger = ingest.ledger().select("path", "status", "n_rows")
        tables.append([sorted(map(str, frame.collect())) for frame in (ingest.table_df(), ledger)])
    assert tables[0] == tables[1]
    assert len(tables[0][0]) == 11

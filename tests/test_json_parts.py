"""Reading JSON-lines files, large ones in parts and small ones together. All records are made up for the test."""

import io
import random

from pyspark.sql import functions as F

from landfall.functions.jsonbind import read_json_records
from landfall.functions.paths import path_key
from landfall.sources.jsonparts import json_texts, records_from

ODD = '{"a": 1}\n{"a": "é",\n "b": {"c": 2}}\n{{\n{\n\n{"a": "x\\n{"}\r\n{"cut": \n'


def test_records_are_the_same_at_any_cut():
    rng = random.Random(3)
    for data in [ODD.encode(), *("".join(rng.choices('a{\n', [1, 2, 2], k=30)).encode() for _ in range(200))]:
        for size in range(1, len(data) + 1):
            found = []
            for start in range(0, len(data), size):
                found += records_from(io.BytesIO(data), start, min(start + size, len(data)))
            assert found == data.split(b"\n{"), (data, size)


def test_large_files_are_read_in_parts(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(ODD.encode())
    (tmp_path / "empty.json").write_text("")
    texts = json_texts(spark, [str(tmp_path)], part_bytes=5).collect()
    assert sorted(bytes(r["value"]) for r in texts) == sorted(ODD.encode().split(b"\n{"))


def test_many_small_files_take_few_tasks(spark, tmp_path):
    names = [f"{i} 50%25 [é].json" for i in range(600)]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f'{{"n": {i}}}\n')
    (tmp_path / "_hidden.json").write_text("{}\n")
    for paths in ([str(tmp_path)], [tmp_path.as_uri()], [str(tmp_path / name) for name in names]):
        records = read_json_records(spark, paths)
        found = records.select(path_key(F.col("file_path"), encoded=True).alias("path"), "record").collect()
        assert sorted(map(tuple, found)) == sorted((f"{tmp_path}/{name}", f'{{"n": {i}}}') for i, name in enumerate(names))
        assert records.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism

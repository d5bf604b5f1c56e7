"""Records of JSON-lines files, small files many to a task and large ones in parts.

Spark's text reader lists and opens each file by itself, which takes far longer than reading
where a folder holds a small file for each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from landfall.functions.paths import arrow_filesystem, local_path

PART_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_BATCH_FILES = 10_000
_BOM = b"\xef\xbb\xbf"
#: A record starts at a line that begins with a brace.
START = b"\n{"


def _parts(part_bytes: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                filesystem, inner = arrow_filesystem(path)
                prefix = local_path(path).removesuffix(inner)
                found = [filesystem.get_file_info(inner)]
                if found[0].type == FileType.NotFound:
                    raise FileNotFoundError(path)
                if found[0].type == FileType.Directory:
                    found = [i for i in filesystem.get_file_info(FileSelector(inner)) if i.type == FileType.File and not i.base_name.startswith(("_", "."))]
                for n in range(0, len(found), _BATCH_FILES):
                    rows = [(prefix + i.path, start, min(start + part_bytes, i.size)) for i in found[n : n + _BATCH_FILES] for start in range(0, i.size, part_bytes)]
                    paths, starts, stops = zip(*rows) if rows else ((), (), ())
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["path", "start", "stop"])

    return parts


def records_from(stream, start: int, stop: int) -> list[bytes]:
    """The records that begin in a part, each but a file's first without its brace; the last one may end far behind it."""
    begin = max(start - 1, 0)
    stream.seek(begin)
    data = stream.read(stop - begin)
    if start:
        first = data.find(START)
        if first < 0:
            return []
        data = data[first + len(START) :]
    elif data.startswith(_BOM):
        data = data[len(_BOM) :]
    size = 1 << 16
    while more := stream.read(size):
        seen = max(len(data) - 1, 0)
        data += more
        end = data.find(START, seen)
        if end >= 0:
            data = data[:end]
            break
        size = max(size, len(data))
    return data.split(START)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(paths: list[str], texts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(texts, pa.binary())], ["path", "value"])

    paths, texts, size = [], [], 0
    for parts in batches:
        for part in parts.to_pylist():
            filesystem, inner = arrow_filesystem(part["path"])
            with filesystem.open_input_file(inner) as stream:
                found = records_from(stream, part["start"], part["stop"])
            for text in found:
                paths.append(part["path"])
                texts.append(text)
                size += len(text)
                if size >= _BATCH_BYTES or len(texts) >= _BATCH_FILES:
                    yield batch(paths, texts)
                    paths, texts, size = [], [], 0
    yield batch(paths, texts)


def json_texts(spark: SparkSession, paths: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """``path`` and ``value`` (bytes) of every record of the files, or of those directly in the folders, named by ``paths``.

    A record's ``value`` lacks its brace unless it is a file's first. A task holds one part at a
    time, or one record where that is longer. Files are read anew in each action.
    """
    files = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    parts = files.mapInArrow(_parts(part_bytes), "path string, start bigint, stop bigint")
    return parts.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(_read, "path string, value binary")

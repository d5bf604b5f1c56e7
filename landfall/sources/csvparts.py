"""Records of CSV files, each file read by many tasks.

A line break inside quotes does not end a record, so a task that starts in the middle of a file
cannot tell by itself where the next record begins. Each part of a file is therefore scanned
first, for both cases: whether it ends inside quotes if it starts outside them, and if it starts
inside. Chained from the front of the file, these answers give every part its true start. The
records are then cut out and left to Spark to parse.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.paths import arrow_filesystem

PART_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_BOM = b"\xef\xbb\xbf"

# A quote opens a quoted field only at the field's start; elsewhere it is a character like any other.
_CLOSE = rb'(?:[^"]++|"")*+(?:"[^,\n]*+|\Z)'
_FIELD = rb'(?:"' + _CLOSE + rb"|[^,\n]*+)"
_MORE = rb"(?:," + _FIELD + rb")*+(\n)?"
#: A record with its line break; without one, the group is unset and the record may go on.
RECORD = re.compile(_FIELD + _MORE)
#: The rest of a record from inside a quoted field.
REST = re.compile(_CLOSE + _MORE)


def _lines(stream, start: int, stop: int) -> tuple[int, bytes]:
    """The lines that begin from ``start`` to before ``stop``, whole, and the position of the first."""
    begin = max(start - 1, 0)
    stream.seek(begin)
    data = stream.read(stop - begin)
    if start:
        first = data.find(b"\n", 0, stop - begin - 1) + 1
        if not first:
            return start, b""
        begin, data = begin + first, data[first:]
    pieces = [data]
    while pieces[-1] and not pieces[-1].endswith(b"\n"):
        piece = stream.read(1 << 16)
        pieces.append(piece[: piece.find(b"\n") + 1] or piece)
    data = b"".join(pieces)
    stream.seek(begin + len(data))
    return begin, data


def ends_quoted(data: bytes, quoted: bool) -> bool:
    """Whether whole lines end inside a quoted field, given whether they start inside one."""
    if b'"' not in data:
        return quoted
    last = REST.match(data) if quoted else None
    if last is None or last[1]:
        for record in RECORD.finditer(data, last.end() if last else 0):
            if record.start() < len(data):
                last = record
    return last[1] is None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in batches:
        outside, inside = [], []
        for part in parts.to_pylist():
            data = b""
            # Nothing depends on how a file ends.
            if part["stop"] < part["length"]:
                filesystem, inner = arrow_filesystem(part["path"])
                with filesystem.open_input_file(inner) as stream:
                    data = _lines(stream, part["start"], part["stop"])[1]
            outside.append(ends_quoted(data, False))
            inside.append(ends_quoted(data, True))
        yield pa.RecordBatch.from_arrays([*parts.columns, pa.array(outside, pa.bool_()), pa.array(inside, pa.bool_())], [*parts.schema.names, "outside", "inside"])


def records_from(stream, start: int, stop: int, quoted: bool) -> Iterator[tuple[int, bytes]]:
    """Position and bytes of each record that begins in a part; the last one may end far behind it."""
    begin, data = _lines(stream, start, stop)
    at = 0
    if quoted:
        rest = REST.match(data)
        if not rest[1]:
            return
        at = rest.end()
    elif not start and data.startswith(_BOM):
        at = len(_BOM)
    for record in RECORD.finditer(data, at):
        if record[1]:
            yield begin + record.start(), record[0]
        elif record.start() < len(data):
            position, text, size = begin + record.start(), record[0], 1 << 20
            while more := stream.read(size):
                text += more
                size = len(text)
                whole = RECORD.match(text)
                if whole[1]:
                    text = whole[0]
                    break
            yield position, text
            return


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(path: str, positions: list[int], texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path] * len(texts), pa.string()), pa.array(positions, pa.int64()), pa.array(texts, pa.string())], ["path", "position", "record"])

    for parts in batches:
        for part in parts.to_pylist():
            positions, texts, size = [], [], 0
            header = part["start"] == 0
            filesystem, inner = arrow_filesystem(part["path"])
            with filesystem.open_input_file(inner) as stream:
                for position, record in records_from(stream, part["start"], part["stop"], part["quoted"]):
                    text = record.removesuffix(b"\n").removesuffix(b"\r")
                    if not text:
                        continue
                    if header:
                        header = False
                        continue
                    positions.append(position)
                    texts.append(text.decode("utf-8", "replace"))
                    size += len(text)
                    if size >= _BATCH_BYTES:
                        yield batch(part["path"], positions, texts)
                        positions, texts, size = [], [], 0
            yield batch(part["path"], positions, texts)


def csv_records(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``path``, ``position`` (in bytes) and ``record`` of every record but the header of each file.

    ``files`` has ``path`` and ``length``. Lines end with ``\\n`` or ``\\r\\n``; blank ones give no
    record. A task holds one part at a time, or one record where that is longer.
    """
    total = files.agg(F.sum(F.ceil(F.col("length") / part_bytes))).first()[0] or 0
    tasks = max(1, min(math.ceil(total), 100_000))
    parts = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(part_bytes).cast("bigint"))).alias("start"))
    parts = parts.withColumn("stop", F.least(F.col("start") + part_bytes, "length")).repartition(tasks)
    scanned = parts.mapInArrow(_scan, "path string, length bigint, start bigint, stop bigint, outside boolean, inside boolean")
    # A part leaves the state as it is, turns it round, or sets it, whatever it was before.
    order = Window.partitionBy("path").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.count_if(F.col("outside") & ~F.col("inside"))
    is_set = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("state"), "turns"))
    known = scanned.withColumn("turns", turns.over(order)).select("path", "start", "stop", turns.over(before).alias("turned"), F.last(is_set, ignorenulls=True).over(before).alias("set"))
    odd = (F.col("turned") - F.coalesce("set.turns", F.lit(0))) % 2 == 1
    states = known.select("path", "start", "stop", (F.coalesce("set.state", F.lit(False)) != odd).alias("quoted"))
    return states.repartition(tasks).mapInArrow(_cut, "path string, position bigint, record string")


def csv_fields(files: DataFrame, count: int, options: dict, part_bytes: int = PART_BYTES) -> DataFrame:
    """``path``, ``position`` and the first ``count`` fields of each record, as strings ``_c0``, ``_c1`` and so on.

    ``options`` are those of Spark's CSV reader.
    """
    schema = ", ".join(f"_c{i} string" for i in range(count))
    options = {name: str(value) for name, value in options.items() if name != "header"}
    return csv_records(files, part_bytes).select("path", "position", F.from_csv("record", schema, options).alias("fields")).select("path", "position", "fields.*")

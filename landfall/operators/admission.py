"""Admission control: how many files and bytes one micro-batch may take, and the inference sample.

Files are admitted oldest first by modification time, ties by path. A batch takes the
next files while it holds at most ``max_files`` files and ``max_bytes`` bytes, and always
at least one file, so a file larger than the byte cap goes through alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SAMPLE_FILES = 1000
DEFAULT_SAMPLE_BYTES = 50 * (1 << 30)


def parse_bytes(size: str | int | None) -> int | None:
    """``"3 GB"``, ``"3g"``, ``"512 MB"`` or an integer to a byte count (powers of 1024)."""
    if size is None or isinstance(size, int):
        return size
    s = size.strip().lower().replace(" ", "")
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}
    for suffix in sorted(units, key=len, reverse=True):
        if s.endswith(suffix) and s[: -len(suffix)].replace(".", "", 1).isdigit():
            return int(float(s[: -len(suffix)]) * units[suffix])
    return int(s)


def plan_chunks(files: list[dict], max_files: int | None, max_bytes: int | None) -> list[list[dict]]:
    """Split an ordered file list into chunks under both caps (each chunk non-empty).

    ``files`` is one micro-batch's admitted files, already bounded by the file cap, so
    this runs on the driver over metadata only.
    """
    chunks: list[list[dict]] = []
    cur: list[dict] = []
    cur_bytes = 0
    for f in files:
        size = int(f.get("length") or 0)
        over_files = max_files is not None and len(cur) + 1 > max_files
        over_bytes = max_bytes is not None and cur_bytes + size > max_bytes
        if cur and (over_files or over_bytes):
            chunks.append(cur)
            cur, cur_bytes = [], 0
        cur.append(f)
        cur_bytes += size
    if cur:
        chunks.append(cur)
    return chunks


def inference_sample(files: DataFrame, max_files: int = DEFAULT_SAMPLE_FILES, max_bytes: int = DEFAULT_SAMPLE_BYTES) -> DataFrame:
    """Choose the schema-inference sample: newest first, ties by path, within both limits.

    ``files`` has ``path``, ``length`` and ``modificationTime``. A top-k keeps at most
    ``max_files`` candidates per task before the single ordered window, so the window
    never sees more than ``max_files`` rows. Returns ``rank``, ``path``, ``length``,
    ``modificationTime`` and ``cum_bytes``.
    """
    top = files.orderBy(F.col("modificationTime").desc(), F.col("path").asc()).limit(max_files)
    w = Window.orderBy(F.col("modificationTime").desc(), F.col("path").asc())
    ranked = top.select(
        "*",
        F.row_number().over(w).cast("int").alias("rank"),
        F.sum("length").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cum_bytes"),
    )
    return ranked.where((F.col("rank") == 1) | (F.col("cum_bytes") <= F.lit(max_bytes)))

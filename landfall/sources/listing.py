"""File inventory: every file under a folder, hidden names and empty files included.

Spark's own listing (and so ``binaryFile``) skips names starting with ``_`` or ``.``
and yields no row for empty files. The inventory replaces folders by what they hold, level
by level, and deals them out anew each time, so a few large folders at the top do not
leave the work to a few tasks. It works alike for local and remote roots.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import arrow_filesystem, local_path, relative_to

#: Levels that are dealt out one by one; below them, one task lists all that a folder holds.
LEVELS = 3


def _open_folders(whole: bool):
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            files = entries.filter(entries["length"].is_valid())
            yield pa.RecordBatch.from_arrays(files.columns, files.schema.names)
            for folder in entries.filter(entries["length"].is_null())["path"].to_pylist():
                filesystem, inner = arrow_filesystem(folder)
                root = folder.removesuffix(inner)
                found = filesystem.get_file_info(FileSelector(inner, allow_not_found=True, recursive=whole))
                found = [i for i in found if i.type == FileType.File or i.type == FileType.Directory and not whole]
                # Spark's timestamps have microseconds, file systems may have more.
                times = pa.array([(i.mtime_ns or 0) // 1000 for i in found], pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([pa.array([root + i.path for i in found], pa.string()), pa.array([i.size for i in found], pa.int64()), times], entries.schema.names)

    return list_folders


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``), ``length`` and ``modificationTime`` of every file under ``root``.

    A root that does not exist has none.
    """
    base = local_path(root).rstrip("/")
    schema = "path string, length bigint, modificationTime timestamp"
    folder = [F.lit(base).alias("path"), F.lit(None).cast("bigint").alias("length"), F.lit(None).cast("timestamp").alias("modificationTime")]
    entries = spark.range(1, numPartitions=1).select(*folder)
    for level in range(LEVELS + 1):
        entries = entries.mapInArrow(_open_folders(level == LEVELS), schema)
        if level < LEVELS:
            entries = entries.repartition(spark.sparkContext.defaultParallelism)
    return entries.select(relative_to(F.col("path"), base).alias("path"), "length", "modificationTime")

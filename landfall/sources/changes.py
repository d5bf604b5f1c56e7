"""A stream that tells when files have come into a folder, for loaders that list it themselves.

Spark's own file stream names all files of a trigger to a reader, and where a name holds brackets or
braces it lists all of them once more for each such name. Here a trigger carries no names: its
offset is a digest of the names that the folder holds, taken folder by folder, so the driver
never holds them all.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from landfall.functions.paths import arrow_filesystem


def names_digest(root: str) -> str:
    """A digest of the names of all visible files below ``root``; their contents and times do not count."""
    filesystem, inner = arrow_filesystem(root.rstrip("/"))
    digest = hashlib.sha256()
    folders = [inner]
    while folders:
        found = filesystem.get_file_info(FileSelector(folders.pop(), allow_not_found=True))
        found = sorted((i for i in found if not i.base_name.startswith(".") and (not i.base_name.startswith("_") or "=" in i.base_name)), key=lambda i: i.path)
        folders += [i.path for i in found if i.type == FileType.Directory]
        for info in found:
            if info.type == FileType.File:
                digest.update(info.path.encode("utf-8", "surrogateescape") + b"\n")
    return digest.hexdigest()


class FolderChanges(DataSource):
    """``spark.readStream.format("folder_changes").load(folder)``: a trigger without rows for each change of names."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Changes(self.options["path"])


class _Changes(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"names": ""}

    def latestOffset(self) -> dict:
        return {"names": names_digest(self.folder)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(())


def folder_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of changes in ``folder``, to be used with ``foreachBatch``."""
    # Spark does not hand the session's Python files to the process that runs a stream's source.
    for module in (__name__, arrow_filesystem.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(FolderChanges)
    return spark.readStream.format(FolderChanges.name()).load(folder)

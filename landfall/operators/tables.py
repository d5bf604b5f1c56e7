"""External Parquet tables: replay-safe batch commits, registration, truncation, checked appends.

Commit protocol for one batch (used by every stream sink in the package):

1. If ``<location>/_commits/<key>.done`` exists the batch is already in the table: skip.
2. If the redo manifest ``<key>.json`` exists, finish the renames it lists, then mark done.
3. Otherwise write each output into a fresh hidden attempt folder
   ``<location>/_attempts/<key>-<uuid>/`` with Spark's writer, store the redo manifest
   (every attempt file and its final name, ``<key>-<file name>``), rename, mark done.

Readers skip ``_`` folders, so an abandoned attempt is invisible and is never deleted
by a later run. Once the manifest is stored the batch always completes with exactly
those files, which makes a foreachBatch replay idempotent without a transactional
table format. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import HadoopFS

#: Files of a commit that are renamed at the same time.
RENAMES = 16


@dataclass
class Output:
    """One DataFrame to commit into ``location``, optionally partitioned."""

    df: DataFrame
    location: str
    partition_by: tuple[str, ...] = ()


def _rel_under(path: str, root: str) -> str:
    root = root.rstrip("/") + "/"
    i = path.find(root)
    return path[i + len(root):] if i >= 0 else path.rsplit("/", 1)[-1]


def _norm(p: str) -> str:
    if p.startswith("file:"):
        return "/" + p[5:].lstrip("/")
    return p


class BatchCommitter:
    """Commits batches keyed by a string (stream id and batch id) into one or more locations."""

    def __init__(self, spark: SparkSession, commit_dir: str, fault: Callable[[str], None] | None = None):
        self.spark = spark
        self.fs = HadoopFS(spark)
        self.commit_dir = commit_dir.rstrip("/")
        self.fault = fault or (lambda point: None)

    def is_done(self, key: str) -> bool:
        return self.fs.exists(f"{self.commit_dir}/{key}.done")

    def _finish(self, key: str, moves: list[tuple[str, str]]) -> None:
        def move(step: tuple[str, str]) -> None:
            src, dst = step
            if self.fs.exists(dst):
                return
            self.fs.mkdirs(dst.rsplit("/", 1)[0])
            if not self.fs.rename(src, dst):
                raise OSError(f"batch {key} is not complete: {src} could not be renamed to {dst}")

        if moves:
            move(moves[0])
            self.fault("mid_rename")
        # Outputs become visible one after another, in their order; the files of one, side by side.
        with ThreadPoolExecutor(RENAMES) as pool:
            for _, steps in groupby(moves[1:], key=lambda step: step[0].partition("/_attempts/")[0]):
                list(pool.map(move, steps))
        self.fs.write_text_atomic(f"{self.commit_dir}/{key}.done", "{}")

    def finish_pending(self) -> None:
        """Complete every batch whose manifest is stored, as a replay would."""
        names = set(self.fs.list_names(self.commit_dir))
        for name in sorted(names):
            key = name.removesuffix(".json")
            if name.endswith(".json") and f"{key}.done" not in names:
                self._finish(key, [tuple(m) for m in json.loads(self.fs.read_text(f"{self.commit_dir}/{name}"))["moves"]])

    def commit(self, key: str, outputs: list[Output]) -> bool:
        """Commit ``outputs`` under ``key``; returns False when the batch was already committed."""
        if self.is_done(key):
            return False
        self.fs.mkdirs(self.commit_dir)
        manifest_path = f"{self.commit_dir}/{key}.json"
        if self.fs.exists(manifest_path):
            moves = [tuple(m) for m in json.loads(self.fs.read_text(manifest_path))["moves"]]
            self._finish(key, moves)
            return True
        moves: list[tuple[str, str]] = []
        for out in outputs:
            loc = out.location.rstrip("/")
            attempt = f"{loc}/_attempts/{key}-{uuid.uuid4().hex[:8]}"
            writer = out.df.write.mode("errorifexists")
            if out.partition_by:
                writer = writer.partitionBy(*out.partition_by)
            writer.parquet(attempt)
            for f in self.fs.list_files_recursive(attempt):
                rel = _rel_under(_norm(f), _norm(attempt))
                head, _, name = rel.rpartition("/")
                dst = f"{loc}/{head + '/' if head else ''}{key}-{name}"
                moves.append((_norm(f), dst))
        self.fault("mid_write")
        self.fs.write_text_atomic(manifest_path, json.dumps({"moves": moves}))
        self._finish(key, moves)
        return True


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create an external Parquet table at ``location`` if the name is free; add missing columns otherwise."""
    if not spark.catalog.tableExists(name):
        part = f" PARTITIONED BY ({', '.join('`%s`' % c for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet{part} LOCATION '{location}'")
        return
    add_missing_columns(spark, name, schema)


def replace_types(spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Let ``name`` stand for the files at ``location`` if columns have other types there.

    Spark cannot change a column's type, so a new entry takes the old one's name. Files stay. Between the
    two steps the name is missing for a moment; reading by location works throughout.
    """
    if not spark.catalog.tableExists(name):
        return
    have = {f.name.lower(): f.dataType.simpleString() for f in spark.table(name).schema.fields}
    if all(have.get(f.name.lower(), f.dataType.simpleString()) == f.dataType.simpleString() for f in schema.fields):
        return
    fresh = f"{name}_{uuid.uuid4().hex[:8]}"
    register_table(spark, fresh, location, schema, partition_by)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType) -> list[str]:
    """``ALTER TABLE ADD COLUMNS`` for fields of ``schema`` the table lacks (matched ignoring case)."""
    have = {f.name.lower() for f in spark.table(name).schema.fields}
    new = [f for f in schema.fields if f.name.lower() not in have]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(T.StructType(new))})")
    return [f.name for f in new]


def refresh(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that a table's name points to."""
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return info[-1]["data_type"].rstrip("/")


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Let a table's name stand for the files in another folder, in one step."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def row_count(df: DataFrame) -> DataFrame:
    """Rows of a table as one row ``n_rows``: a partial and a final aggregate, reading no columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def read_table_path(spark: SparkSession, location: str) -> DataFrame:
    """Read a table by its location without a catalog entry; partition folders give columns.

    Schemas of files written before and after a column was added are merged by name.
    """
    return spark.read.option("mergeSchema", True).parquet(location)


class StreamingSinkError(RuntimeError):
    pass


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the table, its name and its columns.

    Managed tables use ``TRUNCATE``. An external table is overwritten with an empty
    frame of its own schema. A table that a stream writes is refused: emptying it would
    break the stream's commit log.
    """
    meta = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    info = {r["col_name"]: r["data_type"] for r in meta if r["col_name"]}
    location = info.get("Location", "")
    if location:
        fs = HadoopFS(spark)
        if fs.exists(location.rstrip("/") + "/_spark_metadata") or fs.exists(location.rstrip("/") + "/_commits/.stream"):
            raise StreamingSinkError(f"{name} is the sink of a stream and cannot be truncated")
    if info.get("Type", "").upper() == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {name}")
        return
    empty = spark.createDataFrame([], spark.table(name).schema)
    empty.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


class AppendRefused(RuntimeError):
    pass


def check_append(target: T.StructType, incoming: T.StructType) -> dict[str, T.DataType]:
    """Decide how ``incoming`` columns convert to ``target``; raise :class:`AppendRefused` if one cannot exactly.

    Same type, NULL-only (void) columns and bigint into double are accepted. Columns
    the target lacks are reported with their own type so the caller can add them.
    """
    by_name = {f.name.lower(): f.dataType for f in target.fields}
    plan: dict[str, T.DataType] = {}
    for f in incoming.fields:
        have = by_name.get(f.name.lower())
        if have is None or isinstance(f.dataType, T.NullType) or have == f.dataType:
            plan[f.name] = have if have is not None else f.dataType
        elif isinstance(have, T.DoubleType) and isinstance(f.dataType, (T.LongType, T.IntegerType)):
            plan[f.name] = have
        else:
            raise AppendRefused(f"column {f.name}: {f.dataType.simpleString()} cannot convert exactly to {have.simpleString()}")
    return plan


def append_checked(df: DataFrame, location: str, target: T.StructType | None) -> None:
    """Append ``df`` at ``location`` after checking it against the table's schema.

    Columns are cast to the target's types where the conversion is exact, so the
    Parquet files never disagree on a column's physical type.
    """
    if target is not None:
        plan = check_append(target, df.schema)
        df = df.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in plan.items()])
    df.write.mode("append").parquet(location)

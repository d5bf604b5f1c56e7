"""Incremental file ingestion: a stream of folder changes feeding a drift-aware loader.

The stream itself carries no data: it triggers when the names in the landing folder have
changed. The loader then lists the folder on executors, applies the name glob, leaves out the
paths that earlier triggers took, and admits the new files in load batches under both caps (``max_files_per_trigger`` and
``max_bytes_per_trigger``, whichever is reached first; empty files take no slot), the
unit of loading and commit. Each trigger runs :meth:`Ingest.process_batch`:

1. collect the names of the trigger's files and fix their load batches, stored so that a
   replay reuses them and later triggers know them;
2. read every file's header (CSV) or key set (JSON) on executors;
3. apply the drift policy to the whole batch before anything is written; a new
   column either joins the schema as the next stored version (``addNewColumns``,
   then the stream stops and is restarted), fails the stream naming the file
   (``failOnNewColumns``), is rescued (``rescue``) or dropped (``none``);
4. read the files of all headers with Spark's CSV reader (or the JSON record reader), bind
   columns by name ignoring case, cast with rescue, add partition values and apply
   the caller's row-wise transform;
5. commit data, ledger and quarantine rows together with the replay-safe protocol of
   :mod:`landfall.operators.tables`, then register new columns and partitions.

Spark commits the micro-batch's progress only after ``process_batch`` returns, so
a crash anywhere before that replays the batch, and the commit keys make the replay
write nothing twice.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import Callable

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import jsonbind
from landfall.functions.csvtext import normalise_names
from landfall.functions.globs import name_matches
from landfall.functions.paths import file_name, is_hidden_name, local_path, partition_value, path_key, relative_to
from landfall.functions.typing import merge_types, spark_type, value_type
from landfall.operators.admission import parse_bytes, plan_chunks
from landfall.operators.binding import Binder
from landfall.operators.schema_store import SchemaStore, SchemaVersion
from landfall.operators.tables import BatchCommitter, Output, point_table, refresh, register_table, replace_types
from landfall.session import HadoopFS
from landfall.sources.changes import folder_changes
from landfall.sources.listing import inventory

RESCUED = "_rescued_data"
MODES = ("addNewColumns", "rescue", "failOnNewColumns", "none")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("schema_version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("detail", T.StringType()),
    ]
)


class SchemaEvolved(RuntimeError):
    """Raised inside a micro-batch after a new schema version was stored."""


class NewColumnsError(RuntimeError):
    """Raised by ``failOnNewColumns`` for a file whose header brings new columns."""


_UNSET = object()


@dataclass
class IngestConfig:
    """Settings of one ingest stream.

    ``source`` is the landing folder and ``path_root`` the folder that reported paths are
    relative to (defaults to ``source``). ``schema`` fixes the schema; without it the
    schema is inferred at first start from the inference sample and stored under
    ``schema_location``. ``evolution`` defaults to ``addNewColumns`` when the schema is
    inferred and ``none`` when it is given. ``rescued_column`` defaults to
    ``_rescued_data`` for inferred schemas and to no column for given ones; naming it
    explicitly also rescues values of unknown columns. Columns that join the schema later have
    the type of their hint, else ``new_column_type``, else what their first file's values show.

    With a ``sink``, loaded rows go there instead of into a table: it is called once for
    each load batch with the rows and the batch's name. The rows also have ``_file`` (the
    path below ``path_root``) and, for CSV, ``_row``, which grows within a file. After a crash
    the same rows may come again under the same name. The ledger is written after the sink
    returns.
    """

    source: str
    location: str
    checkpoint: str
    schema_location: str
    table: str | None = None
    file_format: str = "csv"
    glob: str | None = "*.csv"
    schema: T.StructType | None = None
    infer_types: bool = False
    schema_hints: str | None = None
    new_column_type: str | None = None
    evolution: str | None = None
    rescued_column: object = _UNSET
    partition_columns: tuple[str, ...] = ()
    max_files_per_trigger: int | None = 1000
    max_bytes_per_trigger: str | int | None = None
    include_existing_files: bool = True
    transform: Callable[[DataFrame], DataFrame] | None = None
    sink: Callable[[DataFrame, str], object] | None = None
    path_root: str | None = None
    sample_files: int = 1000
    sample_bytes: int = 50 * (1 << 30)
    quarantine_location: str | None = None
    fault: Callable[[str], None] | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.evolution is None:
            self.evolution = "none" if self.schema is not None else "addNewColumns"
        if self.evolution not in MODES:
            raise ValueError(f"schema evolution mode must be one of {MODES}")
        if self.rescued_column is _UNSET:
            self.rescue_extras = self.evolution == "rescue"
            self.rescued_column = RESCUED if (self.schema is None or self.evolution == "rescue") else None
        else:
            self.rescue_extras = self.rescued_column is not None
        if self.evolution == "rescue" and self.rescued_column is None:
            self.rescued_column = RESCUED
        if self.path_root is None:
            self.path_root = self.source


def list_files(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    """The files under ``source`` that a stream would consider, empty ones included.

    Times are in milliseconds, as the stream reports them.
    """
    path = F.col("path")
    hidden = is_hidden_name(path) | path.rlike(r"(^|/)[_.][^/=]*/")
    return inventory(spark, source).where(name_matches(file_name(path), glob or "*") & ~hidden).select(
        F.concat(F.lit(local_path(source).rstrip("/") + "/"), path).alias("path"),
        "length",
        F.date_trunc("millisecond", "modificationTime").alias("modificationTime"),
    )


class Ingest:
    """One ingest stream with its checkpoint, schema store, ledger and table."""

    def __init__(self, spark: SparkSession, cfg: IngestConfig):
        self.spark = spark
        self.cfg = cfg
        self.fs = HadoopFS(spark)
        self.store = SchemaStore(spark, cfg.schema_location)
        self.state_dir = cfg.checkpoint.rstrip("/") + "/_landfall"
        self.ledger_location = cfg.location.rstrip("/") + "/_ledger"
        self.quarantine_location = cfg.quarantine_location or cfg.location.rstrip("/") + "/_quarantine"
        self.committer = BatchCommitter(spark, cfg.location.rstrip("/") + "/_commits", fault=self._fault)
        self.max_bytes = parse_bytes(cfg.max_bytes_per_trigger)
        self.query = None
        self.binder = Binder(spark, cfg.partition_columns, cfg.rescue_extras, positions=cfg.sink is not None)
        #: Held while files are loaded or the table's data are rewritten, as a table has one writer at a time.
        self.lock = threading.RLock()

    # ----------------------------------------------------------------- helpers
    def _fault(self, point: str) -> None:
        if self.cfg.fault is not None:
            self.cfg.fault(point)

    def _hints(self) -> dict[str, T.DataType]:
        if not self.cfg.schema_hints:
            return {}
        hinted = T._parse_datatype_string(self.cfg.schema_hints)
        return {f.name.lower(): f.dataType for f in hinted.fields}

    def _rel(self, col: Column) -> Column:
        return relative_to(col, self.cfg.path_root)

    # ----------------------------------------------------------------- schema
    def schema_version(self) -> SchemaVersion:
        """The stored schema, initialising version 0 at first start."""
        moved = self._last_move().get("schema")
        sv = self.store.latest()
        if moved and SchemaVersion.from_json(moved).version > sv.version:
            # The data were replaced, and the process ended before it stored their schema.
            sv = self.store.put(SchemaVersion.from_json(moved))
        if sv is not None:
            return sv
        return self.store.put(self._initial_schema())

    def _initial_schema(self) -> SchemaVersion:
        cfg = self.cfg
        rescued = cfg.rescued_column
        if cfg.schema is not None:
            fields = [f for f in cfg.schema.fields if f.name != rescued]
            if rescued:
                fields.append(T.StructField(rescued, T.StringType()))
            return SchemaVersion(0, T.StructType(fields), rescued)
        from landfall.operators.admission import inference_sample

        files = list_files(self.spark, cfg.source, cfg.glob).where("length > 0")
        sample = inference_sample(files, cfg.sample_files, cfg.sample_bytes)
        paths = [r["path"] for r in sample.orderBy(F.col("modificationTime").asc(), "path").select("path").collect()]
        if not paths:
            raise RuntimeError(f"no files to infer a schema from under {cfg.source}")
        if cfg.file_format == "json":
            cols = self._infer_json(paths)
        else:
            cols = self._infer_csv(paths)
        hints = self._hints()
        fields = []
        for name, t in cols:
            if name in cfg.partition_columns:
                continue
            dt = hints.get(name.lower()) or spark_type(t)
            fields.append(T.StructField(name, dt))
        for name in cfg.partition_columns:
            fields.append(T.StructField(name, self._partition_type(name, paths)))
        if rescued:
            fields.append(T.StructField(rescued, T.StringType()))
        return SchemaVersion(0, T.StructType(fields), rescued, source_file=None)

    def _partition_type(self, name: str, paths: list[str]) -> T.DataType:
        hint = self._hints().get(name.lower())
        if hint is not None:
            return hint
        df = self.spark.createDataFrame([(p,) for p in paths], "path string")
        types = {r[0] for r in df.select(value_type(partition_value(F.col("path"), name))).distinct().collect()}
        return spark_type(merge_types(types))

    def _infer_csv(self, paths: list[str]) -> list[tuple[str, str]]:
        """Union of header names of the sample (first file's order, then new names sorted)."""
        headers = self.binder.headers(paths)
        names: list[str] = []
        seen: set[str] = set()
        for p in paths:
            h = headers.get(p)
            if not h:
                continue
            fresh = []
            for raw in h:
                n = raw.strip()
                if n.lower() not in seen:
                    seen.add(n.lower())
                    fresh.append(n)
            names.extend(fresh if not names else sorted(fresh, key=str.lower))
        if not self.cfg.infer_types:
            return [(n, "string") for n in names]
        types = self.binder.value_types(paths, headers, names)
        return [(n, types.get(n.lower(), "string")) for n in names]

    def _infer_json(self, paths: list[str]) -> list[tuple[str, str]]:
        recs = jsonbind.read_json_records(self.spark, paths)
        return jsonbind.infer_field_types(recs)

    # ----------------------------------------------------------------- stream
    def _stream_id(self) -> str:
        meta = self.cfg.checkpoint.rstrip("/") + "/metadata"
        try:
            return json.loads(self.fs.read_text(meta))["id"][:8]
        except Exception:
            return "stream"

    def start(self, trigger: str = "availableNow", interval: str | None = None, query_name: str | None = None):
        """Start the stream. ``trigger`` is ``availableNow``, ``continuous`` (default
        micro-batch trigger) or ``interval`` with ``interval`` such as ``"60 seconds"``."""
        cfg = self.cfg
        self.schema_version()
        self.fs.mkdirs(self.state_dir)
        self._mark_sink(cfg.location)
        if not cfg.include_existing_files:
            self._record_existing()
        writer = folder_changes(self.spark, cfg.source).writeStream.foreachBatch(self.process_batch).option("checkpointLocation", cfg.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if trigger == "availableNow":
            writer = writer.trigger(availableNow=True)
        elif trigger == "interval":
            writer = writer.trigger(processingTime=interval or "60 seconds")
        self.query = writer.start()
        return self.query

    def restarting(self, run: Callable[[], object], max_restarts: int = 50, on_failure: Callable[[Exception], bool] | None = None) -> int:
        """Call ``run``, and again each time it stops because new columns were stored.

        ``on_failure`` may handle other failures (for example remove a file that
        ``failOnNewColumns`` named) and return True to restart. Returns the number of
        restarts. ``max_restarts`` counts those in a row that made no progress in the schema.
        """
        restarts = stuck = 0
        self.schema_version()
        while True:
            before = self.store.versions()
            try:
                run()
                return restarts
            except (StreamingQueryException, SchemaEvolved) as exc:
                restarts += 1
                if self.store.versions() != before:
                    stuck = 0
                    continue
                stuck += 1
                if stuck <= max_restarts and on_failure is not None and on_failure(exc):
                    continue
                raise

    def run_available_now(self, max_restarts: int = 50, on_failure: Callable[[Exception], bool] | None = None) -> int:
        """Drain the backlog; restarts are those of :meth:`restarting`."""
        return self.restarting(lambda: self.start("availableNow").awaitTermination(), max_restarts, on_failure)

    def keep_running(
        self,
        done: Callable[[StreamingQuery], bool],
        trigger: str = "continuous",
        interval: str | None = None,
        on_failure: Callable[[Exception], bool] | None = None,
    ) -> int:
        """Run the stream until ``done``, which is asked about the running query every second.

        New columns stop a stream; here it starts again by itself, as :meth:`restarting` says.
        """

        def run() -> None:
            query = self.start(trigger, interval)
            while not query.awaitTermination(1):
                if done(query):
                    self.stop()

        return self.restarting(run, on_failure=on_failure)

    def stop(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()
        if self.query is not None:
            self.query.awaitTermination()

    # ----------------------------------------------------------- existing files
    def _existing_path(self) -> str:
        return self.state_dir + "/existing"

    def _record_existing(self) -> None:
        """Save the files present at first start, once; later starts reuse the saved list."""
        done = self._existing_path() + "/_SUCCESS"
        if self.fs.exists(done) or self.fs.exists(self.cfg.checkpoint.rstrip("/") + "/offsets"):
            return
        files = list_files(self.spark, self.cfg.source, self.cfg.glob)
        attempt = f"{self.state_dir}/_existing-{uuid.uuid4().hex[:8]}"
        files.select(path_key(F.col("path")).alias("path")).write.parquet(attempt)
        self.fs.rename(attempt, self._existing_path())

    # ----------------------------------------------------------------- batches
    def _assigned_paths(self, names: str) -> DataFrame:
        """The ``path`` of each file that the stored assignments called ``names`` (a glob) hold."""
        stored = self.spark.read.schema("chunks array<array<string>>, empty array<string>").json(f"{self.state_dir}/assign/{names}.json")
        return stored.select(F.explode(F.concat(F.flatten("chunks"), F.coalesce("empty", F.array()))).alias("path"))

    def _batch_files(self, batch_id: int) -> list[dict]:
        """The trigger's files, oldest first, ties by path.

        At first sight these are all files whose paths no earlier trigger took, without those present at
        first start when existing files are excluded; in a replay, those that it took before.
        """
        listed = list_files(self.spark, self.cfg.source, self.cfg.glob)
        tag = f"{batch_id:012d}"
        triggers = [n for n in self.fs.list_names(f"{self.state_dir}/assign") if n[0].isdigit()]
        if f"{tag}.json" in triggers:
            listed = listed.join(self._assigned_paths(tag), "path", "left_semi")
        else:
            if triggers:
                listed = listed.join(self._assigned_paths("[0-9]*"), "path", "left_anti")
            if not self.cfg.include_existing_files and self.fs.exists(self._existing_path() + "/_SUCCESS"):
                listed = listed.join(self.spark.read.parquet(self._existing_path()), "path", "left_anti")
        out = [{"path": r["path"], "length": int(r["length"]), "mtime": r["modificationTime"]} for r in listed.collect()]
        out.sort(key=lambda f: (f["mtime"].timestamp() if f["mtime"] is not None else 0.0, f["path"]))
        return out

    def _assignment(self, tag: str, batch_id: int, files: list[dict]) -> tuple[int, list[list[dict]]]:
        """Load batches of this trigger, stored on first sight and reused on replay."""
        path = f"{self.state_dir}/assign/{tag}.json"
        by_path = {f["path"]: f for f in files}
        if self.fs.exists(path):
            d = json.loads(self.fs.read_text(path))
            chunks = [[by_path[p] for p in c if p in by_path] for c in d["chunks"]]
            return int(d["first_chunk"]), chunks
        first = 0
        prev = f"{self.state_dir}/assign/{batch_id - 1:012d}.json"
        if tag.isdigit() and batch_id > 0 and self.fs.exists(prev):
            d = json.loads(self.fs.read_text(prev))
            first = int(d["first_chunk"]) + len(d["chunks"])
        chunks = plan_chunks([f for f in files if f["length"] > 0], self.cfg.max_files_per_trigger, self.max_bytes)
        self.fs.mkdirs(f"{self.state_dir}/assign")
        self.fs.write_text_atomic(path, json.dumps({"first_chunk": first, "chunks": [[f["path"] for f in c] for c in chunks], "empty": [f["path"] for f in files if f["length"] == 0]}))
        return first, chunks

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files = self._batch_files(batch_id)
        self.load_files(files, f"{batch_id:012d}", batch_id)

    def load_files(self, files: list[dict], tag: str, batch_id: int, detail: str | None = None) -> None:
        """Load ``files`` (``path``, ``length``, ``mtime``) as one trigger identified by ``tag``.

        Used by the listing stream, the notification stream and the backfill; the tag
        keys the stored assignment and the commits, so a replay writes nothing twice.
        """
        with self.lock:
            self._load_files(files, tag, batch_id, detail)

    def _load_files(self, files: list[dict], tag: str, batch_id: int, detail: str | None) -> None:
        first_chunk, chunks = self._assignment(tag, batch_id, files)
        if not files:
            return
        sid = self._stream_id()
        sv = self.schema_version()
        if self.cfg.file_format == "json":
            layouts = self.binder.json_layouts([f["path"] for f in files if f["length"] > 0])
        else:
            layouts = self.binder.headers([f["path"] for f in files if f["length"] > 0])
        status = self._apply_drift(files, layouts, sv)
        sv = self.store.latest()
        loaded_any = False
        empty = [f for f in files if f["length"] == 0]
        if empty:
            chunks = chunks + [empty]
        for i, chunk in enumerate(chunks):
            if not chunk:
                continue
            chunk_id = first_chunk + i if i < len(chunks) - (1 if empty else 0) else None
            key = f"{sid}-t{tag}-c{i:08d}"
            if self.committer.is_done(key):
                continue
            self._load_chunk(key, batch_id, chunk_id, chunk, layouts, status, sv, detail)
            loaded_any = True
        if loaded_any and self.cfg.table and self.cfg.sink is None:
            self._register(sv)
        self._fault("after_commit")

    # ------------------------------------------------------------- data folder
    def data_location(self) -> str:
        """The folder that holds the table's data: ``location``, or where :meth:`replace_data` last put them."""
        return self._last_move().get("location", self.cfg.location.rstrip("/"))

    def _last_move(self) -> dict:
        moves = self.fs.list_names(f"{self.state_dir}/data")
        return json.loads(self.fs.read_text(f"{self.state_dir}/data/{moves[-1]}")) if moves else {}

    def _mark_sink(self, location: str) -> None:
        self.fs.mkdirs(f"{location.rstrip('/')}/_commits")
        self.fs.write_text_atomic(f"{location.rstrip('/')}/_commits/.stream", "{}")

    def _register(self, sv: SchemaVersion) -> None:
        table, parts, location = self.cfg.table, tuple(self.cfg.partition_columns), self.data_location()
        replace_types(self.spark, table, location, self._table_schema(sv), parts)
        register_table(self.spark, table, location, self._table_schema(sv), parts)
        if location != self.cfg.location.rstrip("/"):
            point_table(self.spark, table, location)
        refresh(self.spark, table, partitioned=bool(parts))

    def replace_data(self, change: Callable[[DataFrame], DataFrame], sv: SchemaVersion | None = None, retyped: bool = False) -> str:
        """Write what ``change`` makes of the table's rows to a new folder, which then is the table.

        Readers by name see all old files or all new ones. The stream goes on from its
        checkpoint and appends to the new folder; old files stay where they are. ``sv`` is the
        schema of the new rows if it differs; it is stored first, so that after a crash in
        between the change can be made again. If it gives columns other types (``retyped``), old
        rows do not fit it, so it is stored together with the new folder. Returns the new folder.
        """
        with self.lock:
            self.committer.finish_pending()
            rows = change(self.read_location())
            if sv is not None and not retyped:
                self.store.put(sv)
            self._fault("before_replace")
            target = f"{self.cfg.location.rstrip('/')}_{uuid.uuid4().hex[:12]}"
            writer = rows.write
            if self.cfg.partition_columns:
                writer = writer.partitionBy(*self.cfg.partition_columns)
            writer.parquet(target)
            self._mark_sink(target)
            self.fs.mkdirs(f"{self.state_dir}/data")
            number = len(self.fs.list_names(f"{self.state_dir}/data"))
            move = {"location": target} | ({"schema": sv.to_json()} if retyped else {})
            if not self.fs.write_text_atomic(f"{self.state_dir}/data/{number:08d}.json", json.dumps(move)):
                raise OSError(f"the move of {self.cfg.location} to {target} could not be recorded")
            self._fault("after_replace")
            version = self.schema_version()
            if self.cfg.table:
                self._register(version)
            return target

    # ------------------------------------------------------------------ drift
    def _apply_drift(self, files: list[dict], layouts: dict, sv: SchemaVersion) -> dict[str, str]:
        """Status per file (``loaded`` or ``rejected``); raises on drift the mode does not absorb."""
        known = {f.name.lower() for f in sv.schema.fields}
        status: dict[str, str] = {}
        for f in files:
            names = layouts.get(f["path"])
            if not names:
                status[f["path"]] = "loaded"
                continue
            low = normalise_names(names)
            if len(set(low)) != len(low):
                status[f["path"]] = "rejected"
                continue
            status[f["path"]] = "loaded"
            new = [n.strip() for n, l in zip(names, low) if l not in known]
            if not new:
                continue
            mode = self.cfg.evolution
            if mode == "addNewColumns":
                self._evolve(sv, f["path"], new)
                raise SchemaEvolved(f"{f['path']} adds {new}; stored schema version {sv.version + 1}")
            if mode == "failOnNewColumns":
                self._record_failure(f["path"], new)
                raise NewColumnsError(f"{f['path']} has columns outside the schema: {new}")
        return status

    def _record_failure(self, path: str, new: list[str]) -> None:
        d = f"{self.state_dir}/failures"
        self.fs.mkdirs(d)
        import time
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}.json"
        self.fs.write_text_atomic(f"{d}/{name}", json.dumps({"path": path, "columns": new}))

    def last_failure(self) -> dict | None:
        """The most recent file that failed the stream for new columns, if any."""
        d = f"{self.state_dir}/failures"
        latest = None
        for name in self.fs.list_names(d):
            if name.endswith(".json"):
                latest = latest or []
                latest.append(json.loads(self.fs.read_text(f"{d}/{name}")))
        return latest[-1] if latest else None

    def failures(self) -> list[dict]:
        d = f"{self.state_dir}/failures"
        return [json.loads(self.fs.read_text(f"{d}/{n}")) for n in self.fs.list_names(d) if n.endswith(".json")]

    def _evolve(self, sv: SchemaVersion, path: str, new: list[str]) -> None:
        hints = self._hints()
        if self.cfg.file_format == "json":
            types = dict(jsonbind.infer_field_types(jsonbind.read_json_records(self.spark, [path])))
        else:
            headers = self.binder.headers([path])
            types = self.binder.value_types([path], headers, new)
        added = []
        for n in sorted(new, key=str.lower):
            t = hints.get(n.lower()) or spark_type(self.cfg.new_column_type or types.get(n.lower(), "string"))
            added.append(T.StructField(n.lower() if self.cfg.file_format == "json" else n, t))
        data = [f for f in sv.schema.fields if f.name != sv.rescued_column and f.name not in self.cfg.partition_columns]
        parts = [f for f in sv.schema.fields if f.name in self.cfg.partition_columns]
        tail = [f for f in sv.schema.fields if f.name == sv.rescued_column]
        schema = T.StructType(data + added + parts + tail)
        self.store.put(SchemaVersion(sv.version + 1, schema, sv.rescued_column, path, [f.name for f in added]))
        self._fault("after_schema_store")

    # ------------------------------------------------------------------- load
    def _load_chunk(self, key, batch_id, chunk_id, chunk, layouts, status, sv, detail=None) -> None:
        cfg = self.cfg
        loaded = [f for f in chunk if status.get(f["path"]) == "loaded" and f["length"] > 0]
        bad = None
        if cfg.file_format == "csv":
            data = self.binder.bind_csv_files({f["path"]: layouts.get(f["path"]) for f in loaded}, sv, {f["path"]: f["length"] for f in loaded})
        elif loaded:
            data, bad = self.binder.bind_json([f["path"] for f in loaded], sv)
        else:
            data = self.spark.createDataFrame([], self.binder.bound_schema(sv))
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = {r["_file"]: int(r["n"]) for r in data.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()}
            rows = data if cfg.sink is not None else data.drop("_file")
            if cfg.transform is not None:
                rows = cfg.transform(rows)
            if cfg.sink is not None:
                cfg.sink(rows.withColumn("_file", self._rel(F.col("_file"))), key)
            ledger_rows = []
            for f in chunk:
                st = status.get(f["path"], "loaded")
                n = counts.get(f["path"], 0) if st == "loaded" else 0
                ledger_rows.append(
                    (f["path"], f["length"], f["mtime"], batch_id, chunk_id, sv.version, st, n, detail)
                )
            ledger = self.spark.createDataFrame(ledger_rows, LEDGER_SCHEMA).withColumn(
                "path", relative_to(F.col("path"), cfg.path_root)
            )
            outputs = [] if cfg.sink is not None else [Output(rows, self.data_location(), tuple(cfg.partition_columns))]
            outputs.append(Output(ledger.coalesce(1), self.ledger_location))
            if bad is not None:
                outputs.append(Output(bad.withColumn("path", relative_to(F.col("path"), cfg.path_root)), self.quarantine_location))
            self.committer.commit(key, outputs)
        finally:
            data.unpersist()

    def _table_schema(self, sv: SchemaVersion) -> T.StructType:
        if self.cfg.transform is None:
            return sv.schema
        probe = self.spark.createDataFrame([], sv.schema)
        return self.cfg.transform(probe).schema

    # ---------------------------------------------------------------- preview
    def preview(self, n: int = 1000) -> DataFrame:
        """Up to ``n`` rows of the stream, bound exactly as loading would, without writing a table.

        Runs the stream once over what is there now with a throwaway checkpoint, reads files
        only until ``n`` rows are held, and leaves no stream running. At most ``n`` rows reach the driver.
        """
        cfg = self.cfg
        sv = self.schema_version()
        held: list = []

        def batch(_: DataFrame, batch_id: int) -> None:
            files = list_files(self.spark, cfg.source, cfg.glob).where("length > 0").orderBy("modificationTime", "path")
            for group in batched((r["path"] for r in files.select("path").toLocalIterator()), cfg.sample_files):
                for part in self._bound_parts(list(group), sv):
                    held.extend(part.drop("_file").limit(n - len(held)).collect())
                    if len(held) >= n:
                        return

        q = (
            folder_changes(self.spark, cfg.source)
            .writeStream.foreachBatch(batch)
            .option("checkpointLocation", f"{cfg.checkpoint.rstrip('/')}-preview-{uuid.uuid4().hex[:8]}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.spark.createDataFrame(held, sv.schema)

    def _bound_parts(self, paths: list[str], sv: SchemaVersion) -> Iterator[DataFrame]:
        """The rows of ``paths``, one frame for each layout; files that name a column twice have none."""
        if self.cfg.file_format == "json":
            yield self.binder.bind_json(paths, sv)[0]
            return
        groups: dict[tuple, list[str]] = {}
        for path, header in self.binder.headers(paths).items():
            if header and len(set(normalise_names(header))) == len(header):
                groups.setdefault(tuple(header), []).append(path)
        for header, group in groups.items():
            yield self.binder.bind_csv(group, list(header), sv)

    # --------------------------------------------------------------- rewrites
    def record_rewrites(self) -> int:
        """Add ``ignored_rewrite`` ledger rows for files written over a path already loaded.

        A listing stream never loads a second file at a path it has seen; this compares
        the current listing with the ledger so such versions are at least recorded.
        """
        if not self.fs.exists(self.ledger_location):
            return 0
        listed = list_files(self.spark, self.cfg.source, self.cfg.glob).select(
            relative_to(path_key(F.col("path")), self.cfg.path_root).alias("path"),
            "length",
            F.col("modificationTime").alias("modification_time"),
        )
        ledger = self.ledger()
        known_paths = ledger.where(F.col("status") != "ignored_rewrite").select("path").distinct()
        new = listed.join(known_paths, "path", "left_semi").join(
            ledger.select("path", "modification_time"), ["path", "modification_time"], "left_anti"
        )
        rows = new.select(
            "path",
            "length",
            "modification_time",
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("bigint").alias("chunk_id"),
            F.lit(None).cast("int").alias("schema_version"),
            F.lit("ignored_rewrite").alias("status"),
            F.lit(0).cast("bigint").alias("n_rows"),
            F.lit(None).cast("string").alias("detail"),
        ).persist()
        n = rows.count()
        if n:
            self.committer.commit(f"rewrites-{uuid.uuid4().hex[:12]}", [Output(rows.coalesce(1), self.ledger_location)])
        rows.unpersist()
        return n

    def progress_log(self) -> DataFrame:
        """The loader's progress log as a table: ``(batch_id, path)`` per admitted file.

        Each stored assignment lists a trigger's load batches; batch ids run on across
        triggers. A replay reuses the stored assignment, so no entry repeats.
        """
        raw = self.spark.read.schema("first_chunk bigint, chunks array<array<string>>").json(
            f"{self.state_dir}/assign/[0-9]*.json"
        )
        per_batch = raw.select("first_chunk", F.posexplode("chunks").alias("i", "paths"))
        return per_batch.select(
            (F.col("first_chunk") + F.col("i")).alias("batch_id"),
            F.explode("paths").alias("path"),
        ).select("batch_id", relative_to(F.col("path"), self.cfg.path_root).alias("path"))

    # ---------------------------------------------------------------- readers
    def ledger(self) -> DataFrame:
        """The per-file ledger: one row per file the stream admitted."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_location)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema("path string, record string").parquet(self.quarantine_location)

    def read_location(self) -> DataFrame:
        """The table read by location, with the current stored schema."""
        sv = self.store.latest()
        schema = self._table_schema(sv)
        return self.spark.read.schema(schema).parquet(self.data_location())

    def table_df(self) -> DataFrame:
        if self.cfg.table:
            self.spark.catalog.refreshTable(self.cfg.table)
            return self.spark.table(self.cfg.table)
        return self.read_location()

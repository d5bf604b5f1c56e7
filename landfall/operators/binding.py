"""Binding file columns to a schema by name.

Shared by the ingest stream and the batch readers: CSV files are read together with
Spark's CSV reader as positional strings, then every target column is picked by the name
in the file's own header ignoring case, cast exactly, and failures or
unknown columns are rescued as a compact JSON object. JSON records bind through
variants the same way.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import jsonbind
from landfall.functions.csvtext import HEADER_SCHEMA, normalise_names, read_headers
from landfall.functions.paths import escape_glob, partition_value, path_key
from landfall.functions.typing import merge_types, parses_as, rescue_json, value_type
from landfall.operators.schema_store import SchemaVersion
from landfall.session import limit_listing_tasks
from landfall.sources.csvparts import PART_BYTES, csv_fields


#: How Spark's CSV reader takes the files of a load.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "encoding": "UTF-8"}
#: Files from this size on are read by many tasks; for smaller ones, cutting them up costs more than it saves.
LARGE_FILE = 4 * PART_BYTES


def csv_group(spark: SparkSession, paths: list[str], n_fields: int) -> DataFrame:
    """Records of files with one layout, as strings by position, with ``_file`` and ``_row``.

    One task reads a file from its beginning to its end, so ``_row`` grows within a file.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_fields)])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv([escape_glob(p) for p in paths])
        .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    )


def large_csv_group(spark: SparkSession, lengths: dict[str, int], n_fields: int) -> DataFrame:
    """What :func:`csv_group` gives, with many tasks for each file. ``_row`` is the record's position in bytes."""
    files = spark.createDataFrame(list(lengths.items()), "path string, length bigint")
    rows = csv_fields(files, n_fields, CSV_OPTIONS)
    # Spark gives the names of files percent-encoded.
    return rows.select(*(f"_c{i}" for i in range(n_fields)), F.replace("path", F.lit("%"), F.lit("%25")).alias("_file"), F.col("position").alias("_row"))


def _by_layout(layout: Column, keys: list[Hashable], column: Callable[[Hashable], Column]) -> Column:
    """``column`` of ``keys[n]`` in rows of layout ``n``; NULL where that key is None."""
    layouts: dict[Hashable, list[int]] = {}
    for n, key in enumerate(keys):
        if key is not None:
            layouts.setdefault(key, []).append(n)
    if len(layouts) == 1 and None not in keys:
        return column(keys[0])
    return functools.reduce(lambda other, key: F.when(layout.isin(layouts[key]), column(key)).otherwise(other), layouts, F.lit(None).cast("string"))


class Binder:
    """Reads files and binds them to a stored schema version."""

    def __init__(self, spark: SparkSession, partition_columns=(), rescue_extras: bool = False, positions: bool = False):
        self.spark = spark
        limit_listing_tasks(spark)
        self.positions = positions
        self.partition_columns = tuple(partition_columns)
        self.rescue_extras = rescue_extras

    def headers(self, paths: list[str]) -> dict[str, list[str] | None]:
        df = self.spark.createDataFrame([(p,) for p in paths], "path string")
        n = max(1, min(len(paths), self.spark.sparkContext.defaultParallelism))
        out = df.repartition(n).mapInPandas(read_headers, HEADER_SCHEMA).collect()
        return {r["path"]: (list(r["header"]) if r["header"] is not None else None) for r in out}

    def value_types(self, paths: list[str], headers: dict, names: list[str]) -> dict[str, str]:
        """Infer a type per column from the values of ``paths`` (grouped by header)."""
        groups: dict[tuple, list[str]] = {}
        for p in paths:
            h = headers.get(p)
            if h and len(set(normalise_names(h))) == len(h):
                groups.setdefault(tuple(h), []).append(p)
        wanted = {n.lower() for n in names}
        found: dict[str, set[str]] = {}
        for header, gpaths in groups.items():
            df = csv_group(self.spark, gpaths, len(header))
            exprs = []
            for i, h in enumerate(header):
                if h.strip().lower() in wanted:
                    exprs.append(F.collect_set(value_type(F.col(f"_c{i}"))).alias(h.strip().lower()))
            if not exprs:
                continue
            row = df.agg(*exprs).collect()[0].asDict()
            for k, v in row.items():
                found.setdefault(k, set()).update(v or [])
        return {k: merge_types(v) for k, v in found.items()}

    def json_layouts(self, paths: list[str]) -> dict[str, list[str]]:
        """Top-level keys per JSON file (as spelled, first spelling per lower-case key)."""
        if not paths:
            return {}
        recs = jsonbind.read_json_records(self.spark, paths)
        keys = (
            recs.select(
                path_key(F.col("file_path"), encoded=True).alias("path"),
                F.explode(F.map_keys(jsonbind.parse_record(F.col("record")))).alias("k"),
            )
            .groupBy("path", F.lower("k").alias("lk"))
            .agg(F.min("k").alias("k"))
            .groupBy("path")
            .agg(F.sort_array(F.collect_list("k")).alias("keys"))
            .collect()
        )
        return {r["path"]: list(r["keys"]) for r in keys}

    def bind_csv_files(self, layouts: dict[str, list[str] | None], sv: SchemaVersion, lengths: dict[str, int] | None = None) -> DataFrame:
        """The records of all files in ``layouts``, which gives each file's header; files without one have none.

        Large files are read by many tasks if ``lengths`` tells which they are. All others are one
        read, whatever their headers.
        """
        large = {path: length for path, length in (lengths or {}).items() if length >= LARGE_FILE}
        groups: dict[tuple, list[str]] = {}
        small: dict[tuple, list[str]] = {}
        for path, header in layouts.items():
            if header:
                (groups if path in large else small).setdefault(tuple(header), []).append(path)
        parts = [self.bind_csv(paths, list(header), sv, large_csv_group(self.spark, {p: large[p] for p in paths}, len(header))) for header, paths in groups.items()]
        if len(small) == 1:
            parts += [self.bind_csv(paths, list(header), sv) for header, paths in small.items()]
        elif small:
            layout_of = [(path, n) for n, paths in enumerate(small.values()) for path in paths]
            # An Arrow table keeps its size known, so Spark can send it to the rows instead of shuffling them.
            known = self.spark.createDataFrame(pa.table({"_path": [p for p, _ in layout_of], "_layout": pa.array([n for _, n in layout_of], pa.int32())}))
            records = csv_group(self.spark, [p for p, _ in layout_of], max(map(len, small)))
            records = records.join(known, path_key(F.col("_file"), encoded=True) == F.col("_path"))
            parts.append(self._bind_fields(records, [list(header) for header in small], F.col("_layout"), sv))
        if not parts:
            return self.spark.createDataFrame([], self.bound_schema(sv))
        return functools.reduce(DataFrame.unionByName, parts)

    def bound_schema(self, sv: SchemaVersion) -> T.StructType:
        places = [T.StructField("_file", T.StringType())] + [T.StructField("_row", T.LongType())] * self.positions
        return T.StructType([*sv.schema.fields, *places])

    def bind_csv(self, paths: list[str], header: list[str], sv: SchemaVersion, records: DataFrame | None = None) -> DataFrame:
        df = csv_group(self.spark, paths, len(header)) if records is None else records
        return self._bind_fields(df, [header], F.lit(0), sv)

    def _bind_fields(self, df: DataFrame, headers: list[list[str]], layout: Column, sv: SchemaVersion) -> DataFrame:
        """Bind records by position, where ``layout`` tells which of ``headers`` a record's file has."""
        places = [{h.strip().lower(): i for i, h in enumerate(header)} for header in headers]
        known = {f.name.lower() for f in sv.schema.fields}
        cols, pairs = [], []
        for f in sv.schema.fields:
            if f.name == sv.rescued_column or f.name in self.partition_columns:
                continue
            at = [index.get(f.name.lower()) for index in places]
            if all(i is None for i in at):
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            raw = _by_layout(layout, at, lambda i: F.col(f"_c{i}"))
            value, failed = parses_as(raw, f.dataType)
            cols.append(value.alias(f.name))
            names = [None if i is None else header[i].strip() for header, i in zip(headers, at)]
            pairs.append((_by_layout(layout, names, F.lit), F.when(failed, raw)))
        if self.rescue_extras:
            for i in range(max(map(len, headers))):
                names = [header[i].strip() if i < len(header) and header[i].strip().lower() not in known else None for header in headers]
                if any(name is not None for name in names):
                    name, raw = _by_layout(layout, names, F.lit), F.col(f"_c{i}")
                    pairs.append((name, F.when(name.isNotNull() & (raw != ""), raw)))
        return self.finish_bind(df, cols, pairs, sv)

    def bind_json(self, paths: list[str], sv: SchemaVersion) -> tuple[DataFrame, DataFrame]:
        recs = jsonbind.read_json_records(self.spark, paths).withColumn("_m", jsonbind.parse_record(F.col("record")))
        good = recs.where(F.col("_m").isNotNull()).withColumnRenamed("file_path", "_file")
        bad = recs.where(F.col("_m").isNull()).select(
            path_key(F.col("file_path"), encoded=True).alias("path"), F.col("record")
        )
        known = {f.name.lower() for f in sv.schema.fields}
        m = F.col("_m")
        cols, pairs = [], []
        for f in sv.schema.fields:
            if f.name == sv.rescued_column or f.name in self.partition_columns:
                continue
            v = jsonbind.field(m, f.name)
            value, failed, raw = jsonbind.typed(v, f.dataType)
            cols.append(value.alias(f.name))
            pairs.append((F.coalesce(jsonbind.field_key(m, f.name), F.lit(f.name)), F.when(failed, raw)))
        if self.rescue_extras:
            extras = F.map_filter(m, lambda k, v: ~F.lower(k).isin(*known))
            return self.finish_bind(good, cols, pairs, sv, extras), bad
        return self.finish_bind(good, cols, pairs, sv), bad

    def finish_bind(self, df: DataFrame, cols: list, pairs: list, sv: SchemaVersion, extras: Column | None = None) -> DataFrame:
        file_col = path_key(F.col("_file"), encoded=True)
        for name in self.partition_columns:
            ptype = next(f.dataType for f in sv.schema.fields if f.name == name)
            cols.append(partition_value(file_col, name).try_cast(ptype).alias(name))
        if sv.rescued_column:
            rescued = rescue_json(pairs)
            if extras is not None:
                extra_json = F.to_json(F.transform_values(extras, lambda k, v: F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))))
                rescued = F.coalesce(
                    F.when(F.size(extras) > 0, F.to_json(F.map_concat(
                        F.coalesce(F.from_json(rescued, "map<string,string>"), F.create_map().cast("map<string,string>")),
                        F.from_json(extra_json, "map<string,string>"),
                    ))),
                    rescued,
                )
            cols.append(rescued.alias(sv.rescued_column))
        cols.append(file_col.alias("_file"))
        if self.positions and "_row" in df.columns:
            cols.append(F.col("_row"))
        return df.select(*cols)


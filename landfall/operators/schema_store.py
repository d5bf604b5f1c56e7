"""Versioned schema store.

Each version is one small JSON document, ``v00000000.json``, written atomically next to
the others under ``<schema_location>/_schemas``. A version is never rewritten; a stream
that finds new columns stores the next version and stops, and the restart reads it
back instead of sampling files again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import HadoopFS


@dataclass
class SchemaVersion:
    version: int
    schema: T.StructType
    rescued_column: str | None = None
    source_file: str | None = None
    added: list[str] = field(default_factory=list)

    @property
    def data_columns(self) -> list[T.StructField]:
        return [f for f in self.schema.fields if f.name != self.rescued_column]

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "schema": json.loads(self.schema.json()),
                "columns": [{"name": f.name, "type": f.dataType.simpleString()} for f in self.schema.fields],
                "rescued_column": self.rescued_column,
                "source_file": self.source_file,
                "added": self.added,
            }
        )

    @staticmethod
    def from_json(text: str) -> "SchemaVersion":
        d = json.loads(text)
        return SchemaVersion(
            version=int(d["version"]),
            schema=T.StructType.fromJson(d["schema"]),
            rescued_column=d.get("rescued_column"),
            source_file=d.get("source_file"),
            added=list(d.get("added") or []),
        )


class SchemaStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.dir = location.rstrip("/") + "/_schemas"
        self.fs = HadoopFS(spark)

    def _path(self, version: int) -> str:
        return f"{self.dir}/v{version:08d}.json"

    def versions(self) -> list[int]:
        out = []
        for name in self.fs.list_names(self.dir):
            if name.startswith("v") and name.endswith(".json"):
                out.append(int(name[1:-5]))
        return sorted(out)

    def latest(self) -> SchemaVersion | None:
        vs = self.versions()
        if not vs:
            return None
        return SchemaVersion.from_json(self.fs.read_text(self._path(vs[-1])))

    def get(self, version: int) -> SchemaVersion:
        return SchemaVersion.from_json(self.fs.read_text(self._path(version)))

    def put(self, sv: SchemaVersion) -> SchemaVersion:
        """Store ``sv`` unless that version exists; returns the stored version either way."""
        self.fs.mkdirs(self.dir)
        if not self.fs.write_text_atomic(self._path(sv.version), sv.to_json()):
            return self.get(sv.version)
        return sv

    def history(self) -> DataFrame:
        """The store as a table: one row per version and column."""
        return read_schema_history(self.spark, self.dir)


def read_schema_history(spark: SparkSession, schemas_dir: str) -> DataFrame:
    """Read every stored version as ``(version, position, column_name, data_type)``.

    The version documents are read by Spark's JSON reader and exploded with their
    positions, so the work stays on executors however many versions there are.
    """
    raw = spark.read.option("multiLine", True).json(
        schemas_dir.rstrip("/") + "/v*.json",
        schema="version int, columns array<struct<name:string,type:string>>",
    )
    fields = F.col("columns")
    return raw.select(
        "version", F.posexplode(fields).alias("position", "f")
    ).select(
        "version",
        F.col("position").cast("int").alias("position"),
        F.col("f.name").alias("column_name"),
        F.col("f.type").alias("data_type"),
    )

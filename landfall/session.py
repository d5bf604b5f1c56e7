"""Session helpers: shared scratch space and Hadoop file-system access.

Everything that must survive the loss of an executor (stream checkpoints, schema
stores, attempt directories, scratch tables) lives under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent, as in a local
test session, does :func:`ensure_checkpoint_dir` set one.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; landfall needs a shared folder for its state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or set ``default`` when the session has none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create and return a fresh folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    HadoopFS(spark).mkdirs(path)
    return path


def limit_listing_tasks(spark: SparkSession) -> None:
    """Deal the files that a read names out to a few listing tasks for each core.

    Spark otherwise starts one task for each file, up to 10,000, in every read and every trigger.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(key, min(int(spark.conf.get(key, "10000")), 4 * spark.sparkContext.defaultParallelism))


class HadoopFS:
    """Small driver-side file operations through the session's Hadoop configuration.

    Used only for metadata-sized work: schema versions, commit manifests, renames of
    committed files and existence checks. Data never passes through here.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def modified_at(self, p: str) -> datetime:
        """When the file was last modified, to the millisecond."""
        return datetime.fromtimestamp(self._fs(p).getFileStatus(self._path(p)).getModificationTime() / 1000, UTC)

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def size(self, p: str) -> int:
        """Bytes of all files under ``p``, 0 if it is not there."""
        return int(self._fs(p).getContentSummary(self._path(p)).getLength()) if self.exists(p) else 0

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def list_names(self, p: str) -> list[str]:
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def list_files(self, p: str) -> list[str]:
        """Full paths of the plain files directly inside ``p``."""
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isFile())

    def list_dirs(self, p: str) -> list[str]:
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory())

    def list_files_recursive(self, p: str) -> list[str]:
        """Full paths of all visible files under ``p`` (names starting with ``_`` or ``.`` skipped)."""
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        out = []
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            name = str(st.getPath().getName())
            if name.startswith("_") or name.startswith("."):
                continue
            out.append(str(st.getPath().toString()))
        return sorted(out)

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, p: str, text: str) -> bool:
        """Write ``text`` to ``p`` through a temporary sibling and a rename.

        Returns False, leaving the existing file untouched, when ``p`` already exists.
        """
        if self.exists(p):
            return False
        parent = self._path(p).getParent().toString()
        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        fs = self._fs(p)
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(self._path(tmp), self._path(p)):
            return False
        return True


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable on executors by zipping it and adding it to the session.

    Functions handed to ``mapInPandas`` are pickled by reference to their module, so the
    module must import on every executor. The zip goes to the shared checkpoint folder.
    """
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir)
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(package_dir)
    target_dir = checkpoint_root(spark).replace("file:", "")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"{name}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)

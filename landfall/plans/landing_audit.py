"""Landing-zone audit jobs over a folder of landing tables.

``tables_dir`` holds ``ingest_sources``, ``landing_files``, ``file_records`` and
``file_events`` as Parquet (``<name>.parquet``). Each job reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import reports


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a stream with a seven-day file-age limit would silently skip."""
    return reports.late_files(_t(spark, tables_dir, "landing_files"), 7)


def rewritten_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths written more than once; a listing stream loads only the first version."""
    return reports.rewritten_paths(_t(spark, tables_dir, "landing_files"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CSV header layouts per source and whether each matches the source's first."""
    return reports.header_layouts(
        _t(spark, tables_dir, "ingest_sources"),
        _t(spark, tables_dir, "landing_files"),
        _t(spark, tables_dir, "file_records"),
    )


def notification_path_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct announced paths, merging redeliveries and percent-encoded spellings."""
    return reports.announced_paths(_t(spark, tables_dir, "file_events"))


def notification_orphans(spark: SparkSession, tables_dir: str, source_name: str = "org_feed") -> DataFrame:
    """Notifications that announce files which never existed or were already removed."""
    sources = _t(spark, tables_dir, "ingest_sources")
    sid = sources.where(F.col("source_name") == source_name).first()["source_id"]
    return reports.orphan_notifications(
        _t(spark, tables_dir, "file_events"), _t(spark, tables_dir, "landing_files"), sid
    )


# SQL stating the expected result (DuckDB dialect, tables registered as views under their names).
LATE_FILES_SQL = """
SELECT file_id, source_id, path, modified_at, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(modified_at)) / 86400000000.0) AS INTEGER) AS lag_days
FROM landing_files
WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 7 * 86400000000
"""

REWRITTEN_PATHS_SQL = """
SELECT any_value(source_id) AS source_id, path, count(*) AS n_versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(removed_at IS NOT NULL, arrived_at) AS last_removed
FROM landing_files
GROUP BY path
HAVING count(*) > 1
"""

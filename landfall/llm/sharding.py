"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a hash. A bucket that is over the limit splits
on one more bit, and only that one, until all fit. Only sums by hash prefix are gathered;
documents look up their shard in the directory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.graph import saved

#: The directory is so many bits deeper than equal shards would need.
SPARE_BITS = 6


def _prefix(value, depth):
    return F.when(depth == 0, F.lit("")).otherwise(F.lpad(F.bin(value), depth, "0"))


def shard_documents(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (the hash bits that its documents share), ``shard_bytes`` and ``n_bytes``.

    A shard holds at most ``max_bytes`` of UTF-8 text, unless it is one longer document.
    Rows that repeat have equal hashes; if they are too many for a shard, a hash of the
    row's place continues the bits after a dash. ``docs`` must read in the same order each
    time, as files do. Null texts have no bytes. Columns of ``docs`` with these names give way.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.drop("shard", "shard_bytes").withColumns({"n_bytes": size, "_row": F.monotonically_increasing_id(), "_key": F.xxhash64(id_col, text_col)})
    rows = rows.withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long"), "_space": F.lit("")})
    for again in range(64):
        left = rows.where("shard IS NULL")
        largest = left.groupBy("_space").agg(F.sum("n_bytes").alias("bytes")).agg(F.max("bytes")).first()[0] or 0
        even = max(0, math.ceil(math.log2(max(1, largest / max_bytes))))
        bits = min(62, even + SPARE_BITS)
        slot = F.shiftrightunsigned("_key", 64 - bits)
        slots = saved(left.groupBy("_space", slot.alias("_slot")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs")))
        at_depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
        at_depths = at_depths.withColumn("prefix", F.expr(f"_slot div cast(pow(2, {bits} - depth) as bigint)"))
        buckets = at_depths.groupBy("_space", "depth", "prefix").agg(F.sum("bytes").alias("all_bytes"), F.sum("docs").alias("all_docs"))
        fitting = at_depths.join(buckets.where((F.col("all_bytes") <= max_bytes) | (F.col("all_docs") == 1) | (F.col("depth") == bits)), ["_space", "depth", "prefix"])
        directory = fitting.groupBy("_space", "_slot").agg(F.min_by(F.struct("depth", "prefix", "all_bytes", "all_docs"), "depth").alias("b"))
        fits = (F.col("b.all_bytes") <= max_bytes) | (F.col("b.all_docs") == 1)
        directory = saved(directory.select("_space", "_slot", F.concat("_space", _prefix(F.col("b.prefix"), F.col("b.depth"))).alias("_name"), fits.alias("_fits"), F.col("b.all_bytes").alias("_bytes")))
        rows = rows.withColumn("_slot", slot).join(directory, ["_space", "_slot"], "left")
        rows = rows.withColumns({"shard": F.coalesce("shard", F.when(F.col("_fits"), F.col("_name"))), "shard_bytes": F.coalesce("shard_bytes", F.when(F.col("_fits"), F.col("_bytes")))})
        if directory.where("NOT _fits").isEmpty():
            break
        over = F.col("shard").isNull()
        rows = rows.withColumns({"_space": F.when(over, F.concat("_name", F.lit("-"))).otherwise("."), "_key": F.xxhash64("_row", F.lit(again))}).drop("_slot", "_name", "_fits", "_bytes")
    return rows.select(*(c for c in docs.columns if c not in ("n_bytes", "shard", "shard_bytes")), "n_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its bytes and its shard of at most 32 MB."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs, 32 << 20).drop("text")

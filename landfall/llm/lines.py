"""Removal of lines that many documents share, such as menus, licences and signatures.

Every line is normalised and hashed. Lines found in too many documents go, except from one
document, and what is left is put together again by position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import add_columns
from landfall.llm.graph import join_uneven, stored

BLANK = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANK))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _without(batch: pa.RecordBatch) -> list[pa.Array]:
    counts, dropped, kept = [], [], []
    for text, lost in zip(batch["text"], batch["lost"]):
        lines = (text.as_py() or "").split("\n")
        gone = set(lost.as_py() or ())
        counts.append(len(lines))
        dropped.append(len(gone))
        kept.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Each text without the lines that at least ``min_docs`` documents hold.

    Lines end at line feeds and are compared by :func:`line_key`; keys under ``min_chars``
    code points always stay. The document with the largest id keeps all its copies of a
    line. Returns one row for each input row: the id, ``n_lines`` (before), ``n_dropped`` and
    ``kept_text``. A null or empty text is one empty line. Rows that share an id are one
    document. Rows without an id stay whole and do not count. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    lines = texts.where("id IS NOT NULL").select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    # Two hashes, so that different lines do not meet even among trillions.
    lines = stored(lines.select("id", "text_key", "at", F.xxhash64("key").alias("key"), F.hash("key").alias("key2")))

    held = lines.groupBy("key", "key2").agg(F.count_distinct("id").alias("n_docs"), F.count("*").alias("n"), F.max("id").alias("keeper"))
    shared = stored(held.where(F.col("n_docs") >= min_docs).drop("n_docs"))
    lost = join_uneven(lines, shared, ["key", "key2"]).where("id < keeper").groupBy("id", "text_key").agg(F.collect_set("at").alias("lost"))

    marked = texts.join(lost.hint("shuffle_hash"), ["id", "text_key"], "left")
    cut = add_columns(marked, _without, "n_lines long, n_dropped long, kept_text string")
    return cut.select(F.col("id").alias(id_col), "n_lines", "n_dropped", "kept_text")


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its lines, how many go as shared ones, and a digest of the rest."""
    out = drop_shared_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

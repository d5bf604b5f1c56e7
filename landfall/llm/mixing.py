"""Mixes sources to target weights, cut to each source's exact number of words.

Documents get random keys from a hash. Key ranges cut each source into parts of about equal
size, so a large source is spread over many tasks: the parts' sums give where each part
begins, and a running sum within the part gives where each document begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.graph import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's keys are cut into 2**PART_BITS ranges.
PART_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Adds ``target`` to ``source, given, source_size``: shares of the whole by weight.

    Weights repeat over the sources in code point order, a missing name last. No source
    gets over ``most`` times its size; what it leaves goes to the others by weight. That is
    one common level times the weight, or the limit: the level is the highest of those that
    follow from taking the sources with the lowest limits as full, one after another.
    """
    numbered = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.desc("given"), "source")) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("n") % len(weights)).cast("double")
    limited = numbered.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "n").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(everything) - F.sum("limit").over(fuller))
    levelled = limited.withColumn("level", left / F.sum("weight").over(fuller))
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levelled.withColumn("target", F.greatest(F.lit(0.0), target)).drop("n", "weight", "limit", "level")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes that is as large as ``docs``.

    Returns for each row its id, ``text_key`` (a hash of its text), ``size`` (words between
    white space), ``source_size``, ``target`` (of its source) and ``taken``. Whole epochs
    take every document; the last takes those with the lowest keys, and of the document at
    the cut only its first words, so that a source's sum is its target without the fraction.
    Null and empty texts have size 0; rows without a source are a source of their own.
    Repeated rows count each. The same rows and ``seed`` give the same mix.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(F.col(source_col), F.lit("")).alias("source"), F.col(source_col).isNotNull().alias("given"), size.alias("size"))
    keyed = rows.withColumn("key", F.xxhash64(F.lit(seed), "id", "text_key"))
    keyed = saved(keyed.withColumn("part", F.shiftrightunsigned("key", 64 - PART_BITS)))

    parts = keyed.groupBy("source", "given", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source", "given").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_begin", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    sizes = parts.groupBy("source", "given").agg(F.sum("part_size").alias("source_size"))
    parts = parts.join(source_targets(sizes, weights, most), ["source", "given"]).drop("part_size")

    within = Window.partitionBy("source", "given", "part").orderBy("key", "id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("end", F.sum("size").over(within)).join(parts, ["source", "given", "part"])
    return placed.select(F.col("id").alias(id_col), "text_key", "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    begin = F.col("part_begin") + F.col("end") - F.col("size")
    return (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - begin))).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: left out, kept, or repeated.

    Texts stay whole: the document at a source's cut is taken if at least half of its words
    are. Options, and the treatment of odd rows, are those of :func:`mix_sources`.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    plan = mix_sources(docs, **options).select(F.col(id_col).alias("_id"), "text_key", times.alias("_times"))
    plan = plan.groupBy("_id", "text_key").agg(F.max("_times").alias("_times")).where("_times > 0")
    same = docs[id_col].eqNullSafe(plan["_id"]) & (F.xxhash64(docs[text_col]) == plan["text_key"])
    taken = docs.join(plan.hint("shuffle_hash"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).drop("text_key")

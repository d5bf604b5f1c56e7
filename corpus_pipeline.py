"""From raw documents to shards of training text, in five stages.

Each stage works on all that the one before kept. Stages are written as Parquet, so a lost
executor costs at most the stage that runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.countjoin import link_documents
from landfall.llm.decontaminate import find_benchmark
from landfall.llm.graph import shared_folder
from landfall.llm.mixing import mixed_documents
from landfall.llm.quality import good_documents, score_quality
from landfall.llm.sharding import shard_documents
from landfall.session import new_scratch_dir

SHARD_BYTES = 32 << 20


#: Columns that the stages read.
READ = ("doc_id", "text", "source", "lang")


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], test: str | Column) -> DataFrame:
    """The rows of ``docs`` that pass ``test`` on the columns that ``judge`` adds.

    Columns that no stage reads are packed away meanwhile, as an added one may have the same name.
    """
    packed = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in READ)).alias("_packed")
    judged = judge(docs.select(*(c for c in docs.columns if c in READ), packed)).where(test)
    return judged.select(*(c if c in READ else F.col(f"_packed.`{c}`").alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely good than not; junk and toxic texts go. Null texts are judged as empty ones."""
    labels = good_documents(spark.read.parquet(f"{tables}/labels.parquet"))
    return _passing(docs, lambda rows: score_quality(rows, labels), "quality_score >= 0.5")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id, or any one if none has an id.

    Rows are told apart by id and text together, as ids may be missing or shared.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = link_documents(keyed, id_col="_row").groupBy("_row").agg(F.min("component_id").alias("group"))
    ids = keyed.groupBy("_row").agg(F.min("doc_id").alias("id"))
    first = groups.join(ids, "_row").groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")).select("first._row")
    return keyed.join(first.hint("shuffle_hash"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage. Text around a passage often gives it away, so the rest goes too.

    A passage has ten words or more: shorter items, such as a mere "yes", also stand in texts that never saw the benchmark. Null and empty texts stay.
    """
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _passing(docs, lambda rows: find_benchmark(rows, benchmark, short_items=False), F.size("spans") == 0)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sources in their target shares; documents may go or repeat. Texts without words stay once."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the shard that each belongs to; null texts have no bytes."""
    return shard_documents(docs, SHARD_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each stage's result is in the shared checkpoint folder."""
    shared_folder(spark)
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

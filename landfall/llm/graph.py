"""Saved intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir, new_scratch_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session without one gets one under its warehouse."""
    return ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder: for tables that are read more than once, by column."""
    shared_folder(df.sparkSession)
    folder = new_scratch_dir(df.sparkSession, "table") + "/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: A key that holds more than this share of all rows counts as frequent, so there are at most 1000.
FREQUENT = 0.001


def join_uneven(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each key and the number of its rows in ``n``.

    Frequent keys, which would fill one task of a shuffled join, are broadcast. Save both tables before: they are read three times.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(facts.where(F.col("n") > FREQUENT * total))
    rest = rows.join(frequent, keys, "left_anti").join(facts, keys)
    return rows.join(frequent, keys).unionByName(rest)


def components(edges: DataFrame) -> DataFrame:
    """The connected component of each node in ``edges (a long, b long)``, as ``node, root``.

    ``root`` is the component's smallest node, whose own row is left out. Alternates large
    and small stars (Kiveris et al., 2014): a number of passes that grows with the logarithm
    of the longest path, each over pre-aggregated minima, so no node's neighbours meet in one task.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = saved(edges.distinct())
    done = False
    while not done:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = saved(moved.select("e.*").where("a > b").distinct())
        # Done when every node has one edge to a root, and no root has an edge of its own.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e")).select("e.*")
        ups = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        done = ups.where("up > 1 OR up = 1 AND least = 0").isEmpty()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

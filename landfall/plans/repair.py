"""Undo what append-all reruns do to the silver and gold tables.

Every rerun appends all raw responses again, so after ``k`` runs a response is there up to
``k`` times, each with another load time. The number of equal rows that one run appended is
the number landed by then; what it has more than the run before is what it landed itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.tables import point_table, table_location
from landfall.plans.workflow import with_price_increase
from landfall.session import HadoopFS

LOAD_TIME = "InsertedDatetime"
MARKER = "_repaired_until"
#: Rows that one array of copies makes at most; more copies take several arrays.
BLOCK = 10_000


def first_loads(silver: DataFrame, repaired_until: int | None = None) -> DataFrame:
    """Each landed response once, with its first load time; equal responses stay separate rows.

    Rows up to ``repaired_until`` (microseconds since 1970) have been through this before: they
    stay, and count as landed for the runs after them. Equal rows are counted before they are
    compared, so a response that is there very often is one row here.
    """
    content = [c for c in silver.columns if c != LOAD_TIME]
    counts = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*content).orderBy(LOAD_TIME).rowsBetween(Window.unboundedPreceding, -1)
    done = F.lit(False) if repaired_until is None else F.unix_micros(LOAD_TIME) <= repaired_until
    repaired, by_last_run = F.sum(F.when(done, F.col("_n"))).over(earlier), F.max(F.when(~done, F.col("_n"))).over(earlier)
    landed = F.when(done, F.col("_n")).otherwise(F.col("_n") - F.coalesce(by_last_run, repaired, F.lit(0)))
    counts = counts.withColumn("_n", landed).where("_n > 0")
    blocks = counts.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(BLOCK))))
    copies = F.sequence(F.lit(1), F.least(F.col("_n") - F.col("_from"), F.lit(BLOCK)))
    return blocks.repartition(*content, "_from").withColumn("_copy", F.explode(copies)).select(*silver.columns)


def repair_reruns(spark: SparkSession, silver_table: str, gold_table: str) -> None:
    """Rewrite silver and gold without the copies, under the same names and with the same columns.

    Both are written in full to new folders before either name points there, so a failed
    repair leaves them as they were. Silver's folder also keeps the last load time repaired:
    another repair changes nothing, and one after further reruns removes only their copies.
    Old data stay in place.
    """
    fs = HadoopFS(spark)
    for table in (silver_table, gold_table):
        spark.catalog.refreshTable(table)
    old_silver, old_gold = table_location(spark, silver_table), table_location(spark, gold_table)
    silver, marker = spark.table(silver_table), f"{old_silver}/{MARKER}"
    until = int(fs.read_text(marker)) if fs.exists(marker) else None
    last = silver.agg(F.max(F.unix_micros(LOAD_TIME))).first()[0]
    if last is None or last == until:
        return
    tag = uuid.uuid4().hex[:8]
    new_silver, new_gold = f"{old_silver}_{tag}", f"{old_gold}_{tag}"
    first_loads(silver, until).write.parquet(new_silver)
    if not fs.write_text_atomic(f"{new_silver}/{MARKER}", str(last)):
        raise OSError(f"{new_silver}/{MARKER} could not be written")
    gold = with_price_increase(spark.read.schema(silver.schema).parquet(new_silver))
    gold.select(*spark.table(gold_table).columns).write.parquet(new_gold)
    point_table(spark, silver_table, new_silver)
    try:
        point_table(spark, gold_table, new_gold)
    except Exception:
        point_table(spark, silver_table, old_silver)
        raise

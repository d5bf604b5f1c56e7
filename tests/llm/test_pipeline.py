import corpus_pipeline
from pyspark.sql import functions as F

from landfall.llm.decontaminate import find_benchmark


def test_near_duplicates_go_whatever_their_ids(spark):
    """Made-up texts: two groups of near duplicates and a text of its own."""
    a, b = (" ".join(f"{x}{i}" for i in range(100)) for x in "ab")
    rows = [(None, a), (None, f"{a} more"), (7, b), (7, f"{b} more"), (7, "quite another text that stands alone"), (5, f"{b} again"), (5, f"{b} again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[:2]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(5, "b0"), (7, "qu"), (None, "a0")]


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    """Made-up items and texts."""
    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "yes"), (2, long)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Oh yes, it rains"), (2, f"yes {long} twelve"), (3, "no")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_stages_take_effect(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, tables)
    assert 0 < out.count() and {"shard", "doc_id", "text"} <= set(out.columns)
    assert out.select("doc_id").distinct().count() == out.select("text").distinct().count()
    assert find_benchmark(out, spark.read.parquet(f"{tables}/benchmark.parquet")).where("size(item_ids) > 0").isEmpty()


def test_odd_tables(spark, data_dir):
    """Null texts, an empty table, and columns named like those that the operators add."""
    tables = f"{data_dir}/sf0.001"
    own = {"n_words": F.lit(-1), "spans": F.lit("mine"), "item_ids": F.lit("mine"), "quality_score": F.lit(-2.0), "extra": F.lit("x")}
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns(own)
    docs = docs.withColumns({c: F.when(F.col("doc_id") % 9 > 0, F.col(c)).alias(c) for c in ("text", "source", "lang", "n_chars")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert {(r.n_words, r.spans, r.item_ids, r.quality_score) for r in kept.collect()} == {(-1, "mine", "mine", -2.0)}, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    assert corpus_pipeline.shard(spark, docs, tables).count() == docs.count()

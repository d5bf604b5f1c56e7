import random
from collections import defaultdict

from landfall.llm.sharding import shard_documents


def test_every_shard_fits(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, "é" * rng.randrange(200), "x") for i in range(600)] + [(7, "same " * 10, "x")] * 300
    rows += [(1000, "long " * 900, "x"), (1001, None, "x"), (None, "a", "x"), (None, None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    out = shard_documents(docs, 2000).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in out) == sorted((r[0] or -1, r[1] or "") for r in rows)
    shards = defaultdict(list)
    for r in out:
        assert r.n_bytes == len((r.text or "").encode())
        shards[r.shard].append(r)
    for own in shards.values():
        total = sum(r.n_bytes for r in own)
        assert own[0].shard_bytes == total and (total <= 2000 or len(own) == 1)
    names = [s for s in shards if "-" not in s]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    # A bucket splits only if it must: two that differ in the last bit don't fit together.
    for name in names:
        other = name[:-1] + "10"[int(name[-1])]
        assert other not in shards or sum(shards[x][0].shard_bytes for x in (name, other)) > 2000


def test_small_and_empty(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {(r.shard, r.shard_bytes) for r in shard_documents(docs, 100).collect()} == {("", 2)}
    assert shard_documents(docs.limit(0), 100).count() == 0


def test_splits_only_what_is_too_large(spark):
    docs = spark.createDataFrame([(-1, "x" * 90_000)] + [(i, "ab") for i in range(995)], "doc_id long, text string")
    shards = {(r.shard, r.shard_bytes) for r in shard_documents(docs, 30_000).collect()}
    # Each split leaves at most one bucket that fits, until the long text is alone.
    assert len(shards) <= max(len(name) for name, _ in shards) + 1

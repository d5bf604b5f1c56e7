import numpy as np

from landfall.llm import neighbours
from landfall.llm.neighbours import build_index, search_index

SCHEMA = "vec_id long, embedding array<float>, shard int"


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, size=(4000, 1))).astype(np.float32)
    vectors[1000:1400] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = {}
    for r in search_index(build_index(table), table.where("vec_id % 40 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 4000, 40))
    hits = 0
    for q, found in got.items():
        scores = (vectors[q].astype(float) * vectors.astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(4000), -scores)) if i != q][:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and all(s == scores[i] for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 20 * len(got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 1.0]), (8, [2.0, 1.0]), (9, [2.0, 1.0]), (10, []), (11, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in search_index(build_index(table), table, k=3).orderBy("query_id", "rank").collect()]
    assert got[:3] == [(0, 1, 8, 2.0), (0, 2, 9, 2.0), (0, 3, 11, -1.0)]
    assert {g[0] for g in got} == {0, 8, 9, 11}
    assert search_index(build_index(table.limit(0)), table).count() == 0

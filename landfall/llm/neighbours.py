"""Approximate nearest neighbours by inner product, with a layered graph for each shard.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical navigable
small-world graph (Malkov and Yashunin, 2018), kept as one flat array of neighbours a layer
in a table of one row for each shard. A search runs over every shard, and the results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.graph import saved

SHARD_ROWS = 16384
QUERY_ROWS = 4096
LINKS, LAYER_FACTOR = 16, 16
BEAM = 100
_INDEX = "shard long, dimensions int, vectors array<float>, ids array<long>, first array<int>, layers array<array<int>>"


def link_layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each point, ``2 * LINKS`` a row, -1 where there are fewer.

    Of the nearest points, those that are closer to a chosen one than to the point itself
    come last, so that links lead in different directions. Links also lead back.
    """
    n = len(vectors)
    out = np.full((n, 2 * LINKS), -1, dtype=np.int32)
    take = min(3 * LINKS, n - 1)
    if take < 1:
        return out
    ahead = []
    for a in range(0, n, 1024):
        own = vectors[a : a + 1024]
        rows = np.arange(len(own))[:, None]
        near = own @ vectors.T
        near[rows[:, 0], rows[:, 0] + a] = -np.inf
        best = np.argpartition(-near, take - 1, axis=1)[:, :take]
        order = np.argsort(-near[rows, best], axis=1)
        best = best[rows, order]
        to_point = near[rows, best]
        between = vectors[best] @ vectors[best].transpose(0, 2, 1)
        chosen = np.zeros(best.shape, dtype=bool)
        for r in range(take):
            chosen[:, r] = ~(chosen[:, :r] & (between[:, r, :r] > to_point[:, r : r + 1])).any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        ahead.append(np.stack([best[rows, order], np.arange(a, a + len(own))[:, None].repeat(order.shape[1], 1)], axis=-1))
    pairs = np.concatenate(ahead).reshape(-1, 2)
    to, source = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
    _, once = np.unique(source.astype(np.int64) * n + to, return_index=True)
    once.sort()
    to, source = to[once], source[once]
    order = np.argsort(source, kind="stable")
    to, source = to[order], source[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    fits = place < out.shape[1]
    out[source[fits], place[fits]] = to[fits]
    return out


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query, up to ``width`` points with large inner products, reached from its ``starts``; -1 where none."""
    n_queries = len(queries)
    seen = np.zeros((n_queries, len(links) + 1), dtype=bool)
    points = np.full((n_queries, width), -1, dtype=np.int64)
    points[:, : starts.shape[1]] = starts[:, :width]
    seen[np.arange(n_queries)[:, None], points] = True
    scores = np.where(points >= 0, np.einsum("qd,qpd->qp", queries, vectors[points]), -np.inf)
    fresh = points >= 0
    live = np.arange(n_queries)
    while len(live):
        rows = np.arange(len(live))[:, None]
        waiting = np.where(fresh[live], scores[live], -np.inf)
        pick = np.argpartition(-waiting, min(at_once, width - 1), axis=1)[:, :at_once]
        usable = waiting[rows, pick] > -np.inf
        fresh[live[:, None], pick] = False
        found = np.where(usable[:, :, None], links[points[live[:, None], pick]], -1).reshape(len(live), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = (found >= 0) & ~seen[live[:, None], found]
        seen[live[:, None], found] = True
        score = np.where(new, np.einsum("qd,qpd->qp", queries[live], vectors[found]), -np.inf)
        every = np.concatenate([scores[live], score], axis=1)
        keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
        scores[live] = every[rows, keep]
        points[live] = np.where(scores[live] > -np.inf, np.concatenate([points[live], found], axis=1)[rows, keep], -1)
        fresh[live] = np.concatenate([fresh[live], new], axis=1)[rows, keep]
        live = live[fresh[live].any(axis=1)]
    return points, scores


def _build(table: pa.Table) -> pa.Table:
    """One shard's index. Equal vectors are one point, with their ids in order."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) + np.float32(0)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, one, which = np.unique(vectors.view(f"V{vectors.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
    # A random order: the first points make up the upper layers.
    shuffled = np.random.default_rng(1).permutation(len(one))
    place = np.empty(len(one), dtype=np.int64)
    place[shuffled] = np.arange(len(one))
    distinct = vectors[one[shuffled]]
    by_point = np.argsort(place[which], kind="stable")
    first = np.r_[0, np.cumsum(np.bincount(place[which]))]
    # One more coordinate gives all points the same length, so that near means a large inner product.
    length = (distinct.astype(np.float64) ** 2).sum(axis=1)
    level = np.c_[distinct, np.sqrt(length.max() - length)].astype(np.float32)
    layers, n = [], len(distinct)
    while True:
        layers.append(link_layer(level[:n]).ravel().tolist())
        if n <= 2 * LINKS:
            break
        n = max(1, n // LAYER_FACTOR)
    row = {"shard": table["shard"][0].as_py(), "dimensions": distinct.shape[1], "vectors": distinct.ravel(), "ids": ids[by_point], "first": first.astype(np.int32), "layers": layers}
    types = {"shard": pa.int64(), "dimensions": pa.int32(), "vectors": pa.list_(pa.float32()), "ids": pa.list_(pa.int64()), "first": pa.list_(pa.int32()), "layers": pa.list_(pa.list_(pa.int32()))}
    return pa.table({k: pa.array([row[k]], t) for k, t in types.items()})


def _search(k: int, beam: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if index.num_rows and queries.num_rows:
            flat = lambda name: index[name].combine_chunks().flatten().to_numpy()
            vectors = flat("vectors").reshape(-1, index["dimensions"][0].as_py())
            ids, first = flat("ids"), flat("first")
            layers = [np.array(x.as_py(), dtype=np.int32).reshape(-1, 2 * LINKS) for x in index["layers"][0]]
            asked = queries["id"].to_numpy()
            asking = queries["vector"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
            for a in range(0, len(asked), 512):
                part = asking[a : a + 512]
                points = np.zeros((len(part), 1), dtype=np.int64)
                for links in reversed(layers[1:]):
                    points, scores = beam_search(vectors, links, part, points, 8)
                    points = np.take_along_axis(points, np.argsort(-scores, axis=1), 1)
                points, _ = beam_search(vectors, layers[0], part, points, max(beam, k + 1))
                exact = (part[:, None].astype(np.float64) * vectors[points].astype(np.float64)).sum(axis=2)
                exact[points < 0] = -np.inf
                for q, own, score in zip(asked[a : a + 512], points, exact):
                    best = np.argsort(-score)
                    best = best[score[best] > -np.inf]
                    best = best[score[best] >= score[best[min(k, len(best) - 1)]]]
                    rows = [(-s, i) for p, s in zip(own[best], score[best]) for i in ids[first[p] : min(first[p + 1], first[p] + k + 1)] if i != q]
                    for s, i in sorted(rows)[:k]:
                        found[0].append(q)
                        found[1].append(i)
                        found[2].append(-s)
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "id", "score"])

    return run


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared: with an id, finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """An index table of one row for each shard, for :func:`search_index`.

    Null and zero vectors, those with null or non-finite components, and those whose length
    is not the most frequent one are left out.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = sizes or (0, 0)
    shards = math.ceil(rows / SHARD_ROWS) or 1
    # Rows that share an id, or a vector, still spread.
    dealt = usable.where(F.size("vector") == size).withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("long"))
    return saved(dealt.groupBy("shard").applyInArrow(_build, _INDEX))


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest indexed rows but its own: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; equal ones go by smaller id. Queries
    go to every shard in blocks. A query vector that can't be compared has no rows.
    """
    shards = index.select("shard", "dimensions")
    asked = usable_vectors(queries, id_col, vector_col)
    blocks = math.ceil(asked.count() / QUERY_ROWS) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    count, dimensions = shards.agg(F.max("shard"), F.max("dimensions")).first()
    asked = asked.where(F.size("vector") == (dimensions or 0)).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count or 0).cast("long"))))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = copies.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_search(k, beam), "query_id long, id long, score double")
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", nearest).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    every_twentieth: Column = F.col("vec_id") % 20 == 0
    return search_index(build_index(vectors), vectors.where(every_twentieth))

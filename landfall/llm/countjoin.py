"""Similarity join on word shingles through trees of count vectors.

A document's shingles are hashed into groups, and the number in each group is a coordinate.
Two documents share at most the sum of the smaller coordinates, so an R-tree over the
vectors rules out whole branches; what survives is compared shingle by shingle.

Boxes over many coordinates overlap too much to deal documents out to machines. So routing
comes first: documents that agree on a run of minimum hashes are brought together, and each
tree holds some of these groups. With 80 runs of 6 hashes a pair at the threshold of 0.8 is
brought together with a probability of 1 - 3e-11.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.graph import components, saved
from landfall.llm.words import FOLDED, mix, slices, split

RUNS, RUN_HASHES = 80, 6
GROUPS = 64
LEAF = 16
#: What one tree may hold.
TREE_DOCS, TREE_BYTES = 2000, 24 << 20


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles, as sorted hashes; all words as one if they are fewer than ``size``."""
    for a, b in slices(texts):
        words = split(texts[a:b], FOLDED)
        hashes, whole = words.windows(size)
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - begin >= size:
                yield np.unique(hashes[begin:end][whole[begin:end]])
            elif end > begin:
                total = np.uint64(end - begin)
                for h in words.hashes[begin:end]:
                    total = mix(np.array([total ^ h]))[0]
                yield np.array([total])
            else:
                yield np.zeros(0, dtype=np.uint64)


def _route_keys(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    lowest = np.full(len(flips), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for a in range(0, len(short), 512):
        values = short[a : a + 512] ^ flips
        values *= factors
        np.minimum(lowest, values.min(axis=0), out=lowest)
    key = np.arange(1, RUNS + 1, dtype=np.uint64)
    for part in lowest.reshape(RUNS, RUN_HASHES).T:
        key = mix(key ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return key


def _sketch(size: int):
    """Per document its set's size and key; for the first with a set in each batch, where it is to be routed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        flips = rng.integers(0, 1 << 32, RUNS * RUN_HASHES, dtype=np.uint32)
        factors = rng.integers(0, 1 << 32, RUNS * RUN_HASHES, dtype=np.uint32) | np.uint32(1)
        for batch in batches:
            n, nodes, routes, seen = [], [], [], set()
            for shingles in shingle_sets(batch["text"], size):
                node = int(mix(np.array([shingles.sum() ^ np.uint64(len(shingles))]))[0]) >> 1
                n.append(len(shingles))
                nodes.append(node)
                new = len(shingles) and node not in seen
                seen.add(node)
                routes.append(_route_keys(shingles, flips, factors).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(routes, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "node", "routes"],
            )

    return run


class CountTree:
    """An R-tree, bulk-loaded by halving along the widest coordinate; children of ``i`` are ``2i + 1`` and ``2i + 2``."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        depth = max(0, math.ceil(math.log2(max(1, len(sizes) / LEAF))))
        self.inner = (1 << depth) - 1
        self.most = np.zeros((2 * self.inner + 1, counts.shape[1]), dtype=counts.dtype)
        self.least_size = np.full(2 * self.inner + 1, np.iinfo(np.int64).max)
        self.leaves: list[np.ndarray] = []
        level = [np.arange(len(sizes))]
        at = 0
        for step in range(depth + 1):
            halves = []
            for points in level:
                if len(points):
                    own = counts[points]
                    self.most[at], self.least_size[at] = own.max(axis=0), sizes[points].min()
                    if step < depth:
                        points = points[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
                at += 1
                halves += [points[: len(points) // 2], points[len(points) // 2 :]]
            if step == depth:
                self.leaves = level
            level = halves

    def search(self, counts: np.ndarray, size: int, share: float) -> np.ndarray:
        """Points whose overlap with a set could reach ``share`` of both sizes' sum."""
        nodes = np.array([0])
        while True:
            nodes = nodes[np.minimum(self.most[nodes], counts).sum(axis=1) >= share * (self.least_size[nodes] + size)]
            if not len(nodes) or nodes[0] >= self.inner:
                break
            nodes = np.concatenate([2 * nodes + 1, 2 * nodes + 2])
        if not len(nodes):
            return nodes
        points = np.concatenate([self.leaves[i - self.inner] for i in nodes])
        return points[np.minimum(self.counts[points], counts).sum(axis=1) >= share * (self.sizes[points] + size)]


def joined_sets(sets: list[np.ndarray], known: np.ndarray, asking: np.ndarray, percent: int) -> np.ndarray:
    """Labels of the components that the sets form by similarities of ``percent`` or more.

    ``known`` has a label for sets that are already joined; only sets that are ``asking``
    are compared with the others. Pairs that earlier links join are not compared.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    counts = np.zeros((len(sets), GROUPS), dtype=np.int32)
    for row, s in zip(counts, sets):
        row[:] = np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    tree = CountTree(counts, sizes)
    _, label = np.unique(known, return_inverse=True)
    members = {i: np.flatnonzero(label == i) for i in range(label.max() + 1)} if len(sets) else {}
    share = percent / (100 + percent) - 1e-12
    for i in np.flatnonzero(asking).tolist():
        for j in tree.search(counts[i], int(sizes[i]), share).tolist():
            if label[i] == label[j]:
                continue
            both = np.intersect1d(sets[i], sets[j], assume_unique=True).size
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                small, large = sorted((label[i], label[j]), key=lambda x: len(members[x]))
                label[members[small]] = large
                members[large] = np.concatenate([members[large], members.pop(small)])
    return label


def _link_group(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        label = joined_sets(sets, table["known"].to_numpy(), table["asking"].to_numpy(), percent)
        root = np.full(label.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(root, label, nodes)
        root = root[label]
        return pa.table({"a": nodes[root < nodes], "b": root[root < nodes]})

    return run


def _links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document of a tree with the smallest one of its component there."""
    return texts.groupBy("tree").applyInArrow(_link_group(size, percent), "a long, b long")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of each document: ``n_shingles`` and ``component_id``.

    Words stand between ASCII white space, A-Z in lower case. Documents link when the
    Jaccard similarity of their sets of ``size``-word shingles is ``percent`` or more; a
    component is named by its smallest id. Returns a row for each input row. Texts that are
    null or have no words link with nothing; rows without an id stay alone, with a null
    component. Repeated rows share a component. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketch(size), "id long, text_key long, n_shingles long, node long, routes array<long>"))
    linkable = sketches.where("n_shingles > 0 AND id IS NOT NULL")

    routed = linkable.where("routes IS NOT NULL").select("node", F.explode("routes").alias("route"))
    lowest = F.min("node").over(Window.partitionBy("route"))
    groups = components(routed.select(F.col("node").alias("a"), lowest.alias("b")).where("a > b"))
    groups = saved(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()))

    chosen = linkable.groupBy("node").agg(F.min("text_key").alias("text_key")).join(groups, "node")
    once = texts.where("id IS NOT NULL").join(chosen.hint("shuffle_hash"), "text_key").dropDuplicates(["node"]).select("node", "root", "text")
    sizes = once.groupBy("root").agg(F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("bytes"))
    parts = F.ceil(F.greatest(F.col("docs") / TREE_DOCS, F.col("bytes") / TREE_BYTES))
    members = saved(once.join(sizes.select("root", parts.alias("parts")), "root"))
    total = members.agg(F.count("*"), F.sum(F.octet_length("text")), F.max("parts")).first()
    trees = math.ceil(max(total[0] / TREE_DOCS, (total[1] or 0) / TREE_BYTES)) * 2 + 1

    small = members.where("parts = 1").select("node", "text", F.col("node").alias("known"), F.lit(True).alias("asking"), F.pmod(F.xxhash64("root"), F.lit(trees)).alias("tree"))
    roots = _links(small, size, percent).toDF("node", "root")
    if (total[2] or 0) > 1:
        roots = roots.unionByName(components(_link_large(members.where("parts > 1"), size, percent)))

    named = sketches.join(roots, "node", "left").withColumn("root", F.when(F.expr("n_shingles > 0 AND id IS NOT NULL"), F.coalesce("root", "node")))
    lowest_id = named.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    return named.join(lowest_id, "root", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _link_large(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links in groups that are too large for one tree.

    First, each part is joined on its own, with the group's root in every part, which makes
    most of a group of copies one component. Then, whatever is outside the group's largest
    component is compared with all of the group, part by part.
    """
    parts = F.col("parts").cast("int")
    own_part = F.pmod(F.xxhash64("node", F.lit(1)), parts).cast("int")
    everywhere = F.when(F.expr("node = root"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own_part))
    dealt = members.select("node", "text", F.col("node").alias("known"), F.lit(True).alias("asking"), "root", F.explode(everywhere).alias("part"))
    first = saved(_links(dealt.withColumn("tree", F.struct("root", "part")).drop("root", "part"), size, percent))

    joined = members.join(components(first).withColumnRenamed("root", "known"), "node", "left").withColumn("known", F.coalesce("known", "node"))
    counts = joined.groupBy("root", "known").agg(F.count("*").alias("n"))
    largest = counts.groupBy("root").agg(F.max_by("known", F.struct("n", "known")).alias("largest"), (F.sum("n") - F.max("n")).alias("outside"))
    joined = saved(joined.join(largest, "root").where("outside > 0").withColumns({"asking": F.expr("known != largest"), "own": own_part, "blocks": F.ceil(F.col("outside") / TREE_DOCS).cast("int")}))
    rows = ["node", "text", "known", "root"]
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    all_of_it = joined.select(*rows, F.lit(False).alias("asking"), F.col("own").alias("part"), F.explode(blocks).alias("block"))
    outside = joined.where("asking").withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int"))
    outside = outside.select(*rows, "asking", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "block")
    dealt = all_of_it.unionByName(outside).withColumn("tree", F.struct("root", "part", "block")).drop("root", "part", "block")
    return first.unionByName(_links(dealt, size, percent))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id of its near-duplicate group."""
    return link_documents(spark.read.parquet(f"{tables}/documents.parquet"))

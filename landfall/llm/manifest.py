"""A Merkle manifest of a dataset: one root digest, and for each document a proof that it belongs to it.

Digests travel through the tree in the order of node labels (time-forward processing). The
tree is cut into blocks of 4,096 nodes. Between blocks, Spark's sorting shuffle is the queue
that takes each digest to its parent's block and spills to disk if need be; inside a block, a
heap ordered by label does the same. A sweep from the leaves up gives the root; a reversed
sweep down hands each node the siblings above it, so that every leaf ends with its proof.
"""

from __future__ import annotations

import heapq
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.graph import stored

ARITY = 8
#: Levels of the tree within one block.
LEVELS = 4
BLOCK = ARITY**LEVELS

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """A digest of a record, in which no two different records look alike: each value follows its length, a null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """A digest of all siblings in a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """What each node above ``digests`` receives: its children's digests, by the node's level and place."""
    queue = [(1, place // ARITY, place, value) for place, value in enumerate(digests)]
    received: dict[tuple[int, int], list[str]] = {}
    while queue and queue[0][0] <= levels:
        level, node = queue[0][:2]
        children = received[level, node] = []
        while queue and queue[0][:2] == (level, node):
            children.append(heapq.heappop(queue)[3])
        heapq.heappush(queue, (level + 1, node // ARITY, node, sha256("".join(children).encode()).hexdigest()))
    return received


def sweep_down(received: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each of a block's lowest nodes, given the proof of its top."""
    proofs = {(levels, 0): above}
    for (level, node), children in sorted(received.items(), reverse=True):
        proof = proofs.pop((level, node))
        for at in range(len(children)):
            proofs[level - 1, node * ARITY + at] = [("".join(children[:at]), "".join(children[at + 1 :])), *proof]
    return [proofs[0, place] for place in range(len(proofs))]


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    levels, digests = block["levels"][0].as_py(), block["digest"].to_pylist()
    top = sha256("".join(sweep_up(digests, levels)[levels, 0]).encode()).hexdigest() if levels else digests[0]
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "digest": [top], "size": block["size"][:1]})


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``place`` (from 0, by ``order``) and ``size`` within each ``tree``.

    Rows are sorted over all tasks, whatever the size of a tree; only counts for each tree and task are gathered.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their block, and how many levels it has: all, or in a tree of one block, until one node is left."""
    levels = sum((F.col("size") > ARITY**level).cast("int") for level in range(LEVELS))
    return stored(nodes.withColumns({"block": F.expr(f"place div {BLOCK}"), "levels": levels}))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on up to one node for each tree."""
    tiers = [_blocks(nodes)]
    while True:
        blocks = tiers[-1].select("tree", "block", "place", "digest", "size", "levels").groupBy("tree", "block")
        tops = blocks.applyInArrow(_top, "tree string, place long, digest string, size long")
        tiers.append(_blocks(tops.withColumn("size", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}"))))
        if tiers[-1].where("size > 1").isEmpty():
            return tiers


def _hand_down(kept: list[str]):
    def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = block["levels"][0].as_py()
        steps = [(step["left"], step["right"]) for step in above["proof"][0].as_py()]
        proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels), levels, steps)
        proofs = pa.array([[{"left": left, "right": right} for left, right in proof] for proof in proofs], pa.list_(_STEP))
        tops = pa.array([above["top"][0].as_py()] * len(block), pa.string())
        return pa.table({"tree": block["tree"], "place": block["place"], "proof": proofs, "top": tops} | {c: block[c] for c in kept})

    return hand_down


def _descend(tiers: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """The lowest tier's columns ``kept`` with ``proof`` and ``top``, handed down from ``tops (tree, place, proof, top)``."""
    for number in range(len(tiers) - 2, -1, -1):
        own = [] if number else kept
        schema = T.StructType([*T._parse_datatype_string(f"tree string, place long, proof {PROOF}, top string"), *(tiers[number].schema[c] for c in own)])
        tops = tiers[number].groupBy("tree", "block").cogroup(tops.groupBy("tree", "place")).applyInArrow(_hand_down(own), schema)
        if number:
            tops = stored(tops)
    return tops


def merkle_manifest(docs: DataFrame, values: list[str], tree_col: str, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """A proof for each row of ``docs`` that it belongs to the dataset.

    Leaves digest the columns ``values``. Rows with the same ``tree_col`` make up a tree, in
    the order of ``id_col``; the trees' tops, by name, make up one more. Returns the id,
    ``leaf``, ``subroot`` (its tree's top), ``root``, ``proof`` (for each level the digests left
    and right of the path) and the columns ``keep``. A null name is a tree of its own, before
    the others; rows that share an id, or have none, are ordered by leaf, null ids first.
    Without rows there is no root and nothing is returned.
    """
    named = F.when(F.col(tree_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree_col).cast("string")))
    leaves = docs.select(named.alias("tree"), F.col(id_col).alias("id"), record_digest(*map(F.col, values)).alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    trees = _climb(_placed(stored(leaves), "id", "digest"))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _climb(_placed(tops, "name"))
    none = F.array().cast(PROOF)
    root = whole[-1].select("tree", "place", none.alias("proof"), F.col("digest").alias("top"))
    subroots = _descend(whole, root, ["name", "digest"])
    subroots = stored(subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("top")))
    proofs = _descend(trees, subroots, ["id", "digest", "kept"])
    top = root.first()
    return proofs.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(top and top["top"]).alias("root"), "proof", *(F.col(f"kept.{c}").alias(c) for c in keep)
    )


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its leaf and proof, and whether the root still follows from it after changes to some texts.

    Every third document, by a hash of its id, is checked with its text in lower case, as if someone had changed it.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    docs = docs.withColumn("found", record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), found))
    proofs = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", keep=("found",))
    proofs = proofs.withColumns({"proof_sha256": proof_digest(F.col("proof")), "folded_root": folded(F.col("found"), F.col("proof"))})
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

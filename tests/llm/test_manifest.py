import zlib
from collections import defaultdict
from hashlib import sha256

from landfall.llm import manifest
from landfall.llm.manifest import document_proofs, folded, merkle_manifest
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree, and for each node its steps: digests on the left and on the right."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    paths[i].append(("".join(nodes[run[0] : at]), "".join(nodes[at + 1 : run[-1] + 1])))
        under = [[i for at in run for i in under[at]] for run in runs]
        nodes = [h(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], paths


def by_brute_force(rows):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees[row["lang"]].append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb([leaf(r[f] for f in FIELDS) for r in trees[n]]) for n in names}
    root, upper = climb([tops[n][0] for n in names])
    out = {}
    for name, above in zip(names, upper):
        for row, path in zip(trees[name], tops[name][1]):
            own = leaf(row[f] for f in FIELDS)
            now, text = own, row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and text is not None:
                now = leaf([*(row[f] for f in FIELDS[:4]), "".join(c.lower() if c.isascii() else c for c in text)])
            for left, right in path + above:
                now = h(left, now, right)
            siblings = h(*(left + right for left, right in path + above))
            out[row["doc_id"]] = (row["doc_id"], own, tops[name][0], root, siblings, now, now == root)
    return out


def test_registered_query(spark, data_dir, monkeypatch):
    for levels, size in ((4, "odd"), (1, "odd"), (2, "sf0.001")):
        monkeypatch.setattr(manifest, "LEVELS", levels)
        monkeypatch.setattr(manifest, "BLOCK", 8**levels)
        rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/{size}/documents.parquet").collect()]
        got = document_proofs(spark, f"{data_dir}/{size}")
        assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
        assert {r.doc_id: tuple(r) for r in got.collect()} == by_brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, None, None), (1, "b", None), (2, "é\n", "")]
    docs = spark.createDataFrame(rows, "id long, proof string, tree string")
    got = merkle_manifest(docs, ["id", "proof"], "tree", "id").withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 5 and {r.folded for r in got} == {got[0].root}
    assert {r.subroot for r in got} == {h(leaf((None, "a")), leaf((None, "a"))), h(*sorted((leaf((1, None)), leaf((1, "b"))))), leaf((2, "é\n"))}
    alone = merkle_manifest(docs.where("id = 2"), ["id", "proof"], "tree", "id").first()
    assert (alone.leaf, alone.proof) == (alone.root, []) == (alone.subroot, [])
    assert merkle_manifest(docs.limit(0), ["id", "proof"], "tree", "id").count() == 0

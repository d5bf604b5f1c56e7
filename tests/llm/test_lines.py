import random
from collections import defaultdict
from hashlib import sha256

from landfall.llm import graph
from landfall.llm.lines import drop_shared_lines, shared_lines


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def by_brute_force(rows, min_docs=3, min_chars=20):
    """Expected results for rows of id and text with distinct ids."""
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    pool = ["Subscribe to our weekly newsletter", " subscribe to our weekly NEWSLETTER\r", "short", "", "  ", "É" * 20, "é" * 20, "x" * 19, "x" * 20, " " + "y" * 19, "İ" * 21]
    rows = [(0, None), (1, ""), (2, "\n"), (3, "\n\n a \n"), (4, "x" * 20 + "\n" + "X" * 20)]
    rows += [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(9)))) for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for share in (graph.FREQUENT, 1.0):
        monkeypatch.setattr(graph, "FREQUENT", share)
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_shared_lines(docs).collect()}
        assert got == by_brute_force(rows)


def test_odd_rows(spark):
    line = "All rights reserved, 2026"
    rows = [(None, line, 1), (7, line, 2), (7, line, 2), (7, line + "\nmore", 3), (8, line, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert {r.n_dropped for r in drop_shared_lines(docs).collect()} == {0}
    more = docs.unionByName(spark.createDataFrame([(9, line, None)], docs.schema))
    assert sorted((r.doc_id or -1, r.n_dropped) for r in drop_shared_lines(more).collect()) == [(-1, 0), (7, 1), (7, 1), (7, 1), (8, 1), (9, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_registered_query(spark, data_dir):
    for size in ("sf0.001", "odd"):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/{size}/documents.parquet").collect()]
        expected = {i: (i, a, b, sha256(text.encode()).hexdigest()) for i, (a, b, text) in by_brute_force(rows).items()}
        got = shared_lines(spark, f"{data_dir}/{size}")
        assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
        assert {r.doc_id: tuple(r) for r in got.collect()} == expected

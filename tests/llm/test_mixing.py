import random
import re
from collections import defaultdict

import pytest

from landfall.llm.mixing import mix_sources, mixed_documents


def targets_by_rounds(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what is over a limit is shared again, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full) or 1
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > most * sizes[s]} - full
        if not over:
            return target
        full |= over


def documents():
    rng = random.Random(4)
    rows = [(1, None, "a"), (2, "", "b"), (3, " one ", "é"), (4, "x y", None), (4, "x y", None), (None, "z " * 9, "b")]
    rows += [(i, "w v \n" * rng.randrange(1, 60), rng.choice(["hot"] * 20 + ["a", "B", "c", "Z", "é", None])) for i in range(10, 400)]
    return [(*r, 7) for r in rows]


def test_targets_and_cut(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    target = targets_by_rounds(sizes)
    got = mix_sources(docs).collect()
    assert sorted(r.size for r in got) == sorted(size(r[1]) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    by_target = defaultdict(int)
    source_of = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.target == pytest.approx(target[source_of[r.doc_id]]) and r.source_size == sizes[source_of[r.doc_id]]
        by_target[source_of[r.doc_id]] += r.taken
    assert all(abs(by_target[s] - target[s]) < 1.001 for s in sizes)
    again = mix_sources(docs.repartition(2)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_documents_repeat(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, source string, size int")
    taken = {r.doc_id: r.taken / max(r.size, 1) for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(abs(counts.get(i, 0) - n) <= 0.5 for i, n in taken.items() if i is not None and i > 4)
    assert mix_sources(docs.limit(0)).count() == 0

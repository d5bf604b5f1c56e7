import random
import re

import pytest

from landfall.llm import countjoin
from landfall.llm.countjoin import link_documents
from landfall.llm.graph import components


def by_brute_force(docs):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[a : a + 5]) for a in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def documents():
    """Made-up texts: unrelated ones, chains of ever more edited copies, exact copies, short and odd ones."""
    rng = random.Random(11)
    docs = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "One two three four FIVE", "a " * 30, "a " * 31]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.choice([1, 3, 14])):
            docs.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("limit", [2000, 4])
def test_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(countjoin, "TREE_DOCS", limit)
    docs = documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, root int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(frame).collect()}
    assert got == by_brute_force(docs)


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (8, text), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_documents(docs).collect())
    assert got == [(0, 3, None), (5, 3, 5), (5, 3, 5), (8, 3, 5), (9, 0, 9)]
    assert link_documents(docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100}

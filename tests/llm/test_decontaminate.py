import random
import re

import numpy as np

from landfall.llm import decontaminate
from landfall.llm.decontaminate import find_benchmark
from landfall.llm.fmindex import FMIndex, suffix_array


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, k=10):
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            own = words(t)
            for a in range(max(1, len(own) - k + 1) if own else 0):
                window = own[a : a + k]
                for b in range(len(w) - len(window) + 1):
                    if w[b : b + len(window)] == window:
                        hit |= set(range(b, b + len(window)))
                        found.add(item)
        out[i] = (len(w), hit, sorted(found))
    return out


def test_index_against_plain_search():
    rng = np.random.default_rng(3)
    for top in (2, 3, 900):
        text = np.r_[rng.integers(1, top, 3000), np.tile([1, 1, 1, 2], 40), 0]
        order = suffix_array(text)
        assert [text[i:].tolist() for i in order] == sorted(text[i:].tolist() for i in range(len(text)))
        index = FMIndex(text)
        assert sorted(index.locate(np.arange(len(text))).tolist()) == list(range(len(text)))
        for a in rng.integers(0, 3000, 30):
            phrase = text[a : a + 4]
            low, high = index.search(phrase[None], np.array([4]))
            found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
            assert found == [i for i in range(len(text) - 3) if (text[i : i + 4] == phrase).all()]


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["Ab", "ab", "é", "X9", "the", "of-the", "b"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(10, say(25)), (9, say(3)), (2, say(10)), (3, None), (4, "--"), (5, say(40)), (6, say(12))]
    docs = [(0, None), (1, ""), (2, "... !"), (3, items[0][1]), (4, items[0][1].upper().replace("É", "é"))]
    for i in range(5, 60):
        quotes = [words(rng.choice(items)[1]) for _ in range(rng.randrange(3))]
        docs.append((i, ", ".join([say(rng.randrange(30)), *(" ".join(q[rng.randrange(3) :]) for q in quotes), say(5)])))
    expected = by_brute_force(docs, items)
    assert any(x[1] for x in expected.values()) and not all(x[1] for x in expected.values())
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(3)
    for limit in (decontaminate.PHRASE_BYTES, 200):
        monkeypatch.setattr(decontaminate, "PHRASE_BYTES", limit)
        rows = find_benchmark(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, {w for s in r.spans for w in range(s.begin, s.end)}, r.item_ids) for r in rows} == expected
        assert all(a.end < b.begin for r in rows for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r.item_ids) for r in find_benchmark(docs, none).collect()] == [(3, [], [])]
    assert find_benchmark(docs.limit(0), none).count() == 0

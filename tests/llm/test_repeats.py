import random
import re

from landfall.llm.repeats import remove_repeats


def by_brute_force(rows, k=13):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - k + 1):
            first[tuple(w[a : a + k])] = min(i, first.get(tuple(w[a : a + k]), i))
    out = {}
    for i, w in words:
        gone = {b for a in range(len(w) - k + 1) if first[tuple(w[a : a + k])] < i for b in range(a, a + k)}
        out[i] = (len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "The", "the", "x" * 40, "中文"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (13, 14, 12, 60)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 40), (4, "a " * 40), (5, "a " * 41)]
    for i in range(6, 80):
        words = [f"{rng.choice(vocabulary)}{rng.randrange(30)}" for _ in range(rng.randrange(60))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, rng.choice([" ", "\n ", "  "]).join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == by_brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text, 1), (7, text, 2), (7, text, 2), (7, text + " more", 3), (9, text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    got = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(-1, 0), (7, 0), (7, 0), (7, 0), (9, 20)]
    assert remove_repeats(docs.limit(0)).count() == 0

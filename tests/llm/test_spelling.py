import random
import re
import zlib
from collections import Counter

from landfall.llm import spelling
from landfall.llm.spelling import count_words, group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_brute_force(words, times=5):
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def made_up_words(rng):
    words = {"a" * 300: 5, "a" * 299 + "b": 80, "a" * 301: 2000, "": 3, "x": 50, "anagram": 9, "nagaram": 900, "中文字": 1, "中文": 7}
    for _ in range(300):
        word = "".join(rng.choice("abeinté") for _ in range(rng.randrange(3, 7)))
        words[word] = 5 ** rng.randrange(6)
    return words


def test_matches_brute_force(spark, monkeypatch):
    words = made_up_words(random.Random(3))
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    for most in (spelling.TASK_WORDS, 7):
        monkeypatch.setattr(spelling, "TASK_WORDS", most)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(frame).collect()}
        assert got == by_brute_force(words)
    assert group_spellings(frame.limit(0)).count() == 0


def test_counts(spark):
    texts = ["The theme, the THEME; É é ×÷ naïve", None, "", "word " * 500, "a-b_c1d"]
    rows = [(i, t, 1) for i, t in enumerate(texts * 40)] + [(None, "the", 2)]
    got = count_words(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3), "doc_id", "text", slip_every=7, min_chars=2)
    expected = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 7 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            expected[word] += len(word) >= 2
    assert dict(got.collect()) == {w: n for w, n in expected.items() if n}


def test_registered_query(spark, data_dir):
    expected = Counter()
    for doc in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", doc.text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc.doc_id}:{word}".encode())
            expected[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    words = {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    got = spelling.spelling_variants(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_brute_force(words)

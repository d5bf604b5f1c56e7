import inspect
import random

import numpy as np

from landfall.llm.quality import score_quality, set_apart


def test_held_out_accuracy(spark):
    """Made-up texts: some with insults, some full of symbols, the others clean."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ar", "el", "in", "os", "un")]
    docs, good = [], {}
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        good[i] = 1
        if i % 5 == 0:
            text[::15] = [rng.choice(["fool", "rotten", "dunce"]) for _ in text[::15]]
            good[i] = 0
        elif i % 7 == 0:
            text = [w + rng.choice(["%%%", "$$$"]) for w in text]
            good[i] = 0
        docs.append((i, " ".join(text), f"s{i % 4}", "en", "x"))
    docs += [(900, None, None, None, "x"), (None, "ar el", "s1", "en", "x"), (901, "", "s1", "en", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, quality_score string").repartition(3)
    labels = spark.createDataFrame([(i, g) for i, g in good.items() if i % 3] + [(1, None), (None, 1), (2, good[2])], "doc_id long, good int")
    scored = {r.doc_id: r.quality_score for r in score_quality(frame, labels).collect()}
    assert len(scored) == len(docs) and all(0 <= s <= 1 for s in scored.values())
    held_out = [i for i in good if i % 3 == 0]
    assert sum((scored[i] >= 0.5) == good[i] for i in held_out) >= 0.95 * len(held_out)
    assert {r.quality_score for r in score_quality(frame, labels.where("good = 1")).collect()} == {1.0}
    assert score_quality(frame.limit(0), labels).count() == 0


def test_rare_bad_labels_are_learned(spark):
    """Made-up texts, of which one in a hundred is full of insults; the sample is far smaller than the labels."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ar", "el", "in", "os", "un")]
    insults = ["fool", "rotten", "dunce", "lout"]
    bad = {i for i in range(3000) if i % 100 == 17}
    docs = [(i, " ".join(rng.choice(insults if i in bad else words) for _ in range(40)), f"s{i % 4}", "en") for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(3000) if i % 1000 != 17], "doc_id long, good int")
    scored = {r.doc_id: r.quality_score for r in score_quality(frame, labels, most_labelled=200, most_unlabelled=100).collect()}
    assert {i for i, s in scored.items() if s < 0.5} == bad


def test_each_kind_is_set_apart():
    for n_bad in (1, 3, 40):
        good = np.r_[np.full(50, -1.0), np.zeros(n_bad), np.ones(4000)]
        apart, known = set_apart(good)
        assert set(good[apart]) == set(good[known]) == {0.0, 1.0}
        assert len(np.union1d(apart, known)) == n_bad + 4000


def test_sample_holds_as_many_documents_as_one_task_can_take():
    most = inspect.signature(score_quality).parameters
    assert (most["most_labelled"].default, most["most_unlabelled"].default) == (12000, 6000)

"""Scores documents by co-training two classifiers on different views (Blum and Mitchell, 1998).

One classifier sees the text's words, the other the page: its source, language, length and
layout. In each round, either gives the other the unlabelled documents that it is sure
about. Labels kept apart then calibrate the two and weigh them against each other.

Training uses a bounded sample, which one task holds; only the weights it finds reach the
driver, and every document is scored. Good and bad labels are drawn separately, so that rare
ones are learned too; scores then allow for how common each kind is among all labels.
"""

from __future__ import annotations

import pickle
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import add_columns
from landfall.llm.words import ALNUM, PLAIN, mix, slices, split

TEXT_FEATURES, PAGE_FEATURES = 1 << 22, 1 << 12
ROUNDS, SURE = 3, 0.97
#: Standard deviations by which a feature's labels must differ from the average to count.
LEAST_DEVIATION = 3.5
LEAST_DOCS = 4


@dataclass
class View:
    """Documents as sets of features: ``features[first[i]:first[i + 1]]``."""

    features: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> View:
        size = np.diff(self.first)[rows]
        first = np.r_[0, np.cumsum(size)]
        return View(self.features[np.repeat(self.first[:-1][rows] - first[:-1], size) + np.arange(first[-1])], first)

    def only(self, wanted: np.ndarray) -> View:
        """The same documents with those features that are ``wanted``."""
        kept = wanted[self.features]
        before = np.zeros(len(kept) + 1, dtype=np.int32)
        np.cumsum(kept, out=before[1:])
        return View(self.features[kept], before[self.first])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        out = []
        for a in range(0, len(self.first) - 1, 1000):
            first = self.first[a : a + 1001]
            total = np.r_[0.0, np.cumsum(weights[self.features[first[0] : first[-1]]], dtype=np.float64)]
            out.append(total[first[1:] - first[0]] - total[first[:-1] - first[0]])
        return np.concatenate(out) if out else np.zeros(0)


def text_view(texts: pa.Array, wanted: np.ndarray | None = None) -> View:
    """The distinct words of each text, how they begin, and the pairs of characters that end them.

    If given, ``wanted`` has a weight for each feature, and those without one are left out.
    """
    words, plain = split(texts, ALNUM), split(texts, PLAIN)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    lower = np.r_[np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data), np.zeros(8, np.uint8)].astype(np.uint64)
    begins, rows = np.zeros(len(row), np.uint64), [row]
    hashes = [words.hashes]
    for j in range(5):
        begins = begins << np.uint64(8) | lower[words.start + j]
        if j >= 3:
            long = words.end - words.start > j
            rows.append(row[long])
            hashes.append(mix(begins[long] + np.uint64(j)))
    rows.append(np.repeat(np.arange(len(texts)), np.diff(plain.first)))
    hashes.append(mix(lower[plain.end - 1] << np.uint64(8) | lower[np.maximum(plain.end - 2, plain.start)]))
    rows, features = np.concatenate(rows), np.concatenate(hashes) % np.uint64(TEXT_FEATURES)
    if wanted is not None:
        has = wanted[features] != 0
        rows, features = rows[has], features[has]
    keys = np.unique(rows.astype(np.uint64) * np.uint64(TEXT_FEATURES) + features)
    return View((keys % np.uint64(TEXT_FEATURES)).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(TEXT_FEATURES)))


def page_view(texts: pa.Array, metadata: list[np.ndarray]) -> View:
    """Hashed metadata and the layout in steps: length, words a line, word length, symbols, repetition."""
    plain = split(texts, PLAIN)
    n = len(texts)
    row = np.repeat(np.arange(n), np.diff(plain.first))
    words = np.maximum(np.diff(plain.first), 1)
    count = lambda values, where: np.bincount(where, values, n)
    byte = plain.data
    byte_row = np.repeat(np.arange(len(row)), plain.end - plain.start)
    inside = np.repeat(plain.start - np.r_[0, np.cumsum(plain.end - plain.start)[:-1]], plain.end - plain.start) + np.arange(len(byte_row))
    symbols = count(np.isin(byte[inside], np.frombuffer(b"#$%&*+/<=>@[]^_`{|}~\\", np.uint8)).astype(float), row[byte_row])
    letters = count((plain.end - plain.start).astype(float), row)
    again = np.zeros(len(row))
    again[1:] = (plain.hashes[1:] == plain.hashes[:-1]) & (row[1:] == row[:-1])
    steps = [np.log2(words), letters / words, 40 * symbols / np.maximum(letters, 1), 20 * count(again, row) / words]
    columns = [*metadata, *(np.floor(np.minimum(s, 1000)).astype(np.int64) for s in steps)]
    hashed = np.stack([mix(c.astype(np.int64).view(np.uint64) + np.uint64(7919 * (i + 1))) for i, c in enumerate(columns)], axis=1)
    return View((hashed % np.uint64(PAGE_FEATURES)).astype(np.int32).ravel(), np.arange(n + 1) * len(columns))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(view: View, good: np.ndarray, n_features: int, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression, its intercept last.

    A feature counts by its log-odds among the labels, drawn towards none if few documents
    have it, so a rare but certain sign weighs more than many common words. Features of
    fewer than ``LEAST_DOCS`` documents, or with odds that chance could give, are left out.
    """
    size, share = np.diff(view.first), good.mean()
    docs = np.bincount(view.features, minlength=n_features)
    with_good = np.bincount(view.features[np.repeat(good > 0.5, size)], minlength=n_features)
    used = np.flatnonzero(docs >= LEAST_DOCS)
    docs, with_good = docs[used], with_good[used]
    odds = np.log((with_good + 8 * share) / share) - np.log((docs - with_good + 8 * (1 - share)) / (1 - share))
    sure = np.abs(with_good - share * docs) > LEAST_DEVIATION * np.sqrt(docs * share * (1 - share))
    used, odds = used[sure], odds[sure]
    place = np.full(n_features, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    view = view.only(place >= 0)
    view = View(place[view.features], view.first)
    size, scale = np.diff(view.first), np.r_[odds, 1.0]
    weights, seen = np.zeros(len(scale)), np.full(len(scale), 1e-8)
    for _ in range(steps):
        error = (sigmoid(view.sums(weights * scale) + weights[-1]) - good) / len(good)
        slope = np.r_[np.bincount(view.features, np.repeat(error, size), len(used)), error.sum()] * scale + 1e-5 * weights
        seen += slope**2
        weights -= 0.2 * slope / np.sqrt(seen)
    out = np.zeros(n_features + 1, dtype=np.float32)
    out[np.r_[used, n_features]] = weights * scale
    return out


def fit_dense(columns: np.ndarray, good: np.ndarray) -> np.ndarray:
    """A small logistic regression by Newton's method, its intercept last."""
    x = np.c_[columns, np.ones(len(columns))]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), x.T @ (p - good) + 1e-3 * weights)
    return weights


@dataclass
class Model:
    """Weights of both views, their calibrations, and the weights of the calibrated views and of the worse one."""

    text: np.ndarray
    page: np.ndarray
    calibration: list[np.ndarray]
    combined: np.ndarray

    def __getstate__(self) -> dict:
        """Few features of the text have a weight, so only theirs are stored."""
        used = np.flatnonzero(self.text)
        return self.__dict__ | {"text": (len(self.text), used.astype(np.int32), self.text[used])}

    def __setstate__(self, state: dict) -> None:
        size, used, weights = state["text"]
        self.__dict__.update(state, text=np.zeros(size, weights.dtype))
        self.text[used] = weights

    def views(self, text: View, page: View) -> np.ndarray:
        raw = [text.sums(self.text) + self.text[-1], page.sums(self.page) + self.page[-1]]
        both = [np.clip(c[0] * r + c[1], -12, 12) for c, r in zip(self.calibration, raw)]
        return np.stack([*both, np.minimum(*both)], axis=1)

    def score(self, text: View, page: View) -> np.ndarray:
        return sigmoid(self.views(text, page) @ self.combined[:-1] + self.combined[-1])


def set_apart(good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fifth of the bad and of the good rows, drawn at random, and the other labelled rows.

    Of a kind with fewer than five rows, one is in both.
    """
    rng = np.random.default_rng(0)
    kinds = [rng.permutation(np.flatnonzero(good == kind)) for kind in (0, 1)]
    return np.sort(np.concatenate([k[: max(1, len(k) // 5)] for k in kinds])), np.sort(np.concatenate([k[len(k) // 5 :] for k in kinds]))


def co_train(text: View, page: View, good: np.ndarray, bad_labels: int, good_labels: int, rounds: int = ROUNDS) -> Model:
    """``good`` is 1 or 0, or negative for documents without a label. A fifth of the labels only calibrate.

    ``bad_labels`` and ``good_labels`` tell how common the kinds are where ``good`` was drawn from.
    """
    apart, known = set_apart(good)
    # Log-odds by which good documents are more common among all labels than among those set apart.
    prior = np.log(good_labels / bad_labels) - np.log(np.sum(good[apart] == 1) / np.sum(good[apart] == 0))
    open_rows = np.flatnonzero(good < 0)
    views, sizes = (text, page), (TEXT_FEATURES, PAGE_FEATURES)
    lent = [(np.zeros(0, np.int64), np.zeros(0)) for _ in views]
    for step in range(rounds):
        weights, offers = [], []
        for view, size, (rows, labels) in zip(views, sizes, lent):
            weights.append(fit(view.take(np.r_[known, rows]), np.r_[good[known], labels], size))
            line = fit_dense(view.take(apart).sums(weights[-1])[:, None] + weights[-1][-1], good[apart])
            p = sigmoid(line[0] * (view.take(open_rows).sums(weights[-1]) + weights[-1][-1]) + line[1] + prior)
            sure = (p > SURE) | (p < 1 - SURE)
            offers.append((open_rows[sure], (p[sure] > 0.5).astype(float)))
        if step < rounds - 1:
            lent = offers[::-1]
    model = Model(*weights, [np.array([1.0, 0.0])] * 2, np.zeros(4))
    raw = model.views(text.take(apart), page.take(apart))
    model.calibration = [fit_dense(raw[:, i : i + 1], good[apart]) for i in range(2)]
    model.combined = fit_dense(model.views(text.take(apart), page.take(apart)), good[apart])
    model.combined[-1] += prior
    return model


def _joined(batches: list[pa.RecordBatch], column: str, n_features: int) -> View:
    """The documents of all batches, without the features that fewer than ``LEAST_DOCS`` of them have."""
    features = np.concatenate([b[column].flatten().to_numpy() for b in batches])
    size = np.concatenate([b[column].value_lengths().to_numpy() for b in batches])
    return View(features, np.r_[0, np.cumsum(size)]).only(np.bincount(features, minlength=n_features) >= LEAST_DOCS)


def _train(bad_labels: int, good_labels: int):
    """One model for all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        good = np.concatenate([b["_good"].to_numpy() for b in held])
        text, page = _joined(held, "_text_view", TEXT_FEATURES), _joined(held, "_page_view", PAGE_FEATURES)
        held.clear()
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(co_train(text, page, good, bad_labels, good_labels))], pa.binary())})

    return run


def _views(batch: pa.RecordBatch, a: int, b: int, text_col: str, metadata: list[str], wanted: np.ndarray | None = None) -> tuple[View, View]:
    texts = batch[text_col][a:b]
    return text_view(texts, wanted), page_view(texts, [batch[c][a:b].to_numpy() for c in metadata])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", metadata: tuple[str, ...] = ("source", "lang"), most_labelled: int = 12000, most_unlabelled: int = 6000) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is good.

    ``labels`` has ``id_col`` and ``good`` (1 or 0). Training takes at most ``most_labelled``
    labelled and ``most_unlabelled`` other documents, those with the lowest hashes of their
    ids. Half of the labelled ones are good and half bad, or more of one kind if there are too
    few of the other. Null labels are left out; repeated ones count once, the lower if they
    differ. If the labels of ``docs`` are all of one kind, nothing can be learned: all scores
    are 1, and a warning says so. Null texts are scored as empty. A column of ``docs`` named
    ``quality_score`` gives way.
    """
    hashed = [f"_m{i}" for i in range(len(metadata))]
    rows = docs.withColumns({h: F.xxhash64(m) for h, m in zip(hashed, metadata)})
    chance = F.xxhash64(F.lit(1), id_col)
    known = labels.where(f"good IS NOT NULL AND {id_col} IS NOT NULL").groupBy(id_col).agg(F.min("good").cast("double").alias("_good"))
    light = docs.select(id_col).where(f"{id_col} IS NOT NULL").distinct()
    usable = known.join(light, id_col)
    n = {r._good: r.n for r in usable.groupBy("_good").agg(F.count("*").alias("n")).collect()}
    n_bad, n_good = n.get(0.0, 0), n.get(1.0, 0)
    if not n_bad or not n_good:
        warnings.warn(f"No classifier was trained, and all documents count as good: {n_good} of them are labelled good and {n_bad} bad, and it takes both.", stacklevel=2)
        return docs.drop("quality_score").withColumn("quality_score", F.lit(1.0))
    most_bad = min(n_bad, max(most_labelled // 2, most_labelled - n_good))
    draw = lambda kind, most: usable.where(F.col("_good") == kind).orderBy(chance).limit(most)
    chosen = draw(0, most_bad).unionByName(draw(1, most_labelled - most_bad))
    others = light.join(known, id_col, "left_anti").orderBy(chance).limit(most_unlabelled).withColumn("_good", F.lit(-1.0))
    sample = rows.select(id_col, text_col, *hashed).join(F.broadcast(chosen.unionByName(others)), id_col).dropDuplicates([id_col])

    def featurize(batch: pa.RecordBatch) -> list[pa.Array]:
        out = ([], [])
        for a, b in slices(batch[text_col]):
            for features, view in zip(out, _views(batch, a, b, text_col, hashed)):
                features += np.split(view.features, view.first[1:-1])
        return [pa.array(x, pa.list_(pa.int32())) for x in out]

    features = add_columns(sample, featurize, "_text_view array<int>, _page_view array<int>")
    trained = features.repartition(1).sortWithinPartitions(id_col).select("_good", "_text_view", "_page_view").mapInArrow(_train(n_bad, n_good), "model binary").first()
    model = docs.sparkSession.sparkContext.broadcast(pickle.loads(trained.model))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.concatenate([model.value.score(*_views(batch, a, b, text_col, hashed, model.value.text)) for a, b in slices(batch[text_col])]))]

    return add_columns(rows, score, "quality_score double").drop(*hashed)


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels that call a document good if it is of high quality and not toxic."""
    return labels.select("doc_id", F.expr("CASE WHEN quality = 0 OR toxic = 1 THEN 0 WHEN quality = 1 AND toxic = 0 THEN 1 END").alias("good"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the probability that it is good, and whether it stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "lang", "text")
    scored = score_quality(docs, good_documents(spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))

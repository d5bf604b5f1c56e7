"""Removal of word passages that repeat across documents, by seed and extend.

1. Seed: every document picks anchors by winnowing: of each window of ``min_words`` words,
   the short word sequence with the smallest hash. Equal windows pick equal anchors, so a
   repeat of ``min_words`` words or more always shares one.
2. Join: anchors are grouped by hash; only those found in two documents go on.
3. Extend: around each shared anchor, the windows that picked it are compared with those
   of other documents. Neighbouring matches make up the maximal repeats, to the word.

An anchor or window that many documents hold is settled mostly inside the input batches:
all but the first document of a batch are known to repeat without asking others, so a
group gets at most one document from each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.words import PLAIN, Words, mix, slices, split

SEED_WORDS = 5
_FOUND = "id long, text_key long, hash long, at int, run int, settled boolean"


def _seeds(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (their first words), the anchor that each picks, and the hashes of the anchors."""
    k = min(SEED_WORDS, min_words)
    hashes, _ = words.windows(k)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))
    window = np.flatnonzero(left >= min_words)
    if not len(window):
        return window, window, hashes
    picked = np.lib.stride_tricks.sliding_window_view(hashes, min_words - k + 1).argmin(axis=1)
    return window, window + picked[window], hashes


def _lowest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the lowest and highest id among the rows with its hash."""
    order = np.argsort(hashes)
    begin = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    size = np.diff(np.r_[begin, len(order)])
    low, high = np.empty_like(ids), np.empty_like(ids)
    low[order] = np.repeat(np.minimum.reduceat(ids[order], begin), size)
    high[order] = np.repeat(np.maximum.reduceat(ids[order], begin), size)
    return low, high


def _rows(ids, keys, hashes, at, run, settled) -> pa.RecordBatch:
    columns = (ids, keys, hashes.view(np.int64), at.astype(np.int32), run.astype(np.int32), settled)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text_key", "hash", "at", "run", "settled"])


def _anchors(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            found = []
            for a, b in slices(batch["text"]):
                words = split(batch["text"][a:b], PLAIN)
                _, picked, hashes = _seeds(words, min_words)
                picked = np.unique(picked)
                row = np.searchsorted(words.first, picked, side="right") - 1
                found.append((row + a, hashes[picked], picked - words.first[row]))
            row, hashes, at = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 3
            if len(row):
                low, high = _lowest(hashes, ids[row])
                settled = low < ids[row]
                # The batch's first document asks the others, and tells them if the batch holds a second one.
                yield _rows(ids[row], keys[row], np.where(settled, mix(row.astype(np.uint64)), hashes), at, 1 + (low < high), settled)

    return find


def _windows(min_words: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["anchors"].is_valid())
            ids, keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            found = []
            for a, b in slices(batch["text"]):
                words = split(batch["text"][a:b], PLAIN)
                window, picked, _ = _seeds(words, min_words)
                lists = batch["anchors"][a:b]
                shared = np.zeros(len(words.hashes) + 1, dtype=bool)
                shared[lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().to_numpy())] = True
                window = window[shared[picked]]
                hashes, _ = words.windows(min_words)
                row = np.searchsorted(words.first, window, side="right") - 1
                found.append((row + a, hashes[window], window - words.first[row]))
            row, hashes, at = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 3
            if not len(row):
                continue
            settled = _lowest(hashes, ids[row])[0] < ids[row]
            # Settled neighbours go on as one run.
            own, place = row[settled], at[settled]
            begin = np.flatnonzero(np.r_[True, (np.diff(own) != 0) | (np.diff(place) != 1)]) if len(own) else np.zeros(0, int)
            run = np.diff(np.r_[begin, len(own)])
            yield _rows(ids[own[begin]], keys[own[begin]], mix(own[begin].astype(np.uint64)), place[begin], run, np.ones(len(begin), bool))
            own = ~settled
            yield _rows(ids[row[own]], keys[row[own]], hashes[own], at[own], np.ones(own.sum()), np.zeros(own.sum(), bool))

    return extend


def _cut(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                words = split(part["text"], PLAIN)
                n = len(words.start)
                runs = part["runs"]
                place = runs.flatten()
                at = place.field("at").to_numpy() + np.repeat(words.first[:-1], np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
                change = np.zeros(n + 1, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + place.field("run").to_numpy() + min_words - 1, -1)
                removed = np.cumsum(change)[:n] > 0
                row = np.repeat(np.arange(b - a), np.diff(words.first))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(words.first)), pa.array(np.bincount(row, removed, b - a).astype(np.int64)), _joined(words, row, ~removed)],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    return cut


def _joined(words: Words, row: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, with one space between."""
    start, end, row = words.start[keep], words.end[keep], row[keep]
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[start] = 1
    np.subtract.at(edges, end, 1)
    mask = np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)
    data = words.data.copy()
    between = end[:-1][row[1:] == row[:-1]]
    data[between] = 0x20
    mask[between] = True
    length = np.bincount(row, end - start, len(words.first) - 1) + np.maximum(np.bincount(row, minlength=len(words.first) - 1) - 1, 0)
    offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[mask]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13) -> DataFrame:
    """Each document's text without the passages that a document with a smaller id also holds.

    Words stand between ASCII white space. A word goes if it lies in ``min_words``
    consecutive words that also stand in a document with a smaller id. Returns one row for
    each input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    one space between). Null texts have no words. Rows without an id are kept whole and
    remove nothing. Rows that share an id never remove from each other. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    known = texts.where("id IS NOT NULL")
    same = Window.partitionBy("settled", "hash")
    shared = (
        known.mapInArrow(_anchors(min_words), _FOUND)
        .withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same), "many": F.max("run").over(same)})
        .where("settled OR low < high OR many > 1")
        .groupBy("id", "text_key")
        .agg(F.collect_set("at").alias("anchors"))
    )
    repeats = (
        texts.join(shared.hint("shuffle_hash"), ["id", "text_key"], "left")
        .mapInArrow(_windows(min_words), _FOUND)
        .withColumn("low", F.min("id").over(same))
        .where("settled OR low < id")
        .groupBy("id", "text_key")
        .agg(F.collect_list(F.struct("at", "run")).alias("runs"))
    )
    return (
        texts.join(repeats.hint("shuffle_hash"), ["id", "text_key"], "left")
        .mapInArrow(_cut(min_words), "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many go as repeats of earlier documents, and a digest of the rest."""
    out = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Finds passages of benchmark items in training documents, through an FM-index of each shard.

The documents never move: each task indexes its own texts, shard by shard, and looks up
the test phrases, which every executor holds. They come in blocks of bounded size, one
pass for each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import add_columns
from landfall.llm.fmindex import FMIndex
from landfall.llm.words import ALNUM, slices, split

SHARD_WORDS = 1 << 21
PHRASE_BYTES = 32 << 20
_FOUND = "n_words long, spans array<struct<begin:long,end:long>>, item_ids array<long>"


@dataclass
class Phrases:
    """Distinct windows of word hashes, padded to one width, and the items that hold each."""

    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray


def phrases_of(ids: list[int], texts: list[str | None], size: int, short_items: bool = True) -> Phrases:
    """All runs of ``size`` words of each item; an item with fewer words is one phrase, or none without ``short_items``."""
    words = split(pa.array(texts, pa.string()), ALNUM)
    items: dict[tuple, set[int]] = {}
    for i, item in enumerate(ids):
        own = words.hashes[words.first[i] : words.first[i + 1]].tolist()
        for a in range(max(int(short_items), len(own) - size + 1) if own else 0):
            items.setdefault(tuple(own[a : a + size]), set()).add(item)
    hashes = np.zeros((len(items), size), dtype=np.uint64)
    for row, phrase in zip(hashes, items):
        row[: len(phrase)] = phrase
    counts = [len(x) for x in items.values()]
    return Phrases(hashes, np.array([len(x) for x in items], np.int64), np.r_[0, np.cumsum(counts)].astype(np.int64), np.array([x for s in items.values() for x in sorted(s)], np.int64))


def hits(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases stand in a shard of texts: text, first word within it, phrase."""
    names, symbols = np.unique(hashes, return_inverse=True)
    n_texts = len(first) - 1
    row = np.repeat(np.arange(n_texts), np.diff(first))
    # 0 ends the shard, 1 ends each text, words follow.
    text = np.ones(len(hashes) + n_texts + 1, dtype=np.int64)
    text[np.arange(len(hashes)) + row] = symbols + 2
    text[-1] = 0
    at = np.searchsorted(names, phrases.hashes)
    known = (names[np.minimum(at, len(names) - 1)] == phrases.hashes) | (np.arange(phrases.hashes.shape[1]) >= phrases.lengths[:, None])
    able = np.flatnonzero(known.all(axis=1))
    index = FMIndex(text)
    low, high = index.search(at[able] + 2, phrases.lengths[able])
    count = high - low
    rows = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    place = index.locate(rows)
    begins = first[:-1] + np.arange(n_texts)
    doc = np.searchsorted(begins, place, side="right") - 1
    return doc, place - begins[doc], np.repeat(able, count)


def _search(text_col: str, phrases) -> object:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known: Phrases = phrases.value
        counts, spans, items = [], [], []

        def finish(shard: list[tuple[np.ndarray, np.ndarray]]) -> None:
            size = np.concatenate([n for _, n in shard])
            first = np.r_[0, np.cumsum(size)]
            begin = len(counts)
            counts.extend(size.tolist())
            spans.extend([] for _ in size)
            items.extend([] for _ in size)
            if not first[-1] or not len(known.lengths):
                return
            doc, at, phrase = hits(np.concatenate([h for h, _ in shard]), first, known)
            order = np.lexsort((at, doc))
            for d, a, p in zip(doc[order].tolist(), at[order].tolist(), phrase[order].tolist()):
                own, end = spans[begin + d], a + int(known.lengths[p])
                if own and a <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"begin": a, "end": end})
                items[begin + d].append(p)

        shard, size = [], 0
        for a, b in slices(batch[text_col]):
            words = split(batch[text_col][a:b], ALNUM)
            shard.append((words.hashes, np.diff(words.first)))
            size += len(words.hashes)
            if size >= SHARD_WORDS:
                finish(shard)
                shard, size = [], 0
        if shard:
            finish(shard)
        found = [sorted({int(i) for p in set(own) for i in known.items[known.first[p] : known.first[p + 1]]}) for own in items]
        return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(found, pa.list_(pa.int64()))]

    return compute


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", size: int = 10, short_items: bool = True) -> DataFrame:
    """``docs`` with the places where they repeat ``size`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower
    case. Adds ``n_words``, ``spans`` (word ranges to remove, merged, end exclusive) and
    ``item_ids`` (ascending). An item with fewer than ``size`` words must stand whole, and
    is not searched without ``short_items``. Null and wordless texts match nothing; items
    without an id are left out. Repeated rows are searched one by one. Columns of ``docs``
    with the names of the added ones give way.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // PHRASE_BYTES + 1
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(phrases_of([r.id for r in part], [r.text for r in part], size, short_items))
        if block:
            out = out.withColumnsRenamed({"spans": "_spans", "item_ids": "_item_ids"})
        out = add_columns(out, _search(text_col, phrases), _FOUND)
        if block:
            out = out.withColumns({"spans": F.concat("_spans", "spans"), "item_ids": F.array_sort(F.array_union("_item_ids", "item_ids"))}).drop("_spans", "_item_ids")
    return out if blocks == 1 else out.withColumn("spans", _merged("spans"))


def _merged(spans: str) -> F.Column:
    """Overlapping and touching spans as one."""
    last = lambda done: F.element_at(done, -1)
    join = lambda done, x: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done).begin.alias("begin"), F.greatest(last(done).end, x.end).alias("end"))))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<begin:bigint,end:bigint>>"), lambda done, x: F.when((F.size(done) > 0) & (x.begin <= F.try_element_at(done, F.lit(-1)).end), join(done, x)).otherwise(F.concat(done, F.array(x))))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

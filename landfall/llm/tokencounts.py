"""Token counts of whole texts with a shortcut for words that are one token.

A sentencepiece vocabulary whose pieces never run over the start of a word or over a line
break lets a text be cut there: the parts encode alone. Which vocabulary strings come back
as one token is worked out once; parts that match are counted, and only the others, once
for each distinct one, are given to the library to merge.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import add_columns
from landfall.llm.words import byte_table, mix, slices, span_sums, text_bytes

SPACE = "▁"
#: Distinct parts whose counts a task remembers.
REMEMBERED = 1 << 20
_EVERY_BYTE = byte_table(b"", lower=False)


class TokenCounter:
    """Counts the tokens of many texts with a sentencepiece model, given as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces) or "".join(self.model.encode("ﬁ a  b ", out_type=str)) != "▁ﬁ▁a▁▁b▁":
            raise ValueError("this model merges or rewrites text over word starts, so parts can't be counted alone")
        words = [p[1:] for p in pieces if p[:1] == SPACE and len(p) > 1 and p[1] != SPACE]
        alone = [w.encode() for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1]
        data = np.frombuffer(b"".join(alone), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in alone])
        self.known = _hashes(data, np.r_[0, ends[:-1]], ends)
        order = np.argsort(self.known)
        self.known, self.tokens = self.known[order], np.ones(len(order), dtype=np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null has none."""
        data, at = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        space, line = data == 0x20, data == 0x0A
        begins = line.copy()
        begins[1:] |= space[1:] & ~space[:-1]
        inner = at[:-1][at[:-1] < at[1:]]
        begins[inner] = True
        start = np.flatnonzero(begins)
        end = np.r_[start[1:], len(data)]
        first = np.zeros(len(data), dtype=bool)
        first[inner] = True
        first = first[start]
        # The library puts a space before each text, which stands for the part's own.
        begin, start = start, start + (space[start] & ~first)
        hashes = _hashes(data, start, end)
        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        counts = self._look_up(distinct, data, start[one], end[one])[which]
        counts = np.where(start == end, 1, counts - (line[np.minimum(start, len(data) - 1)] & ~first & (start < end)))
        total = np.r_[0, np.cumsum(counts)]
        place = np.searchsorted(begin, at)
        out = total[place[1:]] - total[place[:-1]]
        # A text with the space mark itself could merge over the cuts.
        raw = data.tobytes()
        if SPACE.encode() in raw:
            for i in range(len(texts)):
                own = raw[at[i] : at[i + 1]]
                if SPACE.encode() in own:
                    out[i] = len(self.model.encode(own.decode()))
        return out

    def _look_up(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        out, new = self.tokens[at], np.flatnonzero(self.known[at] != hashes)
        if len(new):
            raw = data.tobytes()
            parts = [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
            out[new] = [len(ids) for ids in self.model.encode(parts, num_threads=1)]
            if len(self.known) < REMEMBERED:
                order = np.argsort(np.r_[self.known, hashes[new]], kind="stable")
                self.known, self.tokens = np.r_[self.known, hashes[new]][order], np.r_[self.tokens, out[new]][order]
        return out


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(span_sums(_EVERY_BYTE[data], start, end))


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, as the sentencepiece model encodes each whole text.

    Begin and end tokens don't count, and strings like ``<s>`` in a text are plain text.
    Null and empty texts have no tokens. A column of ``docs`` named ``n_tokens`` gives way.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = _COUNTERS.get(hash(model.value)) or _COUNTERS.setdefault(hash(model.value), TokenCounter(model.value))
        texts = batch[text_col]
        return [pa.array(np.concatenate([counter.count(texts[a:b]) for a, b in slices(texts)]))]

    return add_columns(docs, compute, "n_tokens long")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 4096 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))

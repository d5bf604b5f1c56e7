"""Groups spelling variants: words that one inserted, deleted or replaced letter tells apart.

Letters fall into groups, and a word's letters are counted by group. One edit adds at most one
letter to a group and takes at most one from another. Words therefore hang in a trie whose
levels are the groups' counts, and a depth-first search from each word may spend one surplus
and one deficit on its way down. Only words at the leaves it reaches are compared by letter.

The first levels of the trie deal the words out to tasks. Branches with many words are split
further, so no task holds more than a set number.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.graph import saved, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GROUPS = 16
#: Levels of the trie by which words are dealt to tasks.
DEALT = 3
#: Most words of one kind (searched or searching) in a task.
TASK_WORDS = 50_000
#: Letters compared at a time.
CHUNK = 1 << 22
#: For each state, the steps a search may take at a level, and the state after it. States: nothing spent, the
#: surplus spent, both spent. The surplus comes first, so that of two words only one finds the other.
STEPS = (((0, 0), (1, 1)), ((0, 1), (-1, 2)), ((0, 2),))


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters each group has in the word; frequent letters of European languages come first."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) * 3 + 6 & GROUPS - 1] += 1
    return tuple(counts)


def paths(counts: tuple[int, ...], levels: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every way that a search for ``counts`` can take through the first levels, with the state after it."""
    open_ways = [((), 0)]
    while open_ways:
        way, state = open_ways.pop()
        if len(way) == levels:
            yield way, state
            continue
        for step, after in STEPS[state]:
            if counts[len(way)] + step >= 0:
                open_ways.append(((*way, counts[len(way)] + step), after))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        branch, state, source = [], [], []
        for row, word in enumerate(batch["word"].to_pylist()):
            counts = letter_counts(word)
            ways = [(counts[:DEALT], -1), *paths(counts, DEALT)]
            branch += [".".join(map(str, way)) for way, _ in ways]
            state += [s for _, s in ways]
            source += [row] * len(ways)
        source = pa.array(source, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(branch, pa.string()), pa.array(state, pa.int32()), batch["word"].take(source), batch["n"].take(source)], ["branch", "state", "word", "n"])


class _Words:
    """Words as code points, sorted by letter counts, with the range of rows for each distinct count."""

    def __init__(self, words: list[str]):
        counts = [letter_counts(w)[DEALT:] for w in words]
        self.order = np.array(sorted(range(len(words)), key=counts.__getitem__), dtype=np.int64)
        self.ranges: dict[tuple[int, ...], list[int]] = {}
        for row, at in enumerate(self.order):
            self.ranges.setdefault(counts[at], [row, row])[1] = row + 1
        ordered = [words[at] for at in self.order]
        self.letters = np.frombuffer("".join([*ordered, "\0"]).encode("utf-32-le"), dtype=np.uint32)
        self.length = np.array([len(w) for w in ordered], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length


def _trie(words: _Words) -> dict:
    root: dict = {}
    for counts, place in words.ranges.items():
        node = root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node[counts[-1]] = place
    return root


def _search(trie: dict, counts: tuple[int, ...], state: int) -> Iterator[tuple[int, int, int]]:
    """The leaves in reach: their range of rows, and the state at the end."""
    open_nodes = [(trie, 0, state)]
    while open_nodes:
        node, level, state = open_nodes.pop()
        if level == len(counts):
            yield *node, state
            continue
        for step, after in STEPS[state]:
            child = node.get(counts[level] + step)
            if child is not None:
                open_nodes.append((child, level + 1, after))


def one_edit(a: _Words, b: _Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether one edit turns word ``i`` of ``a`` into word ``j`` of ``b``, which is as long or one letter longer."""
    length, longer = a.length[i], b.length[j] - a.length[i]
    at = np.arange(length.max() + 1)
    inside = at < length[:, None]
    letters = a.letters[np.minimum(a.start[i][:, None] + at, len(a.letters) - 1)]
    other = b.start[j][:, None] + at
    differs = (letters != b.letters[np.minimum(other, len(b.letters) - 1)]) & inside
    shifted = (letters != b.letters[np.minimum(other + longer[:, None], len(b.letters) - 1)]) & inside
    # Past the first difference, a longer word continues one letter later.
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    return np.where(longer == 1, ~(shifted & (at >= first[:, None])).any(axis=1), differs.sum(axis=1) == 1)


def _near(group: pa.Table) -> pa.Table:
    """All pairs of a searching and a searched word of the group that are one edit apart, in both directions."""
    state = group["state"].to_numpy()
    searched = group.filter(pa.array(state == -1))
    resident = _Words(searched["word"].to_pylist())
    trie = _trie(resident)
    left, right = [], []
    for spent in range(3):
        searching = group.filter(pa.array(state == spent))
        visitor = _Words(searching["word"].to_pylist())
        leaves = [(*place, *found) for counts, place in visitor.ranges.items() for found in _search(trie, counts, spent)]
        for i, j, end in _pairs(np.array(leaves, dtype=np.int64).reshape(-1, 5), visitor, resident):
            a, b = searching.take(pa.array(visitor.order[i])), searched.take(pa.array(resident.order[j]))
            # Words with equal counts find each other.
            once = pc.or_(pa.array(end > 0), pc.less(a["word"], b["word"]))
            left.append(a.filter(once))
            right.append(b.filter(once))
    if not left:
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    a, b = pa.concat_tables(left), pa.concat_tables(right)
    ways = [pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}) for x, y in ((a, b), (b, a))]
    return pa.concat_tables(ways)


def _pairs(leaves: np.ndarray, a: _Words, b: _Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Verified pairs among the row ranges ``(a from, a to, b from, b to, state)``, each with its state, a bounded number of letters at a time."""
    if not len(leaves):
        return
    # The longest words come first, so the first pair of a chunk tells how wide it is.
    leaves = leaves[np.argsort(-a.length[leaves[:, 0]], kind="stable")]
    wide = leaves[:, 3] - leaves[:, 2]
    end = np.cumsum((leaves[:, 1] - leaves[:, 0]) * wide)
    done = 0
    while done < end[-1]:
        length = a.length[leaves[np.searchsorted(end, done, side="right"), 0]]
        to = min(done + max(1, CHUNK // (length + 1)), end[-1])
        pair = np.arange(done, to)
        leaf = np.searchsorted(end, pair, side="right")
        offset = pair - np.r_[0, end][leaf]
        i = leaves[leaf, 0] + offset // wide[leaf]
        j = leaves[leaf, 2] + offset % wide[leaf]
        good = one_edit(a, b, i, j)
        yield i[good], j[good], leaves[leaf[good], 4]
        done = to


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of the distinct ``words (word, n)`` that are one edit apart, as ``word, near, near_n``."""
    dealt = stored(words.mapInArrow(_deal, "branch string, state int, word string, n long"))
    home = F.col("state") == -1
    shares = lambda rows: F.greatest(F.lit(1), F.ceil(F.count_if(rows) / TASK_WORDS)).cast("int")
    sizes = dealt.groupBy("branch").agg(shares(home).alias("homes"), shares(~home).alias("visits"))
    # Every searched word of a split branch meets every searching one in one task.
    own = lambda shares: F.pmod(F.xxhash64("word"), shares).cast("int")
    every = lambda shares: F.sequence(F.lit(0), F.col(shares) - 1)
    split = dealt.join(sizes, "branch").withColumns({"home": F.when(home, F.array(own(F.col("homes")))).otherwise(every("homes")), "visit": F.when(home, every("visits")).otherwise(F.array(own(F.col("visits"))))})
    split = split.withColumn("home", F.explode("home")).withColumn("visit", F.explode("visit"))
    # One key instead of three, as Spark would otherwise leave all parts of a branch in one task.
    split = split.select(F.concat_ws("/", "branch", "home", "visit").alias("part"), "state", "word", "n")
    return split.groupBy("part").applyInArrow(_near, "word string, near string, near_n long")


def count_words(docs: DataFrame, id_col: str, text_col: str, slip_every: int | None = None, min_chars: int = 1) -> DataFrame:
    """How often each run of Latin letters occurs, as ``word, n``, with A-Z in lower case.

    With ``slip_every``, one in so many runs, by a hash of document and run, first loses one
    letter, as by a slip of the keyboard. Null texts have no words; a null id hashes as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                # Bytes turn to lower case by ASCII rules.
                lowered = (text.as_py() or "").encode().lower().decode()
                for word, n in Counter(m[0] for m in RUN.finditer(lowered)).items():
                    if slip_every:
                        h = zlib.crc32(f"{doc or ''}:{word}".encode())
                        if h % slip_every == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                    if len(word) >= min_chars:
                        total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """The more common spelling of each of the distinct ``words (word, n)``.

    ``form`` is the most frequent word one edit away (ties: first in code point order), if it is
    at least ``times`` as frequent, else null; ``form_n`` is its frequency. ``n_near`` counts
    the words one edit away. ``root`` is where the forms of forms end, the word itself if it has none.
    """
    words = stored(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(near, "word", "left").withColumns({"n_near": F.coalesce("n_near", F.lit(0)), "form_n": -F.col("best.less")})
    known = known.withColumn("form_n", F.when(F.col("form_n") >= times * F.col("n"), F.col("form_n")))
    known = stored(known.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", "n_near", "form_n"))

    # Frequencies grow along a chain of forms, so it ends; each pass follows twice as many.
    jumps = saved(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(jumps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        jumps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return known.join(jumps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Per word of six letters or more found at least five times: its more common spelling, and how many words are one edit away.

    One word in about 200 loses a letter first, so that there are misspellings to find.
    """
    words = count_words(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text", slip_every=199, min_chars=6)
    return group_spellings(words.where("n >= 5"))

"""Secret scans that weigh each find by who else has it.

A string that looks like a credential and turns up with many owners is a copied example;
one that a single owner has is likely to be live. Fixed patterns report their finds in any
case. Long mixed strings that no pattern knows are reported only when one owner has them.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import add_columns
from landfall.llm.graph import join_uneven, saved

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
#: In the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex", "owned")
_SPAN = pa.struct([("begin", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Begin, kind, end and value of everything that looks like a secret, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    mixed, passed, covered = [], 0, 0
    for m in MIXED.finditer(text):
        while passed < len(found) and found[passed][0] < m.end():
            covered = max(covered, found[passed][2])
            passed += 1
        if covered <= m.start() and re.search("[A-Za-z]", m[0]):
            mixed.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + mixed)


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with ``secrets``: an array of begin, kind, end, owners and repositories.

    Places are code points, the end exclusive; kinds are numbers into ``KINDS``. ``owners``
    and ``repositories`` count the distinct holders of the same value in all of ``docs``; a
    missing owner counts as one more. Null and empty texts have none. Repeated rows are
    reported each. A column of ``docs`` named ``secrets`` gives way.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in batch[text_col]:
            spans = find_candidates(text.as_py() or "")
            rows.append([(a, kind, b, xxhash.xxh64_intdigest(v.encode()) - (1 << 63)) for a, kind, b, v in spans])
        return [pa.array(rows, pa.list_(_SPAN))]

    holders = docs.withColumns({"_repository": F.xxhash64(repository), "_owner": F.xxhash64(owner)})
    found = add_columns(holders, compute, "secrets array<struct<begin:long,kind:int,end:long,value:long>>").drop(text_col)
    found = saved(found.withColumn("_row", F.monotonically_increasing_id()))
    each = found.select("_row", "_repository", "_owner", F.explode("secrets").alias("s")).select("_row", "_repository", "_owner", "s.*")
    held = each.groupBy("value", "_repository", "_owner").agg(F.count("*").alias("n")).groupBy("value")
    held = saved(held.agg(F.count_distinct("_owner").alias("owners"), F.count_distinct("_repository").alias("repositories"), F.sum("n").alias("n")))
    judged = join_uneven(each, held, ["value"]).where(f"kind < {KINDS.index('owned')} OR owners = 1")
    spans = judged.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("begin", "kind", "end", "owners", "repositories"))).alias("secrets"))
    none = F.array().cast(spans.schema["secrets"].dataType)
    return found.drop("secrets").join(spans, "_row", "left").withColumn("secrets", F.coalesce("secrets", none)).drop("_row", "_repository", "_owner")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: finds by kind, their places, and how many only one source has.

    A source is an owner; its texts in one language are a repository.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "lang", "text")
    found = scan_secrets(docs, F.struct("source", "lang"), F.col("source"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.begin, s.end)), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s.kind == kind)
    base = F.filter("secrets", lambda s: s.kind < KINDS.index("owned"))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count(lambda s: s.owners == 1).alias("n_one_owner"),
    )

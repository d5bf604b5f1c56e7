"""Adds computed columns to a DataFrame, one Arrow batch after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], added: str) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string), which ``compute`` makes for each batch.

    Rows keep their columns; one that has the name of an added column gives way to it.
    """
    new = _parse_datatype_string(added)
    kept = [f for f in df.schema.fields if f.name.lower() not in {n.lower() for n in new.names}]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *compute(batch)], [*names, *new.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))

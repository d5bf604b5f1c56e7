"""CSV header reading on executors.

Spark's CSV reader binds columns by position, so a file whose header is reordered,
renamed or widened would silently land values in the wrong columns. The loader
therefore reads each file's first record (its header) in a Pandas batch function on
the executors, groups files by header, and reads each group with Spark's own CSV
reader. Only the first record of a file is read here, never the data.
"""

from __future__ import annotations

import csv
import io
from typing import Iterator

import pandas as pd

from landfall.functions.paths import arrow_filesystem, local_path

_BOM = "﻿"
_CHUNK = 1 << 16


def _open(path: str):
    p = local_path(path)
    if "://" in p:
        filesystem, inner = arrow_filesystem(p)
        return filesystem.open_input_stream(inner)
    return open(p, "rb")


def first_record(path: str) -> bytes | None:
    """Bytes of the first RFC 4180 record of a file (without its line break), or None if empty.

    Reads forward in chunks until a line break outside quotes; a doubled quote inside a
    quoted field flips the quote state twice and so leaves it unchanged.
    """
    buf = bytearray()
    in_quotes = False
    scanned = 0
    with _open(path) as fh:
        while True:
            chunk = fh.read(_CHUNK)
            if not chunk:
                break
            buf.extend(chunk)
            for i in range(scanned, len(buf)):
                b = buf[i]
                if b == 0x22:
                    in_quotes = not in_quotes
                elif b == 0x0A and not in_quotes:
                    end = i - 1 if i > 0 and buf[i - 1] == 0x0D else i
                    return bytes(buf[:end])
            scanned = len(buf)
    if not buf:
        return None
    return bytes(buf)


def split_record(text: str) -> list[str]:
    """RFC 4180 fields of one record; a leading byte-order mark is dropped."""
    if text.startswith(_BOM):
        text = text[len(_BOM):]
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    return rows[0] if rows else []


def header_fields(path: str) -> list[str] | None:
    raw = first_record(path)
    if raw is None:
        return None
    return split_record(raw.decode("utf-8", errors="replace"))


HEADER_SCHEMA = "path string, header array<string>"


def read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``path`` in, ``(path, header)`` out; empty files give a NULL header."""
    for pdf in batches:
        headers = [header_fields(p) for p in pdf["path"]]
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def normalise_names(fields: list[str]) -> list[str]:
    """Header names compared ignoring case and surrounding white space."""
    return [f.strip().lower() for f in fields]

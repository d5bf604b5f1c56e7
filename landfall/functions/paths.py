"""Path expressions: normalising file URIs, percent-decoding and glob escaping.

Spark spells one file three ways: ``binaryFile`` gives ``file:/a b.csv``, the
``_metadata.file_path`` column and the stream's progress log give the percent-encoded
``file:///a%20b.csv``, and callers pass plain ``/a b.csv``. Every join on paths goes
through :func:`path_key` first.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Hadoop treats as glob syntax in a path given to a reader.
_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def escape_glob(path: str) -> str:
    """Escape glob characters so that a reader loads exactly this path."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def strip_scheme(path: str) -> str:
    """``file:/x``, ``file:///x`` and ``/x`` all become ``/x``; other schemes are kept."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    return path


def percent_decode(col: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8, leaving ``+`` alone (paths are not form data)."""
    protected = F.regexp_replace(col, r"\+", "%2B")
    decoded = F.try_url_decode(protected)
    return F.coalesce(decoded, col)


def path_key(col: Column, encoded: bool = False) -> Column:
    """Normalise a file path column to a scheme-free absolute path.

    ``encoded`` marks percent-encoded spellings (``_metadata.file_path``, progress logs).
    """
    c = percent_decode(col) if encoded else col
    return F.regexp_replace(c, r"^file:/+", "/")


def relative_to(col: Column, root: str) -> Column:
    """Path relative to ``root``; rows outside ``root`` keep their full path."""
    prefix = strip_scheme(root).rstrip("/") + "/"
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def file_name(col: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(col, r"([^/]*)$", 1)


def is_hidden_name(col: Column) -> Column:
    """Names that Spark's file listing skips: a leading ``_`` or ``.``."""
    name = file_name(col)
    return name.startswith("_") | name.startswith(".")


def local_path(path: str) -> str:
    """Turn a ``file:`` URI in either spelling into a local path; other URIs are returned as is."""
    if path.startswith("file:"):
        p = strip_scheme(path)
        return unquote(p) if "%" in p and path.startswith("file:///") else p
    return path


#: Spark's names for object stores whose scheme is another one in Arrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_filesystem(path: str):
    """The Arrow file system that holds ``path``, and the path inside it."""
    from pyarrow import fs

    p = local_path(path)
    if "://" not in p:
        return fs.LocalFileSystem(), p
    scheme, rest = p.split("://", 1)
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}")


def partition_value(col: Column, name: str) -> Column:
    """Value of ``name`` taken from a ``name=value`` directory in the path, else NULL."""
    pattern = r"(?:^|/)" + re.escape(name) + r"=([^/]*)/"
    raw = F.regexp_extract(col, pattern, 1)
    return F.when(raw != "", raw)

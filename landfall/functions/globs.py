"""File-name globs as Java regular expressions, with Hadoop's glob semantics.

Spark applies ``pathGlobFilter`` itself when it reads; this translation serves
listings that must also see what Spark's readers hide (empty files, for instance) and
filters on paths already in a table. ``?`` is one character, ``*`` any run within a
name, ``[...]`` a set or range with ``^`` or ``!`` for negation, ``{a,b}`` alternatives
(nestable), and ``\\`` escapes the next character. Everything else is literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column


def glob_to_regex(glob: str) -> str:
    out = ["^"]
    depth = 0
    i = 0
    n = len(glob)
    while i < n:
        c = glob[i]
        if c == "\\" and i + 1 < n:
            out.append(re.escape(glob[i + 1]))
            i += 2
            continue
        if c == "?":
            out.append("[^/]")
        elif c == "*":
            out.append("[^/]*")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                neg = body[:1] in ("^", "!")
                if neg:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append(("[^" if neg else "[") + body + "]")
                i = j + 1
                continue
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth > 0:
            depth -= 1
            out.append(")")
        elif c == "," and depth > 0:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    out.append("$")
    return "".join(out)


def name_matches(name: Column, glob: str) -> Column:
    """True where ``name`` (a file name, not a path) matches ``glob`` case-sensitively."""
    return name.rlike(glob_to_regex(glob))

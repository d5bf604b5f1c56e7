import re

import pytest

from landfall.functions.globs import glob_to_regex
from landfall.operators.admission import parse_bytes, plan_chunks

NAMES = ["a", "b", "d", "ab", "cd", "cde", "cfh"]


@pytest.mark.parametrize(
    "glob, expected",
    [
        ("?.csv", ["a", "b", "d"]),
        ("[a-z].csv", ["a", "b", "d"]),
        ("*.csv", NAMES),
        ("[abc].csv", ["a", "b"]),
        ("[^a].csv", ["b", "d"]),
        ("{ab,cd}.csv", ["ab", "cd"]),
        ("{ab,c{de,fh}}.csv", ["ab", "cde", "cfh"]),
    ],
)
def test_seven_glob_forms(glob, expected):
    rx = re.compile(glob_to_regex(glob))
    assert [n for n in NAMES if rx.match(n + ".csv")] == expected


def test_glob_is_case_sensitive_and_literal():
    rx = re.compile(glob_to_regex("*.csv"))
    assert not rx.match("x.CSV")
    assert not rx.match("x.csv.tmp")
    assert rx.match("org export [v2] 1.csv")
    assert rx.match("café_1.csv")


def test_byte_sizes():
    assert parse_bytes("3 GB") == 3 * (1 << 30)
    assert parse_bytes("3g") == 3 * (1 << 30)
    assert parse_bytes(17) == 17


def test_chunks_stop_at_first_cap_and_take_oversized_alone():
    files = [{"path": str(i), "length": n} for i, n in enumerate([5, 5, 20, 1, 1, 1])]
    by_bytes = plan_chunks(files, None, 10)
    assert [[f["path"] for f in c] for c in by_bytes] == [["0", "1"], ["2"], ["3", "4", "5"]]
    both = plan_chunks(files, 2, 10)
    assert [[f["path"] for f in c] for c in both] == [["0", "1"], ["2"], ["3", "4"], ["5"]]
    assert plan_chunks([], 1, 1) == []

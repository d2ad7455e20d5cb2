"""Small example graphs whose expected results can be computed by hand. All names are synthetic."""

import math
import re

from tests.datasets import timestamp_at_minute


def edges(text: str) -> list[tuple]:
    """Parse ``(src, dst, weight)`` rows from a string such as ``"2>1:9 3>1:0.5"``."""
    return [
        (int(src), int(dst), float(weight))
        for src, dst, weight in re.findall(r"(\d+)>(\d+):(\S+)", text)
    ]


def make_log_rows(*records: tuple) -> list[tuple]:
    """Build log rows from ``(id, minute, values...)`` records, with ``logged_at`` equal to the event time."""
    return [
        (record_id, timestamp_at_minute(minute), timestamp_at_minute(minute), *values)
        for record_id, minute, *values in records
    ]


REPOS = [
    (1, "o/hub", 10.0),
    (2, "o/alpha", 8.0),
    (3, "o/beta", 6.0),
    (4, "o/gamma", 4.0),
    (5, "o/out", 2.0),
    (6, "o/lonely", 1.0),
]
ACTORS = [(101, "ann"), (102, "bob"), (103, "cy"), (104, "dee")]
EDGES = edges("""
    2>1:9 3>1:7 4>1:5 1>5:99 1>2:1 2>3:3 3>2:4 4>3:2 2>4:1.5
    101>1:6 102>1:4 103>1:4 104>2:3 101>102:2 102>101:8 103>101:1 102>103:0.5 101>104:7
""")

# Covers ties, nulls, NaN, a duplicate edge, a self-loop, an unknown endpoint, and an ID in both vertex tables.
WORKED_EXAMPLE_TABLES = {
    "repos": [
        (1, "a/x", 8.0),
        (2, "a/y", 8.0),
        (3, "b/z", math.nan),
        (4, None, None),
        (5, "B/Z ", 2.0),
    ],
    "actors": [(5, "eve"), (11, "ann"), (12, "bob"), (13, None)],
    "relationships": [
        *edges(
            "2>1:3 3>1:3 1>2:1 3>2:nan 5>3:2 4>4:1 11>1:2 11>1:2 12>1:4 11>2:2 13>4:-1 11>12:0 99>1:1"
        ),
        (2, 3, None),
    ],
    "edge_export": [
        (*row.split(), None)
        for row in ("2 1 3.0", "+01 2 5", "7 8 .5", "3 1 NaN", "11 12 -0", "x 1 1")
    ],
    "edge_lookups": [
        (1, "repo", ["B/Z "], ["a/y"]),
        (2, "repo", ["a/x"], ["a/x"]),
        (3, "actor", ["ann", None], ["bob"]),
        (4, None, ["a/x"], None),
    ],
    "network_requests": make_log_rows(
        *[
            (1, 0, "repo", "a", "x"),
            (1, 0, "repo", "a", "x"),
            (2, 0, "repo", "a", "x"),
            (3, 10, "developer", "A", "X"),
        ],
        *[
            (4, 1500, "repo", "b", "zz"),
            (5, 1500, "repo", "a", "x"),
            (6, 1500, "status", None, None),
        ],
        (7, 1500, "repo", "B", "Z "),
    ),
    "relationship_changes": make_log_rows(
        *[
            (1, 0, "upsert", 11, 1, 9.0),
            (2, 0, "delete", 2, 1, None),
            (3, 5, "DELETE", 12, 1, None),
        ],
        *[(4, 1440, "delete", 12, 1, None), (5, 1439, "upsert", 12, 2, None)],
        *[(7, 1500, "delete", 5, 1, None), (6, 1500, "upsert", 5, 1, 1.0)],
    ),
    "repo_changes": make_log_rows(
        *[
            (1, 10, "upsert", 1, "a/new", 1.0),
            (3, 20, "upsert", 1, "a/x", 1.0),
            (2, 20, "upsert", 1, "a/lost", 1.0),
        ],
        *[
            (4, 10, "delete", 2, None, None),
            (5, 10, "upsert", 4, "c/w", 1.0),
            (6, 10, "upsert", 3, "b/z", 1.0),
        ],
    ),
}

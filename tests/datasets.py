"""Builders for small test datasets. All names and corrupted values are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CHANGE_METADATA_COLUMNS = {
    "change_id": pa.int64(),
    "changed_at": _TIMESTAMP_TYPE,
    "logged_at": _TIMESTAMP_TYPE,
    "op": pa.string(),
}
_REPO_COLUMNS = {"id": pa.int64(), "repo_name": pa.string(), "influence": pa.float64()}
_EDGE_COLUMNS = {"src": pa.int64(), "dst": pa.int64(), "weight": pa.float64()}

COLUMNS = {
    "repos": _REPO_COLUMNS,
    "actors": {"id": pa.int64(), "actor_login": pa.string()},
    "relationships": _EDGE_COLUMNS,
    "edge_export": dict.fromkeys(
        ["from_id", "to_id", "strength", "remark"], pa.string()
    ),
    "network_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "logged_at": _TIMESTAMP_TYPE,
    }
    | dict.fromkeys(["kind", "owner", "repo"], pa.string()),
    "edge_lookups": {"lookup_id": pa.int64(), "vertex_label": pa.string()}
    | dict.fromkeys(["source_names", "target_names"], pa.list_(pa.string())),
    "relationship_changes": _CHANGE_METADATA_COLUMNS | _EDGE_COLUMNS,
    "repo_changes": _CHANGE_METADATA_COLUMNS | _REPO_COLUMNS,
    "actor_reviews": {"actor_id": pa.int64(), "automated": pa.bool_()},
}

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5]
_EDGE_CASE_NAMES = [
    *[
        None,
        None,
        "",
        " ",
        "/",
        "a/b",
        "a/b",
        "A/B",
        " a/b ",
        "a/c",
        "noslash",
        "a/b/c",
        "/x",
        "x/",
    ],
    *[
        "é/é",
        "e\u0301/é",
        "É/é",
        "😀/😀",
        "Ａ/Ａ",
        "😀/a",
        'q/"\\',
        "n/a\nb\u2028c",
        "o/null",
        "long/" + "x" * 300,
    ],
]


def timestamp_at_minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after 2024-03-17 00:00 UTC."""
    return datetime(2024, 3, 17, tzinfo=UTC) + timedelta(minutes=offset)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write a dataset folder with the given rows and return its path. Omitted tables are written empty."""
    for table_name in COLUMNS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small, dense graph covering every edge case the tables may contain."""
    rng = random.Random(seed)
    repo_names = [
        "hub/main",
        "hub/sink",
        "hub/main",
        *_EDGE_CASE_NAMES,
        *(f"own{n % 7}/r{n % 45}" for n in range(55)),
    ]
    repo_ids = [*range(len(repo_names) - 2), -(2**63), 2**63 - 1]
    logins = [*_EDGE_CASE_NAMES, *(f"dev{n % 33}" for n in range(40))]
    actor_ids = [30, 31, *range(1000, 998 + len(logins))]
    ids = [*repo_ids, *actor_ids, -5, 9999]

    def random_weight() -> float | None:
        return rng.choice(
            [1.0, 1.0, 2.0, 2.0, 3.5, 8.0, 16.0, rng.randint(1, 400) / 4, None]
        )

    def random_score() -> float | None:
        return (
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.25 else random_weight()
        )

    edges = [(rng.choice(ids), rng.choice(ids), random_weight()) for _ in range(1100)]
    edges += [
        (rng.choice(ids), rng.choice([0, 0, 0, 1, 2]), random_weight())
        for _ in range(550)
    ]
    edges += [(vertex, vertex, random_weight()) for vertex in [0, *rng.sample(ids, 12)]]
    # Edges with non-finite weights point only to a sink vertex, so they do not propagate to every PageRank score.
    edge_case_sources = [
        40,
        41,
        42,
        43,
        44,
        45,
        46,
        1040,
        1041,
        1042,
        1043,
        1044,
        1045,
        1046,
    ]
    edges = [
        edge
        for edge in edges
        if edge[0] not in {1, 47, *edge_case_sources} and not {50, 1050} & set(edge[:2])
    ]
    edges += [
        (source, 1, weight)
        for source, weight in zip(
            edge_case_sources, _EDGE_CASE_NUMBERS * 2, strict=True
        )
    ]
    edges += [(47, 7001, 2.5), (47, 7002, -2.5), (3, 4, -0.25), (5, 6, 0.0)]
    edges += [(vertex + 1, vertex, 1.0) for vertex in range(200, 225)]
    edges += [(200, 0, 1.0), (300, 301, 1.0), (301, 300, 2.0)]
    edges += [
        (actor, repo, 1.0)
        for repo in range(210, 216)
        for actor in range(1020, 1023 + repo % 3)
    ]
    edges += rng.sample(edges, 120)

    repos = [
        (vertex, name, random_score())
        for vertex, name in zip(repo_ids, repo_names, strict=True)
    ]
    repos += [
        (vertex, f"tail/t{vertex}", -2.0) for vertex in [*range(200, 226), 300, 301]
    ]
    edge_changes = _generate_changes(
        rng,
        400,
        lambda: (
            *rng.choice(edges[::9] + [(3, 50), (1003, 50)] * 3)[:2],
            random_score(),
        ),
    )
    edge_changes.append(
        (
            9000,
            timestamp_at_minute(9000),
            timestamp_at_minute(0),
            "delete",
            300,
            301,
            None,
        )
    )
    changed_repo_ids = [0] * 12 + [*range(20), 500, 501, 502]
    return {
        "repos": repos,
        "actors": list(zip(actor_ids, logins, strict=True)),
        "relationships": edges,
        "edge_export": _generate_edge_export(rng),
        "network_requests": _generate_requests(
            rng, [name for _, name, _ in repos if name and "/" in name]
        ),
        "edge_lookups": _generate_lookups(rng, repo_names + logins + ["nobody"]),
        "relationship_changes": edge_changes,
        "repo_changes": _generate_changes(
            rng,
            200,
            lambda: (
                rng.choice(changed_repo_ids),
                rng.choice(_EDGE_CASE_NAMES[:9]),
                random_score(),
            ),
        ),
        "actor_reviews": [
            (rng.choice(ids), rng.choice([True, False, False, None]))
            for _ in range(200)
        ],
    }


def _generate_edge_export(rng: random.Random) -> list[tuple]:
    valid_weights = ["2", "2.", ".5", "1E+2", " 3.25 ", "+1e-1"]
    rows = [
        (
            str(rng.randrange(25)),
            f"+00{rng.randrange(30)}",
            rng.choice(valid_weights),
            None,
        )
        for _ in range(120)
    ]
    edge_case_ids = [
        None,
        "",
        " 12",
        "12 ",
        "12\n",
        "12.0",
        "1E3",
        "+",
        "１２",
        "9223372036854775808",
        "-9223372036854775808",
    ]
    edge_case_weights = [None, "", ".", "1,5", "inf", "nan", "1d", "0x1p3", "1e"]
    edge_case_weights += ["NaN", "-NaN", " -Infinity", "+Infinity", "1e999", "0"]
    rows += [(text, "1", "1", "odd source") for text in edge_case_ids] + [
        ("1", text, "x", "odd target") for text in edge_case_ids
    ]
    rows += [
        (str(100 + n), str(200 + n), text, "odd weight")
        for n, text in enumerate(edge_case_weights)
    ]
    rows += [
        ("50", "51", "3", None),
        ("50", "51", "-1", None),
        ("50", "52", "-2", None),
        ("52", "53", "1", None),
    ]
    return rows + rows[:10]


def _generate_requests(rng: random.Random, repo_names: list[str]) -> list[tuple]:
    typos = ["HUB/Main ", "hub/mai", "hub/mainn", "hub/mein", "ub/main", "hub/mian"]
    typos += ["😀/😁", "a/", "é/e", "junk/" + "z" * 900]
    rows = []
    for request_id in range(600):
        owner, repo = rng.choice(
            repo_names + typos + ["hub/main"] * 40 + ["tail/t301"] * 4
        ).split("/", 1)
        requested_at = timestamp_at_minute(
            rng.randrange(0, 5000, 15) + rng.choice([0, 0, 0, 1e-5])
        )
        kind = rng.choice(["repo"] * 8 + ["developer"] * 8 + ["status", "Repo", None])
        rows.append(
            (
                request_id,
                requested_at,
                timestamp_at_minute(rng.randrange(9000)),
                kind,
                owner,
                repo if request_id % 40 else None,
            )
        )
    return rows + rng.sample(rows, 60)


def _generate_lookups(rng: random.Random, names: list[str | None]) -> list[tuple]:
    def sample_names() -> list[str | None] | None:
        return (
            rng.choices(names, k=rng.choice([0, 1, 20, 200]))
            if rng.random() < 0.9
            else None
        )

    labels = ["repo"] * 4 + ["actor"] * 4 + ["developer", None]
    return [
        (lookup_id, rng.choice(labels), sample_names(), sample_names())
        for lookup_id in range(60)
    ]


def _generate_changes(
    rng: random.Random, num_changes: int, make_payload
) -> list[tuple]:
    ops = ["upsert"] * 7 + ["delete"] * 3 + ["touch", "DELETE"]
    rows = [
        (
            change_id,
            timestamp_at_minute(60 * rng.randrange(30)),
            timestamp_at_minute(rng.randrange(3000)),
            rng.choice(ops),
            *make_payload(),
        )
        for change_id in range(num_changes)
    ]
    rng.shuffle(rows)
    return rows + rng.sample(rows, num_changes // 10)

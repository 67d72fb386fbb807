"""A full set of input tables containing edge-case rows. All text is synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    HIGHEST,
    LOWEST,
    make_arrow_table,
    utc_timestamp,
    clique,
    messy_graph,
)

VALID_EDGE_LINES = [
    "1,2",
    " +002 ,\t3\r",
    "3,\n1",
    "\x0b1\x0c,\r-0",
    "2,1",
    "7,7",
    f"{LOWEST},{HIGHEST}",
    "0" * 40 + "4," + " " * 5000 + "1",
    "",
    " \t\r\n",
    None,
]
MALFORMED_EDGE_LINES = [
    "1",
    "1,",
    ",1",
    "1,2,3",
    "a,b",
    "1.5,2",
    "1,2\n3,4",
    "1,2\r3,4",
    "\N{ZERO WIDTH NO-BREAK SPACE}1,2",
    "1,2\x00",
    "1,\x1f2",
    "1,2\N{NO-BREAK SPACE}",
    "1,2\N{LINE SEPARATOR}",
    "\N{ARABIC-INDIC DIGIT ONE},2",
    "+-1,2",
    f"1,{HIGHEST + 1}",
    f"{LOWEST - 1},1",
]
EDGE_CASE_ITEM_LINES = [
    " +007",
    "150\r",
    "\n150",
    "-0",
    "",
    " ",
    None,
    "7.0",
    "1 2",
    "-",
    "1e3",
    "200\x00",
]
DATASET_NAMES = [
    "",
    "007",
    "a/b",
    "A b+c%20",
    "_hidden",
    ".dot",
    "Grüße" * 60,
    "x=y*",
    "Case",
    "case",
]
DATASET_NAMES += ["a.txt._COPYING_", "dot."]
BATCH_IDS = [-5, 0, 1, 2, 7, 30, 2**40]


def _make_edge_lines() -> list[tuple]:
    lines = [(name, line) for name in DATASET_NAMES for line in VALID_EDGE_LINES]
    lines += [(f"bad {n}", line) for n, line in enumerate(MALFORMED_EDGE_LINES)]
    lines += [("half bad", line) for line in ("src,dst", "1,2", "2,3", "1,3")]
    lines += [("blank", None), ("blank", ""), ("loops", "5,5")]
    lines += [("social", f"{u},{v}") for u, v in messy_graph(1) if None not in (u, v)]
    lines += [("one color", f"{u},{v}") for u, v in clique(range(0, 5 * 8191, 8191))]
    return [(n - 3, *line) for n, line in enumerate(lines)]


def _make_tables() -> dict[str, tuple[list[tuple], str]]:
    rng = random.Random(3)
    choice = rng.choice
    values = [LOWEST, HIGHEST, -1, 0, 99, 100, 8291, 10**9, 10**9 + 1, None]
    values += [rng.randrange(2 * 10**9) for _ in range(250)]

    def sample_item() -> int | None:
        return (
            4242
            if rng.random() < 0.34
            else values[int(len(values) ** rng.random()) - 1]
        )

    def sample_timestamp(step: int):
        return (
            None
            if rng.random() < 0.05
            else utc_timestamp(step * rng.randrange(-12, 30))
        )

    edges = messy_graph(1)
    endpoints = [vertex for edge in edges for vertex in edge] + [777_777]
    arrivals = [
        (choice(BATCH_IDS), *edge, sample_timestamp(1200))
        for edge in messy_graph(2) + edges[:90] * 2
    ]
    arrivals += [(3, None, 1, None), (-9, 4, 4, utc_timestamp(0))]
    stream = [
        (
            rng.randrange(900),
            choice(BATCH_IDS),
            sample_item(),
            choice([1, 2, -3, None]),
            sample_timestamp(2),
        )
        for _ in range(1500)
    ]
    stream += stream[:40] + [
        (1, 3, None, None, None),
        (2, -9, None, 8, utc_timestamp(0)),
    ]
    lines = (
        [str(sample_item()) for _ in range(600)]
        + EDGE_CASE_ITEM_LINES
        + [str(HIGHEST + 1)]
    )
    item_lines = [(n, choice(BATCH_IDS), line) for n, line in enumerate(lines)] + [
        (-1, 3, "junk")
    ]
    weighted_items = [
        (sample_item(), choice([1, 2, 0, -3, None, 2**34])) for _ in range(200)
    ] + [(5, 4), (5, -4)]
    bounds = [
        LOWEST,
        LOWEST + 1,
        -257,
        -1,
        0,
        100,
        255,
        256,
        4242,
        2**32,
        HIGHEST,
        None,
    ]
    ranges = [(left, right) for left in bounds for right in bounds] + [(0, 255)]
    specs = [
        (3, 7, "shared"),
        (3, 7, "shared"),
        (2, 1, "per_row"),
        (4, 2**31 - 1, "per_row"),
    ]
    specs += [
        (5, 7, "shared"),
        (0, 7, "shared"),
        (1, 0, "shared"),
        (1, 7, "Shared"),
        (None,) * 3,
    ]
    hash_pairs = [(2**40, 1237, 4021), (-2, HIGHEST, LOWEST), (7, -5, 0), (8, 8191, 3)]
    purchases = [
        (rng.randrange(40), choice([*range(200), None]), None) for _ in range(250)
    ]
    purchases += [(40, part, None) for part in range(150)] + purchases[:20]
    return {
        "edge_lines": (_make_edge_lines(), "line_id long, dataset string, line string"),
        "graph_edges": (edges, "src long, dst long"),
        "edge_arrivals": (
            arrivals,
            "batch_id long, src long, dst long, created_at timestamp",
        ),
        "vertex_pairs": (
            [
                (n, choice(endpoints), choice(endpoints), choice([0, 1, 2, None]))
                for n in range(-20, 300)
            ],
            "pair_id long, src long, dst long, linked int",
        ),
        "item_lines": (item_lines, "line_id long, batch_id long, line string"),
        "item_stream": (
            stream,
            "record_id long, batch_id long, item long, sender_id long, sent_at timestamp",
        ),
        "weighted_items": (weighted_items, "item long, freq long"),
        "probe_items": (
            list(enumerate(values + [4242, 4242, 31])),
            "probe_id long, item long",
        ),
        "hash_pairs": (hash_pairs, "j long, a long, b long"),
        "sketch_specs": (
            [(n, *spec) for n, spec in enumerate(specs)],
            "spec_id long, sketch_depth int, sketch_width int, sign_mode string",
        ),
        "item_ranges": (
            [(n, *item_range) for n, item_range in enumerate(ranges)],
            "range_id long, range_left long, range_right long",
        ),
        "lineitem": (purchases, "l_orderkey long, l_partkey long, l_suppkey long"),
        "orders": ([(1, 9), (2, -9), (3, None)], "o_orderkey long, o_custkey long"),
        "events": ([(1, 5), (1, 5), (2, LOWEST)], "event_id long, user_id long"),
    }


def write_edge_case_tables(output_dir: Path) -> str:
    for name, (rows, schema) in _make_tables().items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write empty input tables, keeping rows only in the three configuration tables."""
    for name, (rows, schema) in _make_tables().items():
        output_rows = (
            rows if name in ("hash_pairs", "sketch_specs", "item_ranges") else []
        )
        pq.write_table(
            make_arrow_table(output_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

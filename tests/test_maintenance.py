from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from tests import brute_force
from tests.building import make_edge_df, items, messy_graph, table
from tests.comparing import rows
from wedgework.maintenance.edge_ingest import EdgeIngest
from wedgework.maintenance.merged_tables import EdgeTable, FrequencyTable
from wedgework.maintenance.saved_sketches import (
    add_to_sketch,
    load_sketch,
    merge_saved_sketches,
)
from wedgework.maintenance.vertex_triangles import VertexTriangleTable
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.validation import InputChanged, SettingsMismatch

SPEC = SketchSpec(depth=3, width=8)


def test_edge_merge_handles_replayed_overlapping_and_out_of_order_loads(
    either_spark, path
):
    update_rows = [
        (0, 2, 1),
        (0, 3, 4),
        (1, 4, 3),
        (1, 4, 3),
        (2, 5, 6),
        (2, 7, 7),
        (2, None, 1),
    ]
    updates_df = table(either_spark, update_rows, "batch_id long, src long, dst long")
    for batch_ids in ("1, 2", "1, 2", "0, 1"):
        edge_table = EdgeTable(either_spark, path)
        edge_table.initialize(make_edge_df(either_spark, [(1, 2), (2, 1), (8, 9)]))
        edge_table.merge(updates_df.filter(f"batch_id IN ({batch_ids})"))

    assert rows(edge_table.read()) == [
        (1, 2, 3, False, 0),
        (3, 4, 3, True, 1),
        (5, 6, 1, True, 2),
        (8, 9, 1, False, None),
    ]


def test_frequency_merge_is_idempotent(spark, path):
    frequency_table = FrequencyTable(spark, path)
    frequency_table.initialize(
        table(spark, [(1, 5), (1, -5), (2, -3), (3, None)], "item long, freq long")
    )
    for _ in range(2):
        frequency_table.merge(
            table(
                spark, [(4, 2), (6, 9), (4, 9), (6, None)], "batch_id long, item long"
            )
        )
    assert rows(frequency_table.read()) == [(1, 0, None), (2, -2, 4), (9, 2, 6)]


def test_vertex_triangle_updates_are_incremental_and_idempotent(spark, path):
    edges = messy_graph(11)
    triangle_table = VertexTriangleTable(spark, path)
    triangle_table.initialize(make_edge_df(spark, edges[:150]))
    for batch in (edges[140:200], edges[200:], edges[200:]):
        triangle_table.add_edges(make_edge_df(spark, batch))

    counts_before, counts_after = (
        Counter(
            vertex for triangle in brute_force.triangles(graph) for vertex in triangle
        )
        for graph in (edges[:150], edges)
    )
    vertices = sorted(brute_force.neighbor_sets(edges))
    assert rows(triangle_table.read()) == [
        (v, counts_before[v], counts_after[v]) for v in vertices
    ]


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, path):
    # The malformed lines are synthetic test data.
    records = [
        ("a", "1,2"),
        ("a", " 2, +1"),
        ("a", " src,dst "),
        ("a", "1"),
        ("a", None),
    ]
    records += [("b/c", "1,2"), ("b/c", "3,3"), ("b/c", f"1,{2**63}")]
    lines_df = table(
        spark,
        [(n, *record) for n, record in enumerate(records)],
        "line_id long, dataset string, line string",
    )
    for batch_df in (lines_df.filter("dataset = 'a'"), lines_df, lines_df):
        ingest = EdgeIngest(spark, path)
        ingest.load(batch_df)

    assert rows(ingest.edges()) == [("a", 1, 2, 2), ("b/c", 1, 2, 1)]
    assert rows(ingest.edges("b/c")) == [("b/c", 1, 2, 1)]
    assert rows(ingest.quarantine()) == [
        (2, "a", " src,dst ", "not an integer"),
        (3, "a", "1", "not two fields"),
        (7, "b/c", f"1,{2**63}", "beyond 64 bits"),
    ]


def test_ingest_loads_appended_lines_and_rejects_modified_lines(spark, path):
    def ingest_lines(*lines):
        records = [(n, "a", line) for n, line in enumerate(lines)]
        EdgeIngest(spark, path).load(
            table(spark, records, "line_id long, dataset string, line string")
        )

    ingest_lines("1,2")
    ingest_lines("1,2", "2,1", "2,3")
    with pytest.raises(InputChanged):
        ingest_lines("1,2", "2,9", "2,3", "4,5")

    assert rows(EdgeIngest(spark, path).edges()) == [("a", 1, 2, 2), ("a", 2, 3, 1)]


def test_ingest_writes_one_file_per_small_dataset(spark, path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = [
        "id AS line_id",
        "concat('day', id % 40) AS dataset",
        "concat(id, ',-1') AS line",
    ]
    ingest = EdgeIngest(session, path)
    ingest.load(session.range(400).selectExpr(*columns))

    assert (ingest.edges().count(), len(ingest.edges().inputFiles())) == (400, 40)


def test_add_to_sketch_is_idempotent_and_rejects_changed_settings_or_input(spark, path):
    for load_name, values in (
        ("monday", [1, 2, 2]),
        ("tuesday", [2, 3]),
        ("tuesday", [2, 3]),
    ):
        add_to_sketch(path, load_name, items(spark, values), SPEC)
    with pytest.raises(SettingsMismatch):
        add_to_sketch(path, "wednesday", items(spark, [4]), replace(SPEC, width=9))
    with pytest.raises(InputChanged):
        add_to_sketch(path, "monday", items(spark, [1, 2, 2, 4]), SPEC)

    saved_sketch = load_sketch(spark, path)
    assert saved_sketch.spec == SPEC
    assert rows(saved_sketch.cells) == rows(
        CountSketch.of(items(spark, [1, 2, 2, 2, 3]), SPEC).cells
    )


def test_merging_saved_sketches_requires_matching_settings(spark, path):
    sender_items_df = table(spark, [(1, 5), (None, 6)], "sender_id long, item long")
    add_to_sketch(f"{path}/east", "load", sender_items_df, SPEC, by=["sender_id"])
    add_to_sketch(f"{path}/west", "load", items(spark, [6, 7]), SPEC)
    add_to_sketch(f"{path}/north", "load", items(spark, [8]), replace(SPEC, seed=1))

    merged_sketch = merge_saved_sketches(spark, [f"{path}/east", f"{path}/west"])
    assert rows(merged_sketch.cells) == rows(
        CountSketch.of(items(spark, [5, 6, 6, 7]), SPEC).cells
    )
    with pytest.raises(SettingsMismatch):
        merge_saved_sketches(spark, [f"{path}/east", f"{path}/north"])

from __future__ import annotations

import gzip

import pytest

from tests.comparing import rows
from wedgework import reports
from wedgework.sources.edge_files import read_edge_list


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a b+c.txt").write_bytes(b"0,1\r\n 1 , 2\r\n\r\n2,0\r\n2,0\r\n5,5")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"7,8\n"))
    (tmp_path / "empty").touch()
    # A file with a synthetic malformed line.
    (tmp_path / "broken.csv").write_text("1,2\n1,\n")
    return str(tmp_path)


def test_file_with_malformed_line_is_rejected_even_for_count(spark, folder, caplog):
    edges_df = read_edge_list(spark, folder)

    assert edges_df.count() == 6
    assert rows(edges_df.select("dataset").distinct()) == [
        ("a b+c.txt",),
        ("packed.gz",),
    ]
    assert "broken.csv" in caplog.text
    with pytest.raises(ValueError, match="broken.csv"):
        read_edge_list(spark, folder, fail_fast=True)


@pytest.mark.parametrize(
    ("flag", "method", "triangles"), [(0, "approx", 16), (-3, "exact", 1)]
)
def test_nonzero_flag_selects_exact_method(spark, folder, flag, method, triangles):
    assert rows(
        reports.triangle_report(spark, folder, colors=4, repetitions=1, exact=flag)
    ) == [
        ("a b+c.txt", 5, 4, 1, method, triangles),
        ("broken.csv", None, 4, 1, method, None),
        ("empty", 0, 4, 1, method, 0),
        ("packed.gz", 1, 4, 1, method, 0),
    ]


def test_comparison_report_on_large_files_matching_glob(salting_spark, folder):
    report_df = reports.comparison_report(
        salting_spark, f"{folder}/[ab]*", colors=1, repetitions=7
    )
    assert rows(report_df) == [
        ("a b+c.txt", 5, 1, 7, 1, 1),
        ("broken.csv", None, 1, 7, None, None),
    ]


def test_edge_count_includes_unsampled_lines_with_many_colors(spark, tmp_path):
    (tmp_path / "edges").write_text("0,8191\n8191,16382\n0,16382\n1,2\n2,3\n1,3\n")
    report_df = reports.triangle_report(
        spark, str(tmp_path), colors=100, repetitions=3, exact=0
    )
    assert rows(report_df) == [("edges", 6, 100, 3, "approx", 100**2)]


def test_part_files_can_be_read_as_one_graph(spark, tmp_path):
    (tmp_path / "part-0").write_text("1,2\n2,3\n")
    (tmp_path / "part-1").write_text("3,1\n")
    report_df = reports.triangle_report(
        spark, str(tmp_path), 1, 1, exact=1, name="whole"
    )
    assert rows(report_df) == [("whole", 3, 1, 1, "exact", 1)]


def test_rejects_invalid_parameters_and_missing_path(spark, folder):
    with pytest.raises(ValueError, match="colors"):
        reports.comparison_report(spark, folder, colors=0, repetitions=1)
    with pytest.raises(ValueError, match="repetitions"):
        reports.triangle_report(spark, folder, colors=1, repetitions=0, exact=1)
    with pytest.raises(FileNotFoundError):
        reports.triangle_report(
            spark, f"{folder}/missing", colors=1, repetitions=1, exact=1
        )

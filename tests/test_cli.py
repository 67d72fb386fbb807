from __future__ import annotations

import re
import sys
from pathlib import Path

import pytest

from tests.comparing import rows
from wedgework.cli import main
from wedgework.jobs import get_all_jobs


@pytest.fixture
def edge_file(tmp_path):
    (tmp_path / "edges.txt").write_text("0,1\n1,2\n0,2\n")
    return str(tmp_path / "edges.txt")


def test_triangles_writes_report_and_refuses_to_overwrite(spark, edge_file, path):
    command = [
        "triangles",
        edge_file,
        "--colors=2",
        "--repetitions=3",
        "--exact=1",
        "--output",
        path,
    ]

    assert main(command) == 0
    assert main(command) == 2
    assert rows(spark.read.parquet(path)) == [("edges.txt", 3, 2, 3, "exact", 1)]


def test_invalid_arguments_exit_with_error_message(spark, edge_file, capsys):
    assert main(["compare", edge_file, "--colors=0", "--repetitions=1"]) == 2
    assert "colors must be at least 1" in capsys.readouterr().err
    assert main(["compare", f"{edge_file}.gone", "--colors=1", "--repetitions=1"]) == 2
    assert "no edge files" in capsys.readouterr().err
    assert main(["run", "triangle_count", f"{edge_file}.gone"]) == 2
    assert "no table" in capsys.readouterr().err
    assert (
        main(["run", "stream_triangles_fixed_memory", edge_file, "--set", "capacity=0"])
        == 2
    )
    assert "capacity must be at least 1" in capsys.readouterr().err


def test_stream_processes_new_files_on_restart(spark, tmp_path, path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = ["stream", "--depth=3", "--width=64", "--left=1", "--right=5", "--top=2"]
    command += ["--state", path, "--option", f"path={input_dir}"]

    for name, n_total in (("first", 3), ("second", 6)):
        (input_dir / name).write_text("1\n1\n9\n")
        assert main(command) == 0
        assert f"n_total|{n_total}\n" in capsys.readouterr().out.replace(" ", "")
    assert main([*command, "--width=65"]) == 2


def test_stream_with_backlog_stops_at_batch_reaching_threshold(spark, tmp_path, capsys):
    (tmp_path / "text").mkdir()
    for file_index in range(20):
        (tmp_path / "text" / str(file_index)).write_text("1\n2\n3\n")
    lines_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS line_id", "id div 3 AS batch_id", "'2' AS line"
    )
    lines_df.write.parquet(str(tmp_path / "parquet"))

    for fmt in ("text", "parquet"):
        command = [
            "stream",
            "--depth=3",
            "--width=64",
            "--left=1",
            "--right=5",
            "--top=2",
            "--threshold=4",
        ]
        command += [
            f"--state={tmp_path}/{fmt}-state",
            f"--format={fmt}",
            f"--option=path={tmp_path}/{fmt}",
        ]
        assert main(command) == 0
        assert "n_total|6\n" in capsys.readouterr().out.replace(" ", "")


def test_package_imports_only_declared_dependencies():
    root = Path(__file__).parents[1]
    declared = re.search(
        r"^dependencies = (.*)", (root / "pyproject.toml").read_text(), re.MULTILINE
    )[1]
    sources = [
        file for file in root.glob("wedgework/**/*.py") if "llm" not in file.parts
    ]
    code = "".join(file.read_text() for file in sources)
    imported = set(
        re.findall(r"^(?:from (?=\S+ import)|import )(\w+)", code, re.MULTILINE)
    )
    assert imported - sys.stdlib_module_names - {"wedgework"} <= set(
        re.findall(r'"(\w+)', declared)
    )


def test_run_writes_results_and_invalid_rows(spark, sample_tables, path):
    assert (
        main(
            [
                "run",
                "range_reports",
                sample_tables,
                f"--output={path}/out",
                f"--state={path}",
            ]
        )
        == 0
    )

    report_df, invalid_df = (
        spark.read.parquet(f"{path}/{name}") for name in ("out", "invalid_ranges")
    )
    ranges_df = spark.read.parquet(f"{sample_tables}/item_ranges.parquet")
    assert (
        report_df.count() + invalid_df.filter("reason IS NOT NULL").count()
        == ranges_df.count()
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )

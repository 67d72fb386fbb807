"""Command-line interface. Run with ``python -m wedgework <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wedgework import reports
from wedgework.functions.hashing import DEFAULT_PRIME, DEFAULT_SEED, hash_pairs
from wedgework.jobs import get_all_jobs
from wedgework.operators.sketch import HASHINGS, SIGN_MODES, SketchSpec
from wedgework.plans.scratch import ScratchScope
from wedgework.sources import files
from wedgework.sources.item_lines import open_line_stream
from wedgework.sources.tables import write_result
from wedgework.streaming.admission import DEFAULT_THRESHOLD
from wedgework.streaming.lines import FrequencyReport

_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid parameters or paths."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        if getattr(args, "output", None) and files.exists(_spark(), args.output):
            raise FileExistsError(f"{args.output} exists already")
        with ScratchScope() as scratch:
            args.command(args)
            scratch.sweep()
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"wedgework: {error}", file=sys.stderr)
        return 2
    return 0


def _spark() -> SparkSession:
    return SparkSession.builder.appName("wedgework").getOrCreate()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_options(given: argparse.Namespace) -> dict:
    return {"seed": given.seed, "prime": given.prime, "name": given.name}


def _run_compare(given: argparse.Namespace) -> None:
    report = reports.comparison_report(
        _spark(), given.input, given.colors, given.repetitions, **_report_options(given)
    )
    _show(write_result(report, given.output, "triangle-comparison"))


def _run_triangles(given: argparse.Namespace) -> None:
    report = reports.triangle_report(
        _spark(),
        given.input,
        given.colors,
        given.repetitions,
        given.exact,
        **_report_options(given),
    )
    _show(write_result(report, given.output, "triangle-report"))


def _run_motifs(given: argparse.Namespace) -> None:
    _show(
        write_result(
            reports.motif_report(_spark(), given.input, given.name),
            given.output,
            "motif-report",
        )
    )


def _stream(given: argparse.Namespace) -> None:
    seed = DEFAULT_SEED if given.seed is None else given.seed
    pairs = hash_pairs(given.depth, given.seed, given.prime)
    spec = SketchSpec(
        given.depth, given.width, given.sign_mode, seed, given.hashing, pairs
    )
    spark = _spark()
    job = FrequencyReport(
        spark, given.state, spec, given.left, given.right, given.top, given.threshold
    )
    if given.expire_after is not None:
        job.store.expire_after(given.expire_after)
    lines_df = open_line_stream(spark, given.format, **dict(given.option))
    if given.follow:
        job.follow(lines_df, timeout=given.timeout)
    else:
        job.catch_up(lines_df)
    _show(job.write_top_items().orderBy("rank"))
    job.write_summary().show(truncate=False, vertical=True)


def _run(given: argparse.Namespace) -> None:
    job = get_all_jobs()[given.job]
    valid_params = list(inspect.signature(job).parameters)[2:]
    options: dict[str, int | str] = {name: int(value) for name, value in given.set}
    if unknown_params := options.keys() - valid_params:
        raise ValueError(f"{given.job} has no parameter {min(unknown_params)}")
    if given.state and "output" not in valid_params:
        raise ValueError(f"{given.job} keeps no state")
    if given.state:
        options["output"] = given.state
    _show(write_result(job(_spark(), given.tables, **options), given.output, given.job))


def _list_jobs(given: argparse.Namespace) -> None:
    lines = [
        f"{name:31}{inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in get_all_jobs().items()
    ]
    sys.stdout.write("".join(lines).replace("``", ""))


def _parse_option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    hashing_parser = argparse.ArgumentParser(add_help=False)
    hashing_parser.add_argument(
        "--seed", type=int, help="draw other hash functions than the standard ones"
    )
    hashing_parser.add_argument(
        "--prime", type=int, default=DEFAULT_PRIME, help="modulus of the hash"
    )

    edges_parser = argparse.ArgumentParser(add_help=False)
    edges_parser.add_argument(
        "input", help="an edge file, a folder of them or a glob pattern"
    )
    edges_parser.add_argument(
        "--name", help="read all files as parts of one graph with this name"
    )
    edges_parser.add_argument("--output", help="new folder for the report")

    graph_parser = argparse.ArgumentParser(
        add_help=False, parents=[edges_parser, hashing_parser]
    )
    graph_parser.add_argument("--colors", type=int, required=True)
    graph_parser.add_argument("--repetitions", type=int, required=True)

    parser = argparse.ArgumentParser(
        prog="wedgework", description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(required=True)

    compare_parser = subparsers.add_parser(
        "compare", parents=[graph_parser], help="compare two triangle estimates"
    )
    compare_parser.set_defaults(command=_run_compare)

    triangles_parser = subparsers.add_parser(
        "triangles", parents=[graph_parser], help="count triangles"
    )
    triangles_parser.add_argument(
        "--exact", type=int, default=0, help="0 estimates, anything else counts"
    )
    triangles_parser.set_defaults(command=_run_triangles)

    motifs_parser = subparsers.add_parser(
        "motifs", parents=[edges_parser], help="count the shapes on four vertices"
    )
    motifs_parser.set_defaults(command=_run_motifs)

    stream_parser = subparsers.add_parser(
        "stream", parents=[hashing_parser], help="report on a stream of items"
    )
    for name in ("--depth", "--width", "--left", "--right", "--top"):
        stream_parser.add_argument(name, type=int, required=True)
    stream_parser.add_argument(
        "--state", required=True, help="folder to keep the job's tables in"
    )
    stream_parser.add_argument(
        "--format",
        default="text",
        help="streaming source: text, parquet, kafka, socket",
    )
    stream_parser.add_argument(
        "--option", type=_parse_option, action="append", default=[], metavar="KEY=VALUE"
    )
    stream_parser.add_argument("--sign-mode", choices=SIGN_MODES, default="shared")
    stream_parser.add_argument("--hashing", choices=HASHINGS, default="affine")
    stream_parser.add_argument("--threshold", type=int, default=DEFAULT_THRESHOLD)
    stream_parser.add_argument(
        "--follow", action="store_true", help="wait for input up to the threshold"
    )
    stream_parser.add_argument(
        "--timeout", type=float, default=math.inf, help="seconds to follow at most"
    )
    stream_parser.add_argument(
        "--expire-after",
        type=int,
        metavar="COMMITS",
        help="remove state that is this far behind",
    )
    stream_parser.set_defaults(command=_stream)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "tables", help="folder that holds the <name>.parquet tables"
    )
    run_parser.add_argument("--output", help="new folder for the result")
    run_parser.add_argument(
        "--state", help="folder for what the job stores; reuse it to resume"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="PARAMETER=NUMBER",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser

"""Persistent job state: Parquet tables updated together in atomic commits.

::

    <path>/tables/<table>/<part>/    immutable Parquet data
    <path>/commits/<number>.json     the job's settings, its state values and the live parts

New parts are invisible until the next commit file references them, so a run that fails midway
leaves the previous state intact. Nothing is ever overwritten, and nothing is deleted unless
:meth:`Store.expire_after` enables expiration. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from wedgework.functions.literals import literal_table
from wedgework.plans.scratch import MaterializedTable, save
from wedgework.plans.shapes import union_by_name
from wedgework.sources import files
from wedgework.validation import SettingsMismatch, require_positive

# When a table reaches this many parts, the newest are compacted into one to keep reads fast.
MAX_PARTS = 32


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store. Writes append by default.

    If ``key`` is set, writes upsert on that key.
    A ``snapshot`` table is fully replaced by each write. Each file is sorted by ``sort_by``, so
    that a filter on those columns reads only the Parquet pages that can match.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    snapshot: bool = False
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()


class Store:
    """The state store at ``path``. If ``settings`` are given, they must match any saved settings."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Mapping[str, Any] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        expected_settings = (
            None if settings is None else json.loads(json.dumps(settings))
        )
        self._head = {
            "number": 0,
            "settings": expected_settings,
            "values": {},
            "parts": {},
        }
        self._kept_commits: int | None = None
        # Maps each part and commit file written by this instance to the last commit number that references it.
        self._written: dict[str, int] = {}
        if latest_commit := files.last_glob_name(spark, f"{self.path}/commits/*.json"):
            self._head = json.loads(
                files.read_text(spark, f"{self.path}/commits/{latest_commit}")
            )
        elif expected_settings is None:
            raise FileNotFoundError(f"nothing is saved at {path}")
        if expected_settings is not None and expected_settings != self.settings:
            raise SettingsMismatch(
                f"{path} was saved with {self.settings}, not {expected_settings}"
            )

    @property
    def n_commits(self) -> int:
        return self._head["number"]

    @property
    def settings(self) -> dict[str, Any]:
        return self._head["settings"]

    @property
    def values(self) -> Mapping[str, Any]:
        """Small state values that persist across commits, such as a running total."""
        return self._head["values"]

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit; the result is empty if it was never written."""
        return self._read_parts(table, self._live_parts(table))

    def expire_after(self, n_commits: int) -> None:
        """Expire files this instance writes from now on, once they are unreferenced for ``n_commits`` commits.

        This bounds storage for a job with fixed-size state, however long it runs. Readers must finish
        within that many commits. Files written by earlier runs are never deleted.
        """
        require_positive(n_commits=n_commits)
        self._kept_commits = n_commits

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and commit them atomically if the ``with`` block exits without error."""
        commit = Commit(self)
        yield commit
        head = {
            "number": self.n_commits + 1,
            "settings": self.settings,
            "values": {**self.values, **commit.values},
            "parts": {**self._head["parts"], **commit.parts},
        }
        commit_path = f"{self.path}/commits/{head['number']:012d}.json"
        files.write_atomically(
            self.spark, commit_path, json.dumps(head, indent=1).encode()
        )
        self._head = head
        if self._kept_commits:
            self._written[commit_path] = self.n_commits
            self._expire()

    def _expire(self) -> None:
        live_parts = {part for parts in self._head["parts"].values() for part in parts}
        for path, last_referenced in list(self._written.items()):
            if path.rpartition("/")[2] in live_parts:
                self._written[path] = self.n_commits
            elif last_referenced <= self.n_commits - self._kept_commits:
                files.remove(self.spark, path)
                del self._written[path]

    def _live_parts(self, table: Table) -> dict[str, int]:
        """Return a mapping of part name to row count, oldest part first."""
        return self._head["parts"].get(table.name, {})

    def _read_parts(self, table: Table, parts: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        paths = [self._part_path(table, part) for part in parts]
        if not paths:
            return literal_table(self.spark, [], table.schema).limit(0)
        if table.key and len(paths) > 1:
            return _get_latest_records(
                [reader.parquet(path) for path in paths], list(table.key)
            )
        if table.partition_by:
            return union_by_name(reader.parquet(path) for path in paths)
        return reader.parquet(*paths)

    def _write_part(
        self, table: Table, df: DataFrame, **metrics: Column
    ) -> tuple[str, MaterializedTable]:
        part = f"{self.n_commits + 1:012d}-{uuid.uuid4().hex[:12]}"
        typed_df = df.to(StructType.fromDDL(table.schema))
        sorted_df = (
            typed_df.sortWithinPartitions(*table.sort_by) if table.sort_by else typed_df
        )
        saved = save(
            sorted_df, self._part_path(table, part), table.partition_by, **metrics
        )
        if self._kept_commits:
            self._written[saved.path] = self.n_commits + 1
        return part, saved

    def _part_path(self, table: Table, part: str) -> str:
        return f"{self.path}/tables/{table.name}/{part}"


class Commit:
    """The pending changes of one :meth:`Store.commit` block."""

    def __init__(self, store: Store):
        self._store = store
        self.values: dict[str, Any] = {}
        self.parts: dict[str, dict[str, int]] = {}

    def write(
        self, table: Table, df: DataFrame, **metrics: Column
    ) -> MaterializedTable:
        """Write ``df`` to ``table`` and return only the new rows, read back from storage."""
        part, saved = self._store._write_part(table, df, **metrics)
        parts = (
            {}
            if table.snapshot
            else self.parts.get(table.name, self._store._live_parts(table))
        )
        if saved.size:
            parts = parts | {part: saved.size}
        self.parts[table.name] = (
            self._compacted(table, parts) if len(parts) >= MAX_PARTS else parts
        )
        return saved

    def write_all(self, writes: Mapping[Table, DataFrame]) -> None:
        """Write several independent tables as concurrent Spark jobs."""
        with ThreadPoolExecutor(len(writes)) as pool:
            inherit_job_group = inheritable_thread_target(self._store.spark)
            futures = [
                pool.submit(inherit_job_group(self.write), *write)
                for write in writes.items()
            ]
        for future in futures:
            future.result()

    def _compacted(self, table: Table, parts: dict[str, int]) -> dict[str, int]:
        """Compact parts, skipping old ones larger than all later parts combined to limit write amplification."""
        names, sizes = list(parts), list(parts.values())
        n_skipped = 0
        while n_skipped < len(names) - 2 and sizes[n_skipped] > sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        part, saved = self._store._write_part(
            table, self._store._read_parts(table, names[n_skipped:])
        )
        return {name: parts[name] for name in names[:n_skipped]} | {part: saved.size}


def _get_latest_records(parts: list[DataFrame], key: list[str]) -> DataFrame:
    """Return the latest record per key. The first part, usually the largest, is anti-joined, not aggregated."""
    base, *deltas = parts
    updates = union_by_name(
        part.withColumn("_part", lit(i)) for i, part in enumerate(deltas)
    )
    value_cols = [name for name in base.columns if name not in key]
    latest_updates = updates.groupBy(key).agg(
        *[max_by(name, "_part").alias(name) for name in value_cols]
    )
    return (
        base.join(updates, key, "anti").unionByName(latest_updates).select(base.columns)
    )

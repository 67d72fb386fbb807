"""Count Sketch persistence. Counters are saved together with the settings needed to interpret them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.numeric import total, wide_product
from wedgework.operators.sketch import CELL_KEY, CountSketch, SketchSpec
from wedgework.sources.store import Store, Table
from wedgework.validation import InputChanged

_CELL_SCHEMA = "row_id int, bucket int, counter long"


def sketch_settings(
    spec: SketchSpec, groups: Sequence[tuple[str, str]] = ()
) -> dict[str, Any]:
    """Build the store settings for one sketch per group. ``groups`` lists ``(column name, type)`` pairs."""
    return {"sketch": spec.to_dict(), "groups": list(groups)}


def sketch_table(store: Store) -> Table:
    """Return the cell table definition for a store configured with :func:`sketch_settings`."""
    group_fields = [
        f"`{name}` {data_type}" for name, data_type in store.settings["groups"]
    ]
    return Table("sketch", ", ".join([*group_fields, _CELL_SCHEMA]), snapshot=True)


def read_stored_sketch(store: Store) -> CountSketch:
    """Read the sketch as of the store's latest commit."""
    spec = SketchSpec.from_dict(store.settings["sketch"])
    by = tuple(name for name, _ in store.settings["groups"])
    return CountSketch(store.read(sketch_table(store)), spec, by)


def load_sketch(spark: SparkSession, path: str) -> CountSketch:
    """Load the sketch saved at ``path`` by :func:`add_to_sketch` or by a streaming job."""
    return read_stored_sketch(Store(spark, path))


def add_to_sketch(
    path: str,
    load_name: str,
    items: DataFrame,
    spec: SketchSpec,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> None:
    """Add ``items`` to the sketch saved at ``path``, creating it if it does not exist.

    Only the saved counters and the new items are read. If ``load_name`` was already applied, the load is
    skipped, or raises ``InputChanged`` if its checksum differs. Raises ``SettingsMismatch`` if the settings
    differ from the saved ones.
    """
    store = Store(
        items.sparkSession, path, sketch_settings(spec, items.select(*by).dtypes)
    )
    # The checksum is linear like the sketch, so a load's checksum equals the change in the total checksum.
    checksum = total(wide_product("counter", F.hash(*by, *CELL_KEY)))
    load_checksums = store.values.get("load_checksums", {})
    if load_name not in load_checksums:
        updated = read_stored_sketch(store).update(items, weight)
        with store.commit() as commit:
            written = commit.write(
                sketch_table(store), updated.cells, checksum=checksum
            )
            checksum_delta = int(written.metrics["checksum"]) - sum(
                load_checksums.values()
            )
            commit.values["load_checksums"] = load_checksums | {
                load_name: checksum_delta
            }
    elif (
        CountSketch.of(items, spec, weight, by).cells.agg(checksum).first()[0]
        != load_checksums[load_name]
    ):
        raise InputChanged(
            f"{load_name} has changed since it was added; give new rows a new name"
        )


def merge_saved_sketches(spark: SparkSession, paths: Sequence[str]) -> CountSketch:
    """Merge all groups of the sketches saved at ``paths`` into one sketch. Their settings must match."""
    first, *others = (load_sketch(spark, path).merge_groups() for path in paths)
    return first.merge(*others)

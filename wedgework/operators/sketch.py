"""The Count Sketch (Charikar, Chen and Farach-Colton 2002) as a table of counters.

Each of ``depth`` rows hashes an item to one of ``width`` counters and adds the item's sign, +1 or
-1. A sketch is a sum over its items, so it is built by one aggregation whose shuffle does not grow
with the input, and sketches with the same settings can be added and subtracted element-wise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, pmod, when

from wedgework.functions.hashing import (
    DEFAULT_SEED,
    HashPair,
    hash_pairs,
    md5_sign,
    mixed_hash,
    mixed_sign,
)
from wedgework.functions.numeric import (
    WIDE_INTEGER,
    median_of,
    median_with_zeros,
    normalized_moment,
    sum_of_squares,
    total,
    wide_product,
)
from wedgework.plans.joins import fits_broadcast, lookup
from wedgework.plans.scratch import materialize
from wedgework.plans.shapes import union_by_name, unpivot_columns
from wedgework.validation import SettingsMismatch, require_positive

SIGN_MODES = ("shared", "per_row")
HASHINGS = ("affine", "xxhash")
CELL_KEY = ("row_id", "bucket")

_MAX_RESIDUES = 2**16


@dataclass(frozen=True)
class SketchSpec:
    """Dimensions and hash settings of a Count Sketch.

    sign_mode
        ``per_row`` uses an independent sign hash for each row, as in the published algorithm.
        ``shared`` uses one sign hash for all rows, which is cheaper but correlates their errors.
    hashing
        ``affine`` derives buckets from ``pairs`` and signs from MD5, which any other system can
        reproduce; items that are equal modulo the pairs' prime collide in every row. ``xxhash``
        derives both from ``seed`` alone, is faster and has no such collisions.
    pairs
        Affine hash coefficients, one pair per row. Defaults to the standard pairs.
    row_labels
        The salt for each row's sign hash. Defaults to the row index.
    """

    depth: int
    width: int
    sign_mode: str = "per_row"
    seed: int = DEFAULT_SEED
    hashing: str = "affine"
    pairs: tuple[HashPair, ...] = ()
    row_labels: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        if self.sign_mode not in SIGN_MODES:
            raise ValueError(
                f"sign_mode must be one of {SIGN_MODES}, got {self.sign_mode!r}"
            )
        if self.hashing not in HASHINGS:
            raise ValueError(f"hashing must be one of {HASHINGS}, got {self.hashing!r}")
        object.__setattr__(self, "pairs", tuple(self.pairs or hash_pairs(self.depth)))
        object.__setattr__(
            self, "row_labels", tuple(self.row_labels or range(self.depth))
        )
        if not len(self.pairs) == len(self.row_labels) == self.depth:
            raise ValueError(
                f"a sketch of depth {self.depth} needs as many pairs and row labels"
            )
        if any(pair.prime != self.prime for pair in self.pairs):
            raise ValueError("all pairs of a sketch must have the same prime")

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> SketchSpec:
        return cls(**{**data, "pairs": [HashPair(**pair) for pair in data["pairs"]]})

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def prime(self) -> int:
        return self.pairs[0].prime

    @cached_property
    def positions(self) -> list[Column]:
        """The hash of ``item`` for each sketch row, before reduction modulo the width."""
        if self.hashing == "affine":
            return [pair.of("item") for pair in self.pairs]
        item = col("item").cast("long")
        return [
            mixed_hash(f"bucket:{self.seed}:{row_id}", item)
            for row_id in range(self.depth)
        ]

    @cached_property
    def buckets(self) -> list[Column]:
        width = lit(self.width)
        return [pmod(position, width).cast("int") for position in self.positions]

    @property
    def sign_names(self) -> list[str]:
        """The name of the :attr:`signs` column used by each sketch row."""
        return [f"_sign:{self.hashing}:{salt}" for salt in self._sign_salts]

    @cached_property
    def signs(self) -> dict[str, Column]:
        """Sign expressions for ``item``, keyed by column name. Rows with the same salt share a column."""
        salts = dict(zip(self.sign_names, self._sign_salts, strict=True))
        sign_fn = md5_sign if self.hashing == "affine" else mixed_sign
        item = col("item").cast("long")
        return {name: sign_fn(item, salt) for name, salt in salts.items()}

    @property
    def _sign_salts(self) -> list[str]:
        is_shared = self.sign_mode == "shared"
        return [
            str(self.seed) if is_shared else f"{self.seed}:{label}"
            for label in self.row_labels
        ]


def sketch_coordinates(items: DataFrame, spec: SketchSpec) -> DataFrame:
    """Expand each non-null ``item`` to one record per sketch row, adding ``row_id, bucket, sign``."""
    signed_items = items.filter("item IS NOT NULL").withColumns(spec.signs)
    return unpivot_columns(
        signed_items, items.columns, "row_id", bucket=spec.buckets, sign=spec.sign_names
    )


def _cell_increments(
    items: DataFrame, spec: SketchSpec, weight_col: str | None, by: Sequence[str]
) -> DataFrame:
    """Return the items' counter increments as ``row_id, bucket, counter``, not yet summed per cell."""
    weight = col(weight_col) if weight_col else lit(1)
    increments = {"_length": weight} | {
        name: sign * weight for name, sign in spec.signs.items()
    }
    valid_items = items.filter(col("item").isNotNull() & weight.isNotNull())
    if (
        spec.hashing == "affine"
        and spec.prime <= _MAX_RESIDUES
        and not items.isStreaming
    ):
        # Items that are equal modulo the prime map to the same cells, so pre-aggregate and hash each
        # residue once. Skip this for streaming queries, which allow only one aggregation.
        residue = pmod("item", lit(spec.prime)).alias("item")
        sums = [F.sum(increment).alias(name) for name, increment in increments.items()]
        signed_items = valid_items.groupBy(*by, residue).agg(*sums)
    else:
        signed_items = valid_items.withColumns(increments)
    buckets = [*spec.buckets, lit(0)]
    counters = [*spec.sign_names, "_length"]
    return unpivot_columns(signed_items, by, "row_id", bucket=buckets, counter=counters)


@dataclass(frozen=True)
class CountSketch:
    """A Count Sketch, or one per ``by`` group, stored as ``row_id, bucket, counter`` cells.

    Storage is sparse: cells that no item hashes to are omitted and treated as 0. One extra cell, at
    ``row_id == depth``, counts every item without a sign and so holds the exact input length.
    """

    cells: DataFrame
    spec: SketchSpec
    by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        items: DataFrame,
        spec: SketchSpec,
        weight_col: str | None = None,
        by: Sequence[str] = (),
    ) -> CountSketch:
        """Build a sketch of the ``item`` column of a batch or streaming DataFrame.

        Rows are weighted by ``weight_col`` if given. Rows with a null item or weight are ignored.
        """
        return cls.sum_of(_cell_increments(items, spec, weight_col, by), spec, by)

    @classmethod
    def sum_of(
        cls, increments: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
    ) -> CountSketch:
        """Build a sketch by summing ``row_id, bucket, counter`` increments per cell."""
        cells = increments.groupBy(*by, *CELL_KEY).agg(
            F.sum("counter").alias("counter")
        )
        return cls(cells, spec, tuple(by))

    @property
    def counters(self) -> DataFrame:
        """The counter cells, excluding the extra cell that holds the input length."""
        return self.cells.filter(col("row_id") < self.spec.depth)

    def merge(self, *others: CountSketch) -> CountSketch:
        """Merge this sketch with ``others`` into a sketch of their combined inputs."""
        for other in others:
            self._require_same_settings(other)
        return self.sum_of(
            union_by_name(sketch.cells for sketch in (self, *others)),
            self.spec,
            self.by,
        )

    def update(self, items: DataFrame, weight_col: str | None = None) -> CountSketch:
        """Return a new sketch with ``items`` added incrementally; the original input is not needed."""
        increments = _cell_increments(items, self.spec, weight_col, self.by)
        return self.sum_of(union_by_name([self.cells, increments]), self.spec, self.by)

    def merge_groups(self, by: Sequence[str] = ()) -> CountSketch:
        """Roll up the per-group sketches into a single sketch, or one per coarser ``by`` group."""
        return self.sum_of(self.cells, self.spec, by)

    def estimate(self, queries: DataFrame, output_col: str = "est_freq") -> DataFrame:
        """Add each queried item's estimated frequency: the median of ``sign * counter`` across sketch rows.

        The estimate is not clamped, so it can be negative; it is null for a null item or group. ``queries``
        is not shuffled if there is a single sketch that is small enough to broadcast.
        """
        n_cells = self.spec.depth * self.spec.width
        if not self.by and fits_broadcast(queries.sparkSession, n_cells):
            estimates = self._estimate_by_broadcast(queries)
        else:
            estimates = self._estimate_by_shuffle(queries)
        return estimates.select(
            *queries.columns, col("_estimate").cast("double").alias(output_col)
        )

    def second_moment(self) -> DataFrame:
        """Estimate the second frequency moment, returning ``n_items, f2_est, f2_est_norm`` per sketch.

        The estimate is the median of the per-row sums of squared counters.
        """
        is_length_row = col("row_id") == self.spec.depth
        row_sums = self.cells.groupBy(*self.by, "row_id").agg(
            F.sum(when(is_length_row, col("counter"))).alias("n_items"),
            when(~is_length_row, sum_of_squares("counter")).alias("row_sum"),
        )
        moments = row_sums.groupBy(*self.by).agg(
            total("n_items").alias("n_items"),
            self._median_over_rows("row_sum").alias("f2_est"),
        )
        return moments.withColumn("f2_est_norm", normalized_moment("f2_est", "n_items"))

    def inner_product(self, other: CountSketch) -> DataFrame:
        """Return ``inner_product``, the estimated size of the two inputs' join on ``item``."""
        self._require_same_settings(other)
        other_counters = other.counters.withColumnRenamed("counter", "other")
        return (
            self.counters.join(other_counters, [*self.by, *CELL_KEY])
            .groupBy(*self.by, "row_id")
            .agg(F.sum(wide_product("counter", "other")).alias("row_sum"))
            .groupBy(*self.by)
            .agg(self._median_over_rows("row_sum").alias("inner_product"))
        )

    def _estimate_by_broadcast(self, queries: DataFrame) -> DataFrame:
        """Estimate frequencies with one join per sketch row, reusing the same broadcast table."""
        spec = self.spec
        indexed_counters = self.counters.select(
            col("row_id") * spec.width + col("bucket"), "counter"
        )
        joined = queries.withColumns(spec.signs)
        row_estimates = []
        for row_id, (bucket, sign_col) in enumerate(
            zip(spec.buckets, spec.sign_names, strict=True)
        ):
            counters = broadcast(indexed_counters.toDF("_cell", f"_row_{row_id}"))
            joined = joined.withColumn("_cell", bucket + row_id * spec.width).join(
                counters, "_cell", "left"
            )
            row_estimates.append(expr(f"`{sign_col}` * coalesce(_row_{row_id}, 0)"))
        median = median_of(array(*row_estimates), spec.depth)
        return joined.withColumn("_estimate", when(col("item").isNotNull(), median))

    def _estimate_by_shuffle(self, queries: DataFrame) -> DataFrame:
        """Estimate each distinct item once and join the estimates back to ``queries``."""
        join_keys = [*self.by, "item"]
        row_estimate = col("sign") * col("counter")
        estimates = (
            sketch_coordinates(queries.select(join_keys).distinct(), self.spec)
            .join(self.counters, [*self.by, *CELL_KEY], "left")
            .groupBy(join_keys)
            .agg(median_with_zeros(row_estimate, self.spec.depth).alias("_estimate"))
        )
        return lookup(queries, materialize(estimates), join_keys, "left")

    def _median_over_rows(self, row_sum_col: str) -> Column:
        return median_with_zeros(row_sum_col, self.spec.depth).cast(WIDE_INTEGER)

    def _require_same_settings(self, other: CountSketch) -> None:
        if (other.spec, other.by) != (self.spec, self.by):
            raise SettingsMismatch(
                f"cannot combine a sketch of {self.spec} by {self.by} "
                f"with one of {other.spec} by {other.by}"
            )

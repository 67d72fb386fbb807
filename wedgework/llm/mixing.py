"""Mix corpus sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative size up to that document, divided by the source's target. Sorting all queues together
by finish time interleaves them, so any contiguous range of the mix has the target proportions. The mix is
that ordering, truncated at the budget (Demers, Keshav and Shenker 1989).

Only ids and sizes are sorted. Both running totals are range-partitioned, so no source must fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.literals import literal_table
from wedgework.functions.numeric import as_column, total
from wedgework.llm.rows import pack_and_join, deduplicate_by_id, unpack_rows
from wedgework.llm.text import word_count
from wedgework.plans.joins import with_join_hint, lookup, shuffle_partitions
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.plans.shapes import running_totals

Weights = Mapping[str | None, float] | Sequence[float]


class Mix:
    """An ordered sample of training documents that matches the given source weights.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The budget is ``budget_share`` times
    the corpus size. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the other sources by weight. ``size`` is a document's size in any unit and defaults to
    the word count of ``text``.

    Documents are never split, so each source ends within one document of its target, and the mix never
    exceeds the budget. Null is treated as a separate source. Null or negative sizes count as 0, and those
    documents are never selected. Rows with a null id are dropped, and rows are deduplicated by id. Ties in
    finish time are broken by the smaller id. An empty corpus produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
        id_column: str = "doc_id",
        source: Column | str = "source",
        size: Column | str | None = None,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or not all(
            0 <= value < math.inf
            for value in [*weight_values, budget_share, max_epochs]
        ):
            raise ValueError(
                "give at least one weight, and no weight, budget or epochs that are negative"
            )
        self._docs = deduplicate_by_id(docs, id_column)
        self._id_column = id_column
        size = word_count("text") if size is None else as_column(size).cast("long")
        doc_sizes = self._docs.select(
            col(id_column).alias("key"),
            _source_join_key(as_column(source)).alias("queue"),
            greatest(size, lit(0)).alias("size"),
        )
        with ScratchScope() as scratch:
            self._sizes = materialize(doc_sizes, total=total("size"))
            self.budget = budget_share * self._sizes.metrics["total"]
            sources = materialize(
                self._sizes.rows.groupBy("queue").agg(
                    F.sum("size").alias("source_size")
                )
            )
            self._targets = _allocate_budget(
                _assign_weights(sources.rows, weights), self.budget, max_epochs
            )
            self._schedule = _schedule(
                lookup(self._sizes.rows, self._targets, ["queue"]), self.budget, seed
            )
            scratch.sweep(self._sizes, self._targets, self._schedule)

    def report(self) -> DataFrame:
        """Return one row per document with its id and ``size, source_size, target, taken, source, copies``.

        ``target`` is the source's target size. ``taken`` is ``size`` times the number of ``copies`` in the mix.
        """
        copy_counts = self._schedule.rows.groupBy("key").agg(count("*").alias("copies"))
        doc_stats = self._sizes.rows.join(copy_counts, "key", "left").fillna(
            {"copies": 0}
        )
        return lookup(doc_stats, self._targets, ["queue"]).select(
            col("key").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "queue.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the selected documents in mix order, one row per copy, in roughly equal-sized partitions."""
        n_partitions = shuffle_partitions(self._docs.sparkSession)
        partition_id = (col("offset") / max(self.budget, 1) * n_partitions).cast("int")
        scheduled_docs = pack_and_join(
            self._docs, self._id_column, self._schedule, "inner"
        )
        return unpack_rows(
            scheduled_docs.repartitionById(
                n_partitions, partition_id
            ).sortWithinPartitions("offset")
        )


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(source.cast("string").alias("source"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Assign a weight to each source, returning ``queue, source_size, weight``."""
    if isinstance(weights, Mapping):
        weights_df = literal_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        lookup_table = SizedTable(
            weights_df.select(_source_join_key(col("source")).alias("queue"), "weight"),
            len(weights),
        )
        return sources.join(with_join_hint(lookup_table), "queue", "left").fillna(
            {"weight": 0.0}
        )
    numbered = running_totals(sources, [asc_nulls_last("queue.source")], number=lit(1))
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_idx)
    return numbered.select("queue", "source_size", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> MaterializedTable:
    """Allocate the budget by weight, subject to per-source caps, returning ``queue, source_size, target``.

    Uses water-filling: sources saturate in order of cap / weight. Each source gives a candidate level
    (target per unit weight), assuming only the preceding sources are saturated. The true level is the maximum.
    """
    cap = col("source_size") * float(max_epochs)
    weighted_sources = materialize(sources, weight=total("weight"))
    sort_keys = [try_divide(cap, "weight"), "queue"]
    cumulative = running_totals(
        weighted_sources.rows.filter("weight > 0"),
        sort_keys,
        limits=cap,
        weights=col("weight"),
    )
    remaining_budget = budget - col("limits") + cap
    remaining_weight = greatest(
        weighted_sources.metrics["weight"] - col("weights"), lit(0.0)
    ) + col("weight")
    target_per_weight = (
        cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(cap, col("weight") * target_per_weight)
    return materialize(
        weighted_sources.rows.select("queue", "source_size", target.alias("target"))
    )


def _schedule(docs: DataFrame, budget: float, seed: int) -> MaterializedTable:
    """Return ``key, offset`` for each selected copy; ``offset`` is the total size of all preceding copies."""
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")))
    copies = docs.filter("size > 0 AND target > 0").withColumn("epoch", explode(epochs))
    sort_keys = ["epoch", mixed_hash(f"mix:{seed}", "epoch", "key"), "key"]
    queued = running_totals(copies, sort_keys, by=["queue"], served=col("size"))
    # Stop each queue at the document that reaches its target, so no source makes up another's shortfall.
    eligible = queued.filter("served - size < target").selectExpr(
        "key", "size", "served / target AS finish"
    )
    interleaved = running_totals(eligible, ["finish", "key"], sent=col("size"))
    return materialize(
        interleaved.filter(col("sent") <= budget).selectExpr(
            "key", "sent - size AS offset"
        )
    )

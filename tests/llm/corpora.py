"""Small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import table

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀÉ İstanbul ΟΔΟΣ ß ǅ e\u0301 \u0301alone ſ",
    "no\xa0break\u2028line\x85next\x1cfile\x1f!\x1c! zero\u200bwidth\ufeff nul\x00byte",
    "日本語のテキスト。 한국어 🙂👩‍👩‍👧 ١٢٣ ½ ² \U000323b0\ua7cb",
    "it's they'RE 'll ''s don't... 3.14 (a) a,b --x-- \xa0\xa0  b  ",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "id",
    "size",
    "count",
    "lines",
    "numbers",
    "offset",
    "_shard",
    "_shards",
    "a.b",
]


def random_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def make_embeddings_df(
    spark: SparkSession, vectors: Iterable[list | None], dtype: str = "float"
) -> DataFrame:
    return table(spark, enumerate(vectors), f"vec_id long, embedding array<{dtype}>")


def invalid_vectors(dim: int) -> list[list | None]:
    ones = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [-0.0] * dim,
        [*ones, None],
        [*ones, NAN],
        [*ones, -INFINITY],
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, using a map type that Spark can neither hash nor sort."""
    return df.withColumns(
        {
            name: create_map(lit(name), lit(1))
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        }
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by the first column of ``df``."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def reference_component_ids(
    n_vertices: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{vertex} for vertex in range(n_vertices)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for vertex in merged:
                components[vertex] = merged
    return [min(component) for component in components]

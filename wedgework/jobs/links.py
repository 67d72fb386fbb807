"""Link prediction jobs for ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_graph
from wedgework.operators import link_model, neighbors
from wedgework.plans.scratch import materialize, sweeping
from wedgework.sources.tables import output_path, read_table

# Hold out one in every N labeled pairs from training for model evaluation.
HOLDOUT_EVERY = 5


@sweeping
def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each pair in ``vertex_pairs`` and flag existing edges."""
    pairs_df = read_table(spark, data_dir, "vertex_pairs").select(
        "pair_id", "src", "dst"
    )
    common_neighbors_df = neighbors.common_neighbors_for_requests(
        read_graph(spark, data_dir), pairs_df
    )
    return common_neighbors_df.select("pair_id", "common_neighbors", "is_edge")


PAIR_COMMON_NEIGHBORS_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT pair_id,
       (SELECT count(*) FROM arcs x JOIN arcs y USING (neighbor)
        WHERE x.vertex = src AND y.vertex = dst) AS common_neighbors,
       EXISTS (FROM arcs WHERE vertex = src AND neighbor = dst) AS is_edge
FROM vertex_pairs WHERE src <> dst"""


@sweeping
def triangle_closing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest links for non-adjacent pairs with at least 3 common neighbors and Jaccard similarity >= 0.5."""
    return neighbors.triangle_closing_pairs(
        read_graph(spark, data_dir), min_common=3, min_share=0.5
    )


TRIANGLE_CLOSING_PAIRS_SQL = f"""
WITH {sql.GRAPH_CTES},
shared AS (
    SELECT x.vertex AS u, y.vertex AS v, count(*) AS common_neighbors
    FROM arcs x JOIN arcs y USING (neighbor) WHERE x.vertex < y.vertex GROUP BY ALL)
SELECT shared.*, x.degree + y.degree - common_neighbors AS all_neighbors
FROM shared ANTI JOIN edges USING (u, v)
JOIN vertices x ON x.vertex = u JOIN vertices y ON y.vertex = v
WHERE common_neighbors >= 3 AND 2 * common_neighbors >= all_neighbors"""


@sweeping
def link_closure_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a future link for held-out and unlabeled rows of ``vertex_pairs``.

    The model is trained on the remaining rows, saved to ``output``, and reloaded for scoring.
    """
    pairs_df = read_table(spark, data_dir, "vertex_pairs")
    features_df = materialize(
        link_model.add_link_features(read_graph(spark, data_dir), pairs_df)
    ).rows
    is_held_out = (col("pair_id") % HOLDOUT_EVERY == 0) | col("linked").isNull()
    model_path = output_path(spark, output, "link-model")
    link_model.train_link_model(
        features_df.filter(~is_held_out), col("linked") == 1, model_path
    )
    return link_model.score_links(features_df.filter(is_held_out), model_path).select(
        "pair_id", "score"
    )

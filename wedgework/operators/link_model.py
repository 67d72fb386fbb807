"""Link prediction based on triadic closure."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p

from wedgework.functions.literals import literal_table
from wedgework.operators.graph import Graph
from wedgework.operators.neighbors import common_neighbors_for_requests
from wedgework.plans.shapes import union_by_name

# A pseudo-count of 0.5 per class (Jeffreys prior) keeps the fit finite when there are few labels or
# they all belong to one class.
_PRIOR = [(0.0, 0.5), (1.0, 0.5)]
_RIDGE_PENALTY = 1e-3


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. All features are symmetric in a pair's endpoints."""
    n_common = col("common_neighbors")
    low_degree = least("u_degree", "v_degree")
    high_degree = greatest("u_degree", "v_degree")
    return {
        "already_linked": col("is_edge").cast("double"),
        "has_common": (n_common > 0).cast("double"),
        "saturating_common": 1 - F.pow(0.5, n_common),
        "log_common": log1p(n_common),
        "jaccard": n_common / greatest(low_degree + high_degree - n_common, lit(1)),
        "log_low_degree": log1p(low_degree),
        "log_high_degree": log1p(high_degree),
    }


def add_link_features(graph: Graph, requests: DataFrame) -> DataFrame:
    """Add the feature columns, all derived from the graph, to each valid request ``src, dst``."""
    return common_neighbors_for_requests(graph, requests).withColumns(
        _feature_columns()
    )


def train_link_model(examples: DataFrame, is_linked: Column, path: str) -> None:
    """Fit a logistic regression on the output of :func:`add_link_features` and save it to a new ``path``."""
    feature_names = list(_feature_columns())
    labeled = examples.select(
        *feature_names,
        is_linked.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    prior = literal_table(examples.sparkSession, _PRIOR, "label double, weight double")
    # Iteratively reweighted least squares (IRLS) needs only a few passes over the data, far fewer than L-BFGS.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="score",
        regParam=_RIDGE_PENALTY,
        tol=1e-3,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            regression,
        ]
    )
    pipeline.fit(union_by_name([labeled, prior]).fillna(0.0, feature_names)).save(path)


def score_links(candidates: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted link probability, to the output of :func:`add_link_features`."""
    return PipelineModel.load(path).transform(candidates).drop("features")

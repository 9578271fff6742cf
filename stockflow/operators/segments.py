"""Cluster products into segments by their mix of movement types."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.domain import MOVEMENT_TYPES
from stockflow.functions.events import is_movement
from stockflow.scratch import materialize

SHARE_COLUMNS = [f"{movement_type.lower()}_share" for movement_type in MOVEMENT_TYPES]


def compute_movement_mix(events: DataFrame) -> DataFrame:
    """Compute the share of each known movement type per product."""
    type_col = F.col("movement_type")
    return (
        events.where(is_movement() & type_col.isin(*MOVEMENT_TYPES))
        .groupBy("product_id")
        .agg(
            *(
                (F.count_if(type_col == name) / F.count("*")).alias(column)
                for name, column in zip(MOVEMENT_TYPES, SHARE_COLUMNS)
            )
        )
    )


def segment_products(
    mix: DataFrame,
    num_segments: int = 4,
    max_runs: int = 8,
    min_explained_variance: float = 0.55,
) -> DataFrame:
    """Add a k-means `segment` to each row from `compute_movement_mix`.

    K-means can converge to a poor local optimum, so up to `max_runs` seeds are tried until no cluster is empty
    and the explained variance ratio reaches `min_explained_variance`. If no run qualifies, the best model is used.
    """
    products = materialize(mix).withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    total_sum_of_squares = sum(F.var_pop(column) for column in SHARE_COLUMNS) * F.count(
        "*"
    )
    num_points, total_cost = products.agg(
        F.count_distinct(*SHARE_COLUMNS), total_sum_of_squares
    ).first()
    if num_points < 2:
        return products.select(*mix.columns, F.lit(0).alias("segment"))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = min(num_segments, num_points) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost

    models = []
    for seed in range(max_runs):
        estimator = KMeans(
            k=min(num_segments, num_points),
            seed=seed,
            maxIter=300,
            tol=1e-3,
            predictionCol="segment",
        )
        models.append(estimator.fit(products))
        if evaluate_model(models[-1]) <= (0, (1 - min_explained_variance) * total_cost):
            break
    return (
        min(models, key=evaluate_model)
        .transform(products)
        .select(*mix.columns, "segment")
    )

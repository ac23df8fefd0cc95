"""K-means segmentation of terminals by activity, payment size and cash direction."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.operators.checkpoints import cached, checkpoint_df
from tillbook.operators.together import map_concurrently
from tillbook.schemas import FACT
from tillbook.sources.tables import read_table

FEATURE_COLUMNS = ["log_count", "log_mean_amount", "out_share"]
# k-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = range(3)


def build_terminal_features(fact: DataFrame, min_rows: int = 10) -> DataFrame:
    """Build clustering features for terminals with at least ``min_rows`` positive payments."""
    row_count = F.count("*")
    return (
        fact.filter("terminal_id IS NOT NULL AND transaction_amount > 0")
        .groupBy("terminal_id")
        .agg(
            row_count.alias("rows"),
            F.log(row_count).alias("log_count"),
            F.log(safe_divide(F.sum("transaction_amount"), row_count)).alias(
                "log_mean_amount"
            ),
            safe_divide(F.count_if(F.col("direction") == "OUT"), row_count).alias(
                "out_share"
            ),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def segment_terminals(fact: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each terminal's features and ``segment``, with segments numbered from least to most active."""
    features = checkpoint_df(build_terminal_features(fact))
    scaled_cols = _standardize_features(features)
    with cached(features.select(F.array(*scaled_cols).alias("point"))) as points:
        centroids = [row.point for row in points.distinct().take(num_segments + 1)]
        if len(centroids) > num_segments:
            centroids = [
                centroid.tolist()
                for centroid in _fit_best_kmeans(points, num_segments).clusterCenters()
            ]
    distances = [
        _squared_distance(scaled_cols, centroid) for centroid in sorted(centroids)
    ]
    nearest = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
        if centroids
        else F.lit(0)
    )
    return features.withColumn("segment", nearest.cast("int"))


def _standardize_features(features: DataFrame) -> list[Column]:
    """Return a z-score expression for each feature, or 0 for a constant feature."""
    stats = features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    ]


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True))


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    vectors = points.select(array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=1e-2)
        for seed in SEEDS
    ]
    models = map_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster terminals into four segments with similar activity, as a guide for commission tiers."""
    return segment_terminals(read_table(spark, data_dir, FACT))

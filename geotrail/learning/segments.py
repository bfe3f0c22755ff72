"""User segmentation by messaging and travel activity."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.sources.scratch import checkpoint

_FEATURES = ["message_count", "active_days", "city_count"]
_RESTARTS = 3


def compute_user_features(located_messages: DataFrame) -> DataFrame:
    """Count each user's located messages, active days and distinct cities."""
    return (
        located_messages.groupBy("user_id", "date", "city_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("message_count"),
            F.count_distinct("date").cast("int").alias("active_days"),
            F.count_distinct("city_id").cast("int").alias("city_count"),
        )
    )


def has_distinct_feature_vectors(user_features: DataFrame) -> bool:
    """Check whether there are at least two distinct feature vectors, as k-means requires."""
    return len(user_features.select(_FEATURES).distinct().take(2)) == 2


def fit_segments(
    user_features: DataFrame, model_path: str, num_segments: int = 5
) -> None:
    """Log-transform and standardise the output of ``compute_user_features``, fit k-means, and save the pipeline.

    Users with identical features are merged into one weighted point. The restart with the lowest cost is kept.
    """
    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(_with_log_features(user_features))
    feature_counts = (
        user_features.groupBy(*_FEATURES).count().sortWithinPartitions(*_FEATURES)
    )
    training_data = checkpoint(
        scaler.transform(_with_log_features(feature_counts)).select("features", "count")
    )
    models = [
        KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            tol=0.01,
        ).fit(training_data)
        for seed in range(_RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    PipelineModel([scaler, best_model]).write().overwrite().save(model_path)


def with_segment(user_features: DataFrame, model_path: str) -> DataFrame:
    """Add a ``segment`` column that assigns each user to the nearest centroid of the saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_log_features(user_features))
        .select(*user_features.columns, "segment")
    )


def _with_log_features(user_features: DataFrame) -> DataFrame:
    return user_features.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log1p, _FEATURES)))
    )

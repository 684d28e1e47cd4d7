"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from orderlake.analytics.customers import customer_activity

FEATURE_COLUMNS = ("recency_days", "order_count", "revenue")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``customer_activity`` with a zero-based ``segment`` column.

    Features are log-transformed and standardized, so that no single feature dominates and the biggest buyers do not
    skew the centroids.
    """
    activity = customer_activity(orders)
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    stats = activity.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return activity.withColumn("segment", lit(0))
    standardized = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features = activity.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")

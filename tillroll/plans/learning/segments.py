"""User segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_day
from tillroll.functions.measures import sum_money
from tillroll.operators.joins import select_with_key_alias
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables

_RFM_COLUMNS = ("recency_days", "receipt_count", "total_spent")


def segment_users(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each user with a dated receipt to one of ``segments`` clusters using k-means.

    Recency is measured from the latest scan date in the data. The three features are long-tailed,
    so they are log-transformed and standardized to unit variance.
    """
    tables = Tables(spark, data_dir)
    last_scan = F.max(truncate_to_day("date_scanned"))
    dated_receipts = tables.receipts.filter(F.isnotnull("date_scanned"))
    users = materialize(
        dated_receipts.groupBy("user_id")
        .agg(
            last_scan.alias("last_scan"),
            F.count("*").alias("receipt_count"),
            sum_money("total_spent").alias("total_spent"),
        )
        .join(select_with_key_alias(tables.users, "user_id"), "user_id")
        .withColumn(
            "recency_days",
            F.datediff(dated_receipts.select(last_scan).scalar(), "last_scan"),
        )
        .select("user_id", *_RFM_COLUMNS)
    )
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    user_count, *feature_stats = users.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if user_count == 0:
        return users.withColumn("segment", F.lit(0))
    scaled = F.array(
        *(_standardize(col, *stats) for col, stats in zip(log_features, feature_stats))
    )
    features_df = users.withColumn("features", array_to_vector(scaled))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    return (
        kmeans.setPredictionCol("segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)

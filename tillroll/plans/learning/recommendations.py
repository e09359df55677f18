"""Brand recommendations using collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_literal, truncate_to_month
from tillroll.operators.neighbours import recommend_top_k
from tillroll.plans.star import dated_branded_lines
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables


def recommend_brands(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` brands that each user has not bought, ranked by score.

    Each purchased brand adds to the score of the brands that its buyers are more likely to buy
    than other users are. The latest month is held out of training so that it can be used to
    evaluate the recommendations.
    """
    month = truncate_to_month("date_scanned")
    history = materialize(
        dated_branded_lines(Tables(spark, data_dir))
        .filter(F.isnotnull("user_id"))
        .groupBy(F.col("user_id").alias("user"), F.col("brand_id").alias("item"))
        .agg(F.min(month).alias("first_month"), F.max(month).alias("last_month"))
    )
    latest_month = date_literal(history.agg(F.max("last_month")).first()[0])
    purchases = history.filter(F.col("first_month") < latest_month).select(
        "user", "item"
    )
    return recommend_top_k(purchases, k).select(
        F.col("user").alias("user_id"),
        "place",
        F.col("item").alias("brand_id"),
        "score",
    )

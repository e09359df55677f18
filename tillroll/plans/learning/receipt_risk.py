"""Rejection prediction and anomaly scoring for receipts."""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_lag_days
from tillroll.functions.measures import (
    coalesce_zero,
    safe_divide,
    fraction_where,
    signed_log,
)
from tillroll.model import ACCEPTED, REJECTED
from tillroll.operators.frames import explode_rows
from tillroll.operators.running import with_row_number
from tillroll.plans.learning.holdout import held_out
from tillroll.plans.star import with_line_totals
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables

# Scan lag thresholds, in days, at which the rejection risk may have a step change.
_LAG_THRESHOLD_DAYS = (3, 7, 14, 30, 100)

_MISSING_BIN = 1000


def predict_receipt_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each receipt's rejection probability by logistic regression on scan-time features.

    The model trains on 80% of the accepted and rejected receipts. Status, points and post-scan
    dates are not used as features. The probability is null only if the training set is missing
    one of the two classes.
    """
    status = F.col("rewards_receipt_status")
    is_rejected = F.when(status.isin(ACCEPTED, REJECTED), status == REJECTED)
    receipts = materialize(
        _receipts_with_line_totals(Tables(spark, data_dir)).select(
            "receipt_id",
            is_rejected.alias("rejected"),
            held_out("receipt_id", is_rejected.isNotNull()),
            F.array(*(coalesce_zero(f.cast("double")) for f in _scan_features())).alias(
                "features"
            ),
        )
    ).withColumn("features", array_to_vector(F.col("features")))
    train_df = receipts.filter("rejected IS NOT NULL AND NOT held_out")

    probability = F.lit(None).cast("double")
    if train_df.select("rejected").distinct().count() == 2:
        estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        model = estimator.fit(
            train_df.selectExpr("features", "double(rejected) AS label")
        )
        receipts = model.transform(receipts)
        probability = vector_to_array(F.col("probability"))[1]
    return receipts.select(
        "receipt_id", "rejected", "held_out", probability.alias("rejection_probability")
    )


def score_receipt_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all receipts by a histogram-based outlier score over totals, dates, points and lines.

    The model is one log-scale histogram per feature, with a separate bin for nulls. A feature's
    score is ``log(largest bin count / count of the receipt's bin)``. ``anomaly_score`` is the sum
    of the feature scores, and ``main_reason`` names the highest-scoring feature.
    """
    features = _numeric_features()
    binned = materialize(
        _receipts_with_line_totals(Tables(spark, data_dir)).select(
            "receipt_id",
            *(_log_bin(value).alias(name) for name, value in features.items()),
        )
    )
    bins = binned.select(
        explode_rows({"trait": name, "bin": F.col(name)} for name in features)
    )
    # Log scaling gives fewer than 200 bins per feature, so the model can be inlined as literals.
    bin_counts = bins.groupBy("trait", "bin").count().collect()

    def score_feature(feature: str) -> Column:
        histogram = {
            bin_id: count for name, bin_id, count in bin_counts if name == feature
        }
        max_count = max(histogram.values(), default=0)
        bin_scores = {
            bin_id: math.log(max_count / count) for bin_id, count in histogram.items()
        }
        score_map = F.from_json(F.lit(json.dumps(bin_scores)), "map<string, double>")
        return score_map.cast("map<int, double>")[F.col(feature)].alias(feature)

    feature_scores = binned.select("receipt_id", *map(score_feature, features))
    score_structs = (
        F.struct(F.col(name).alias("by"), F.lit(name).alias("trait"))
        for name in features
    )
    top_feature = F.greatest(*score_structs)
    scored = feature_scores.select(
        "receipt_id",
        F.expr(" + ".join(features)).alias("anomaly_score"),
        F.when(top_feature["by"] > 0, top_feature["trait"]).alias("main_reason"),
    )
    return with_row_number(
        scored, [], [F.desc("anomaly_score"), "receipt_id"], "anomaly_rank"
    )


def _receipts_with_line_totals(tables: Tables) -> DataFrame:
    is_corrected = F.isnotnull("user_flagged_barcode") | F.isnotnull(
        "user_flagged_price"
    )
    return with_line_totals(
        tables,
        lines=F.count("*"),
        line_spend=F.sum("final_price"),
        line_quantity=F.sum("quantity_purchased"),
        top_price=F.max("item_price"),
        review_share=fraction_where(F.col("needs_review")),
        new_item_share=fraction_where(F.col("user_flagged_new_item")),
        corrected_share=fraction_where(is_corrected),
    ).withColumns(
        {
            "lag": scan_lag_days(),
            "spend_gap": F.col("total_spent") - F.col("line_spend"),
            "quantity_gap": F.col("purchased_item_count") - F.col("line_quantity"),
        }
    )


def _scan_features() -> list[Column]:
    lag = F.col("lag")
    size_cols = ("total_spent", "purchased_item_count", "lines", "top_price")
    share_cols = ("review_share", "new_item_share", "corrected_share")
    return [
        lag.isNull(),
        F.col("date_scanned") < F.col("purchase_date"),
        *(lag > days for days in _LAG_THRESHOLD_DAYS),
        F.isnull("lines"),
        F.col("total_spent") <= 0,
        *(signed_log(F.col(name)) for name in size_cols),
        *(signed_log(F.abs(name)) for name in ("spend_gap", "quantity_gap")),
        *(F.col(name) for name in share_cols),
        *(F.col(name) > 0 for name in share_cols),
    ]


def _numeric_features() -> dict[str, Column]:
    first_processed_at = F.least("finished_date", "points_awarded_date", "modify_date")
    return {
        "total": F.col("total_spent"),
        "line_count": coalesce_zero("lines"),
        "top_unit_price": F.col("top_price"),
        "total_against_lines": F.col("spend_gap"),
        "count_against_lines": F.col("quantity_gap"),
        "points_against_total": safe_divide("points_earned", F.abs("total_spent") + 1),
        "scan_lag": F.col("lag"),
        "settled_before_scan": (first_processed_at < F.col("date_scanned")).cast("int"),
    }


def _log_bin(value: Column) -> Column:
    return F.coalesce(F.rint(signed_log(value) * 2).cast("int"), F.lit(_MISSING_BIN))

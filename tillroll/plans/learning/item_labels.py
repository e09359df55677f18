"""Predict an item's brand or category from its description.

Each unigram and bigram gets a weight for every label it co-occurs with. The model is a table of
those weights, fitted by counting and applied with a join, so neither the vocabulary nor the label
set has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.functions.text import is_non_empty, words
from tillroll.operators.dedup import first_per_key
from tillroll.operators.joins import lookup
from tillroll.plans.learning.holdout import held_out
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables

_EVIDENCE_SCALE = 1e9


def predict_item_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's brand with a confidence score, holding out 20% of labeled items."""
    items = Tables(spark, data_dir).items
    return predict_labels(items.withColumn("label", F.col("brand_id")), "brand_id")


def predict_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's category with a confidence score, holding out 20% of labeled items."""
    label = F.when(is_non_empty("category"), F.col("category"))
    return predict_labels(
        Tables(spark, data_dir).items.withColumn("label", label), "category"
    )


def predict_labels(items: DataFrame, target_col: str) -> DataFrame:
    """Train on the items with a ``label`` and add ``predicted_<target_col>`` for all items.

    An item with no known terms falls back to the most frequent label, with that label's share of
    the training set as its confidence.
    """
    items = items.select(
        F.col("_id").alias("item_id"),
        target_col,
        held_out("_id", F.isnotnull("label")),
        "label",
        words("description").alias("words"),
    )
    train_df = items.filter(F.isnotnull("label") & ~F.col("held_out"))
    fallback_prediction = (
        train_df.groupBy("label")
        .count()
        .select(
            _prediction_struct("count", safe_divide(F.max("count"), F.sum("count")))
        )
        .scalar()
    )
    predictions = _score_labels(
        _extract_terms(items, "item_id"),
        materialize(_fit_term_weights(_extract_terms(train_df, "label"))),
    )
    prediction = F.coalesce("guess", fallback_prediction)
    return items.join(predictions, "item_id", "left").select(
        "item_id",
        target_col,
        "held_out",
        prediction["label"].alias(f"predicted_{target_col}"),
        prediction["confidence"].alias("confidence"),
    )


def _extract_terms(items: DataFrame, key_col: str) -> DataFrame:
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    return items.selectExpr(
        key_col, f"explode(array_distinct(concat(words, {bigrams}))) AS term"
    )


def _fit_term_weights(labeled_terms: DataFrame) -> DataFrame:
    """Return an ``evidence`` weight per ``term`` and ``label``; higher means more predictive."""
    pair_counts = labeled_terms.groupBy("term", "label").count()
    term_counts = pair_counts.groupBy("term").agg(F.sum("count").alias("uses"))
    # Add one to the denominator as smoothing, so a term seen once does not imply certainty.
    probability = F.col("count") / (F.col("uses") + 1)
    # Integer sums are order-independent, so identical descriptions get identical predictions.
    weight = F.ceil(-F.log1p(-probability * probability) * _EVIDENCE_SCALE)
    return lookup(pair_counts, term_counts, "term").select(
        "term", "label", weight.alias("evidence")
    )


def _score_labels(item_terms: DataFrame, model: DataFrame) -> DataFrame:
    """Return each item's top label. Confidence grows with its score and its share of the total.

    A common word has a small weight for almost every label, so the first pass scores only the
    labels that rank first for one of the item's terms. Any other label's score is bounded by the
    sum of the terms' second-highest weights. Only items where such a label could still win are
    rescored against all labels.
    """
    terms = lookup(item_terms, materialize(_summarize_terms(model)), "term", "inner")
    items = terms.groupBy("item_id").agg(
        F.collect_list("term").alias("terms"),
        F.collect_set("favourite").alias("favourites"),
        F.sum("runner_up").alias("most_for_others"),
        F.sum("all_evidence").alias("all_evidence"),
    )

    def select_top_label(weights: DataFrame) -> DataFrame:
        scores = weights.groupBy("item_id", "label").agg(
            F.sum("evidence").alias("evidence")
        )
        return first_per_key(scores, ["item_id"], -F.col("evidence"), "label")

    exploded_terms = items.select(
        "item_id", "favourites", F.explode("terms").alias("term")
    )
    candidate_weights = exploded_terms.withColumn(
        "label", F.explode("favourites")
    ).join(model, ["term", "label"])
    first_pass = materialize(
        select_top_label(candidate_weights).join(items.drop("favourites"), "item_id")
    )
    exceeds_bound = F.col("evidence") > F.col("most_for_others")
    ambiguous_items = first_pass.filter(~exceeds_bound).drop("label", "evidence")
    all_weights = ambiguous_items.select(
        "item_id", F.explode("terms").alias("term")
    ).join(model, "term")
    top_labels = first_pass.filter(exceeds_bound).unionByName(
        select_top_label(all_weights).join(ambiguous_items, "item_id")
    )
    strength = -F.expm1(-F.col("evidence") / _EVIDENCE_SCALE)
    confidence = (strength * safe_divide("evidence", "all_evidence")).alias(
        "confidence"
    )
    return top_labels.select("item_id", F.struct("label", confidence).alias("guess"))


def _summarize_terms(model: DataFrame) -> DataFrame:
    top_labels = first_per_key(model, ["term"], -F.col("evidence"), "label")
    return (
        lookup(model, top_labels.selectExpr("term", "label AS favourite"), "term")
        .groupBy("term", "favourite")
        .agg(
            F.expr("max(IF(label = favourite, 0, evidence)) AS runner_up"),
            F.sum("evidence").alias("all_evidence"),
        )
    )


def _prediction_struct(score_col: str, confidence: Column) -> Column:
    label = F.min_by("label", F.struct(-F.col(score_col), "label"))
    return F.struct(label.alias("label"), confidence.alias("confidence"))

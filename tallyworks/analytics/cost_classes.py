"""Predict the account class of supplier bill lines with naive Bayes.

The model is a table of counts per feature and class. It stays in a DataFrame and is applied with a
join, so it scales to any number of suppliers and any vocabulary size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, account_class, in_classes
from tallyworks.lines import join_documents
from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary
from tallyworks.reports.lookups import with_party
from tallyworks.session import materialize

# Pseudo-count, in lines, that smooths each feature's class distribution toward the prior.
_SMOOTHING = 2.0


def suggest_cost_class(
    model: Model, cutoff_period: int, classes: Prefixes = accounts.PURCHASES
) -> DataFrame:
    """Train on bill lines before ``cutoff_period`` and classify those from that period onward.

    ``actual_class`` is returned for evaluation only and does not affect the prediction.
    """
    lines = materialize(_extract_bill_line_features(model, classes))
    training_lines = lines.filter(col("period_id") < cutoff_period)
    new_lines = lines.filter(col("period_id") >= cutoff_period)

    # Safe to collect: a class is a prefix plus one character, so cardinality is low.
    class_counts = dict(
        sorted(training_lines.groupBy("actual_class").count().collect())
    )
    if not class_counts:
        null_predictions = [
            "string(NULL) AS predicted_class",
            "double(NULL) AS confidence",
        ]
        return new_lines.selectExpr("line_id", "actual_class", *null_predictions)
    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }

    log_scores = (
        coalesce(F.sum(col("lifts")[index]), lit(0.0)) + math.log(prior)
        for index, prior in enumerate(priors.values())
    )
    scored = (
        join_summary(
            new_lines.withColumn("clue", explode("clues")),
            _compute_log_lifts(training_lines, priors),
            ["clue"],
        )
        .groupBy("line_id", "actual_class")
        .agg(array(*log_scores).alias("scores"))
        .withColumns({"best": array_max("scores"), "names": lit(list(priors))})
    )
    return scored.selectExpr(
        "line_id",
        "actual_class",
        "element_at(names, int(array_position(scores, best))) AS predicted_class",
        "round(1 / aggregate(scores, 0D, (sum, each) -> sum + exp(each - best)), 6) AS confidence",
    )


def _extract_bill_line_features(model: Model, classes: Prefixes) -> DataFrame:
    """Return labelled bill lines with features (``clues``): words, party, category, amount bin."""
    bill_lines = model.history.filter(in_classes(classes)).filter(
        "party_id IS NOT NULL AND length(account_id) >= 3"
    )
    words = regexp_extract_all(lower("description"), lit(r"\p{L}+"), 0)
    abs_amount = "abs(coalesce(debit, 0) - coalesce(credit, 0))"
    categorical_features = expr(
        "array('party ' || party_id, 'category ' || coalesce(upper(trim(party_category)), ''),"
        f" 'size ' || floor(log(4, 1 + {abs_amount})))"
    )
    return join_documents(with_party(bill_lines, model.party), model.document).select(
        col("id").alias("line_id"),
        "period_id",
        account_class(3).alias("actual_class"),
        array_union(categorical_features, coalesce(words, array())).alias("clues"),
    )


def _compute_log_lifts(
    training_lines: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute the smoothed log lift, log(P(class | feature) / P(class)), per feature and class."""

    def log_lift(label: str, prior: float) -> Column:
        label_count = count_if(col("actual_class") == label)
        return log((label_count / prior + _SMOOTHING) / (F.count("*") + _SMOOTHING))

    return (
        training_lines.withColumn("clue", explode("clues"))
        .groupBy("clue")
        .agg(
            array(*(log_lift(label, prior) for label, prior in priors.items())).alias(
                "lifts"
            )
        )
    )

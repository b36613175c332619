"""Predict how many days an invoice will take to settle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary
from tallyworks.reports.lookups import with_party
from tallyworks.session import materialize
from tallyworks.settlement.tallies import TALLY_KEY, settlements

# Grouping levels, coarsest first. Invoices without payment terms fall back to the party category.
_LEVELS = ("conditions", "party_id")

# Number of settlements at which a group's correction gets a weight of 0.5.
_SHRINKAGE_STRENGTH = 3


def predict_settlement_days(model: Model, cutoff_date: date) -> DataFrame:
    """Train on settlements completed before ``cutoff_date``; predict those starting on or after it.

    Predictions start at the global median and are corrected by the median residual per payment
    terms, then per party. Corrections based on few settlements are shrunk toward zero. Medians
    minimize absolute error and are approximated with sketches to avoid collecting a party's rows.
    """
    terms_key = expr(
        "coalesce(string(terms), 'category ' || upper(trim(party_category)))"
    )
    features = materialize(
        with_party(settlements(model), model.party).select(
            *TALLY_KEY, "first_dt", "last_dt", "days", terms_key.alias("conditions")
        )
    )
    is_training = col("last_dt") < cutoff_date
    global_median = (
        features.filter(is_training).select(percentile_approx("days", 0.5)).first()[0]
    )

    predictions = features.withColumn("predicted", lit(global_median).cast("double"))
    for level in _LEVELS:
        shrinkage_weight = count("*") / (count("*") + _SHRINKAGE_STRENGTH)
        median_residual = percentile_approx(expr("days - predicted"), 0.5)
        correction = (shrinkage_weight * median_residual).alias("correction")
        corrections = predictions.filter(is_training).groupBy(level).agg(correction)
        predictions = (
            join_summary(predictions, corrections, [level])
            .withColumn("predicted", expr("predicted + coalesce(correction, 0)"))
            .drop("correction")
        )
    return predictions.filter(col("first_dt") >= cutoff_date).selectExpr(
        *TALLY_KEY,
        "first_dt",
        "days AS actual_days",
        "IF(predicted < 0, 0, predicted) AS predicted_days",
    )

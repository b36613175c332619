"""Approximate aggregation and machine learning jobs over the book tables in a folder.

The prediction jobs train on the years before ``year`` and are applied to that year and later.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.analytics import (
    budget,
    cost_classes,
    estimates,
    paying_habits,
    segments,
)
from tallyworks.config import CLOSING_DATE
from tallyworks.functions.periods import ONE_YEAR
from tallyworks.sources.books import read_books


def approx_active_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active parties per month, year to date and trailing year."""
    return estimates.estimate_active_parties(read_books(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate posting amount quantiles per account, for setting review thresholds."""
    return estimates.estimate_amount_quantiles(read_books(spark, folder).history)


def approx_busiest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent account-party pairs, as candidates for summary posting."""
    return estimates.find_frequent_pairs(read_books(spark, folder).history)


def suggest_cost_class(
    spark: SparkSession, folder: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Suggest an account class for each new bill line from its description, supplier and amount."""
    return cost_classes.suggest_cost_class(read_books(spark, folder), year * ONE_YEAR)


def predict_settlement_days(
    spark: SparkSession, folder: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Predict days to settlement for new invoices from their payment terms and party."""
    return paying_habits.predict_settlement_days(
        read_books(spark, folder), date(year, 1, 1)
    )


def forecast_account_movements(
    spark: SparkSession, folder: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Forecast monthly movements for each cost and revenue account, alongside the actuals."""
    return budget.forecast_account_movements(read_books(spark, folder), year)


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_books(spark, folder), as_of)

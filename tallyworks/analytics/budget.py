"""Forecast next year's monthly costs and revenues for budget-versus-actual comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    regr_intercept,
    try_divide,
)

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, account_class, in_classes
from tallyworks.functions.amounts import total
from tallyworks.functions.periods import ONE_YEAR
from tallyworks.lines import postings
from tallyworks.model import Model
from tallyworks.session import materialize

_MONTHS = range(1, 13)

# Exponential decay per year, and a minimum weight that keeps ratios finite.
_DECAY_FACTOR = 0.7
_MIN_WEIGHT = 1e-9


def forecast_account_movements(
    model: Model, year: int, classes: Prefixes = accounts.COSTS + accounts.REVENUES
) -> DataFrame:
    """Return twelve monthly forecasts and actuals for ``year`` per account with earlier postings.

    Most accounts are too sparse to estimate their own trend or seasonality. Each account therefore
    contributes only its level, a recency-weighted sum of past postings. Growth and seasonality are
    estimated from its top-level account class.
    """
    monthly_totals = materialize(
        postings(model)
        .filter(in_classes(classes) & (col("period_year") <= year))
        .groupBy(
            "account_id", "period_year", (col("period_id") % ONE_YEAR).alias("month")
        )
        .agg(total("net").alias("net"))
        .withColumn("class_id", account_class(1))
        .withColumn("age", year - col("period_year"))
        .withColumn(
            "weight", greatest(F.pow(lit(_DECAY_FACTOR), "age"), lit(_MIN_WEIGHT))
        )
    )
    actuals = (
        total("net", where=expr(f"age = 0 AND month = {month}")) for month in _MONTHS
    )
    per_account = (
        monthly_totals.groupBy("account_id", "class_id")
        .agg(
            expr("sum(IF(age > 0, net * weight, NULL))").alias("level"),
            array(*actuals).alias("actuals"),
        )
        .filter("level IS NOT NULL")
    )
    return (
        per_account.join(
            _compute_class_forecast_factors(monthly_totals.filter("age > 0")),
            "class_id",
        )
        .select("*", posexplode("actuals").alias("index", "actual"))
        .selectExpr(
            "account_id",
            f"{year * ONE_YEAR} + index + 1 AS period_id",
            "actual",
            "round(coalesce(level * growth * season[index], 0), 2) AS forecast",
        )
    )


def _compute_class_forecast_factors(monthly_history: DataFrame) -> DataFrame:
    """Compute each class's seasonal shares and the factor scaling a level to next year's total.

    Next year's volume is extrapolated by linear regression on yearly volumes. Partial years are
    annualized first so that incomplete coverage isn't mistaken for growth.
    """
    yearly_volumes = monthly_history.groupBy("class_id", "age", "weight").agg(
        expr("double(sum(abs(net)))").alias("volume"),
        expr("least(12, max(month) - min(month) + 1)").alias("months_covered"),
        *(
            expr(f"double(sum(IF(month = {n}, abs(net), 0))) AS in_{n}")
            for n in _MONTHS
        ),
    )
    annualized_volume = expr("volume * 12 / months_covered")
    trend = coalesce(regr_intercept(annualized_volume, "age"), avg(annualized_volume))
    forecast_volume = greatest(trend, F.min(annualized_volume) / 2)
    # Smooth with a uniform prior weighted as one year to avoid overfitting a short history.
    seasonal_shares = (
        expr(
            f"(sum(try_divide(in_{month}, volume)) + 1 / 12) / (count_if(volume > 0) + 1)"
        )
        for month in _MONTHS
    )
    return yearly_volumes.groupBy("class_id").agg(
        try_divide(forecast_volume, F.sum(expr("volume * weight"))).alias("growth"),
        array(*seasonal_shares).alias("season"),
    )

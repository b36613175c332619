"""Audit checks on posting amounts, and monetary-unit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, expr, posexplode

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, account_class, in_classes
from tallyworks.lines import postings, lines_with_abs_amount
from tallyworks.model import Model
from tallyworks.operators.ordered import running_sums
from tallyworks.session import materialize_to_parquet


def amount_outliers(
    history: DataFrame, factor: int = 20, min_lines: int = 20
) -> DataFrame:
    """Find lines whose absolute amount exceeds ``factor`` times their account's median.

    This catches errors such as a misplaced decimal point. The median is the exact lower median,
    computed from each account's cumulative histogram.
    """
    lines = lines_with_abs_amount(history)
    histogram = running_sums(
        lines.groupBy("account_id", "amount").count(),
        group_by=["account_id"],
        order_by=["amount"],
        sums={"so_far": col("count")},
        totals={"account_lines": "so_far"},
    )
    medians = (
        histogram.filter(col("account_lines") >= min_lines)
        .filter("2 * so_far >= account_lines AND 2 * (so_far - count) < account_lines")
        .selectExpr("account_id", "amount AS median_size", "account_lines")
    )
    return (
        lines.join(materialize_to_parquet(medians, "medians"), "account_id")
        .filter(col("amount") > col("median_size") * factor)
        .selectExpr(
            "id AS line_id", "account_id", "amount", "median_size", "account_lines"
        )
    )


def first_digit_test(history: DataFrame) -> DataFrame:
    """Compare the frequency of leading digits 1-9 in each account class with Benford's law."""
    first_digit = expr("int(left(string(bigint(amount * 100)), 1))")
    counts = (
        lines_with_abs_amount(history)
        .select(account_class(2).alias("account_class2"), first_digit.alias("digit"))
        .groupBy("account_class2")
        .agg(
            array(*(count_if(col("digit") == digit) for digit in range(1, 10))).alias(
                "n"
            )
        )
    )
    class_window = Window.partitionBy("account_class2")
    return (
        counts.select("account_class2", posexplode("n").alias("index", "n"))
        .selectExpr("account_class2", "index + 1 AS digit", "n")
        .withColumn("share", col("n") / F.sum("n").over(class_window))
        .withColumn("expected", expr("log10(1 + 1 / digit)"))
        .withColumn(
            "mean_deviation", avg(expr("abs(share - expected)")).over(class_window)
        )
    )


def draw_audit_sample(
    model: Model, points: int = 100, classes: Prefixes = accounts.COSTS
) -> DataFrame:
    """Draw a systematic sample of ``points`` monetary units from each year's debits in entry order.

    Sampling points are the midpoints of equal intervals of the year's total, so the sample is
    deterministic and favours larger postings. Points are counted with exact integer arithmetic.
    """
    debits = (
        postings(model)
        .filter(in_classes(classes) & (col("net") > 0))
        .selectExpr("id AS line_id", "period_year", "account_id", "net AS amount")
    )
    cumulative_debits = running_sums(
        debits,
        ["period_year"],
        ["line_id"],
        {"so_far": col("amount")},
        {"in_all": "so_far"},
    )

    def count_points_up_to(position: str) -> str:
        return f"({2 * points} * ({position}) + in_all) div (2 * in_all)"

    hits = f"int({count_points_up_to('so_far')} - {count_points_up_to('so_far - amount')}) AS hits"
    return cumulative_debits.selectExpr(*debits.columns, hits).filter("hits > 0")

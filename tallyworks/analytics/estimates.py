"""Approximate aggregations using mergeable sketches whose size doesn't grow with the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    xxhash64,
)

from tallyworks.functions.amounts import NET
from tallyworks.functions.periods import trailing_year_window, year_to_date_window
from tallyworks.lines import (
    booked_documents,
    party_lines,
    lines_with_abs_amount,
    join_documents,
)
from tallyworks.model import Model


def estimate_active_parties(model: Model, precision: int = 14) -> DataFrame:
    """Estimate distinct sub-ledger parties per month, year to date and trailing year.

    Builds one HyperLogLog sketch per month and merges them for the longer windows. The standard
    error is about ``2 ** (-precision / 2)``, below 1% by default.
    """
    # Hash the id first: the sketch skips empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("party_id"), precision)
    monthly_sketches = (
        join_documents(party_lines(model.history), booked_documents(model))
        .groupBy("period_id")
        .agg(count("*").alias("n_lines"), sketch.alias("sketch"))
    )
    merged = hll_union_agg("sketch")
    return monthly_sketches.select(
        "period_id",
        "n_lines",
        hll_sketch_estimate("sketch").alias("month_parties"),
        hll_sketch_estimate(merged.over(year_to_date_window())).alias("year_parties"),
        hll_sketch_estimate(merged.over(trailing_year_window())).alias(
            "trailing_parties"
        ),
    )


def estimate_amount_quantiles(history: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute posting amounts per account.

    Each is an observed amount, with rank error at most ``1 / accuracy`` of the account's lines.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    # The sketch uses doubles, so convert to integer cents to represent every amount exactly.
    cents = percentile_approx(
        expr("bigint(amount * 100)"), list(quantiles.values()), accuracy
    )

    def quantile_amount(index: int) -> Column:
        return expr(f"cents[{index}] * 0.01").cast(NET)

    return (
        lines_with_abs_amount(history)
        .groupBy("account_id")
        .agg(
            count("*").alias("n_lines"),
            cents.alias("cents"),
            F.max("amount").alias("max_size"),
        )
        .select(
            "account_id",
            "n_lines",
            *(
                quantile_amount(index).alias(name)
                for index, name in enumerate(quantiles)
            ),
            "max_size",
        )
    )


def find_frequent_pairs(history: DataFrame, support: float = 0.002) -> DataFrame:
    """Find account-party pairs whose share of the lines with both ids exceeds ``support``.

    A frequent-items sketch yields at most ``2 / support`` candidates, with no false negatives.
    A second scan counts only those, so the long tail of rare pairs is never shuffled.
    """
    pairs = history.dropna(subset=["account_id", "party_id"]).select(
        struct("account_id", "party_id").alias("pair")
    )
    sketch = pairs.freqItems(["pair"], support / 2)
    candidates = sketch.select(explode("pair_freqItems").alias("nominee"))
    return (
        pairs.join(broadcast(candidates), col("pair") == col("nominee"), "left")
        .groupBy("nominee")
        .agg(count("*").alias("n_lines"))
        .withColumn("total_lines", F.sum("n_lines").over(Window.partitionBy()))
        .filter(
            col("nominee").isNotNull() & (col("n_lines") > col("total_lines") * support)
        )
        .select("nominee.*", "n_lines", "total_lines")
    )

"""Anomaly scoring and ranking of documents within their journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

from tallyworks.functions.accounts import account_class
from tallyworks.functions.amounts import sum_debit_and_credit
from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary
from tallyworks.operators.ordered import running_sums
from tallyworks.session import materialize_to_parquet

# Document features other than accounts. Amounts and line counts are bucketed to keep cardinality
# low, so that value frequencies can be estimated even from a small journal.
_FEATURE_EXPRESSIONS = {
    "amount": "'from ' || bigint(pow(10, floor(2 * log10(greatest(size, 1))) / 2))",
    "lines": "'from ' || bigint(pow(2, floor(log2(n_lines))))",
    "balance": "IF(debit != credit, 'unbalanced', 'balanced')",
    "weekday": "dayname(dt)",
    "day_of_month": "CASE WHEN day(dt) = 1 THEN 'first' WHEN dt = last_day(dt) THEN 'last' "
    "WHEN dt IS NOT NULL THEN 'other' END",
    "months_late": "string((period_id div 100 - year(dt)) * 12 + period_id % 100 - month(dt))",
}

_DOCUMENT_COLUMNS = ["document_id", "journal_id", "period_id"]


def score_document_anomalies(model: Model) -> DataFrame:
    """Score and rank each document within its journal, and report its most anomalous feature.

    Frequencies of account classes, amounts and timing are estimated per journal. A value's
    surprisal is the negative logarithm of its frequency. A document's score is the sum, over all
    features, of its rarest value's surprisal in excess of the feature's entropy, so a feature that
    is uniformly distributed in a journal contributes nothing.
    """
    features_df = materialize_to_parquet(
        _extract_document_features(model), "observations"
    )
    profiles_df = materialize_to_parquet(
        _build_journal_profiles(features_df), "profiles"
    )

    def build_score_sql(name: str, value: str) -> str:
        return f"struct({name}_surprise[{value}] AS excess, '{name}' AS trait, {value} AS value)"

    score_exprs = [
        build_score_sql(feature, feature) for feature in _FEATURE_EXPRESSIONS
    ]
    score_exprs.append(
        f"array_max(transform(accounts, used -> {build_score_sql('account', 'used')}))"
    )
    scores_df = (
        join_summary(features_df, profiles_df, ["journal_id"])
        .selectExpr(*_DOCUMENT_COLUMNS, f"array({', '.join(score_exprs)}) AS findings")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "round(aggregate(findings.excess, 0D, (sum, excess) -> sum + excess), 6) AS score",
            "array_max(filter(findings, finding -> finding.excess > 1e-6)) AS rarest",
        )
        .select(*_DOCUMENT_COLUMNS, "score", "rarest.trait", "rarest.value")
    )
    return running_sums(
        scores_df,
        ["journal_id"],
        [-col("score"), "document_id"],
        {"journal_rank": lit(1)},
    )


def _extract_document_features(model: Model) -> DataFrame:
    """Return each document's features and the account classes it debits and credits."""
    side = expr("IF(coalesce(debit, 0) >= coalesce(credit, 0), 'debit ', 'credit ')")
    line_summary_df = (
        model.history.filter("account_id IS NOT NULL")
        .groupBy("document_id")
        .agg(
            collect_set(concat(side, account_class(2))).alias("accounts"),
            count("*").alias("n_lines"),
            *sum_debit_and_credit(),
        )
        .withColumn("size", expr("greatest(abs(debit), abs(credit))"))
    )
    return (
        model.document.withColumnRenamed("id", "document_id")
        .join(line_summary_df, "document_id", "left")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            *(
                f"coalesce({sql}, 'none') AS {name}"
                for name, sql in _FEATURE_EXPRESSIONS.items()
            ),
            "coalesce(accounts, array('none')) AS accounts",
        )
    )


def _build_journal_profiles(features_df: DataFrame) -> DataFrame:
    """Map each value to its surprisal in excess of the entropy, per journal and feature."""
    long_df = features_df.unpivot(
        "journal_id", list(_FEATURE_EXPRESSIONS), "trait", "value"
    ).union(features_df.selectExpr("journal_id", "'account'", "explode(accounts)"))
    feature_window = Window.partitionBy("journal_id", "trait")
    share = col("share")
    entropy = -F.sum(share * log(share)).over(feature_window)
    entry = struct("value", "excess")
    return (
        long_df.groupBy("journal_id", "trait", "value")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(feature_window))
        .withColumn("excess", greatest(-log(share) - entropy, lit(0.0)))
        .groupBy("journal_id")
        .agg(
            *(
                map_from_entries(
                    collect_list(when(col("trait") == feature, entry))
                ).alias(f"{feature}_surprise")
                for feature in (*_FEATURE_EXPRESSIONS, "account")
            )
        )
    )

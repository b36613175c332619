"""Credit-limit alerts on a stream of ledger lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.amounts import TOTAL, coalesce_to_zero, total
from tallyworks.lines import party_items
from tallyworks.operators.ordered import running_sums
from tallyworks.sources.buckets import BucketUpdate
from tallyworks.sources.store import TableStore
from tallyworks.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    BatchChanges,
    Trigger,
    start_streaming_query,
)

ALERTS = "balance_alerts"
PARTY_BALANCES = "party_balances"


def start_balance_alerts(
    lines_df: DataFrame,
    credit_limit: Decimal,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append an alert whenever a party's balance goes from at most ``credit_limit`` to above it.

    Lines must arrive in ID order. Balances are stored in ``party_balances`` and committed in the
    same release as the alerts; each batch reads and writes only its own parties' buckets. Running
    sums spread a hot key's items across tasks, whereas per-key streaming state would use one task.
    """

    def process_batch(batch_df: DataFrame, _: int) -> BatchChanges:
        items_df = party_items(batch_df).selectExpr("id AS line_id", "party_id", "net")
        deltas_df = items_df.selectExpr("party_id", "net AS balance", "0L AS alerts")
        update = BucketUpdate(store, PARTY_BALANCES, items_df.select("party_id"))
        prior_balances_df = (
            update.stored() if PARTY_BALANCES in store else deltas_df.limit(0)
        )
        alerts_df = find_limit_crossings(items_df, prior_balances_df, credit_limit)
        updated_balances_df = (
            prior_balances_df.union(deltas_df)
            .union(alerts_df.selectExpr("party_id", "0", "1"))
            .groupBy("party_id")
            .agg(total("balance").alias("balance"), F.sum("alerts").alias("alerts"))
        )
        staged_balances = {PARTY_BALANCES: update.stage(updated_balances_df)}
        return BatchChanges(
            append={ALERTS: alerts_df}, staged=staged_balances, notes=update.notes
        )

    return start_streaming_query(
        "balance_alerts", lines_df, store, process_batch, trigger
    )


def find_limit_crossings(
    items_df: DataFrame, prior_balances_df: DataFrame, credit_limit: Decimal
) -> DataFrame:
    """Return items that push a balance above the limit, given prior balances and alert counts."""
    balance = col("balance")
    crossings_df = (
        running_sums(items_df, ["party_id"], ["line_id"], {"moved": col("net")})
        .join(prior_balances_df, "party_id", "left")
        .withColumn("balance", (coalesce_to_zero(balance) + col("moved")).cast(TOTAL))
        .filter((balance > credit_limit) & (balance - col("net") <= credit_limit))
    )
    return running_sums(
        crossings_df, ["party_id"], ["line_id"], {"place": lit(1)}
    ).selectExpr(
        "line_id", "party_id", "balance", "coalesce(alerts, 0) + place AS alert_no"
    )

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, in_classes
from tallyworks.functions.amounts import total
from tallyworks.lines import lines_with_net, join_documents
from tallyworks.model import Model
from tallyworks.session import materialize

_RFM_COLUMNS = ["recency_days", "documents", "revenue"]


def build_rfm_profiles(
    model: Model, as_of: date, sales: Prefixes = accounts.SALES
) -> DataFrame:
    """Compute recency, document count and revenue per party with positive sales up to ``as_of``."""
    per_document = (
        lines_with_net(model.history)
        .filter(in_classes(sales) & col("party_id").isNotNull())
        .groupBy("document_id", "party_id")
        .agg(F.sum("net").alias("net"))
    )
    return (
        join_documents(per_document, model.document.filter(col("dt") <= as_of))
        .groupBy("party_id")
        .agg(
            datediff(lit(as_of), F.max("dt")).alias("recency_days"),
            count("*").alias("documents"),
            total(-col("net")).alias("revenue"),
        )
        .filter("revenue > 0")
    )


def segment_customers(
    model: Model, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``segment`` to each RFM profile.

    The metrics span orders of magnitude, so they are log-transformed and standardized first.
    """
    profiles = materialize(build_rfm_profiles(model, as_of))
    log_features = [log1p(name) for name in _RFM_COLUMNS]
    row_count, means, stddevs = profiles.select(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not row_count:
        return profiles.withColumn("segment", lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")

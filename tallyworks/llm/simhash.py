"""Near-duplicate detection using 64-bit SimHash fingerprints.

Texts are read once. After that only fingerprints are shuffled, and they are deduplicated first, so
a million exact duplicates cost the search no more than one document.

Edge cases: a text that is null or has no words gets fingerprint 0 and is linked like any other, so
all such texts form one group. Texts are never truncated. Null ids and duplicate rows are grouped
by their texts, other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnull, struct

from tallyworks.errors import ConfigError
from tallyworks.llm.batches import limit_batch_bytes
from tallyworks.llm.frames import DOC_KEY_COLUMNS, compute_doc_key, select_documents
from tallyworks.llm.pigeonring import BUCKET_ROWS, link_fingerprints
from tallyworks.operators.components import connected_components
from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize_to_parquet

# Matches the seed of Spark's ``xxhash64``, so that shingle hashes can be verified in SQL.
SEED = 42

_MAX_SUPPORTED_DISTANCE = 16
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long, setting each bit set in over half of its shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces.
    Repeated shingles count each time, and a text with fewer words is a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (_simhash(text or b"", shingle_words) for text in texts.to_pylist())
        return pa.array(hashes, pa.int64())

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns for each row ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's
    smallest id, null if it has none), ``component_size``, and ``is_first`` for the document with
    that id. ``bucket_rows`` limits the work per bucket and doesn't affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ConfigError(
            f"Shingles need a word, and the distance is 0 to {_MAX_SUPPORTED_DISTANCE}"
        )
    limit_batch_bytes(docs.sparkSession)
    rows = docs.select(
        *compute_doc_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    rows = materialize_to_parquet(rows, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS)
    distinct_fingerprints = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize_to_parquet(
        distinct_fingerprints, "distinct-fingerprints"
    )

    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_rows
    )
    clustered = connected_components(materialize_to_parquet(edges, "fingerprint-links"))
    clustered = clustered.selectExpr("node AS fingerprint", "cluster_id")
    clustered = materialize_to_parquet(
        distinct_fingerprints.join(clustered, "fingerprint"), "linked-fingerprints"
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    groups = (
        join_summary(
            clustered.select("fingerprint", "cluster_id"), cluster_stats, ["cluster_id"]
        )
        .drop("cluster_id")
        .unionByName(distinct_fingerprints.join(clustered, "fingerprint", "left_anti"))
    )
    return join_summary(rows, groups, ["fingerprint"]).select(
        *rows.columns,
        col("first.doc_id").alias("component_id"),
        col("copies").alias("component_size"),
        col("first").eqNullSafe(sort_key).alias("is_first"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties are broken by lowest text hash. Among rows with equal id and text, an arbitrary one is kept.
    """
    duplicates = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    duplicates = materialize_to_parquet(
        duplicates.groupBy(*DOC_KEY_COLUMNS, "is_first").count(), "near-duplicates"
    )
    unique_docs = select_documents(
        docs, duplicates.filter("NOT is_first OR count > 1"), "left_anti"
    )
    repeated_keys = duplicates.filter("is_first AND count > 1")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated_docs = select_documents(
        docs, repeated_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated_docs)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

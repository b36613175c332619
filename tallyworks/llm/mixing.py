"""Weighted source mixing that maintains the target proportions throughout the output.

Each source's documents are shuffled into a token stream, which is repeated as needed and split
into fixed-size blocks. Each source is assigned a contiguous range sized by its block count. For
each output slot, the van der Corput low-discrepancy sequence selects a point, and the source whose
range contains it supplies its next block. Every source meets its target exactly, and any prefix of
``n`` slots deviates by only a few blocks, compared with O(sqrt(n)) for random sampling.

Uses only built-in Spark functions and shuffles only IDs and sizes. No source is collected into a
single task: prefix sums are partitioned by hash range, and slot ranks are computed in closed form.
Unpartitioned windows run only on a table with one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.errors import ConfigError
from tallyworks.llm.frames import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    broadcast_if_small,
    compute_doc_key,
    range_join,
)
from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize_to_parquet

_ROW_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "source")
_RANGE_JOIN_BINS = 4096


class MixPlan(NamedTuple):
    """Source quotas, document offsets and block layout for a data mix."""

    #: Per source: ``source``, ``source_size``, ``target`` and ``quota`` (the rounded target).
    sources: DataFrame
    #: Per input row: the document key, ``source``, ``size`` and ``offset`` in the source's stream.
    streams: DataFrame
    #: Per document segment: ``tokens`` tokens of a ``streams`` row, starting at ``first_token``,
    #: placed at ``position`` in block ``slot`` during the source's given ``epoch``.
    pieces: DataFrame


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(x)) for name, x in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    size: Column | None = None,
    sample_ratio: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``sample_ratio`` times the corpus size, allocated to sources by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``. ``size`` is a document's token
    count and defaults to its word count. Each source is capped at ``max_epochs`` epochs. Any
    shortfall is redistributed to the other sources by weight; if all are exhausted, the mix is
    smaller than requested. Each source's last block may be partial. The result is deterministic
    for a given input and ``seed``.

    Edge cases: null is treated as its own source. A null or empty text, or a null or negative size,
    counts as zero tokens and is never sampled. Sources without a positive weight are excluded.
    Long documents span multiple blocks. Rows with null IDs and duplicate rows are treated as
    regular documents, extra columns are ignored, and empty input returns an empty mix.
    """
    if sample_ratio < 0 or max_epochs < 1 or block_tokens < 1:
        raise ConfigError(
            "A mix needs a share of 0 or more, an epoch, and a token per block"
        )
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes = docs.select(
        *compute_doc_key(),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = materialize_to_parquet(doc_sizes, "mix-rows")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _allocate_token_targets(
        source_sizes.withColumn("weight", weight), sample_ratio, max_epochs
    )
    sources = materialize_to_parquet(
        _add_cumulative_weights(sources, block_tokens), "mix-sources"
    )
    streams = materialize_to_parquet(
        _add_shuffled_offsets(doc_sizes, seed), "mix-streams"
    )
    blocks = _split_into_blocks(streams, sources, block_tokens)
    segments = join_summary(
        blocks, schedule_blocks(sources), ["source", "block"], "inner"
    )
    return MixPlan(sources, streams, segments.drop("block"))


def compute_token_allocations(plan: MixPlan) -> DataFrame:
    """Return ``plan.streams`` with source totals and each row's sampled token count, ``taken``."""
    join_keys = ["source", "offset", "size"]
    sampled_tokens = plan.pieces.groupBy(*join_keys).agg(
        F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
    )
    allocations = join_summary(plan.streams, sampled_tokens, join_keys).fillna(
        {"taken": 0}
    )
    return join_summary(
        allocations, plan.sources.select("source", "source_size", "target"), ["source"]
    )


def sample_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Sample and replicate the rows of ``docs`` according to ``plan``, preserving all columns.

    Documents are never split: the one cut off by a source's last block is included if at least
    half of it is sampled. Rows with the same ID, text and source are treated as duplicates, and
    an arbitrary one is used for all their copies.
    """
    num_copies = F.sum(expr("(2 * taken + size) div greatest(2 * size, 1)")).alias(
        "copies"
    )
    copy_counts = (
        compute_token_allocations(plan)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(num_copies, count("*").alias("rows"))
    )
    copy_counts = materialize_to_parquet(copy_counts.filter("copies > 0"), "mix-copies")
    join_condition = expr(
        "docs.doc_id <=> plan.doc_id AND xxhash64(docs.text) = plan.text_hash "
        "AND string(docs.source) <=> plan.source"
    )

    def join_copy_counts(df: DataFrame, condition: str, how: str) -> DataFrame:
        filtered_counts = broadcast_if_small(copy_counts.filter(condition)).alias(
            "plan"
        )
        return df.alias("docs").join(filtered_counts, join_condition, how)

    def replicate_rows(df: DataFrame, condition: str) -> DataFrame:
        copy_index = explode(sequence(lit(1), "plan.copies"))
        return (
            join_copy_counts(df, condition, "inner")
            .select("docs.*", copy_index)
            .select("docs.*")
        )

    if copy_counts.filter("rows > 1").isEmpty():
        return replicate_rows(docs, "rows = 1")
    deduplicated = join_copy_counts(docs, "rows > 1", "left_semi").dropDuplicates(
        ["doc_id", "text", "source"]
    )
    return replicate_rows(docs, "rows = 1").union(
        replicate_rows(deduplicated, "rows > 1")
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``source`` and ``block`` to each output ``slot``, numbered consecutively from 0.

    Each source covers the integers in ``[range_start, range_end)``, one per block. Step ``i`` of
    the van der Corput sequence selects the bit reversal of ``i``. Points beyond the last source's
    range are skipped.
    """
    num_blocks = sources.agg(F.max("range_end")).first()[0] or 0
    num_bits = max(num_blocks - 1, 1).bit_length()

    def count_prior_points_below(bound: str) -> str:
        # Each set bit in the step index represents a run of prior steps with evenly spaced points.
        min_point = f"point % shiftleft(1L, {num_bits - 1} - b)"
        count_below = f"shiftright({bound} - {min_point} - 1, {num_bits} - b) + 1"
        merge_lambda = f"(n, b) -> n + getbit(id, b) * ({count_below})"
        return f"aggregate(sequence(0, {num_bits - 1}), 0L, {merge_lambda})"

    reversed_bits = f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10))"
    points = sources.sparkSession.range(1 << num_bits).withColumn(
        "point", expr(reversed_bits)
    )
    ranges = sources.select("source", "range_start", "range_end")
    return range_join(
        points, "point", ranges, max((1 << num_bits) // _RANGE_JOIN_BINS, 1)
    ).selectExpr(
        f"{count_prior_points_below(f'{num_blocks}L')} AS slot",
        "source",
        f"{count_prior_points_below('range_end')} - {count_prior_points_below('range_start')} AS block",
    )


def _allocate_token_targets(
    sources: DataFrame, sample_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling to a common tokens-per-weight level.

    Sources saturate in order of supply per unit weight. Assuming that only the sources before a
    given one saturate yields a lower bound on the level, and the largest such bound is exact.
    """
    asc_window = Window.orderBy(try_divide("supply", "weight"), "source")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy(try_divide("supply", "weight").desc(), desc("source"))
    token_budget = sample_ratio * F.sum("source_size").over(full_window)
    remaining_budget = token_budget - coalesce(
        F.sum("supply").over(preceding_window), lit(0)
    )
    tokens_per_weight = coalesce(F.max("level").over(full_window), lit(0.0))
    return (
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("supply", expr(f"IF(weight > 0, {max_epochs} * source_size, 0)"))
        .withColumn(
            "level", try_divide(remaining_budget, F.sum("weight").over(desc_window))
        )
        .select(
            "source",
            "source_size",
            least("supply", tokens_per_weight * col("weight")).alias("target"),
        )
    )


def _add_cumulative_weights(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token ``quota`` and its cumulative weight range, measured in blocks."""
    num_blocks = expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn("range_end", F.sum(num_blocks).over(Window.orderBy("source")))
        .withColumn("range_start", col("range_end") - num_blocks)
    )


def _add_shuffled_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each row's token ``offset`` in its source's stream, ordered by a seeded hash.

    The hash's high bits partition each stream into uniform buckets. The bucket count scales with
    the number of shuffle partitions and does not affect the ordering.
    """
    num_partitions = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = doc_sizes.withColumn(
        "draw", xxhash64(lit(seed), *DOC_KEY_COLUMNS)
    ).withColumn("stretch", shiftright("draw", 64 - (2 * num_partitions).bit_length()))

    def sum_preceding_sizes(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_keys = ["source", "stretch"]
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, sum_preceding_sizes(["source"], ["stretch"]).alias("start")
    )
    offset = col("start") + sum_preceding_sizes(bucket_keys, ["draw", *DOC_KEY_COLUMNS])
    return join_summary(bucketed, bucket_offsets, bucket_keys).select(
        *doc_sizes.columns, offset.alias("offset")
    )


def _split_into_blocks(
    streams: DataFrame, sources: DataFrame, block_tokens: int
) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per segment."""
    quotas = sources.select("source", "source_size", "quota")
    block_start = f"block * {block_tokens}"
    return (
        join_summary(streams.filter("size > 0"), quotas, ["source"], "inner")
        .filter("offset < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - offset - 1) div source_size)) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + offset AS start")
        .selectExpr("*", "least(start + size, quota) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_tokens}, (stop - 1) div {block_tokens})) AS block",
        )
        .selectExpr(
            *streams.columns,
            "epoch",
            "block",
            f"greatest(start - {block_start}, 0) AS position",
            f"greatest({block_start} - start, 0) AS first_token",
            f"least(stop, {block_start} + {block_tokens}) - greatest(start, {block_start}) tokens",
        )
    )

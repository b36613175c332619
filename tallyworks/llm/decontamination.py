"""Detect exact and edited copies of benchmark items in training text by seeded local alignment.

Every benchmark n-gram is used as a seed. Frequent n-grams are kept because the more often an item
has leaked, the more frequent its n-grams are. Passages around seed hits are aligned with the
matching items, unless a cheap upper bound shows that they can't reach the score threshold. The
benchmark is broadcast in size-bounded blocks, so corpus text is never shuffled and even a passage
shared by a third of the corpus causes no skew.

Texts are compared as lowercase terms, ignoring case, punctuation and whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyworks.llm.alignment import MATCH, Alignment, align, compute_score_upper_bounds
from tallyworks.llm.batches import chunks, limit_batch_bytes, split_terms
from tallyworks.llm.frames import (
    DOC_KEY_COLUMNS,
    compute_doc_key,
    sanitize_text,
    select_documents,
)
from tallyworks.operators.keyed import join_summary, union_all
from tallyworks.session import materialize_to_parquet

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH_COLUMNS = ("score", "item_terms", "first_term", "end_term")


@dataclass(frozen=True)
class LeakSearchConfig:
    """Seed length and alignment thresholds for leak detection.

    Thresholds are measured in matched terms, with a half-term penalty for each substitution,
    insertion or deletion. A leak must reach ``min_share`` of the item's length. That threshold is
    at least ``min_terms`` (or the whole item, if shorter) and is capped at ``enough_terms``.
    """

    min_share: float = 0.5
    min_terms: int = 8
    enough_terms: int = 13
    #: Seed n-gram size. A copy is detected only if it preserves this many consecutive terms.
    seed_terms: int = 3
    #: Maximum bytes of benchmark text per broadcast. Each block requires one pass over the corpus.
    block_bytes: int = 16 << 20

    def needed_score(self, item_terms: int) -> float:
        required_terms = max(
            self.min_share * item_terms, min(self.min_terms, item_terms)
        )
        return MATCH * min(required_terms, self.enough_terms)


class _NGrams(NamedTuple):
    """Hashed terms for a batch of texts, with each n-gram's hash, position and text index."""

    terms: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> _NGrams:
        term_batch = split_terms(texts)
        terms = term_batch.hashes()
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(term_batch.offsets)
        )
        ngram_count = max(len(terms) - ngram_size + 1, 0)
        hashes = terms[:ngram_count].copy()
        for shift in range(1, ngram_size):
            hashes = hashes * _HASH_MULTIPLIER + terms[shift : shift + ngram_count]
        positions = np.flatnonzero(
            text_indices[:ngram_count] == text_indices[ngram_size - 1 :]
        )
        return cls(
            terms,
            term_batch.offsets,
            hashes[positions],
            positions,
            text_indices[positions],
        )

    def only(self, indexer: np.ndarray) -> _NGrams:
        return _NGrams(
            self.terms, self.offsets, *(column[indexer] for column in self[2:])
        )

    def text(self, text_index: int) -> np.ndarray:
        return self.terms[self.offsets[text_index] : self.offsets[text_index + 1]]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, the best alignment's ``score``,
    ``item_terms``, the aligned document span from ``first_term`` to ``end_term`` (exclusive), and
    ``similarity``, the score divided by that of an exact match.

    Any ``seed_terms`` consecutive terms of an item form a seed, however often the item has leaked.

    Edge cases: a text or item that is null or shorter than a seed matches nothing. Texts are never
    truncated, and ties go to the earliest position. Null ids are preserved, duplicate rows count
    once, other columns are ignored, and the result is empty if either input is empty.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(*compute_doc_key(), sanitize_text())
    items = benchmark.select("item_id", sanitize_text()).distinct()
    leaks = union_all(
        materialize_to_parquet(_search_block(texts, block, config), "leaks")
        for block in _partition_items(
            materialize_to_parquet(items, "benchmark"), config.block_bytes
        )
    )
    return leaks.distinct().withColumn(
        "similarity", col("score") / (MATCH * col("item_terms"))
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the most similar leak for each row of ``docs``.

    A clean document has similarity 0 and a null item. Ties go to the smallest ``item_id``.
    """
    detail_columns = ("item_id", "first_term", "end_term")
    leak_summary = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.min(struct(-col("similarity"), *detail_columns)).alias("best"),
    )
    return join_summary(
        docs.select(*compute_doc_key()), leak_summary, DOC_KEY_COLUMNS
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
        *(f"best.{name}" for name in detail_columns),
    )


def remove_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``leaks``, preserving all columns."""
    return select_documents(docs, leaks, "left_anti")


def _partition_items(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition items until each block fits in ``max_bytes`` or has one item."""
    total_bytes, item_count = items.agg(
        F.sum(octet_length("text") + 16), count("*")
    ).first()
    if item_count <= 1 or total_bytes <= max_bytes:
        yield items
        return
    bucket_count = math.ceil(1.1 * total_bytes / max_bytes)
    bucket = pmod(xxhash64(lit(depth), "item_id", "text"), lit(bucket_count))
    for bucket_index in range(bucket_count):
        yield from _partition_items(
            items.where(bucket == bucket_index), max_bytes, depth + 1
        )


def _search_block(
    texts: DataFrame, block: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    item_table = block.toArrow()
    seeds = _NGrams.of(item_table["text"].combine_chunks(), config.seed_terms)
    if not len(seeds.hashes):
        texts = texts.limit(0)
    seed_broadcast = texts.sparkSession.sparkContext.broadcast(
        (
            tuple(seeds),
            pd.Index(np.unique(seeds.hashes)),
            item_table["item_id"].combine_chunks(),
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_arrays, seed_hashes, item_ids = seed_broadcast.value
        for chunk in chunks(batches):
            ngrams = _NGrams.of(chunk["text"], config.seed_terms)
            hits = ngrams.only(seed_hashes.get_indexer(ngrams.hashes) >= 0)
            matches = np.array(
                list(_verify_seed_hits(hits, _NGrams(*seed_arrays), config)), np.int64
            )
            text_indices, item_indices, *metrics = matches.reshape(
                -1, 2 + len(_MATCH_COLUMNS)
            ).T.copy()
            keys = [
                *chunk.select(list(DOC_KEY_COLUMNS)).take(text_indices).columns,
                item_ids.take(item_indices),
            ]
            yield pa.record_batch(
                [*keys, *metrics], [*DOC_KEY_COLUMNS, "item_id", *_MATCH_COLUMNS]
            )

    item_id_type = block.schema["item_id"].dataType.simpleString()
    metrics_ddl = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    schema = f"doc_id long, text_hash long, item_id {item_id_type}, {metrics_ddl}"
    return texts.mapInArrow(search_partition, schema)


def _verify_seed_hits(
    hits: _NGrams, seeds: _NGrams, config: LeakSearchConfig
) -> Iterator[tuple[int, ...]]:
    """Yield the text index, item index and match metrics of each leak among the seed ``hits``.

    Items are processed one at a time, so memory use doesn't grow with how many share a seed.
    """
    hits = hits.only(np.argsort(hits.hashes))
    hashes, starts, counts = np.unique(
        hits.hashes, return_index=True, return_counts=True
    )
    hash_indices = pd.Index(hashes).get_indexer(seeds.hashes)
    for item_index, matched_seeds in groupby(
        np.flatnonzero(hash_indices >= 0), seeds.owners.item
    ):
        item_hash_indices = np.unique(hash_indices[list(matched_seeds)])
        terms = seeds.text(item_index)
        item_hits = hits.only(
            _concat_ranges(starts[item_hash_indices], counts[item_hash_indices])
        )
        for text_index, best in _find_best_alignments(
            terms, item_hits, config.needed_score(len(terms))
        ):
            yield text_index, item_index, best.score, len(terms), best.start, best.end


def _find_best_alignments(
    item: np.ndarray, hits: _NGrams, min_score: float
) -> Iterator[tuple[int, Alignment]]:
    """Yield each text's index and best alignment around ``hits``, if it reaches ``min_score``."""
    # The gap penalty is half the match score, so an alignment spans under 3x the item's length.
    text_indices, starts, lengths = _find_candidate_passages(hits, 3 * len(item))
    upper_bounds = compute_score_upper_bounds(
        item, hits.terms[_concat_ranges(starts, lengths)], lengths
    )
    for text_index, passages in groupby(
        np.flatnonzero(upper_bounds >= min_score), text_indices.item
    ):
        best = Alignment(0, 0, 0)
        for passage in passages:
            if upper_bounds[passage] > best.score:
                offset = starts[passage] - hits.offsets[text_index]
                score, start, end = align(
                    item, hits.text(text_index)[offset : offset + lengths[passage]]
                )
                if score > best.score:
                    best = Alignment(score, offset + start, offset + end)
        if best.score >= min_score:
            yield text_index, best


def _find_candidate_passages(
    hits: _NGrams, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans within ``radius`` of ``hits`` and return text indices, starts and lengths."""
    hits = hits.only(np.argsort(hits.places))
    starts = np.maximum(hits.places - radius, hits.offsets[hits.owners])
    ends = np.minimum(hits.places + radius, hits.offsets[hits.owners + 1])
    is_boundary = (starts[1:] > ends[:-1]) | (hits.owners[1:] != hits.owners[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return hits.owners[is_first], starts[is_first], ends[is_last] - starts[is_first]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )

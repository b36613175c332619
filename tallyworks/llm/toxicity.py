"""Toxicity scoring with two Kneser-Ney language models, fitted on toxic and non-toxic text.

A text is tokenized into subword units: each term's stem and its suffix, if any. In class ``c``,
unit ``w`` follows ``u`` with the interpolated probability

    P_c(w | u) = (N_c(. u w) - D)+ / N_c(. u .)  +  backoff_c(u) * P_c(w)
    P_c(w)     = (N_c(. w)   - D)+ / N_c(. .)    +  backoff_c    * S(w) / S(.)

``N_c(. x)`` is the Kneser-Ney continuation count: the number of distinct units that precede ``x``
in the class. It is used for both unigrams and bigrams, so duplicate texts carry no extra weight.

An n-gram keeps class-specific counts only if it is significantly more frequent in toxic text. The
counts of all other n-grams, especially rare ones, go into the backoff weights and are redistributed
through the shared counts ``S``: a unit's continuation count over both classes, or ``D`` if it keeps
class-specific counts. Shared counts cancel out of the likelihood ratio for all but the significant
n-grams, so the fitted model is a weight table that is far smaller than the vocabulary.

Every labelled document is counted, and every significant n-gram is kept. If the weights are small
enough to ship with the tasks, scoring is a single pass with no shuffle. Otherwise each text's
n-grams are joined with the weight table, which gives the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tallyworks.errors import ConfigError
from tallyworks.llm.batches import chunks, hash_strings, limit_batch_bytes, split_terms
from tallyworks.llm.frames import (
    BROADCAST_ROWS,
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    compute_doc_key,
    sanitize_text,
    select_documents,
)
from tallyworks.operators.keyed import join_summary, union_all
from tallyworks.session import materialize_to_parquet

# Per-class column names for an n-gram's continuation counts and raw occurrence counts.
_CLASSES = ("ordinary", "toxic")
_COUNT_COLUMNS = ("ordinary_uses", "toxic_uses")
# Units are 31-bit hashes, so a bigram packs into one long. 0 is the start-of-text marker.
_UNIT_BITS = 31
_UNIT_MASK = (1 << _UNIT_BITS) - 1
_PREDECESSOR_MASK = (1 << 14) - 1
_CELLS_PER_PARTITION = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity model."""

    #: Maximum number of documents per class used to calibrate log ratios into probabilities.
    calibration_documents: int = 40_000
    #: Above this many weights, use a join instead of shipping them to tasks. Scores don't change.
    max_sent_weights: int = BROADCAST_ROWS
    #: Stem length in characters. Stemming lets the model generalize to unseen inflections.
    stem_length: int = 5
    #: The absolute discount ``D``.
    discount: float = 0.75
    #: Minimum ratio of toxic to non-toxic frequency for an n-gram to be significant.
    min_lift: float = 4.0
    #: Minimum G statistic, also required. About 1 in 100,000 n-grams reaches 20 by chance.
    min_evidence: float = 20.0


class _WeightLookup(NamedTuple):
    """In-memory model weights. The last weight is zero and is the default for unknown features."""

    stem_length: int
    neutral: float
    features: pd.Index
    weights: np.ndarray

    def mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean toxic/non-toxic log-likelihood ratio; NaN if it has no units."""
        units, text_indices = _extract_units(texts, self.stem_length)
        weight_indices = map(
            self.features.get_indexer, _build_feature_keys(units, text_indices)
        )
        ratios = self.neutral + sum(self.weights[indices] for indices in weight_indices)
        lengths = np.bincount(text_indices, minlength=len(texts))
        return np.bincount(text_indices, ratios, len(texts)) / np.where(
            lengths, lengths, np.nan
        )


class ToxicityModel(NamedTuple):
    """The likelihood ratio of the two language models, with its logistic calibration parameters.

    A unit's log-likelihood ratio is ``neutral`` plus the weights of its three features: the
    unigram, its context (the previous unit), and their bigram.
    """

    stem_length: int
    neutral: float
    #: A materialized table of ``feature`` and ``weight``.
    weights: DataFrame
    #: An in-memory copy of the weights, or None if there are too many.
    lookup: _WeightLookup | None = None
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on all ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Edge cases: null ids and labels other than 0 and 1 are ignored, and a document with conflicting
    labels is treated as toxic. Training needs examples of both classes; without them, the model
    scores every text close to 0.
    """
    if not 0 < config.discount <= 1 or config.calibration_documents < 1:
        raise ConfigError(
            "The discount must be above 0 and at most 1; the curve needs documents"
        )
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    valid_labels = _known(labels)
    labelled_docs = texts.join(broadcast_if_small(valid_labels), "doc_id")
    model = _estimate_model(_count_pairs(labelled_docs, config.stem_length), config)
    if model.weights.count() <= config.max_sent_weights:
        model = model._replace(lookup=_load(model))

    sampled_labels = broadcast(
        _sample_per_class(valid_labels, config.calibration_documents)
    )
    ratios = (
        _compute_log_ratios(texts.join(sampled_labels, "doc_id", "left_semi"), model)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic", "weight")
        .agg(F.max("log_ratio").alias("ratio"))
        .toArrow()
        .drop_null()
        .sort_by("doc_id")
    )
    slope, intercept = _calibrate(
        *(ratios[x].to_numpy() for x in ("ratio", "toxic", "weight"))
    )
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the toxicity probability) and ``log_ratio`` for every row.

    Edge cases: a text that is null or has no terms scores 0, with a null ratio. Long texts are not
    truncated. Null ids are passed through, duplicate rows are each scored, extra columns are
    ignored, and empty input returns no rows.
    """
    score = _score(col("log_ratio"), model)
    return _compute_log_ratios(docs, model).select(
        "doc_id", score.alias("score"), "log_ratio"
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    limit_batch_bytes(docs.sparkSession)
    if model.lookup:
        return docs.where(
            _score(_log_ratio_via_lookup(model.lookup), model) < threshold
        )
    toxic = _compute_log_ratios(docs, model).where(
        _score(col("log_ratio"), model) >= threshold
    )
    return select_documents(
        docs, materialize_to_parquet(toxic, "toxic-documents"), "left_anti"
    )


def _compute_log_ratios(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the document key and ``log_ratio`` for each row."""
    limit_batch_bytes(docs.sparkSession)
    if model.lookup:
        return docs.select(
            *compute_doc_key(), _log_ratio_via_lookup(model.lookup).alias("log_ratio")
        )
    return join_summary(
        docs.select(*compute_doc_key()),
        _log_ratios_via_join(docs, model),
        DOC_KEY_COLUMNS,
    )


def _load(model: ToxicityModel) -> _WeightLookup:
    table = model.weights.toArrow()
    features = table["feature"].to_numpy()
    weights = table["weight"].to_numpy()
    return _WeightLookup(
        model.stem_length, model.neutral, pd.Index(features), np.append(weights, 0.0)
    )


def _log_ratio_via_lookup(lookup: _WeightLookup) -> Column:
    def compute_batch_log_ratios(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        ratios = [lookup.mean_log_ratios(chunk["text"]) for chunk in text_chunks]
        return pa.array(np.concatenate([np.empty(0), *ratios]), from_pandas=True)

    return arrow_udf(compute_batch_log_ratios, "double")(sanitize_text())


def _log_ratios_via_join(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Join the weight table to get ``log_ratio`` per document key, omitting texts with no terms."""
    stem_length = model.stem_length

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            units, text_indices = _extract_units(chunk["text"], stem_length)
            for feature_keys in _build_feature_keys(units, text_indices):
                counts = _count_occurrences(row=text_indices, feature=feature_keys)
                doc_keys = chunk.select(list(DOC_KEY_COLUMNS)).take(counts["row"])
                columns = [*doc_keys.columns, counts["feature"], counts["uses"]]
                yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "feature", "uses"])

    # Duplicate rows scale both sums by the same factor, so their ratio is unchanged.
    weighted_sum = F.sum(coalesce("weight", lit(0.0)) * col("uses"))
    unit_count = F.sum(when(col("feature") < 0, col("uses")))
    feature_counts = docs.select(*compute_doc_key(), sanitize_text()).mapInArrow(
        extract_features, "doc_id long, text_hash long, feature long, uses long"
    )
    by_document = join_summary(feature_counts, model.weights, ["feature"]).groupBy(
        *DOC_KEY_COLUMNS
    )
    return by_document.agg(
        (model.neutral + weighted_sum / unit_count).alias("log_ratio")
    )


def _score(log_ratio: Column, model: ToxicityModel) -> Column:
    return coalesce(1 / (1 + exp(-model.slope * log_ratio - model.intercept)), lit(0.0))


def _extract_units(texts: pa.Array, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all texts' hashed units and the index of each unit's source text."""
    terms = split_terms(texts)
    stems = pc.utf8_slice_codeunits(terms.vocabulary, 0, stem_length)
    suffixes = pc.utf8_replace_slice(terms.vocabulary, 0, stem_length, "-")
    hashes = np.stack([hash_strings(stems), hash_strings(suffixes)], axis=1)
    term_units = (hashes % np.uint64(_UNIT_MASK)).astype(np.int64) + 1
    term_units[pc.binary_length(suffixes).to_numpy() == 1, 1] = 0
    units = term_units[terms.codes].ravel()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), 2 * np.diff(terms.offsets)
    )
    return units[units > 0], text_indices[units > 0]


def _previous_units(units: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    previous = np.zeros_like(units)
    previous[1:] = np.where(text_indices[1:] == text_indices[:-1], units[:-1], 0)
    return previous


def _build_feature_keys(
    units: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unigram, context and bigram keys for each unit. The key spaces are disjoint."""
    contexts = _previous_units(units, text_indices) << _UNIT_BITS
    return -units, contexts, contexts | units


def _count_occurrences(**columns: np.ndarray) -> pa.RecordBatch:
    """Return the sorted distinct rows of ``columns``, with their occurrence counts in ``uses``."""
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    counts = grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "uses"}
    )
    ordered = counts.sort_by([(name, "ascending") for name in columns])
    return pa.record_batch(
        {name: ordered[name].combine_chunks() for name in ordered.column_names}
    )


def _known(labels: DataFrame) -> DataFrame:
    """Drop invalid labels and deduplicate by ``doc_id``, resolving conflicts as toxic."""
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return materialize_to_parquet(valid_labels, "labels")


def _sample_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class; ``weight`` restores the class proportions."""
    class_counts = dict(labels.groupBy("toxic").count().collect())
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)

    def sample_class(label: int) -> DataFrame:
        weight = max(1.0, class_counts.get(label, 0) / max_per_class)
        candidates = labels.where((col("toxic") == label) & (sample_key * weight < 2))
        return (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_per_class)
            .withColumn("weight", lit(weight))
        )

    return materialize_to_parquet(
        sample_class(0).union(sample_class(1)), "drawn-labels"
    )


def _count_pairs(labelled_docs: DataFrame, stem_length: int) -> DataFrame:
    """Compute per-class continuation and occurrence counts for each (``context``, ``unit``) bigram.

    Bigrams are partitioned on a 2D grid of context and unit hashes to limit skew: even the most
    frequent word is spread over a whole row and column. Each chunk of text emits one row of sorted
    arrays per grid cell, which compresses much better than one row per bigram.
    """
    num_partitions = int(
        labelled_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grid_size = math.isqrt(_CELLS_PER_PARTITION * num_partitions)
    array_columns = {
        "context": "int",
        "unit": "int",
        "setting": "short",
        "uses": "long",
    }

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            units, text_indices = _extract_units(chunk["text"], stem_length)
            units = units.astype(np.int32)
            contexts = _previous_units(units, text_indices)
            predecessor = _previous_units(contexts, text_indices) & _PREDECESSOR_MASK
            predecessor_and_label = (
                predecessor << 1 | chunk["toxic"].to_numpy()[text_indices]
            ).astype(np.int16)
            cell = contexts % grid_size * grid_size + units % grid_size
            chunk_counts = _count_occurrences(
                cell=cell, context=contexts, unit=units, setting=predecessor_and_label
            )
            cells, start_indices = np.unique(
                chunk_counts["cell"].to_numpy(), return_index=True
            )
            offsets = np.append(start_indices, len(chunk_counts)).astype(np.int32)
            by_cell = {
                name: pa.ListArray.from_arrays(offsets, chunk_counts[name])
                for name in array_columns
            }
            yield pa.record_batch({"cell": cells, **by_cell})

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in array_columns.items()
    )
    class_filters = [col("setting") % 2 == label for label in (0, 1)]
    counts = (
        labelled_docs.select("text", "toxic")
        .mapInArrow(compute_partial_counts, f"cell int, {schema}")
        .repartition(num_partitions, "cell")
        .select("cell", inline(arrays_zip(*array_columns)))
        .groupBy("cell", "context", "unit", "setting")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("cell", "context", "unit")
        .agg(
            *(
                count_if(in_class).alias(name)
                for name, in_class in zip(_CLASSES, class_filters)
            ),
            *(
                F.sum(in_class.cast("int") * col("uses")).alias(name)
                for name, in_class in zip(_COUNT_COLUMNS, class_filters)
            ),
        )
    )
    return materialize_to_parquet(counts.drop("cell"), "unit-pairs")


def _estimate_model(bigrams: DataFrame, config: TrainingConfig) -> ToxicityModel:
    """Estimate feature weights for the significant n-grams from the bigram counts.

    For each n-gram order and class, the probability is a discounted term (``own``) plus a backoff
    term (``backed``) from the lower order.
    """
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*_CLASSES, *_COUNT_COLUMNS)
    ]
    unigrams, neutral = _estimate_unit_probabilities(bigrams, sum_exprs, config)
    significant_bigrams = bigrams.where(
        _is_significant(bigrams.agg(*sum_exprs).first(), config)
    )
    significant_bigrams = materialize_to_parquet(significant_bigrams, "telling-pairs")

    context_totals = (
        bigrams.join(
            broadcast_if_small(significant_bigrams.select("context")),
            "context",
            "left_semi",
        )
        .groupBy("context")
        .agg(*(F.sum(c).alias(f"all_{c}") for c in _CLASSES))
    )
    discounted_probs = [
        _discounted_probability(c, col(f"all_{c}"), config).alias(f"own_{c}")
        for c in _CLASSES
    ]
    bigram_probs = join_summary(
        significant_bigrams, context_totals, ["context"]
    ).select("context", "unit", *discounted_probs)
    bigram_probs = materialize_to_parquet(bigram_probs, "pair-shares")
    backoff_exprs = ((1 - F.sum(f"own_{c}")).alias(f"backoff_{c}") for c in _CLASSES)
    backoffs = bigram_probs.groupBy("context").agg(*backoff_exprs)
    unigram_probs = unigrams.selectExpr(
        "unit", *(f"own_{c} + backed_{c} AS lower_{c}" for c in _CLASSES)
    )
    bigram_probs = join_summary(
        join_summary(bigram_probs, backoffs, ["context"]),
        unigram_probs,
        ["unit"],
        "inner",
    )
    bigram_probs = bigram_probs.selectExpr(
        "*", *(f"backoff_{c} * lower_{c} AS backed_{c}" for c in _CLASSES)
    )

    weight_expr = "log1p(own_toxic / backed_toxic) - log1p(own_ordinary / backed_ordinary) AS weight"
    context_key = f"shiftleft(bigint(context), {_UNIT_BITS})"
    weights = [
        unigrams.where("telling").selectExpr("-bigint(unit) AS feature", weight_expr),
        backoffs.selectExpr(
            f"{context_key} AS feature", "ln(backoff_toxic / backoff_ordinary) weight"
        ),
        bigram_probs.selectExpr(f"{context_key} | unit AS feature", weight_expr),
    ]
    weights = materialize_to_parquet(union_all(weights), "toxicity-weights")
    return ToxicityModel(config.stem_length, neutral, weights)


def _estimate_unit_probabilities(
    bigrams: DataFrame, sum_exprs: list[Column], config: TrainingConfig
) -> tuple[DataFrame, float]:
    """Return per-class unigram probabilities and the log ratio shared by non-significant units."""
    unigrams = bigrams.groupBy("unit").agg(
        *(count_if(col(c) > 0).alias(c) for c in _CLASSES),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        count("*").alias("shared"),
    )
    unigrams = materialize_to_parquet(unigrams, "units")
    totals = unigrams.agg(*sum_exprs).first()
    is_significant = _is_significant(totals, config)
    discounted_probs = {
        c: is_significant.cast("int")
        * _discounted_probability(c, lit(totals[c]), config)
        for c in _CLASSES
    }
    shared_count = when(is_significant, config.discount).otherwise(col("shared"))
    shared_total, *retained_mass = unigrams.agg(
        F.sum(shared_count), *map(F.sum, discounted_probs.values())
    ).first()
    backoff = {c: 1 - (mass or 0.0) for c, mass in zip(_CLASSES, retained_mass)}
    unigram_probs = unigrams.select(
        "unit",
        is_significant.alias("telling"),
        *(discounted_probs[c].alias(f"own_{c}") for c in _CLASSES),
        *(
            (backoff[c] * shared_count / (shared_total or 1)).alias(f"backed_{c}")
            for c in _CLASSES
        ),
    )
    return unigram_probs, math.log(backoff["toxic"] / backoff["ordinary"])


def _discounted_probability(
    count_col: str, total: Column, config: TrainingConfig
) -> Column:
    return greatest(col(count_col) - config.discount, lit(0.0)) / greatest(
        total, lit(1)
    )


def _is_significant(totals: Row, config: TrainingConfig) -> Column:
    """Check whether an n-gram is significantly more frequent in toxic text, using a G-test.

    Both raw and continuation counts must reach ``min_lift``. Duplicates inflate raw counts, and the
    continuation counts of very common n-grams saturate, which is biased toward the smaller class.
    """
    if not all(totals):
        return lit(False)
    frequency = {
        name: col(name) / totals[name] for name in (*_CLASSES, *_COUNT_COLUMNS)
    }
    pooled = (col("ordinary") + col("toxic")) / (totals.ordinary + totals.toxic)
    g_statistic = 2 * sum(
        coalesce(col(name) * log(frequency[name] / pooled), lit(0.0))
        for name in _CLASSES
    )
    is_significant = g_statistic >= config.min_evidence
    for non_toxic_col, toxic_col in (_CLASSES, _COUNT_COLUMNS):
        is_significant = (
            frequency[toxic_col] >= config.min_lift * frequency[non_toxic_col]
        ) & is_significant
    return is_significant


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression by Newton's method and return its slope and intercept."""
    if len(np.unique(labels)) < 2:
        return 0.0, -10.0
    centre = np.median(ratios)
    scale = max(ratios.std(), 1e-9)
    inputs = np.stack([(ratios - centre) / scale, np.ones(len(ratios))], axis=1)
    # L2 regularization keeps the coefficients finite when the classes are perfectly separable.
    l2_penalty, coefficients = 0.01, np.zeros(2)
    for _ in range(200):
        predicted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = (
            inputs.T @ (weights * (predicted - labels)) + l2_penalty * coefficients
        )
        hessian = (inputs.T * (weights * predicted * (1 - predicted))) @ inputs
        coefficients -= np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient) / 2
    return float(coefficients[0] / scale), float(
        coefficients[1] - coefficients[0] * centre / scale
    )

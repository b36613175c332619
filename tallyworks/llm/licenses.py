"""License detection using MinHash LSH for candidates and shingle containment for verification.

A notice is a small part of its document, so whole-document similarity cannot detect it. Each
template is therefore split into chunks of up to eight shingles. For every chunk length ``p``, the
text is split into sliding windows of ``2p`` shingles with 50% overlap, so any occurrence of a chunk
falls within a window. If the occurrence retains a fraction ``t`` of the chunk's shingles, the
Jaccard similarity of the window and chunk is at least ``t / (3 - t)``. This bound determines the
number of bands. Windows that share no shingle with any chunk cannot produce a MinHash collision,
so their signatures are not computed.

Uses only built-in Spark functions and does not shuffle document text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.errors import ConfigError
from tallyworks.llm.frames import DOC_KEY_COLUMNS, compute_doc_key, literal_table
from tallyworks.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize_to_parquet

# The templates and their LSH index are broadcast. Split larger catalogues across multiple scans.
MAX_CATALOGUE_CHARS = 1_000_000

_MAX_CHUNK_SHINGLES = 8
_SHINGLE_TEXT_EXPR = "concat_ws(' ', {})"


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and LSH recall settings."""

    shingle_words: int = 3
    #: Minimum fraction of a template's distinct shingles that a single passage must contain.
    min_containment: float = 0.8
    #: Minimum probability that a chunk at that containment collides with its window in some band.
    min_recall: float = 0.9999
    rows_per_band: int = 2

    @property
    def min_similarity(self) -> float:
        return self.min_containment / (3 - self.min_containment)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.min_similarity**self.rows_per_band
        return math.ceil(math.log(1 - self.min_recall) / math.log(band_miss_prob))


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document and license with a verified match.

    The output has ``doc_id``, ``text_hash``, ``license``, ``family``, ``terms``, the highest
    ``containment``, and ``end_word``, the word offset at which that match ends. Words are
    alphanumeric sequences; case, punctuation and line breaks are ignored.

    Edge cases: null or empty texts and templates shorter than one shingle never match. Texts are
    never truncated. Ties resolve to the earliest match. Null IDs are preserved, duplicate rows
    count once, extra columns are ignored, and empty input returns no rows.
    """
    if sum(len(template.text or "") for template in templates) > MAX_CATALOGUE_CHARS:
        raise ConfigError(
            "The licence templates are too large to broadcast; scan them in parts"
        )
    shingle_size = config.shingle_words
    catalogue = (
        literal_table(
            docs.sparkSession,
            [
                (template_id, *template)
                for template_id, template in enumerate(templates)
            ],
            "template int, license string, family string, terms string, text string",
        )
        .withColumn("words", _extract_words())
        .filter(F.size("words") >= shingle_size)
    )
    chunks = catalogue.select("template", _hashed_shingles(shingle_size)).select(
        "template", _explode_chunks()
    )
    lsh_index = chunks.select("template", explode(_band_keys(config)).alias("band_key"))
    lsh_index = materialize_to_parquet(lsh_index, "licence-bands")

    chunk_shingles = chunks.select("width", explode("shingles").alias("shingle"))
    widths, shingle_hashes, width_shingle_hashes = chunk_shingles.agg(
        *map(collect_set, ("width", "shingle", xxhash64("width", "shingle")))
    ).first()
    max_template_words = (
        catalogue.agg(F.max(F.size("words"))).first()[0] or shingle_size
    )

    # Shingles absent from all templates don't affect containment, so drop them before the shuffle.
    in_catalogue = _in_list_sql("get(hashes, i)", shingle_hashes)
    passage_cols = (*DOC_KEY_COLUMNS, "start", "places", "present")
    candidates = (
        _split_passages(
            docs,
            reach=math.ceil(max_template_words / config.min_containment),
            min_words=shingle_size,
        )
        .select("*", _hashed_shingles(shingle_size))
        .filter(f"exists(hashes, h -> {_in_list_sql('h', shingle_hashes)})")
        .withColumn(
            "places",
            F.expr(f"filter(sequence(0, size(hashes) - 1), i -> {in_catalogue})"),
        )
        .withColumn(
            "present", _shingles(shingle_size, _SHINGLE_TEXT_EXPR, starts="places")
        )
        .withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
        .select(*passage_cols, "width", _explode_windows(width_shingle_hashes))
        .withColumn("band_keys", _band_keys(config))
        .select(*passage_cols, explode_outer("band_keys").alias("band_key"))
        .join(broadcast(lsh_index), "band_key")
        .drop("band_key")
        .distinct()
    )

    distinct_shingles = array_distinct(
        _shingles(shingle_size, _SHINGLE_TEXT_EXPR)
    ).alias("wanted")
    template_shingles = catalogue.select(
        "template", "license", "family", "terms", distinct_shingles
    )
    last_match_offset = F.expr(
        "get(places, array_position(present, try_element_at(shared, -1)) - 1)"
    )
    best_match = F.min(
        struct((-col("containment")).alias("rank"), "containment", "end_word")
    )
    return (
        candidates.join(broadcast(template_shingles), "template")
        .withColumn("shared", array_intersect("present", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .withColumn("end_word", col("start") + last_match_offset + shingle_size)
        .groupBy(*DOC_KEY_COLUMNS, "license", "family", "terms")
        .agg(best_match.alias("best"))
        .select(
            *DOC_KEY_COLUMNS,
            "license",
            "family",
            "terms",
            "best.containment",
            "best.end_word",
        )
        .filter(col("containment") >= config.min_containment)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Summarize the :func:`find_notices` matches for each row of ``docs``.

    Only the licenses with the highest containment in each family are kept, since a notice for one
    version nearly matches the others too. ``licenses`` lists them sorted by name, and is empty if
    nothing matches. ``license``, ``terms``, ``containment`` and ``end_word`` describe the best
    match, with ties broken by earliest position, and are null if nothing matches.
    """
    match = struct(
        (-col("containment")).alias("rank"), "end_word", "license", "family", "terms"
    )
    best_per_family = "filter(found, m -> NOT exists(found, o -> o.family = m.family AND o.rank < m.rank))"
    doc_matches = (
        find_notices(docs, templates, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(match)).alias("found"))
        .withColumn("found", F.expr(best_per_family))
    )
    best_match = get("found", 0)
    return join_summary(
        docs.select(*compute_doc_key()), doc_matches, DOC_KEY_COLUMNS
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["terms"].alias("terms"),
        (-best_match["rank"]).alias("containment"),
        best_match["end_word"].alias("end_word"),
        coalesce(sort_array("found.license"), array()).alias("licenses"),
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(size: int, sql_template: str, starts: str | None = None) -> Column:
    """Apply ``sql_template`` to the ``size``-word shingles at ``starts`` (default: all offsets)."""
    word_exprs = ", ".join(f"get(words, i + {offset})" for offset in range(size))
    starts = starts or f"sequence(0, greatest(size(words) - {size}, 0))"
    return F.expr(f"transform({starts}, i -> {sql_template.format(word_exprs)})")


def _hashed_shingles(size: int) -> Column:
    return _shingles(size, "xxhash64({})").alias("hashes")


def _in_list_sql(expr: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return f"{expr} IN ({literals})" if literals else "false"


def _split_passages(docs: DataFrame, reach: int, min_words: int) -> DataFrame:
    """Split texts into bounded, overlapping passages so every ``reach``-word span fits in one."""
    stride = 4 * reach
    starts = f"sequence(0, greatest(size(words) - {reach} - 1, 0), {stride})"
    passage = f"struct(s AS start, slice(words, s + 1, {stride + reach}) AS words)"
    return (
        docs.select(*compute_doc_key(), _extract_words().alias("words"))
        .select(
            *DOC_KEY_COLUMNS, F.expr(f"inline(transform({starts}, s -> {passage}))")
        )
        .filter(F.size("words") >= min_words)
    )


def _explode_chunks() -> Column:
    """Explode ``hashes`` into near-equal chunks, one row of ``width`` and ``shingles`` each."""
    num_chunks = f"int(ceil(size(hashes) / {_MAX_CHUNK_SHINGLES}))"
    start, end = (
        f"int({index} * size(hashes) div {num_chunks})" for index in ("i", "(i + 1)")
    )
    width = f"{end} - {start}"
    chunk = f"struct({width} AS width, slice(hashes, {start} + 1, {width}) AS shingles)"
    return F.expr(f"inline(transform(sequence(0, {num_chunks} - 1), i -> {chunk}))")


def _explode_windows(width_shingle_hashes: Iterable[int]) -> Column:
    """Explode ``hashes`` into the windows that share a shingle with a chunk of this ``width``."""
    starts = "sequence(1, greatest(size(hashes) - width, 1), width)"
    windows = f"transform({starts}, s -> slice(hashes, s, 2 * width))"
    in_any_chunk = _in_list_sql("xxhash64(width, h)", width_shingle_hashes)
    return F.expr(
        f"explode(filter({windows}, w -> exists(w, h -> {in_any_chunk})))"
    ).alias("shingles")


def _band_keys(config: MatchConfig) -> Column:
    """Compute one LSH key per band of the MinHash signature of ``shingles``."""
    minhashes = ", ".join(
        f"array_min(transform(shingles, h -> xxhash64(band * {config.rows_per_band} + {row}, h)))"
        for row in range(config.rows_per_band)
    )
    bands = f"sequence(1, {config.bands})"
    return F.expr(f"transform({bands}, band -> xxhash64(width, band, {minhashes}))")

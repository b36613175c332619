"""Count a document's tokens by field or section.

Encoding each section separately gives wrong counts, because tokens can span section boundaries.
Instead, each document is encoded once, as in training, and the tokens' character spans are
interval-joined with the sections. Both are in the same row, so the join needs no shuffle.

A token that crosses a boundary is allocated by one of :data:`BOUNDARY_RULES`. Under every rule, the
counts of sections that cover a text without overlap sum exactly to its token count.

Edge cases: a null text is treated as empty and has no tokens. Texts are never truncated. Null ids
are passed through, duplicate rows are counted separately, other columns are ignored, and empty
input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from tallyworks.errors import ConfigError
from tallyworks.llm.batches import limit_batch_bytes
from tallyworks.llm.encoding import TokenSpans, load_encoder
from tallyworks.llm.frames import sanitize_text

# Each rule maps the fraction of a token's characters before a boundary to its weight on that side.
BOUNDARY_RULES = {
    "first_character": np.ceil,
    "last_character": np.floor,
    "middle_character": lambda fraction: np.floor(fraction + 0.5),
    "proportional": lambda fraction: fraction,
}

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, char_start long, char_end long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)


class _Sections(NamedTuple):
    row: np.ndarray
    name: pa.Array
    start: np.ndarray
    end: np.ndarray


def count_by_section(
    docs: DataFrame, sections: Column, tokenizer: str, rule: str = "middle_character"
) -> DataFrame:
    """Count the tokens in each of ``sections``, an array of (name, start, end) per document.

    Positions are 0-based code point offsets with an exclusive end. They are clipped to the text,
    and null means its start or end. Sections may overlap or leave gaps. A document without
    sections produces no rows. ``middle_character`` assigns an evenly split token to the earlier
    section.

    Returns ``doc_id``, ``section_no``, ``section``, ``char_start``, ``char_end``, ``n_tokens``
    (a whole number unless the rule is ``proportional``), ``n_crossing`` (tokens only partly inside
    the section) and ``doc_tokens``.
    """
    df = docs.select(
        "doc_id", sanitize_text(), sections.cast(_SECTIONS_TYPE).alias("sections")
    )
    return _count_tokens(df, _extract_sections, tokenizer, rule)


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer: str,
    separator: str = "\n",
    rule: str = "middle_character",
) -> DataFrame:
    """Count the tokens of each field after concatenating the fields with ``separator``.

    Each field includes its trailing separator, and a null field is treated as empty.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value) + len(separator)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return count_by_section(docs, col("fields"), tokenizer, rule)


def count_by_paragraph(
    docs: DataFrame, tokenizer: str, rule: str = "middle_character"
) -> DataFrame:
    """Count the tokens of each line, including its line break.

    The first line is named ``lead`` and the rest ``body``. Every document has a lead, even if empty.
    """
    return _count_tokens(
        docs.select("doc_id", sanitize_text()), _split_paragraphs, tokenizer, rule
    )


def _count_tokens(
    df: DataFrame,
    find_sections: Callable[[pa.RecordBatch], _Sections],
    tokenizer: str,
    rule: str,
) -> DataFrame:
    if rule not in BOUNDARY_RULES:
        raise ConfigError(
            f"The boundary rule must be one of {sorted(BOUNDARY_RULES)}: {rule!r}"
        )
    limit_batch_bytes(df.sparkSession)
    encoder = load_encoder(tokenizer)
    allocate = BOUNDARY_RULES[rule]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, tokens in encoder.spans(batches):
            yield _assign_tokens_to_sections(
                docs, find_sections(docs), tokens, allocate
            )

    return df.withColumn("doc_id", col("doc_id").cast("long")).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )


def _assign_tokens_to_sections(
    docs: pa.RecordBatch, sections: _Sections, tokens: TokenSpans, allocate: Callable
) -> pa.RecordBatch:
    """Join sections with tokens by binary-searching the sorted spans for section boundaries."""
    lengths = pc.utf8_length(docs["text"]).to_numpy().astype(np.int64)
    doc_offsets = np.concatenate([[0], np.cumsum(lengths)])
    start = np.clip(sections.start, 0, lengths[sections.row])
    end = np.clip(sections.end, start, lengths[sections.row])
    start_token, start_fraction = _locate_token_positions(
        tokens, doc_offsets[sections.row] + start
    )
    end_token, end_fraction = _locate_token_positions(
        tokens, doc_offsets[sections.row] + end
    )
    crosses_start = start_fraction > 0
    crosses_end = end_fraction > 0
    n_crossing = (
        crosses_start.astype(np.int64)
        + crosses_end
        - (crosses_start & crosses_end & (start_token == end_token))
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(sections.row),
            "section_no": _index_within_row(sections.row),
            "section": sections.name,
            "char_start": start,
            "char_end": end,
            "n_tokens": (end_token - start_token)
            + (allocate(end_fraction) - allocate(start_fraction)),
            "n_crossing": n_crossing * (end > start),
            "doc_tokens": np.diff(_locate_token_positions(tokens, doc_offsets)[0])[
                sections.row
            ],
        }
    )


def _locate_token_positions(
    tokens: TokenSpans, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many complete tokens, and what fraction of the next, precede each position."""
    token_idx = np.searchsorted(
        tokens.ends, positions.astype(tokens.ends.dtype), "right"
    )
    fraction = np.zeros(len(positions))
    has_next = token_idx < len(tokens.ends)
    start = tokens.starts[token_idx[has_next]]
    end = tokens.ends[token_idx[has_next]]
    fraction[has_next] = np.maximum(positions[has_next] - start, 0) / np.maximum(
        end - start, 1
    )
    return token_idx, fraction


def _index_within_row(row_idx: np.ndarray) -> np.ndarray:
    return np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)


def _extract_sections(docs: pa.RecordBatch) -> _Sections:
    name, start, end = docs["sections"].flatten().flatten()
    return _Sections(
        pc.list_parent_indices(docs["sections"]).to_numpy(),
        name,
        start.fill_null(0).to_numpy(),
        end.fill_null(np.iinfo(np.int64).max).to_numpy(),
    )


def _split_paragraphs(docs: pa.RecordBatch) -> _Sections:
    lines = pc.split_pattern(docs["text"], "\n")
    row_idx = pc.list_parent_indices(lines).to_numpy()
    lengths = pc.utf8_length(lines.flatten()).to_numpy() + np.int64(1)
    start = np.cumsum(lengths) - lengths
    start -= start[np.searchsorted(row_idx, row_idx)]
    name = pc.if_else(pa.array(start == 0), "lead", "body")
    return _Sections(row_idx, name, start, start + lengths)

"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark reads a multiline file in one task, because a split may start inside a quoted field. This
module reads each split as plain lines and tracks the quote state for both cases. A sequential pass
over the split summaries then resolves each split's actual start state. Lines that belong to the
same record in both cases are merged on read, so only the few remaining fragments are shuffled.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    decode,
    expr,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.errors import FeedError
from tallyworks.functions.csv import ends_in_quotes, split_fields
from tallyworks.session import COMPACT_PARQUET, materialize_to_parquet
from tallyworks.sources import files
from tallyworks.sources.splits import (
    SPLIT_KEY,
    select_with_split_metadata,
    list_scanned_files,
    summarize_splits,
    join_split_values,
)

# Parser state for a line: whether it starts and ends inside quotes, and the number of records
# completed in its split, excluding and including this line.
_QUOTE_STATE_TYPE = (
    "struct<continues: boolean, open: boolean, before: bigint, completed: bigint>"
)
_QUOTE_STATE_COLUMNS = ["if_outside", "if_inside"]


class AssembledRecords(NamedTuple):
    """The header columns of each file (None for an empty file) and all data records."""

    headers: dict[str, list[str] | None]
    #: ``file``, ``pos`` (the 1-based position across all files) and the raw ``record``.
    records: DataFrame
    #: The record count of each non-empty file.
    counts: dict[str, int]


def assemble_records(
    scan: DataFrame, encoding: str, multiline: bool, max_record_bytes: int
) -> AssembledRecords:
    """Assemble the lines of a text scan into records, normalizing embedded line endings to LF."""
    text = decode(col("value").cast("binary"), encoding).alias("text")
    with_states = _add_quote_states(
        select_with_split_metadata(scan, text), max_record_bytes if multiline else 0
    )
    lines = materialize_to_parquet(with_states, "lines", **COMPACT_PARQUET)
    splits, headers = _summarize_splits(lines)
    start_states, counts = _resolve_split_start_states(scan.sparkSession, splits)
    state_schema = (
        "in_quotes boolean, before_file bigint, before_split bigint, unclosed bigint"
    )
    # Filter on stored columns so that predicate pushdown skips Parquet pages without fragments.
    quoted_starts = sorted(
        {start for _, start, in_quotes, *_ in start_states if in_quotes}
    )
    may_be_part = expr("if_outside.continues OR if_outside.open") | col("start").isin(
        quoted_starts
    )
    resolved_lines = (
        join_split_values(lines, start_states, state_schema)
        .withColumn("trace", expr("IF(in_quotes, if_inside, if_outside)"))
        .withColumn("pos", expr("before_file + nullif(before_split + trace.before, 0)"))
        .withColumn("is_part", may_be_part & expr("trace.continues OR trace.open"))
    )
    has_parts = any(split.opens_quotes for split in splits)
    if has_parts and not multiline:
        file = next(split.file for split in splits if split.opens_quotes)
        raise FeedError(
            f"A line of {file} ends inside quotes, but multiline is switched off"
        )
    if _record_bytes_upper_bound(splits, start_states) > max_record_bytes:
        _validate_record_sizes(resolved_lines.filter("is_part"), max_record_bytes)

    if counts.keys() - headers.keys():
        headers = _assemble_headers(resolved_lines, has_parts) | headers
    records = _merge_record_parts(resolved_lines.filter("pos IS NOT NULL"), has_parts)
    return AssembledRecords(
        dict.fromkeys(list_scanned_files(scan)) | headers, records, counts
    )


def _assemble_headers(lines: DataFrame, has_parts: bool) -> dict[str, list[str]]:
    """Return each file's header, merging fragments if needed. This rescans all lines."""
    header_lines = lines.filter(
        "pos IS NULL AND least(if_outside.before, if_inside.before) = 0"
    )
    headers = _merge_record_parts(header_lines, has_parts).select(
        "file", split_fields(col("record"))
    )
    return dict(headers.collect())


def _merge_record_parts(lines: DataFrame, has_parts: bool) -> DataFrame:
    complete = lines.filter("NOT is_part AND text != ''").selectExpr(
        "file", "pos", "text AS record"
    )
    if not has_parts:
        return complete
    sorted_parts = sort_array(collect_list(struct("start", "serial", "text")))
    trailing_newline = when(F.max("unclosed") == col("pos"), "")
    record = concat_ws("\n", sorted_parts["text"], trailing_newline)
    return complete.union(lines.filter("is_part").groupBy("file", "pos").agg(record))


def _validate_record_sizes(parts: DataFrame, max_bytes: int) -> None:
    """Raise ``FeedError`` for an oversized record before any task has to hold it in memory."""
    sizes = parts.groupBy("file", "pos").agg(
        F.sum(octet_length("text") + 1).alias("bytes")
    )
    if oversized := sizes.filter(col("bytes") > max_bytes).first():
        raise FeedError(
            f"{oversized.file} has a record of {oversized.bytes} bytes. Is a quote left open?"
        )


def _add_quote_states(lines: DataFrame, max_merged_bytes: int) -> DataFrame:
    """Add each line's quote state for both split start states: ``if_outside`` and ``if_inside``.

    A line either preserves the state, toggles it, or resets it to a fixed value. The current state
    is therefore that of the last reset (or the incoming state), with all later toggles applied.

    Within a batch, a line that continues the previous one in both cases is merged into it. If a
    merged row would exceed ``max_merged_bytes``, the lines stay unmerged for the caller to check.
    """

    # Self-contained, so that executors don't need this package installed.
    def process_batches(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def compute_states(chunk, prev_state):
            outside, inside, blank = map(
                np.array, (chunk["outside"], chunk["inside"], chunk["blank"])
            )
            toggled = np.cumsum(outside & ~inside) % 2 == 1
            last_reset = np.maximum.accumulate(
                np.where(outside == inside, np.arange(len(chunk)), -1)
            )
            is_open = (
                np.where(
                    last_reset < 0, prev_state["open"], (outside ^ toggled)[last_reset]
                )
                ^ toggled
            )
            ends_record = ~is_open & ~blank
            completed = prev_state["completed"] + np.cumsum(ends_record)
            return pa.StructArray.from_arrays(
                [
                    np.append(prev_state["open"], is_open[:-1]),
                    is_open,
                    completed - ends_record,
                    completed,
                ],
                ["continues", "open", "before", "completed"],
            )

        def merge_lines(chunk, state_arrays):
            is_continuation = np.logical_and(
                *(np.array(states.field("continues")) for states in state_arrays)
            )[1:]
            if not is_continuation.any():
                return chunk, state_arrays
            offsets = np.flatnonzero(np.concatenate([[True], ~is_continuation, [True]]))
            line_break = pa.scalar("\n", chunk["text"].type)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, chunk["text"]), line_break
            )
            if pc.max(pc.binary_length(texts)).as_py() + 1 > max_merged_bytes:
                return chunk, state_arrays

            def merge_states(states):
                end_fields = states.take(offsets[1:] - 1).flatten()[1:]
                continues = states.field("continues").take(offsets[:-1])
                return pa.StructArray.from_arrays(
                    [continues, *end_fields], fields=list(states.type)
                )

            # Rows in a chunk share the same file and start, and serial only needs to be increasing.
            merged = (
                chunk[: len(texts)].drop_columns("text").append_column("text", texts)
            )
            return merged, [merge_states(states) for states in state_arrays]

        current_split, prev_states = None, []
        for batch in batches:
            split_ids = np.array(batch["split"])
            boundaries = [
                0,
                *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                len(batch),
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                chunk = batch[start:stop]
                if split_ids[start] != current_split:
                    current_split, starts_mid_file = (
                        split_ids[start],
                        chunk["start"][0].as_py() > 0,
                    )
                    prev_states = [
                        {"open": in_quotes, "completed": 0}
                        for in_quotes in (False, starts_mid_file)
                    ]
                chunk, state_arrays = merge_lines(
                    chunk, [compute_states(chunk, state) for state in prev_states]
                )
                prev_states = [states[-1].as_py() for states in state_arrays]
                yield pa.record_batch(
                    [*chunk.select(input_columns).columns, *state_arrays],
                    [*input_columns, *_QUOTE_STATE_COLUMNS],
                )

    input_columns, text = lines.columns, col("text")
    flagged = lines.withColumns(
        {
            "split": xxhash64(*SPLIT_KEY),
            "outside": ends_in_quotes(text, starts_in_quotes=False),
            "inside": ends_in_quotes(text, starts_in_quotes=True),
            "blank": text == "",
        }
    )
    state_schema = ", ".join(
        f"{case} {_QUOTE_STATE_TYPE}" for case in _QUOTE_STATE_COLUMNS
    )
    return flagged.mapInArrow(
        process_batches, f"{lines.schema.toNullable().toDDL()}, {state_schema}"
    )


def _summarize_splits(lines: DataFrame) -> tuple[list[Row], dict[str, list[str]]]:
    """Collect a summary of each split and all unfragmented headers in a single scan.

    Header lines are grouped separately so that their text is available as a grouping key.
    Selecting the text with an aggregate function would make Spark sort all lines.
    """
    is_part = {
        case: expr(f"{case}.continues OR {case}.open") for case in _QUOTE_STATE_COLUMNS
    }
    state_aggs = (
        struct(
            max_by(f"{case}.open", "serial").alias("open"),
            F.max(f"{case}.completed").alias("completed"),
            F.sum(is_part[case].cast("int") * (octet_length("text") + 1)).alias(
                "part_bytes"
            ),
        ).alias(case)
        for case in _QUOTE_STATE_COLUMNS
    )
    is_header = expr("start = 0 AND if_outside.before = 0") & ~is_part["if_outside"]
    groups = summarize_splits(
        lines.withColumns(
            {"below": ~is_header, "top": when(is_header, col("text")).otherwise("")}
        ),
        *state_aggs,
        bool_or("if_outside.open").alias("opens_quotes"),
        split_fields(col("top")).alias("names"),
        by=["below", "top"],
    )
    splits, headers = {}, {}
    for group in groups:
        # Quote states are cumulative within a split, so its last group summarizes the whole split.
        splits[group.file, group.start] = group
        if not group.below:
            headers.setdefault(group.file, group.names if group.top else [])
    return list(splits.values()), headers


def _resolve_split_start_states(
    spark: SparkSession, summaries: list[Row]
) -> tuple[list[tuple], dict[str, int]]:
    """Return the start state of each split and the record count of each file.

    A start state holds whether the split starts inside quotes, the record offset of its file, and
    its own record offset within that file. Its last element is the position of the record, if any,
    whose unclosed quote includes the file's trailing newline. A text scan doesn't reveal whether
    that newline exists, so the file's last byte is read directly.
    """
    start_states, counts, file_offset = [], {}, 0
    for file, splits in groupby(summaries, key=lambda split: split.file):
        in_quotes, n_records, file_states = False, 0, []
        for split in splits:
            file_states.append((file, split.start, in_quotes, file_offset, n_records))
            end_state = split[_QUOTE_STATE_COLUMNS[in_quotes]]
            in_quotes = end_state.open
            n_records = n_records + end_state.completed
        # Include a final record with an unclosed quote, and exclude the header.
        counts[file] = max(n_records + in_quotes - 1, 0)
        file_offset += counts[file]
        ends_with_quoted_newline = (
            in_quotes and files.read_last_byte(spark, file) in b"\r\n"
        )
        start_states += [
            (*state, file_offset if ends_with_quoted_newline else None)
            for state in file_states
        ]
    return start_states, counts


def _record_bytes_upper_bound(summaries: list[Row], start_states: list[tuple]) -> int:
    """Return an upper bound on the size of any fragmented multiline record, in bytes.

    A record can only continue into a split that starts inside quotes, so any other resets the sum.
    """
    upper_bound = running_bytes = 0
    for split, (_, _, in_quotes, *_) in zip(summaries, start_states, strict=True):
        running_bytes = split[_QUOTE_STATE_COLUMNS[in_quotes]].part_bytes + (
            running_bytes if in_quotes else 0
        )
        upper_bound = max(upper_bound, running_bytes)
    return upper_bound

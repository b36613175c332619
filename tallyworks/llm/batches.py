"""Utilities for processing Arrow text batches in size-bounded chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ASCII_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch has 10,000 rows, and an executor holds several copies of it in off-heap
    memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each chunk with the row that brings it to at least ``target_bytes``.

    Python workers are reused across tasks and Arrow's memory pool retains freed memory, so unused
    memory is released to the OS after each full chunk is processed.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            # Add a fixed per-row overhead so that chunks of empty texts are also bounded.
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 64
            )
            row_count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, row_count))
            batch = batch.slice(row_count)
            remaining_bytes = remaining_bytes - cumulative_bytes[row_count - 1]
            if remaining_bytes <= 0:
                chunk = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = target_bytes
                yield chunk
                pa.default_memory_pool().release_unused()
    if buffered:
        yield pa.concat_batches(buffered)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, including the final end offset."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array delimited by ``offsets``, without copying ``data``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class TermBatch(NamedTuple):
    """Dictionary-encoded terms, where text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_terms(texts: pa.Array) -> TermBatch:
    """Tokenize texts into lowercase alphanumeric terms. Each Han or kana character is one term."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    data, offsets = get_text_buffers(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )
    delimited = strings_from_buffers(
        data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACE), offsets
    )
    trimmed = pc.ascii_trim_whitespace(delimited)
    terms = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = terms.flatten().dictionary_encode()
    return TermBatch(
        encoded.dictionary, encoded.indices.to_numpy(), terms.offsets.to_numpy()
    )

"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

Documents are packed end to end, and only a file's last sequence is padded. Files use the Arrow IPC
file format: an uncompressed stream of record batches, and a footer with their offsets. Each row
is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of bits, false on padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their end offsets.

``<output_dir>/manifest`` is a Parquet table listing the files in order, and is written last. Each
task attempt uses a unique file name, so a failed or retried task can leave an orphaned file but
cannot corrupt the output. Read only the files listed in the manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyworks.errors import ConfigError
from tallyworks.llm.batches import limit_batch_bytes
from tallyworks.llm.encoding import EncodedBatch, load_encoder
from tallyworks.llm.frames import sanitize_text
from tallyworks.sources.files import get_qualified_uri

_MANIFEST_SCHEMA = (
    "part long, file string, n_sequences long, n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"


class TokenFile:
    """Random-access reader for a file's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch_idx = self._reader.num_record_batches - 1
        self._length = (
            last_batch_idx * self._batch_rows
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_idx, row = divmod(range(self._length)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
) -> DataFrame:
    """Tokenize ``docs`` into ``output_dir`` in ``doc_id`` order, appending ``end_id`` to each.

    Each shuffle partition becomes one file. The directory must be on storage that the executors
    share and PyArrow can open, and must not already contain a manifest. Returns the manifest:
    ``part``, ``file``, ``n_sequences``, ``n_documents``, ``n_tokens`` and ``first_token``, which is
    the number of tokens in all earlier files.

    Edge cases: a null or empty text produces only the end id, and a long text spans multiple
    sequences. Null ids sort first. Rows with the same id are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    encoder = load_encoder(tokenizer)
    output_uri = get_qualified_uri(spark, output_dir)
    id_type = encoder.id_type
    if (
        not 0 <= end_id < 1 << id_type.bit_width
        or min(sequence_length, sequences_per_batch) < 1
    ):
        raise ConfigError(
            f"The end id must fit {id_type}, and lengths must be positive"
        )
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        },
        metadata={
            "sequences_per_batch": str(sequences_per_batch),
            "end_id": str(end_id),
        },
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoded_batches = encoder.encode(chain([first_batch], batches))
        sequences = _pack_sequences(
            encoded_batches, end_id, schema, sequences_per_batch
        )
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.arrow"
        counts = _write_file(output_uri, file_name, schema, sequences)
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": file_name, **counts}]
        )

    sort_keys = ("doc_id", xxhash64("text"))
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .withColumn("first_token", token_offset)
        .write.parquet(f"{output_dir}/manifest")
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest, which has one row per token file in ``input_dir``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token long").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the token files as one row per document: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of tokens in all earlier documents, excluding padding. ``ids`` holds the
    document's token ids, including its end id, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, input_dir)
    input_uri = get_qualified_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{input_uri}/{entry['file']}") as file:
                yield from _unpack_documents(file.batches(), entry["first_token"])

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def digest_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document."""
    return read_token_files(spark, input_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _pack_sequences(
    encoded_batches: Iterable[EncodedBatch],
    end_id: int,
    schema: pa.Schema,
    sequences_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate documents and split them into batches of ``sequences_per_batch`` sequences."""
    batch_tokens = sequences_per_batch * schema.field("input_ids").type.list_size
    ids = np.empty(0, np.uint8)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for docs, new_ids, offsets in encoded_batches:
        doc_ends = np.concatenate(
            [doc_ends, len(ids) + offsets[1:] + np.arange(1, len(offsets))]
        )
        ids = np.concatenate([ids, np.insert(new_ids, offsets[1:], end_id)])
        doc_ids = pa.concat_arrays([doc_ids, docs["doc_id"]])
        while len(ids) >= batch_tokens:
            n_complete = np.searchsorted(doc_ends, batch_tokens, "right")
            yield _build_sequence_batch(
                ids[:batch_tokens], doc_ids[:n_complete], doc_ends[:n_complete], schema
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_complete:]
            doc_ends = doc_ends[n_complete:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, schema)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    length = schema.field("input_ids").type.list_size
    # A batch that needs padding ends at a document boundary, so edge padding repeats the end id.
    padded = np.pad(ids, (0, -len(ids) % length), "edge")
    mask = np.zeros(len(padded), bool)
    mask[: len(ids)] = True
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(padded, length),
        pa.FixedSizeListArray.from_arrays(mask, length),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _write_file(
    output_uri: str,
    file_name: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> dict[str, int]:
    filesystem, path = FileSystem.from_uri(output_uri)
    filesystem.create_dir(path)
    counts = {"n_sequences": 0, "n_documents": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_file(sink, schema) as writer,
    ):
        for batch in batches:
            writer.write_batch(batch)
            counts["n_sequences"] += batch.num_rows
            counts["n_documents"] += len(batch["doc_ends"].flatten())
            counts["n_tokens"] += batch["attention_mask"].flatten().true_count
    return counts


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents of one file, the first of which starts at ``token_offset``."""
    pending_chunks = []
    for batch in batches:
        sequence_idx = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            batch["doc_ends"].flatten().to_numpy()
            + sequence_idx * batch["input_ids"].type.list_size
        )
        doc_offsets = np.concatenate([[0], doc_ends + sum(map(len, pending_chunks))])
        pending_chunks.append(batch["input_ids"].flatten().to_numpy())
        if len(doc_ends):
            ids = np.concatenate(pending_chunks, dtype="<u4")
            buffers = [None, pa.py_buffer(4 * doc_offsets), pa.py_buffer(ids)]
            ids_binary = pa.Array.from_buffers(
                pa.large_binary(), len(doc_ends), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": token_offset + doc_offsets[:-1],
                    "ids": ids_binary,
                }
            )
            pending_chunks = [ids[doc_offsets[-1] :]]
            token_offset = token_offset + doc_offsets[-1]

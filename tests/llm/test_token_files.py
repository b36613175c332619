import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyworks.errors import ConfigError
from tallyworks.llm import jobs
from tallyworks.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, rows

# "!" shares ID 0 with the EOS token, so that ID alone cannot identify document boundaries.
TEXTS = [generate_text(n * 7 % 40, n) + "!" * (n % 2) for n in range(60)]


def read_token_records(spark, token_dir):
    records = read_token_files(spark, token_dir).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in records
    ]


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    token_dir = tmp_path_factory.mktemp("token files")
    docs = documents(spark, TEXTS).repartition(5)
    manifest_df = write_token_files(
        docs, str(token_dir), tokenizer, 0, 16, sequences_per_batch=3
    )
    return token_dir, manifest_df.orderBy("part").collect()


def test_reads_documents_in_order_and_ignores_orphaned_files(spark, written, encode):
    token_dir, manifest = written
    shutil.copy(
        token_dir / manifest[0].file, token_dir / "tokens-000000-of-a-lost-task.arrow"
    )
    expected = list(map(encode, TEXTS))
    start_offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert len(manifest) > 1
    assert read_token_records(spark, str(token_dir)) == list(
        zip(range(60), start_offsets, expected)
    )


def test_sequences_support_zero_copy_random_access(written, encode):
    token_dir, manifest = written
    token_stream = []
    for entry in manifest:
        with TokenFile(str(token_dir / entry.file)) as token_file:
            assert len(token_file) == entry.n_sequences == -(-entry.n_tokens // 16)
            allocated_before = pa.total_allocated_bytes()
            sequences = [token_file[i] for i in reversed(range(len(token_file)))]
            assert pa.total_allocated_bytes() <= allocated_before
            for ids, mask in reversed(sequences):
                assert len(ids) == len(mask) == 16 and ids.dtype == np.uint16
                assert not ids.flags.owndata
                token_stream += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert token_stream == sum(map(encode, TEXTS), [])


def test_does_not_overwrite_committed_output(spark, written, tokenizer, no_docs):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, str(written[0]), tokenizer, 0)
    with pytest.raises(ConfigError):
        write_token_files(no_docs, str(written[0]), tokenizer, end_id=70_000)


def test_edge_case_rows_round_trip(
    spark, odd_docs, no_docs, tokenizer, encode, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), tokenizer, 0, 64, sequences_per_batch=8)
    actual = read_token_records(spark, str(tmp_path))
    assert [row[:1] for row in actual] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert sort_rows(row[::2] for row in actual) == sort_rows(
        (doc_id, encode(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert jobs.encode_and_verify(no_docs).count() == 0


def test_job_digest_matches_reference_tokenizer(spark, corpus, encode):
    expected, start_offset = [], 0
    for doc_id, text in rows(
        jobs.read_table(spark, corpus, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start_offset, len(ids), zlib.crc32(ids)))
        start_offset += len(ids)
    assert rows(jobs.token_file_digest(spark, corpus)) == expected

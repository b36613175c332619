import pickle
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from tallyworks.llm import frames, jobs
from tallyworks.session import materialize_to_parquet
from tests.support import get_executed_plan, rows, settings_of

# Unpickles tasks with tallyworks imports blocked. Broadcast variables are stubbed because they
# only exist on real workers.
LOAD_TASKS_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["tallyworks"] = None
pyspark.core.broadcast._from_id = int
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def iter_stage_outputs(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    docs = jobs.read_table(spark, corpus, "documents")
    non_toxic_df, deduplicated_df, clean_df, mixed_df, encoded_df = iter_stage_outputs(
        spark, docs, corpus
    )
    stage_rows = [
        set(rows(df))
        for df in (docs, non_toxic_df, deduplicated_df, clean_df, mixed_df)
    ]
    assert all(after < before for before, after in zip(stage_rows, stage_rows[1:]))
    assert len({row[1] for row in stage_rows[2]}) == deduplicated_df.count()
    assert max(Counter(rows(mixed_df, "doc_id")).values()) == jobs.MAX_EPOCHS
    assert rows(encoded_df, "doc_id") == rows(mixed_df, "doc_id")
    assert rows(corpus_pipeline.run(spark, corpus)) == rows(encoded_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_does_not_modify_retained_edge_case_rows(spark, odd_docs, corpus, stage):
    output_df = stage(spark, odd_docs, corpus)
    assert output_df.columns == odd_docs.columns
    assert set() < set(rows(output_df)) <= set(rows(odd_docs))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_shuffle_join_fallback_matches_broadcast_join(
    spark, odd_docs, corpus, stage, monkeypatch
):
    expected = rows(stage(spark, odd_docs, corpus), "doc_id", "text")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        output_df = stage(spark, odd_docs, corpus)
        assert "Broadcast" not in get_executed_plan(output_df)
        assert rows(output_df, "doc_id", "text") == expected


def test_write_tokens_writes_all_edge_case_rows(spark, odd_docs, corpus):
    assert rows(
        corpus_pipeline.write_tokens(spark, odd_docs, corpus), "doc_id"
    ) == rows(odd_docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, no_docs, corpus):
    assert [df.count() for df in iter_stage_outputs(spark, no_docs, corpus)] == [0] * 5


def test_tasks_unpickle_without_library_installed(spark, odd_docs, corpus, monkeypatch):
    original_dumps = CloudPickleSerializer.dumps
    pickled_tasks = []

    def capture_task(serializer, task):
        pickled_tasks.append(original_dumps(serializer, task))
        return pickled_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_task)
    jobs.paragraph_token_counts(spark, corpus)
    jobs.line_quality(spark, corpus)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_docs, corpus)

    assert len(pickled_tasks) >= 10
    subprocess.run(
        [sys.executable, "-c", LOAD_TASKS_SCRIPT],
        input=pickle.dumps(pickled_tasks),
        check=True,
    )

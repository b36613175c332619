"""Tests for model comparison: shuffle size and consistent handling of oversized entries."""

from tallyworks.model import Model, conform
from tallyworks.plans import comparison
from tests.support import make_model, line, rows, settings_of, get_shuffle_write_metrics


def test_description_is_shuffled_once_per_entry_not_per_line(spark):
    hash_exprs = ", ".join(f"sha2(concat(id, '/{salt}'), 512)" for salt in range(16))
    documents_df = spark.range(0, 100, numPartitions=2).selectExpr(
        "id",
        "202401 AS period_id",
        "id AS number",
        f"concat({hash_exprs}) AS description",
    )
    lines_df = spark.range(0, 2000, numPartitions=2).selectExpr(
        "id", "id DIV 20 AS document_id", "id AS debit"
    )
    new_model = Model.of(
        {
            "document": conform(documents_df, "document"),
            "history": conform(lines_df, "history"),
        }
    )
    old_model = new_model.with_lines(lambda history_df: history_df.filter("id != 45"))
    with settings_of(spark, {"spark.sql.shuffle.partitions": "16"}):
        changes_df = comparison.changed_entries(old_model, new_model)
        _, shuffle_bytes = get_shuffle_write_metrics(changes_df)
    assert rows(changes_df) == [(2024, None, 2, "changed", 1, 0, 45, 0)]
    total_description_bytes = 2 * 100 * 16 * 128
    assert total_description_bytes < shuffle_bytes < 5 * total_description_bytes


def test_oversized_entries_are_detected_and_compared_like_regular_entries(
    spark, monkeypatch
):
    def build_model(numbers, lines):
        headers = [{"period_id": 202401, "number": number} for number in numbers]
        return make_model(
            spark,
            document=headers,
            history=[line(doc_id, "6", amount) for doc_id, amount in lines],
        )

    monkeypatch.setattr(comparison, "_LONG_ENTRY", 3)
    old_model = build_model(
        [None, None, 1, 2], [(1, 5), (2, 5), (2, 6), *[(3, 1)] * 4, (4, 7)]
    )
    new_model = build_model([None, 2, 3], [(1, 5), (1, 9), (2, 7), (3, -2)])
    oversized_df = comparison._find_oversized_entries(old_model, new_model)
    assert rows(oversized_df) == [(2024, None, None), (2024, None, 1)]
    assert [
        row[2:] for row in rows(comparison.changed_entries(old_model, new_model))
    ] == [
        (None, "changed", 1, 2, -2, 0),
        (1, "removed", 0, 4, -4, 0),
        (3, "added", 1, 0, 0, 2),
    ]

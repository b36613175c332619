"""Test that screening minimizes shuffle for valid records and keeps rejected records in full."""

import pytest

from tallyworks.ingest import screening
from tallyworks.operators import keyed
from tallyworks.session import materialize
from tallyworks.sources.feeds import FIELDS, GENERAL_LEDGER, SUBLEDGER, feed_schema
from tests.support import make_df, rows, settings_of, get_shuffle_write_metrics

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# This record and the invalid ones derived from it are synthetic test data.
VALID_RECORD = {
    "hyear": "2022",
    "hmonth": "3",
    "hdbk": "SAL",
    "hdocno": "1",
    "hdocdate": "2022-03-04",
}
VALID_RECORD |= {
    "hid": "700",
    "hcussup": "700",
    "hamount": "5",
    "hstatus": "",
    "hmatchno": "",
}
VALID_RECORD |= {"hrem": "remark", "hremint": "remark"}


@pytest.fixture
def known(spark):
    ids_df = make_df(spark, "id string", [("700",)])
    return screening.KnownIds(ids_df, ids_df)


def test_valid_records_are_shuffled_once_without_text_columns(spark, known):
    field_exprs = {name: f"'{VALID_RECORD[name]}'" for name in FIELDS[GENERAL_LEDGER]}
    field_exprs |= {"hdocno": "string(id DIV 10)", "hrem": "sha2(string(id), 512)"}
    field_exprs |= {"hcussup": "IF(id = 7, 'unknown', '700')"}
    records_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "id AS pos", *(f"{sql} AS {name}" for name, sql in field_exprs.items())
    )
    with settings_of(spark, NO_BROADCAST_CONF):
        headers_df = materialize(screening.document_headers(records_df, []))
        screened_df = screening.screen_general_ledger(records_df, headers_df, known, [])
        shuffle_records, shuffle_bytes = get_shuffle_write_metrics(
            screened_df.select("pos", "period_id", "debit", "record")
        )
    assert shuffle_records == 5000 + 500
    assert shuffle_bytes < 5000 * 40


@pytest.mark.parametrize("lists_are_short", [True, False])
def test_rejected_records_keep_first_rejection_reason_and_raw_fields(
    spark, known, monkeypatch, lists_are_short
):
    if not lists_are_short:
        monkeypatch.setattr(keyed, "_BROADCAST_BYTES", 0)
    cases = {
        GENERAL_LEDGER: [
            ({}, None),
            ({"hdocdate": "soon"}, None),
            ({"hdocno": "2", "hdocdate": "soon"}, "header"),
            ({"hdocno": "2"}, "header"),
            ({"hdocno": "2", "hamount": "much"}, "header"),
            ({"hdocno": "x"}, "header"),
            ({"hyear": "last"}, "year"),
            ({"hamount": "much", "hid": "unknown"}, "amount"),
            ({"hmatchno": "x"}, "tally"),
            ({"hid": "unknown"}, "account"),
            ({"hcussup": "unknown"}, "party"),
        ],
        SUBLEDGER: [
            ({"hdocdate": "soon"}, None),
            ({"hdocno": "2"}, "header"),
            ({"hdocno": "3"}, None),
            ({"hdocno": "3", "hdocdate": "soon"}, "header"),
            ({"hdocno": "3", "hmonth": "May"}, "header"),
            ({"hdocno": "y"}, "header"),
            ({"hid": "unknown"}, "party"),
        ],
    }
    feed_dfs = {
        feed: make_df(
            spark,
            feed_schema(feed),
            (
                VALID_RECORD | overrides | {"pos": pos}
                for pos, (overrides, _) in enumerate(feed_cases)
            ),
        )
        for feed, feed_cases in cases.items()
    }
    headers_df = screening.document_headers(feed_dfs[GENERAL_LEDGER], [])
    for feed, screen in zip(
        cases, (screening.screen_general_ledger, screening.screen_subledger)
    ):
        expected = [
            (
                pos,
                reason,
                reason
                and {name: (VALID_RECORD | overrides)[name] for name in FIELDS[feed]},
            )
            for pos, (overrides, reason) in enumerate(cases[feed])
        ]
        with settings_of(spark, NO_BROADCAST_CONF):
            screened_df = screen(feed_dfs[feed], headers_df, known, [])
            assert rows(screened_df, "pos", "reason", "record") == expected

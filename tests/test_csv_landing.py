"""The working copies that reading a CSV feed leaves in the shared folder."""

import gzip

import pytest

from tallyworks import session
from tallyworks.sources.csv_feeds import CsvFeed, StagedFeed, land_csv_feed
from tallyworks.sources.feeds import JOURNALS
from tests.support import rows


@pytest.mark.parametrize(
    "name, pack", [("feed.csv", bytes), ("feed.csv.gz", gzip.compress)]
)
def test_staged_files_are_less_than_half_the_raw_csv_size(
    spark, tmp_path, monkeypatch, name, pack
):
    records = [(pos, f"J{pos}", f"Journal {pos % 7}", "1") for pos in range(1, 20_001)]
    csv_text = "DBID,HEADING1,DBTYPE\n" + "".join(
        f"{','.join(record[1:])}\n" for record in records
    )
    (tmp_path / name).write_bytes(pack(csv_text.encode()))
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        session, "scratch_folder", lambda _, purpose: str(scratch_dir / purpose)
    )

    assert (
        rows(land_csv_feed(spark, CsvFeed(str(tmp_path / name)), JOURNALS)) == records
    )
    assert (
        0
        < sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
        < len(csv_text) / 2
    )


@pytest.mark.parametrize("records", ["", 'J,"a\nb",1\nJ,"a\nb",1\n\n,,\nK\n'])
def test_staged_feed_round_trips_records(spark, tmp_path, monkeypatch, records):
    (tmp_path / "feed.csv").write_text(f"DBID,HEADING1,DBTYPE\n{records}")
    monkeypatch.setattr(
        session, "shared_folder", lambda _: str(tmp_path / "shared folder")
    )
    staged_df = land_csv_feed(spark, CsvFeed(str(tmp_path / "feed.csv")), JOURNALS)
    assert rows(StagedFeed.of(staged_df).read(spark, JOURNALS)) == rows(staged_df)


def test_reading_inaccessible_staged_feed_returns_none(spark, tmp_path):
    for staging_dir in (str(tmp_path / "gone"), "retired://cluster/shared"):
        assert StagedFeed(staging_dir, 1).read(spark, JOURNALS) is None

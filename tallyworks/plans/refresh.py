"""Full refresh: build and publish a model and its KPIs from the five feeds of an export."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyworks.config import RefreshConfig, Settings, parse_config
from tallyworks.errors import FeedError, StoreError
from tallyworks.ingest.ledger import LastIds, import_general_ledger, import_subledger
from tallyworks.ingest.masters import MASTER_TABLES, import_master
from tallyworks.ingest.quarantine import QUARANTINE
from tallyworks.ingest.screening import KnownIds
from tallyworks.kpis.custom import with_kpis
from tallyworks.model import SCHEMAS
from tallyworks.operators.keyed import union_all
from tallyworks.plans.publishing import publish_model
from tallyworks.plans.storage import LINE_DEPENDENT_TABLES, settings_to_metadata
from tallyworks.quality import feeds as checks
from tallyworks.reports.views import register_model
from tallyworks.session import run_concurrently
from tallyworks.sources import files
from tallyworks.sources.csv_feeds import CsvFeeds, StagedFeed, read_csv_feeds
from tallyworks.sources.feeds import (
    FIELDS,
    GENERAL_LEDGER,
    LEDGER_FEEDS,
    SUBLEDGER,
    Feeds,
)
from tallyworks.sources.layout import apply_storage_layout, load_model
from tallyworks.sources.store import TableStore, open_store

log = logging.getLogger(__name__)

_DOCUMENT_KEYS_TABLE = "document_keys"


class CheckResult(NamedTuple):
    """The number of distinct findings and affected records for a data quality check."""

    check_name: str
    findings: int
    records: int


class Refresh:
    """A resumable rebuild of the model at ``target``.

    Each step saves its tables to a draft that readers can't see, and the last step publishes them
    atomically. Rerunning the same export after a failure resumes from the draft and skips the
    completed steps, producing the same result as an uninterrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        target: str | None,
        settings: Settings,
        exclude_years: Collection[int] = (),
    ):
        self.spark = spark
        self.feeds = feeds
        self.settings = settings
        self.exclude_years = sorted(exclude_years)
        self.store = open_store(spark, target)
        run_key = repr((self.store.release, feeds.version(), self.exclude_years))
        draft_path = f"drafts/{hashlib.sha256(run_key.encode()).hexdigest()}"
        self._draft = TableStore(spark, self.store.root, draft_path)

    def run(self) -> dict[str, str]:
        """Run the remaining steps and return the queryable table and view names with their kinds."""
        self.load_masters()
        self.load_general_ledger()
        self.load_subledger()
        return self.publish()

    def check_feeds(self) -> list[CheckResult]:
        """Run the three feed checks in full and write their findings to ``<target>/findings``."""
        self._count_records()
        findings = {
            "primary_keys": checks.find_duplicate_ids(self.feeds),
            "foreign_keys": checks.find_unmatched_ids(self.feeds, self.exclude_years),
            "field_types": checks.find_unparsable_values(
                self.feeds, self.exclude_years
            ),
        }
        report = TableStore(self.spark, f"{self.store.root}/findings")
        report.save(findings)

        def summarize(name: str) -> CheckResult:
            counts = report.read(name).select(
                F.count("*"), coalesce(F.sum("n"), lit(0))
            )
            return CheckResult(name, *counts.first())

        results = run_concurrently(
            self.spark, {name: partial(summarize, name) for name in findings}
        )
        return list(results.values())

    def load_masters(self) -> None:
        """Step 1: open every feed to fail fast on unreadable input, then load the master data."""
        if self._is_done(1):
            return
        feed_metadata = self._open_feeds()
        imports = {
            table: import_master(self.feeds[feed], feed)
            for feed, table in MASTER_TABLES.items()
        }
        tables = {table: imported.table for table, imported in imports.items()}
        tables[QUARANTINE] = union_all(
            imported.rejected for imported in imports.values()
        )
        self._draft.save(tables, notes={"step": 1, **feed_metadata})

    def load_general_ledger(self) -> None:
        """Step 2: load the documents and lines of the general ledger."""
        if self._is_done(2):
            return
        records = self._ledger(GENERAL_LEDGER)
        ledger = import_general_ledger(records, self._known(), self.exclude_years)
        tables = {
            **apply_storage_layout(ledger.tables()),
            _DOCUMENT_KEYS_TABLE: ledger.headers,
        }
        self._draft.save(append=tables, notes={"step": 2, "last_ids": ledger.last_ids})

    def load_subledger(self) -> None:
        """Step 3: append the customer and supplier lines."""
        if self._is_done(3):
            return
        headers = self._draft.read(_DOCUMENT_KEYS_TABLE)
        last_ids = LastIds(*self._draft.notes["last_ids"])
        ledger = import_subledger(
            self._ledger(SUBLEDGER),
            headers,
            last_ids,
            self._known(),
            self.exclude_years,
        )
        self._draft.save(
            append=apply_storage_layout(ledger.tables()), notes={"step": 3}
        )

    def publish(self) -> dict[str, str]:
        """Step 4: compute the KPIs, verify that every report compiles, and publish the release."""
        self._require(3)
        model = with_kpis(load_model(self._draft), self.settings)
        self._draft.save({"kpi": model.kpi, "kpidata": model.kpidata})
        kinds_by_name = register_model(load_model(self._draft), self.settings)

        records_read = self._draft.notes["records_read"]
        self.store.publish(
            {table: self._draft.tables[table] for table in (*SCHEMAS, QUARANTINE)},
            {"records_read": records_read, **settings_to_metadata(self.settings)},
            withdrawn=LINE_DEPENDENT_TABLES,
        )
        for feed, record_count in records_read.items():
            log.info("Read %d records from %s", record_count, feed)
        log.info("Published release %d at %s", self.store.release, self.store.root)
        return kinds_by_name

    def _require(self, step: int) -> None:
        if self._draft.notes.get("step", 0) < step:
            raise StoreError(f"Step {step} of the refresh hasn't been done yet")

    def _is_done(self, step: int) -> bool:
        self._require(step - 1)
        return self._draft.notes.get("step", 0) >= step

    def _known(self) -> KnownIds:
        return KnownIds(self._draft.read("account"), self._draft.read("party"))

    def _open_feeds(self) -> dict[str, Any]:
        """Open every feed and return the feed metadata to save in the draft."""
        return {"records_read": self._count_records()}

    def _ledger(self, feed: str) -> DataFrame:
        return self.feeds[feed]

    def _count_records(self) -> dict[str, int]:
        def count(feed: str) -> int:
            return self.feeds[feed].count()

        return run_concurrently(
            self.spark, {feed: partial(count, feed) for feed in FIELDS}
        )


class _CsvRefresh(Refresh):
    """A refresh from CSV files that reuses the ledgers parsed in step 1 when it resumes.

    The staged feeds are temporary tables and may not survive a failure. Any that are missing are
    parsed again.
    """

    feeds: CsvFeeds

    def _open_feeds(self) -> dict[str, Any]:
        metadata = super()._open_feeds()
        staged_feeds = {feed: StagedFeed.of(self.feeds[feed]) for feed in LEDGER_FEEDS}
        return {**metadata, "working_copies": staged_feeds}

    def _ledger(self, feed: str) -> DataFrame:
        metadata = self._draft.notes.get("working_copies", {}).get(feed)
        records = StagedFeed(*metadata).read(self.spark, feed) if metadata else None
        return self.feeds[feed] if records is None else records

    def _count_records(self) -> dict[str, int]:
        return run_concurrently(
            self.spark, {feed: partial(self.feeds.count, feed) for feed in FIELDS}
        )


def plan_refresh(spark: SparkSession, config: RefreshConfig) -> Refresh:
    """Create a refresh from the configuration without running it."""
    feeds = read_csv_feeds(spark, config.feeds)
    return _CsvRefresh(
        spark, feeds, config.target, config.settings, config.exclude_years
    )


def full_refresh(spark: SparkSession, config: RefreshConfig) -> TableStore:
    """Rebuild the model from CSV feeds, and copy it to the configured database if there is one.

    Invalid records are quarantined, except in strict mode, where any failed check raises
    :class:`FeedError`. A failure before the new release leaves the previous model in place.
    """
    refresh = plan_refresh(spark, config)
    if config.strict:
        failed = [result for result in refresh.check_feeds() if result.findings]
        if failed:
            summary = ", ".join(
                f"{result.records} on {result.check_name}" for result in failed
            )
            raise FeedError(
                f"Nothing was published, because records fail their checks: {summary}"
            )
    refresh.run()
    if config.database:
        publish_model(config.database, load_model(refresh.store), config.settings)
    return refresh.store


def run_from_config(spark: SparkSession, path: str) -> TableStore:
    """Run :func:`full_refresh` with the YAML configuration at ``path``."""
    return full_refresh(spark, parse_config(files.read_text(spark, path)))

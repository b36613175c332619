"""Configuration for reporting and for the sources and targets of a refresh.

Filters and queries are Spark SQL and run as written, so a configuration must be trusted like code.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

import yaml

from tallyworks.errors import ConfigError
from tallyworks.kpis.catalogue import STANDARD_KPIS, Kpi, Query
from tallyworks.sources import feeds
from tallyworks.sources.csv_feeds import CsvFeed
from tallyworks.sources.database import Database

# The only supported export format, and the name of each feed in that format.
SOURCE = "bob50"
EXPORT_NAMES = {
    feeds.JOURNALS: "ac_dbk",
    feeds.ACCOUNTS: "ac_accoun",
    feeds.PARTIES: "ac_compan",
    feeds.GENERAL_LEDGER: "ac_ahisto",
    feeds.SUBLEDGER: "ac_chisto",
}


@dataclass(frozen=True)
class Settings:
    """Cost and revenue filters, KPI options and custom reports.

    Filters are SQL conditions on any column of the ledger detail. ``kpis`` maps KPI ids to their
    parameters; an entry with ``name``, ``unit`` and ``query`` defines a custom KPI.
    ``views`` maps report names to SQL over the model's tables and reports.
    """

    cost_filter: str
    revenue_filter: str
    kpis: Mapping[str, Mapping[str, Any] | None] = field(default_factory=dict)
    views: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_string(self.cost_filter, "The cost filter")
        _require_string(self.revenue_filter, "The revenue filter")
        for kpi_id, entry in self.kpis.items():
            if entry is not None:
                _require_mapping(entry, f"The entry of KPI {kpi_id}")
        for kpi in self.enabled_kpis():
            for key in filter(None, (agg.filter_key for agg in kpi.sums)):
                _require_string(self.kpis[kpi.id].get(key), f"{key} of KPI {kpi.id}")
        for name, sql in self.views.items():
            _require_string(sql, f"The SQL of report {name}")
            if not re.fullmatch(r"[A-Za-z_]\w*", str(name), re.ASCII):
                raise ConfigError(f"{name!r} can't be the name of a report")

    def catalogue(self) -> list[Kpi]:
        """Return the standard KPIs, followed by the custom ones."""
        standard_ids = {kpi.id for kpi in STANDARD_KPIS}
        custom_kpis = [
            _parse_custom_kpi(kpi_id, entry)
            for kpi_id, entry in self.kpis.items()
            if kpi_id not in standard_ids
            and (self.is_enabled(kpi_id) or "query" in (entry or {}))
        ]
        return [*STANDARD_KPIS, *custom_kpis]

    def is_enabled(self, kpi_id: str) -> bool:
        """Return whether the KPI has an entry, even an empty one, with ``enable`` absent or true.

        Only the boolean counts as true: ``1`` and ``"true"`` disable the KPI.
        """
        entry = self.kpis.get(kpi_id)
        return entry is not None and entry.get("enable", True) is True

    def enabled_kpis(self) -> list[Kpi]:
        """Return the enabled KPIs, in the order they are stored."""
        return [kpi for kpi in self.catalogue() if self.is_enabled(kpi.id)]

    def filter_words(self) -> set[str]:
        """Return the lowercase tokens of all filters, including any table and column names."""
        filters = [self.cost_filter, self.revenue_filter]
        for kpi in self.enabled_kpis():
            filters += [
                self.kpis[kpi.id][agg.filter_key] for agg in kpi.sums if agg.filter_key
            ]
        return set(re.findall(r"\w+", " ".join(filters).lower()))

    def may_read(self, table: str) -> bool:
        """Return whether the KPIs may depend on a master table beyond the ledger's foreign keys."""
        if any(isinstance(kpi.formula, Query) for kpi in self.enabled_kpis()):
            return True
        tokens = self.filter_words() - {f"{table}_id"}
        return any(token.startswith((table, "v_")) for token in tokens)


@dataclass(frozen=True)
class RefreshConfig:
    """Configuration for a refresh. With ``strict``, any validation error in the feeds aborts it.

    ``target`` is optional if the model is only written to a ``database``.
    """

    feeds: Mapping[str, CsvFeed]
    target: str | None
    settings: Settings
    exclude_years: tuple[int, ...] = ()
    strict: bool = False
    database: Database | None = None


def parse_config(text: str) -> RefreshConfig:
    """Parse and validate the YAML configuration for a refresh."""
    config = _load_yaml(text)
    if config.get("source") != SOURCE:
        raise ConfigError(
            f"Unknown source {config.get('source')!r}; expected {SOURCE!r}"
        )
    source_config = _require_mapping(config.get(SOURCE), SOURCE)
    model = _require_mapping(config.get("model"), "model")

    years = source_config.get("exclude_years") or []
    if not isinstance(years, list) or any(type(year) is not int for year in years):
        raise ConfigError("exclude_years must be a list of integers")
    if "template" in model:
        raise ConfigError(
            "model.template is not supported; define reports under model.views"
        )
    database = None
    if "connection" in model:
        connections = model.get("connections", Database.connections)
        if type(connections) is not int or connections < 1:
            raise ConfigError("model.connections must be a positive integer")
        database = Database.at(_require_string(model["connection"], "model.connection"))
        database = replace(database, connections=connections)
    target = model.get("target")
    if target is not None or database is None:
        _require_string(target, "model.target")
    return RefreshConfig(
        feeds={
            feed: _parse_csv_feed(source_config, name)
            for feed, name in EXPORT_NAMES.items()
        },
        target=target,
        settings=_build_settings(config),
        exclude_years=tuple(years),
        strict=_require_bool(model.get("strict", False), "model.strict"),
        database=database,
    )


def parse_settings(text: str) -> Settings:
    """Parse only the filters, KPIs and reports of a YAML configuration."""
    return _build_settings(_load_yaml(text))


def _load_yaml(text: str) -> Mapping[str, Any]:
    try:
        return _require_mapping(yaml.safe_load(text), "The configuration")
    except yaml.YAMLError as error:
        # The parser's error message quotes the offending line, which may contain a password.
        mark = getattr(error, "problem_mark", None)
        location = f" at line {mark.line + 1}" if mark else ""
        raise ConfigError(f"The configuration is not valid YAML{location}") from None


def _build_settings(config: Mapping[str, Any]) -> Settings:
    model = _require_mapping(config.get("model"), "model")
    cost, revenue = (
        _require_mapping(model.get(report), f"model.{report}").get("account_filter")
        for report in ("v_history_cost", "v_history_revenue")
    )
    kpis = _require_mapping(config.get("kpi") or {}, "kpi")
    return Settings(
        cost, revenue, kpis, _require_mapping(model.get("views") or {}, "model.views")
    )


def _parse_csv_feed(source_config: Mapping[str, Any], name: str) -> CsvFeed:
    options = {
        **source_config,
        **_require_mapping(source_config.get(name), f"{SOURCE}.{name}"),
    }
    return CsvFeed(
        path=_require_string(options.get("file"), f"{SOURCE}.{name}.file"),
        encoding=_require_string(options.get("encoding", CsvFeed.encoding), "encoding"),
        multiline=_require_bool(
            options.get("multiline", CsvFeed.multiline), "multiline"
        ),
    )


def _parse_custom_kpi(kpi_id: str, entry: Mapping[str, Any]) -> Kpi:
    name, unit, query = (
        _require_string(entry.get(key), f"{kpi_id} is no standard KPI, so its {key}")
        for key in ("name", "unit", "query")
    )
    return Kpi(kpi_id, name, unit, Query(query))


def _require_mapping(value: Any, label: str) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise ConfigError(f"{label} must be a mapping")
    return value


def _require_string(value: Any, label: str) -> str:
    if not isinstance(value, str) or not value.strip():
        raise ConfigError(f"{label} is required, as text")
    return value


def _require_bool(value: Any, label: str) -> bool:
    if not isinstance(value, bool):
        raise ConfigError(f"{label} must be true or false")
    return value


def account_filter(*prefixes: str) -> str:
    """Build a SQL condition matching accounts whose id starts with any of the prefixes."""
    return " OR ".join(f"account_id LIKE '{prefix}%'" for prefix in prefixes)


def _account_filter_options(*prefixes: str) -> dict[str, str]:
    return {"account_filter": account_filter(*prefixes)}


# Defaults for the built-in jobs: the years excluded from imports, and the end of the financial
# year under review.
EXCLUDED_YEARS = (2019,)
CLOSING_DATE = date(2024, 12, 31)

# Enables all fourteen KPIs, using the classes of the standard chart of accounts.
STANDARD_SETTINGS = Settings(
    cost_filter=account_filter("6"),
    revenue_filter=account_filter("7"),
    kpis={
        "financial.cost.total": _account_filter_options("6"),
        "financial.cost.sales": _account_filter_options("60"),
        "financial.cost.overhead": _account_filter_options("61"),
        "financial.cost.staff": _account_filter_options("62"),
        "financial.profit.gross": _account_filter_options("60", "70"),
        "financial.profit.net": {},
        "financial.profit.addedvalue": _account_filter_options("60", "61", "70", "74"),
        "financial.revenue.total": {},
        "financial.revenue.sales": _account_filter_options("70"),
        "financial.revenue.other": _account_filter_options("74"),
        "financial.solvency": {
            "account_filter_assets": account_filter("40"),
            "account_filter_liabilities": account_filter("44"),
        },
        "financial.liquidity": {},
        "financial.margin.gross": {},
        "financial.margin.net": {},
    },
)

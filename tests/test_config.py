from pathlib import Path

import pytest
import yaml

from tallyworks.config import Settings, parse_config, parse_settings
from tallyworks.errors import ConfigError
from tallyworks.sources.csv_feeds import CsvFeed
from tallyworks.sources.feeds import GENERAL_LEDGER, SUBLEDGER

EXAMPLE_CONFIG = (Path(__file__).parents[1] / "examples" / "refresh.yaml").read_text()


def override_example_config(section: str | None, **overrides) -> str:
    config = yaml.safe_load(EXAMPLE_CONFIG)
    (config[section] if section else config).update(overrides)
    return yaml.safe_dump(config)


def test_example_config_is_complete():
    config = parse_config(EXAMPLE_CONFIG)
    assert config.feeds[GENERAL_LEDGER] == CsvFeed("/data/export/general_ledger")
    assert (config.target, config.exclude_years, config.strict) == (
        "/data/ledger",
        (2019,),
        False,
    )
    assert config.settings == parse_settings(EXAMPLE_CONFIG)
    assert len(config.settings.catalogue()) == 15
    assert len(config.settings.enabled_kpis()) == 14


def test_feed_options_override_export_defaults():
    feed_options = {"file": "parties.csv", "multiline": False}
    feeds = parse_config(
        override_example_config("bob50", encoding="ISO-8859-1", ac_chisto=feed_options)
    ).feeds
    assert feeds[SUBLEDGER] == CsvFeed("parties.csv", "ISO-8859-1", multiline=False)
    assert feeds[GENERAL_LEDGER].multiline


@pytest.mark.parametrize(
    ("section", "changes", "message"),
    [
        (None, {"source": "abacus"}, "Unknown source"),
        ("bob50", {"ac_dbk": None}, "ac_dbk"),
        ("bob50", {"exclude_years": ["2019"]}, "list of integers"),
        ("model", {"target": None}, "model.target"),
        ("model", {"strict": "no"}, "true or false"),
        ("model", {"template": "tables.sql"}, "model.views"),
        ("model", {"v_history_cost": {}}, "cost filter"),
        ("model", {"views": {"two words": "SELECT 1"}}, "name of a report"),
        (
            "kpi",
            {"financial.cost.total": {}},
            "account_filter of KPI financial.cost.total",
        ),
        (
            "kpi",
            {"financial.solvency": {"account_filter_assets": "true"}},
            "liabilities",
        ),
        ("kpi", {"financial.profit.net": True}, "must be a mapping"),
        ("kpi", {"financial.proft.net": {}}, "no standard KPI"),
    ],
)
def test_rejects_invalid_config(section, changes, message):
    with pytest.raises(ConfigError, match=message):
        parse_config(override_example_config(section, **changes))


@pytest.mark.parametrize(
    ("entry", "runs"),
    [
        ({}, True),
        ({"enable": True}, True),
        (None, False),
        ({"enable": False}, False),
        ({"enable": 1}, False),
        ({"enable": "true"}, False),
        ({"enable": None}, False),
    ],
)
def test_kpi_is_enabled_only_when_flag_is_boolean_true_or_omitted(entry, runs):
    assert (
        bool(Settings("true", "true", {"financial.liquidity": entry}).enabled_kpis())
        == runs
    )


def test_database_password_is_parsed_but_not_exposed():
    # The host and credentials are dummy test values.
    url = "postgresql+psycopg2://clerk:made%40up@db.example.org:5433/ledger?sslmode=require"
    config = parse_config(override_example_config("model", connection=url, target=None))
    assert (
        config.database.url
        == "jdbc:postgresql://db.example.org:5433/ledger?sslmode=require"
    )
    assert config.database.properties == {"user": "clerk", "password": "made@up"}
    assert "made" not in repr(config)

    with pytest.raises(ConfigError, match="not valid YAML at line 1$"):
        parse_config(f"connection: {url}: :")

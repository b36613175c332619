"""URL filtering with host and path rules and a blocklist of any size.

The blocklist can be too large to broadcast, and joining it directly would shuffle every page.
A Bloom filter built from the blocklist rules out most pages without a shuffle. Only candidate
matches go through the exact join, which removes false positives. Only Spark built-ins are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tallyworks.errors import ConfigError
from tallyworks.llm.bloom import BlockedBloomFilter
from tallyworks.session import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    repeated or trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda x: (x != "") & ~x.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    The longest matching rule takes precedence, with ties broken by order in ``rules``. If no rule
    matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.
    The Bloom filter size affects only how many pages are shuffled.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``,
    ``canonical_url`` and ``listed``.

    Edge cases: a URL that is null or lacks ``://`` has an empty host and path and is allowed; in
    the blocklist it is ignored. Long URLs are not truncated. Null ids are passed through, duplicate
    pages are each classified, and duplicate blocklist entries have no effect. Extra columns are
    ignored, an empty blocklist blocks nothing, and empty ``pages`` returns no rows.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ConfigError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    url = col("url")
    blocked_urls = (
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    blocked_urls = materialize_to_parquet(blocked_urls, "listed-urls")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    bloom = BlockedBloomFilter.of(blocked_urls, bits_per_url, max_filter_bytes)
    probed = bloom.probe(parsed, "canonical_url", "possible")
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    checked_candidates = probed.filter("possible").join(
        blocklist_lookup, "canonical_url", "left"
    )
    return (
        checked_candidates.unionByName(
            probed.filter("NOT possible"), allowMissingColumns=True
        )
        .fillna({"listed": False})
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            col("fitting.name").alias("rule"),
            expr(
                f"coalesce(fitting.verdict, IF(listed, '{BLOCK}', '{ALLOW}')) AS verdict"
            ),
            "canonical_url",
            "listed",
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )

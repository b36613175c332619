"""Exceptions that callers are expected to handle."""


class TallyworksError(Exception):
    """Base class for this library's exceptions."""


class ConfigError(TallyworksError):
    """The configuration is incomplete or inconsistent."""


class FeedError(TallyworksError):
    """A feed can't be read in the expected export format."""


class ModelError(TallyworksError):
    """Tables or values don't conform to the ledger model."""


class StoreError(TallyworksError):
    """A store or database has missing or unexpected contents."""

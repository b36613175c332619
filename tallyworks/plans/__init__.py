"""Multi-step jobs that build, store, update and publish a ledger model."""

"""Ingestion of raw accounting export feeds into the ledger model."""

"""Audit checks on documents, amounts and master data."""

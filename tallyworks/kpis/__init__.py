"""Definitions, calculation and reports for monthly financial KPIs."""

"""Sketch-based approximate aggregations, and models trained on historical postings."""

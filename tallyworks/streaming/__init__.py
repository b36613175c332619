"""Structured Streaming jobs that incrementally update stored tables as ledger entries arrive.

Ledger lines can arrive months late and must still be processed, so these jobs set no watermark.
"""

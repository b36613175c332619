"""Accounting analytics on Spark: import bookkeeping exports, check them, and report on them."""

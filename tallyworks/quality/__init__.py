"""Data quality checks for feeds, incoming files and stored tables, as Spark enforces no keys."""

"""Invoice and payment reconciliation: analysis of existing tallies and proposals for new ones."""

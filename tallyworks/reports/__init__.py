"""Reports over the ledger model: detail, balances, financial statements and party reports."""

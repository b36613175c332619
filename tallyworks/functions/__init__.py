"""Column expressions for CSV parsing, type conversion, periods, amounts and account codes."""

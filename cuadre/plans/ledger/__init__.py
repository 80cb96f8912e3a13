"""Employee ledger reports: account statements, balances and advance settlement."""

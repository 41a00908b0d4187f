"""The models: rates, ledger, portfolio, reports, audits, builds and merges."""

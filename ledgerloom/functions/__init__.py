"""Column-level building blocks: money, calendar and ledger expressions."""

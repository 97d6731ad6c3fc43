"""Column expressions shared by the ledger operators."""

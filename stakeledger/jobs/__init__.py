"""Whole jobs: build or extend the stored ledger, roll it back, purge it, and run payments."""

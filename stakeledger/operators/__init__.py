"""Ledger operators: DataFrame-to-DataFrame functions, all keyed by producer."""

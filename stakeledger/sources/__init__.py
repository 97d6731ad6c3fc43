"""Readers and writers: input tables, decoded transactions, address lists, the ledger store."""

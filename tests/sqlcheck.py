"""Helpers to compare a Spark query result with a DuckDB check statement."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "chain_blocks", "chain_txs", "wallets", "producers", "plans", "missed_slots",
    "node_events", "payout_submissions", "payout_items", "address_lists",
)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect(config={"memory_limit": "2GB", "threads": 4})
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))

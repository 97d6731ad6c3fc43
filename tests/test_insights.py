"""Laws that the analyses keep on the test tables, and transfers between voters against a plain loop."""

from __future__ import annotations

import os

import pytest

from stakeledger import queries as Q


def test_statements_end_with_the_balance_on_the_roll(spark, sf001):
    statements, last = {}, {}
    for r in Q.wallet_statements(spark, sf001).collect():
        statements.setdefault(r.address, []).append(((r.height, r.sequence is None, r.sequence or 0, r.transaction_id or ""), r.balance))
    known = Q.balances_asof(spark, sf001).selectExpr("address", "height", "balance").collect()
    for r in known:
        if r.height > last.get(r.address, (0, 0))[0]:
            last[r.address] = (r.height, r.balance)
    assert last
    for address, (height, balance) in last.items():
        assert max((e for e in statements.get(address, []) if e[0][0] <= height), default=(None, 0))[1] == balance

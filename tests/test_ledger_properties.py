"""Properties of the allocation ledger on the test tables, and brute-force cross-checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakeledger.ledger import Ledger
from stakeledger.operators import balances as B
from stakeledger.sources.tables import load_chain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger(request, spark, data_root):
    import os

    return Ledger(load_chain(spark, os.path.join(data_root, request.param)))


def test_voter_allotments_never_exceed_the_pool(ledger):
    blocks = ledger.ledger_blocks.select("height", "pool")
    voters = ledger.voter_allocations.groupBy("height").agg(
        F.sum("allotment").alias("paid"), F.count("*").alias("n"), F.sum("valid_vote").alias("valid")
    )
    bad = (
        blocks.join(voters, "height")
        .filter(F.col("valid") > 0)
        .filter((F.col("paid") > F.col("pool")) | (F.col("pool") - F.col("paid") >= F.col("n")))
    )
    assert bad.count() == 0


def test_voter_allotments_are_pro_rata_truncated(ledger):
    totals = ledger.block_totals.select("height", F.col("valid_votes").alias("total_valid"))
    rows = ledger.voter_allocations.select("height", "valid_vote", "allotment").join(
        ledger.ledger_blocks.select("height", "pool"), "height"
    ).join(totals, "height")
    checked = rows.filter(F.col("total_valid") > 0).limit(200).collect()
    assert checked
    for r in checked:
        assert r.allotment == r.pool * r.valid_vote // r.total_valid


def test_antibot_leaves_reserves_and_donees_alone(ledger):
    key = ["height", "address", "payee_type", "payee_ord", "allotment"]
    before = ledger.allocate.filter(F.col("payee_type") != 1).select(*key)
    after = ledger.adjusted.filter(F.col("payee_type") != 1).select(*key)
    assert before.exceptAll(after).count() == 0
    assert after.exceptAll(before).count() == 0


def test_antibot_only_lowers(ledger):
    lowered = ledger.adjusted.filter(
        (F.col("balance") > F.col("org_balance")) | (F.col("vote_percent") > F.col("org_vote_percent"))
    )
    assert lowered.count() == 0


def test_balances_match_a_range_sum_from_zero(ledger):
    c = ledger.chain
    sample = ledger.balances.orderBy(F.xxhash64("height", "address")).limit(4).collect()
    assert sample
    for row in sample:
        change = B.net_balance_change(ledger.economics, c.blocks, c.producers, c.txs, ledger.legs, 0, row.height, c.params)
        got = change.filter(F.col("address") == row.address).select("delta").first()
        assert (got[0] if got else 0) == row.balance

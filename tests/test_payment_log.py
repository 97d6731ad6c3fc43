"""The payment log keeps each event once, however often and in whatever portions events come."""

from __future__ import annotations

import tempfile

from stakeledger.ledger import Ledger
from stakeledger.operators.settlement import mark_submitted
from stakeledger.sources.tables import load_chain

MARKS = "height bigint, address string, payee_type int, payee_ord int, transaction_id string, submitted_at timestamp"
EVENTS = "transaction_id string, seq bigint, kind string, height bigint"


def test_a_payout_within_the_second_of_a_block_came_after_it(spark, sf001):
    rows = spark.createDataFrame([(1, "a", 1, 0, "p", 100), (2, "a", 1, 0, "p", 101)], "height bigint, address string, payee_type int, payee_ord int, producer string, unix_time bigint")
    plans = Ledger(load_chain(spark, sf001)).plan_lists
    for micros, heights in ((100_500_000, {1}), (100_000_000, set()), (101_000_001, {1, 2})):
        payout = spark.sql(f"select 't' transaction_id, 'p' producer, 'a' address, 1 payee_type, cast(null as string) period, 5L amount, timestamp_micros({micros}L) submitted_at")
        assert {r.height for r in mark_submitted(rows, payout, plans).collect()} == heights

"""Spans of equal votes give the same rows as a look at every voter and block, and there are few of them."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from stakeledger.ledger import Ledger
from stakeledger.operators.balances import set_apart, stakes
from stakeledger.operators.roll import on_blocks
from stakeledger.sources.tables import SCHEMAS, Chain

VOTES = "producer string, address string, public_key string, percent decimal(5,2), from_height bigint, to_height bigint"


def test_rows_of_spans_match_a_look_at_every_voter_and_block(spark):
    pick = random.Random(3)
    heights = sorted(pick.sample(range(1, 900_000), 700))
    blocks = [(h, pick.choice("pq")) for h in heights]
    moves = {(a, pick.choice(heights)): pick.randrange(0, 90) for a in "abc" for _ in range(20)}
    votes = []
    for a in "abc":
        cast = sorted(pick.sample(heights, 4))
        votes += [(pick.choice("pq"), a, "key", Decimal(50), start, end) for start, end in zip(cast, cast[1:] + [None])]
    deltas = spark.createDataFrame([(a, h, d) for (a, h), d in moves.items()], "address string, height bigint, delta bigint")
    spans = stakes(spark.createDataFrame(votes, VOTES), deltas).cache()
    assert spans.count() <= len(votes) + len(moves)
    on = spark.createDataFrame(blocks, "height bigint, producer string")
    got = {(r.height, r.address): (r.producer, r.balance, r.vote) for r in on_blocks(spans, on).collect()}
    want = {}
    for p, a, _, _, start, end in votes:
        for h, q in blocks:
            if p == q and start <= h and (end is None or h < end):
                balance = sum(d for (b, k), d in moves.items() if b == a and k <= h)
                want[h, a] = (p, balance, balance // 2)
    assert got == want
    asked = pick.sample(sorted(want), 9)
    some = on_blocks(spans, on, spark.createDataFrame(asked, "height bigint, address string"))
    assert sorted((r.height, r.address) for r in some.collect()) == sorted(asked)


def test_rows_set_apart_leave_the_others_in_their_spans(spark):
    spans = spark.createDataFrame([("p", "a", 1, 9), ("p", "b", 1, None), ("p", "c", 4, None)], "producer string, address string, from_height bigint, to_height bigint")
    lowered = spark.createDataFrame([("p", "a", 1, 8), ("p", "b", 1, 3)], "producer string, address string, from_height bigint, height bigint")
    paid = spark.createDataFrame([("p", "c", 4, 6)], lowered.schema)
    got = {(r.address, r.from_height, r.to_height, r.apart) for r in set_apart(spans, lowered, paid).collect()}
    assert got == {("a", 1, 8, False), ("a", 8, 9, True), ("b", 1, 3, False), ("b", 3, 4, True), ("b", 4, None, False), ("c", 4, None, True)}


def test_a_roll_over_heights_with_wide_gaps_is_not_cut_by_height(spark):
    votes = spark.createDataFrame([("p", "a", "key", Decimal(100), 1, None)], VOTES)
    blocks = spark.createDataFrame([(1, "p"), (10**15, "p")], "height bigint, producer string")
    assert on_blocks(votes, blocks).agg(F.max("height")).first()[0] == 10**15


def test_only_rows_and_movements_that_matter_are_looked_at(spark):
    """Made-up chain: one voter, a wallet that never votes, and a payout for one of three days."""
    def table(name, *rows):
        names = spark.createDataFrame([], SCHEMAS[name]).columns
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])

    day, midnight = 86400, 1_650_067_200 - 1_650_000_000
    block = {"producer": "p", "generator_public_key": "key", "number_of_transactions": 1, "reward": 1000, "total_fee": 0}
    sent = {"type_group": 1, "sequence": 0, "sender_public_key": "k", "fee": 1}
    ledger = Ledger(Chain(
        spark,
        blocks=table("chain_blocks", *({**block, "height": h, "block_id": str(h), "timestamp": midnight + (h - 1) * day + 60} for h in (1, 2, 3))),
        txs=table(
            "chain_txs",
            {**sent, "id": "t1", "block_height": 1, "type_group": 2, "type": 2, "sender_id": "voter", "asset": '{"votes": {"p": 100}}'},
            {**sent, "id": "t2", "block_height": 1, "type": 0, "sender_id": "other", "recipient_id": "voter", "amount": 500},
        ),
        producers=table("producers", {"producer": "p", "address": "own", "public_key": "key"}),
        plans=table("plans", {"producer": "p", "plan_idx": 0, "height": 1, "share": Decimal(50), "reserves": [("own", Decimal(50))], "payperiod": 24}),
    ))
    named = table("payout_submissions", {"transaction_id": "x", "producer": "p", "address": "voter", "payee_type": 1, "period": "2022-04-17-1", "amount": 1})
    payouts = named.withColumn("submitted_at", F.timestamp_seconds(F.lit(midnight + 1_650_000_000 + 9 * day)))
    assert {r.address for r in ledger.voter_deltas.collect()} == {"voter"}
    assert [r.height for r in ledger.payable(payouts).filter("payee_type = 1").collect()] == [2]
    assert [r.height for r in ledger.payable(payouts.withColumn("period", F.lit(None).cast("string"))).filter("payee_type = 1").orderBy("height").collect()] == [1, 2, 3]

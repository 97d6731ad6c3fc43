"""Decoding of transaction assets and uploaded address lists on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from stakeledger.sources.address_lists import accepted_addresses, validate_address_lists
from stakeledger.sources.tables import SCHEMAS
from stakeledger.sources.transactions import transfer_legs, vote_casts

A = "A" * 34
B = "B" * 34


def _txs(spark, rows):
    full = []
    for i, (tg, t, sender, recipient, amount, asset) in enumerate(rows):
        full.append((f"t{i}", 10 + i, 0, tg, t, sender, "pk", recipient, amount, 1, asset, None))
    return spark.createDataFrame(full, SCHEMAS["chain_txs"])


def test_transfer_legs_string_and_number_amounts(spark):
    txs = _txs(
        spark,
        [
            (1, 6, A, None, None, '{"transfers":[{"recipientId":"%s","amount":"123"},{"recipientId":"%s","amount":45},{"recipientId":"%s","amount":"7"}]}' % (B, B, A)),
            (1, 6, A, None, None, '{"transfers":[{"recipientId":"%s","amount":"1.5"}]}' % B),
            (1, 6, A, None, None, '{"other":1}'),
            (1, 0, A, B, 900, None),
            (1, 8, A, B, 50, '{"lock":{"secretHash":"x"}}'),
            (1, 9, A, None, None, '{"claim":{"lockTransactionId":"t4","unlockSecret":"s"}}'),
            (2, 2, A, None, None, '{"votes":{"p":100}}'),
        ],
    )
    rows = sorted((r.id, r.leg, r.recipient, r.amount, r.kind) for r in transfer_legs(txs).collect())
    assert rows == [
        ("t0", 0, B, 123, "transfer"),
        ("t0", 1, B, 45, "transfer"),
        ("t0", 2, A, 7, "transfer"),
        ("t3", -1, B, 900, "legacy"),
        ("t4", -1, B, 50, "lock"),
    ]


def test_vote_casts_weighted_legacy_and_unvotes(spark):
    blocks = spark.createDataFrame(
        [(1, "b1", 0, "alice", "02" + "ab" * 32, 0, 0, 0, 0, None)], SCHEMAS["chain_blocks"]
    )
    txs = _txs(
        spark,
        [
            (2, 2, A, None, None, '{"votes":{"alice":60.25,"Bob":39.75}}'),
            (2, 2, A, None, None, '{"votes":{}}'),
            (1, 3, B, None, None, '{"votes":["+alice"]}'),
            (1, 3, B, None, None, '{"votes":["-alice"]}'),
            (1, 3, B, None, None, '{"votes":["-alice","+bob"]}'),
            (2, 2, B, None, None, '{"votes":{"%s":100}}' % ("02" + "ab" * 32)),
            (2, 2, B, None, None, '{"votes":"nonsense"}'),
        ],
    )
    got = sorted(((r.id, r.candidate, r.percent) for r in vote_casts(txs, blocks).collect()), key=str)
    assert got == sorted(
        [
            ("t0", "alice", Decimal("60.25")),
            ("t0", "Bob", Decimal("39.75")),
            ("t1", None, Decimal("0.00")),
            ("t2", "alice", Decimal("100.00")),
            ("t3", None, Decimal("0.00")),
            ("t4", "bob", Decimal("100.00")),
            ("t5", "alice", Decimal("100.00")),
        ],
        key=str,
    )


def test_address_list_validation_reasons(spark):
    # Made-up upload payloads, one per rejection reason.
    lists = spark.createDataFrame(
        [
            ("good", '[ "%s" ,\n "%s" ]' % (A, B)),
            ("broken", '["%s"' % A),
            ("object", '{"a": 1}'),
            ("empty", "[]"),
            ("short", '["%s", "abc"]' % A),
            ("twice", '["%s", "%s"]' % (A, A)),
        ],
        SCHEMAS["address_lists"],
    )
    got = {r.list_name: (r.status, r.reason, r.n_addresses) for r in validate_address_lists(lists).collect()}
    assert got == {
        "good": ("ok", None, 2),
        "broken": ("rejected", "not_json", None),
        "object": ("rejected", "not_array", None),
        "empty": ("rejected", "empty", 0),
        "short": ("rejected", "bad_length", 2),
        "twice": ("rejected", "duplicate", 2),
    }
    assert sorted(tuple(r) for r in accepted_addresses(lists).select("list_name", "address").collect()) == [("good", A), ("good", B)]

"""Balances at any height, also far from the last movement, and running totals over shuffled rows."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS
from stakeledger.operators import balances as B
from stakeledger.operators.balances import balances_at
from stakeledger.operators.billing import order_positions
from stakeledger.operators.roll import snapshot_roll
from stakeledger.sources.address_lists import validate_address_lists
from stakeledger.sources.export import as_json_lines
from stakeledger.sources.tables import SCHEMAS


def test_balances_carry_over_heights_without_movements(spark):
    pick = random.Random(5)
    moves = {(f"a{pick.randrange(6)}", pick.randrange(1, 400)): pick.randrange(-50, 90) for _ in range(60)}
    probes = [(f"a{i}", h) for i in range(7) for h in range(1, 400, 13)]
    deltas = spark.createDataFrame([(a, h, d) for (a, h), d in moves.items()], "address string, height bigint, delta bigint")
    asked = spark.createDataFrame(probes, "address string, height bigint")
    for width in (16, 1024):
        got = balances_at(deltas, asked, replace(DEFAULT_PARAMS, height_bucket=width)).collect()
        want = {(a, h): sum(d for (b, k), d in moves.items() if b == a and k <= h) for a, h in probes}
        assert {(r.address, r.height): r.balance for r in got} == want


def test_positions_of_many_rows_that_come_out_of_a_shuffle(spark):
    rows = spark.range(300_000).groupBy((F.col("id") % 150_000).alias("address")).agg(F.count("*").alias("n"))
    rows = rows.select((F.col("address") % 3).alias("producer"), F.lit(1).alias("order_no"), "address")
    got = order_positions(rows, ["producer", "order_no"], ["address"])
    assert got.count() == 150_000
    assert got.filter(F.col("position") != F.floor(F.col("address") / 3)).count() == 0


def test_text_after_a_json_value_is_refused(spark):
    a = "A" * 34
    # Made-up uploads, most of them broken on purpose.
    texts = {f'["{a}"]': "ok", f"['{a}']": "not_json", f'["{a}"]}}': "not_json", f'["{a}"]]': "not_json", f'["{a}"],"b":1': "not_json", f'["{a}"],["{a}"]': "not_json", "": "not_json", "null": "not_array"}
    lists = spark.createDataFrame(list(texts.items()), "payload string, list_name string")
    for row in validate_address_lists(lists).collect():
        assert (row.reason or "ok") == row.list_name


def test_small_decimals_are_written_without_an_exponent(spark):
    report = spark.sql("select cast(0 as decimal(20,8)) a, cast(0.00000001 as decimal(20,8)) b, cast(null as decimal(20,8)) c, 'x' d")
    assert as_json_lines(report).first().json == '{"a":0.00000000,"b":0.00000001,"c":null,"d":"x"}'


def test_a_claimed_lock_without_an_amount_counts_and_moves_nothing(spark):
    tx = {f.split()[0]: None for f in SCHEMAS["chain_txs"].split(", ")} | {"block_height": 1, "sequence": 0, "type_group": 1, "fee": 0}
    lock = tx | {"id": "lock", "type": 8, "sender_id": "s", "recipient_id": "r"}
    claim = tx | {"id": "claim", "type": 9, "sender_id": "r", "asset": '{"claim":{"lockTransactionId":"lock"}}'}
    txs = spark.createDataFrame([tuple(lock.values()), tuple(claim.values())], SCHEMAS["chain_txs"])
    assert [tuple(r) for r in B.inbound_claimed_locks(txs).collect()] == [("r", 1, 0)]
    assert [tuple(r) for r in B.outbound_claimed_locks(txs).collect()] == [("s", 1, 0)]


def test_votes_by_name_and_by_key_add_up(spark):
    producer = {f.split()[0]: None for f in SCHEMAS["producers"].split(", ")} | {"producer": "p", "address": "P", "public_key": "02ab"}
    producers = spark.createDataFrame([tuple(producer.values())], SCHEMAS["producers"])
    wallets = spark.createDataFrame([("w", None, 1000, {"p": Decimal(30), "02ab": Decimal("20.5"), "q": Decimal(5)})], SCHEMAS["wallets"])
    assert [tuple(r) for r in snapshot_roll(wallets, producers).collect()] == [("p", "w", 1000, Decimal("50.50"), 505)]

"""Pay-run steps on small hand-built rows: positions, fees, fee deduction and funding."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stakeledger.operators.billing import batch_fee, check_funds, deduct_fee, fund_by_halves, order_positions
from stakeledger.sources.tables import SCHEMAS


def _producer_row(name="p", address="P" * 34, **flags):
    row = {f.split()[0]: None for f in SCHEMAS["producers"].split(", ")}
    row.update(producer=name, address=address, public_key="02" + "00" * 32)
    row.update(flags)
    return tuple(row.values())


def _producer(spark, **flags):
    return spark.createDataFrame([_producer_row(**flags)], SCHEMAS["producers"])


def test_order_positions_match_a_single_sorted_numbering(spark):
    rnd = random.Random(7)
    rows = [("p%d" % rnd.randrange(3), rnd.randrange(1, 4), rnd.randrange(3), "a%05d" % i) for i in range(3000)]
    df = spark.createDataFrame(rows, "producer string, order_no int, payee_type int, address string").repartition(13)
    got = order_positions(df, ["producer", "order_no"], ["payee_type", "address"])
    w = Window.partitionBy("producer", "order_no").orderBy("payee_type", "address")
    want = df.withColumn("position", (F.row_number().over(w) - 1).cast("bigint"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == 3000


def test_batch_fee_from_size(spark):
    chunks = spark.createDataFrame([("p", 1, 0, "x"), ("p", 1, 0, "y")], "producer string, order_no int, chunk int, address string")
    memos = spark.createDataFrame([("p", 1, 0, 30)], "producer string, order_no int, chunk int, memo_units int")
    fee = batch_fee(chunks, memos, _producer(spark), addon=85, rate=10, dynamic=True).first()
    assert (fee.recipients, fee.size, fee.fee) == (2, 213, 1920)


def test_first_reserve_able_to_cover_pays_the_fee(spark):
    chunks = spark.createDataFrame(
        [("p", 1, 0, 0, "r0", 0, 5), ("p", 1, 0, 1, "r1", 0, 10), ("p", 1, 0, 2, "r2", 0, 50), ("p", 1, 0, 3, "v", 1, 70)],
        "producer string, order_no int, chunk int, position_in_chunk int, address string, payee_type int, amount bigint",
    )
    for c in ("y", "m", "d"):
        chunks = chunks.withColumn(c, F.lit(None).cast("string"))
    chunks = chunks.withColumn("q", F.lit(None).cast("int"))
    fees = spark.createDataFrame([("p", 1, 0, 10)], "producer string, order_no int, chunk int, fee bigint")
    got = {r.address: (r.amount, r.fee_payer) for r in deduct_fee(chunks, fees, _producer(spark)).collect()}
    assert got == {"r0": (5, "reserve"), "r2": (50, "reserve"), "v": (70, "reserve")}


def test_funding_skips_unaffordable_batches_and_tries_later_ones(spark):
    items = spark.createDataFrame([("p", 1, 0, 60), ("p", 1, 1, 50), ("p", 1, 2, 30)], "producer string, order_no int, chunk int, amount bigint")
    fees = spark.createDataFrame([("p", 1, c, 0) for c in range(3)], "producer string, order_no int, chunk int, fee bigint")
    wallets = spark.createDataFrame([("P" * 34, None, 100, None)], SCHEMAS["wallets"])
    got = {r.chunk: r.funded for r in check_funds(items, fees, wallets, _producer(spark)).collect()}
    assert got == {0: True, 1: False, 2: True}


def test_funding_matches_a_sequential_fold_on_random_batches(spark):
    rnd = random.Random(11)
    fee_rows, item_rows, wallet_rows, producer_rows, want = [], [], [], [], {}
    for p in range(4):
        name, address = f"p{p}", f"{p}" * 34
        balance = rnd.choice([0, 50, 500, 5000])
        wallet_rows.append((address, None, balance, None))
        producer_rows.append(name)
        bal = balance
        for order_no in range(1, 4):
            for chunk in range(rnd.randrange(1, 5)):
                amount, fee = rnd.randrange(0, 300), rnd.randrange(0, 20)
                item_rows.append((name, order_no, chunk, amount))
                fee_rows.append((name, order_no, chunk, fee))
                cost = amount + fee
                funded = cost <= bal
                bal = bal - cost if funded else bal
                want[(name, order_no, chunk)] = (cost, funded, bal)
    items = spark.createDataFrame(item_rows, "producer string, order_no int, chunk int, amount bigint")
    fees = spark.createDataFrame(fee_rows, "producer string, order_no int, chunk int, fee bigint")
    wallets = spark.createDataFrame(wallet_rows, SCHEMAS["wallets"])
    producers = spark.createDataFrame([_producer_row(n, f"{i}" * 34) for i, n in enumerate(producer_rows)], SCHEMAS["producers"])
    got = {(r.producer, r.order_no, r.chunk): (r.cost, r.funded, r.balance_after) for r in check_funds(items, fees, wallets, producers).collect()}
    assert got == want


def test_funding_by_halves_matches_a_fold_when_most_batches_do_not_fit(spark):
    rnd, rows, want = random.Random(3), [], {}
    for p in range(30):
        start = left = rnd.choice([0, 1, 7, 1000, 10**6])
        for chunk in range(rnd.randrange(1, 60)):
            cost = rnd.choice([0, 1, rnd.randrange(1 + start), rnd.randrange(1 + start // 20), start * 2])
            funded = cost <= left
            left -= cost if funded else 0
            rows.append((f"p{p}", 1 + chunk // 25, chunk % 25, cost, start))
            want[rows[-1][:3]] = (cost, funded, left)
    batches = spark.createDataFrame(rows, "producer string, order_no int, chunk int, cost bigint, balance bigint")
    got = {(r.producer, r.order_no, r.chunk): (r.cost, r.funded, r.balance_after) for r in fund_by_halves(batches).collect()}
    assert got == want
    assert fund_by_halves(batches.limit(0)).count() == 0

"""Plan checks: the ledger stays JVM-side, pushes filters to the scan and never pairs rows blindly."""

from __future__ import annotations

import pytest

from stakeledger import queries as Q
from stakeledger.operators.billing import order_items
from stakeledger.operators.reports import pending_summary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["voter_roll", "balances_asof", "allocate", "antibot_attribution", "due_bill", "mark_submitted"])
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_bill_is_summed_without_moving_its_rows(spark, sf001):
    plan = _plan(Q.bill_items(spark, sf001)).splitlines()
    sums = [i for i, line in enumerate(plan) if "sum(allotment" in line]
    rows = next(i for i, line in enumerate(plan) if "- Union" in line)
    assert len(sums) == 2 and max(sums) < rows
    assert not any("Exchange" in line for line in plan[:rows]), "ledger rows are shuffled on their way into the bill"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(Q.fees_paid(spark, sf001))
    assert "ReadSchema: struct<block_height:bigint,sender_id:string,fee:bigint>" in plan
    assert "PushedFilters" in plan


def test_balance_plan_reads_the_transactions_table_few_times(spark, sf001):
    from stakeledger.ledger import Ledger
    from stakeledger.sources.tables import load_chain

    plan = _plan(Ledger(load_chain(spark, sf001), checkpoint=False).weights)
    # Fees and transfers share one pass and locks with claims another; the rest decode votes.
    assert plan.count("chain_txs.parquet") <= 6


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small, as with tables whose size it does not know before it runs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pending_summary_does_not_move_ledger_rows(spark, no_small_tables):
    money = ("reward", "funds", "fees", "burned_fees")
    forged = spark.createDataFrame([("p", h, 1, *(h,) * 4) for h in (1, 2, 3)], "producer string, height bigint, round bigint, " + ", ".join(f"{m} bigint" for m in money))
    rows = spark.createDataFrame([(h, t, 10 * h + t) for h in (1, 2, 3) for t in (0, 1, 1)], "height bigint, payee_type int, allotment bigint")
    paid = spark.createDataFrame([("p", 1)], "producer string, height bigint")
    starts = spark.createDataFrame([("p", 1)], "producer string, start_height bigint")
    got = pending_summary(forged, rows, paid, starts)
    assert "BroadcastHashJoin [height" in _plan(got)
    assert [(r.blocks, r.reserve_total, r.voter_total, r.donee_total) for r in got.collect()] == [(2, 50, 104, 0)]


def test_items_meet_their_orders_where_they_are(spark, no_small_tables):
    period = "y string, m string, d string, q int"
    items = spark.createDataFrame([("p", "22", "01", "02", 1, 1, "a", 5), ("p", "22", "01", "02", 2, 1, "a", 7)], f"producer string, {period}, payee_type int, address string, amount bigint")
    orders = spark.createDataFrame([("p", "22", "01", "02", 1, 1), ("p", "22", "01", "02", 2, 2)], f"producer string, {period}, order_no int")
    merged = spark.createDataFrame([("m", "a", 1, 9)], "producer string, address string, payee_type int, amount bigint")
    got = order_items(items, orders, merged)
    assert "SortMergeJoin" not in _plan(got)
    assert sorted((r.producer, r.order_no, r.amount) for r in got.collect()) == [("m", 1, 9), ("p", 1, 5), ("p", 2, 7)]

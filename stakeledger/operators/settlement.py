"""Payment state: which allocation rows a payout paid, and whether it settled.

The outside payer reports each submitted payout leg.  A leg with a period pays
the rows of that pay period; a leg without one (merged payouts) pays every
earlier row of the address.  Marks are derived from the submissions on every
run, keyed by the allocation key, so they survive ledger purges and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.chain_time import unix_time, utc_day
from stakeledger.operators.periods import period_window
from stakeledger.plans.sharing import plan_at_time

KEY = ["height", "address", "payee_type", "payee_ord"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """Submission legs with repeated rows counted once, their unix time, and the first whole second not before them."""
    subs = submissions.dropDuplicates().withColumn("submitted_unix", F.unix_seconds("submitted_at"))
    return subs.withColumn("next_second", F.col("submitted_unix") + (F.unix_micros("submitted_at") > F.col("submitted_unix") * 1_000_000).cast("bigint"))


def paid_periods(subs: DataFrame, lists: DataFrame) -> DataFrame:
    """Submission legs that name a pay period, with its start ``ws`` and end ``we``, once for each UTC ``day`` it touches.

    ``subs`` comes from ``distinct_submissions``.  The period's length is that of
    the plan in force at submission time; a period that this plan does not have
    is left out.
    """
    periodic = plan_at_time(subs.filter(F.col("period").isNotNull()), lists, "submitted_unix")
    start, end = period_window(F.col("period"), F.col("payperiod"), F.col("payoffset"))
    return (
        periodic.select("transaction_id", "producer", "address", "payee_type", "submitted_at", "next_second", start.alias("ws"), end.alias("we"))
        .filter(F.col("ws").isNotNull())
        .withColumn("day", F.explode(F.array_distinct(F.array(utc_day(F.col("ws")), utc_day(F.col("we") - 1)))))
    )


def _in_paid_period():
    return (F.col("unix_time") >= F.col("ws")) & (F.col("unix_time") < F.col("we")) & (F.col("unix_time") < F.col("next_second"))


def paid_blocks(blocks: DataFrame, subs: DataFrame, lists: DataFrame, payee_type: int) -> DataFrame:
    """The pairs of ``height`` and ``address`` that legs with a period can have paid, for payees of one type."""
    legs = paid_periods(subs.filter(F.col("payee_type") == payee_type), lists)
    days = blocks.select("height", "producer", "unix_time", utc_day(F.col("unix_time")).alias("day"))
    return days.join(legs, ["producer", "day"]).filter(_in_paid_period()).select("height", "address").distinct()


def mark_submitted(allocations: DataFrame, submissions: DataFrame, lists: DataFrame) -> DataFrame:
    """The payout transaction that paid each allocation row, if any.

    A submission with a period matches rows of the same producer, address and
    payee type whose pay period under the plan in force at submission time is
    that period; one without a period matches every row of the producer and
    address.  Only rows of blocks before the submission match.  The earliest
    submission wins, ties going to the smaller transaction id.

    Period matches are an equi-join on the UTC day (a period spans at most two
    days) with the window test as a residual.  Merged matches are an as-of
    lookup, "the first submission after the block", done as one running
    minimum over a time-ordered union instead of a join that pairs every row
    with every submission of the address.
    """
    subs = distinct_submissions(submissions)
    rows = allocations.select(*KEY, "producer", "unix_time")

    by_period = (
        rows.withColumn("day", utc_day(F.col("unix_time")))
        .join(paid_periods(subs, lists), ["producer", "address", "payee_type", "day"])
        .filter(_in_paid_period())
        .select(*KEY, "submitted_at", "transaction_id")
    )

    merged = subs.filter(F.col("period").isNull()).select(
        "producer", "address", F.col("next_second").alias("t"), F.struct("submitted_at", "transaction_id").alias("sub")
    )
    points = rows.select(
        "producer",
        "address",
        F.col("unix_time").alias("t"),
        F.lit(None).cast(merged.schema["sub"].dataType).alias("sub"),
        "height",
        "payee_type",
        "payee_ord",
    ).unionByName(merged, allowMissingColumns=True)
    # Newest first; at equal times rows come before submissions, so a row only
    # sees submissions strictly after its block.
    w = (
        Window.partitionBy("producer", "address")
        .orderBy(F.col("t").desc(), F.col("sub").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    by_address = (
        points.withColumn("first_after", F.min("sub").over(w))
        .filter(F.col("sub").isNull() & F.col("first_after").isNotNull())
        .select(*KEY, F.col("first_after.submitted_at").alias("submitted_at"), F.col("first_after.transaction_id").alias("transaction_id"))
    )

    return (
        by_period.unionByName(by_address)
        .groupBy(*KEY)
        .agg(F.min(F.struct("submitted_at", "transaction_id")).alias("s"))
        .select(*KEY, F.col("s.transaction_id").alias("transaction_id"), F.col("s.submitted_at").alias("submitted_at"))
    )


def settle_payments(marks: DataFrame, txs: DataFrame, blocks: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Marked rows whose payout is on chain, stamped with the unix time of the block that holds it."""
    ids = marks.select("transaction_id").distinct()
    found = (
        txs.select(F.col("id").alias("transaction_id"), F.col("block_height").alias("tx_height"))
        .join(ids, "transaction_id", "left_semi")
        .join(blocks.select(F.col("height").alias("tx_height"), unix_time("timestamp", params).alias("settled")), "tx_height")
        .select("transaction_id", "settled")
    )
    return marks.join(found, "transaction_id").select(*KEY, "transaction_id", "settled")


def reverted_transactions(events: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Transaction ids whose latest event (by node sequence) is a revert; duplicate deliveries count once."""
    tx_events = events.filter(F.col("transaction_id").isNotNull())
    if ids is not None:
        tx_events = tx_events.join(ids, "transaction_id", "left_semi")
    return (
        tx_events.groupBy("transaction_id")
        .agg(F.max_by("kind", "seq").alias("last_kind"))
        .filter(F.col("last_kind") == "transaction.reverted")
        .select("transaction_id")
    )


def unsettle_reverted(marks: DataFrame, events: DataFrame) -> DataFrame:
    """Marked rows whose payout was last seen reverted: returned to the bill with id and time cleared."""
    reverted = reverted_transactions(events, marks.select("transaction_id").distinct())
    return marks.join(reverted, "transaction_id").select(
        *KEY,
        F.col("transaction_id").alias("old_transaction_id"),
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("bigint").alias("settled"),
    )


def unsettled_payments(marks: DataFrame, settled: DataFrame, allocations: DataFrame) -> DataFrame:
    """Submitted payout ids that have not settled, with their producer and how many rows they mark."""
    return (
        marks.join(settled.select("transaction_id").distinct(), "transaction_id", "left_anti")
        .join(allocations.select(*KEY, "producer"), KEY)
        .groupBy("transaction_id")
        .agg(F.min("producer").alias("producer"), F.count("*").alias("rows"))
    )


def reconcile_payments(submissions: DataFrame, marks: DataFrame, txs: DataFrame) -> DataFrame:
    """Every submitted payout as ``settled`` (on chain, marks rows), ``missing`` or ``orphaned``."""
    subs = distinct_submissions(submissions)
    per_tx = subs.groupBy("transaction_id").agg(F.min("producer").alias("producer"), F.sum("amount").alias("amount"))
    on_chain = txs.select(F.col("id").alias("transaction_id")).join(per_tx.select("transaction_id"), "transaction_id", "left_semi").withColumn("on_chain", F.lit(True))
    marked = marks.groupBy("transaction_id").agg(F.count("*").alias("marked_rows"))
    return (
        per_tx.join(on_chain, "transaction_id", "left")
        .join(marked, "transaction_id", "left")
        .select(
            "transaction_id",
            "producer",
            F.coalesce("on_chain", F.lit(False)).alias("on_chain"),
            F.when(~F.coalesce("on_chain", F.lit(False)), "missing")
            .when(F.coalesce("marked_rows", F.lit(0)) > 0, "settled")
            .otherwise("orphaned")
            .alias("status"),
            "amount",
            F.coalesce("marked_rows", F.lit(0)).alias("marked_rows"),
        )
    )


def settlement_reconciliation(adjusted: DataFrame, marks: DataFrame, settled: DataFrame, reverted: DataFrame) -> DataFrame:
    """Ledger rows with their payout id and settlement time; both cleared when the payout was reverted."""
    gone = reverted.select(*KEY, F.lit(True).alias("was_reverted"))
    return (
        adjusted.join(marks.select(*KEY, F.col("transaction_id").alias("mark_id")), KEY, "left")
        .join(settled.select(*KEY, F.col("settled").alias("settled_at")), KEY, "left")
        .join(gone, KEY, "left")
        .withColumn("transaction_id", F.when(F.col("was_reverted").isNull(), F.col("mark_id")))
        .withColumn("settled", F.when(F.col("was_reverted").isNull(), F.col("settled_at")))
        .drop("mark_id", "settled_at", "was_reverted")
    )


def missing_payments(submissions: DataFrame, txs: DataFrame) -> DataFrame:
    """Submitted payout ids that never reached the chain."""
    ids = distinct_submissions(submissions).groupBy("transaction_id").agg(F.min("producer").alias("producer"))
    return ids.join(txs.select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti")

"""Comparison of the extracted chain tables with the node's own event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.streaming.events import BLOCK_APPLIED, TX_APPLIED, latest_block_events, latest_tx_events


def chain_extract_audit(blocks: DataFrame, txs: DataFrame, events: DataFrame) -> DataFrame:
    """Per height, whether the chain tables hold the block and transactions that the node reports as live.

    ``status`` is ``missing`` (no such block in the tables), ``replaced`` (the
    node has left that block), ``incomplete`` (a transaction, a count or a fee
    does not fit) or ``ok``.  Money should only be computed from heights that
    are ok.  Repeated and late events change nothing.
    """
    live = latest_block_events(events).filter(F.col("kind") == BLOCK_APPLIED).select("height", "block_id")
    applied = latest_tx_events(events).filter(F.col("kind") == TX_APPLIED).select("block_id", F.col("transaction_id").alias("id"))
    fed = applied.join(live, "block_id").select("height", "id", F.lit(True).alias("fed"))
    held = txs.select(F.col("block_height").alias("height"), "id", "fee", F.lit(True).alias("held"))
    counts = (
        held.join(fed, ["height", "id"], "full")
        .groupBy("height")
        .agg(
            F.count_if(F.col("held").isNull()).alias("missing_txs"),
            F.count_if(F.col("fed").isNull()).alias("surplus_txs"),
            F.count("held").alias("txs"),
            F.coalesce(F.sum("fee"), F.lit(0)).alias("fees"),
        )
    )
    known = live.select("block_id", F.lit(True).alias("is_live")).distinct()
    stored = blocks.select("height", "block_id", "number_of_transactions", "total_fee").join(known, "block_id", "left")
    zero = F.lit(0).cast("bigint")
    numbers = ["missing_txs", "surplus_txs", "count_gap", "fee_gap"]
    status = (
        F.when(F.col("block_id").isNull(), "missing")
        .when(F.col("is_live").isNull(), "replaced")
        .when(F.greatest(*(F.abs(n) for n in numbers)) > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        stored.join(counts, "height", "full")
        .join(live.select("height").distinct(), "height", "full")
        .withColumns(
            {
                "missing_txs": F.coalesce("missing_txs", zero),
                "surplus_txs": F.coalesce("surplus_txs", zero),
                "count_gap": (F.col("number_of_transactions") - F.coalesce("txs", zero)).cast("bigint"),
                "fee_gap": (F.col("total_fee") - F.coalesce("fees", zero)).cast("bigint"),
            }
        )
        .select("height", "block_id", *numbers, status.alias("status"))
    )

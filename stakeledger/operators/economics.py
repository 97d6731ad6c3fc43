"""Per-block economics and chain tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.chain_time import round_of, unix_time


def block_economics(blocks: DataFrame, producers: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Round, protocol funds, earned fees and the net reward to share, per block.

    ``funds`` is the sum of the block's protocol donations; a missing burned fee
    counts as 0.  ``net = reward - funds``, plus the earned fees for producers
    that share them.
    """
    sharing = (
        producers.filter(F.col("share_earned_fees")).select("producer", F.lit(True).alias("shares_fees"))
    )
    funds = F.aggregate(F.coalesce(F.map_values("donations"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    burned = F.coalesce("burned_fee", F.lit(0).cast("bigint"))
    return (
        blocks.join(sharing, "producer", "left")
        .select(
            "height",
            round_of("height", params).alias("round"),
            "producer",
            unix_time("timestamp", params).alias("unix_time"),
            "timestamp",
            "reward",
            funds.alias("funds"),
            "total_fee",
            burned.alias("burned"),
            (F.col("total_fee") - burned).alias("earned_fees"),
            (
                F.col("reward")
                - funds
                + F.when(F.col("shares_fees"), F.col("total_fee") - burned).otherwise(F.lit(0))
            ).alias("net"),
        )
    )


def last_forged_block(blocks: DataFrame) -> DataFrame:
    """Each producer's highest block, its block count, and the chain tip on every row."""
    per = blocks.groupBy("producer").agg(
        F.max("height").alias("last_height"),
        F.max_by(F.struct("timestamp", "block_id"), "height").alias("last"),
        F.count("*").alias("blocks"),
    )
    # One row per producer: the chain tip is a window over that small table.
    tip = F.max("last_height").over(Window.partitionBy())
    return per.select(
        "producer",
        "last_height",
        F.col("last.timestamp").alias("last_timestamp"),
        F.col("last.block_id").alias("last_block_id"),
        "blocks",
        tip.alias("tip_height"),
    )

"""Exact reward allocation: vote weights, block totals and the three payee types.

All money is split with truncating integer arithmetic on exact values; a
remainder is paid to nobody.  The voter pool is divided pro rata to valid
votes, truncating twice: once for the pool, once for each voter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.money import mul_div, portion

RESERVE, VOTER, DONEE = 0, 1, 2

ALLOCATION_COLUMNS = [
    "height",
    "address",
    "payee_type",
    "payee_ord",
    "producer",
    "balance",
    "org_balance",
    "vote_percent",
    "org_vote_percent",
    "valid_vote",
    "share_ratio",
    "allotment",
]


def valid_vote(vote: Column, address: Column, mincap: Column, maxcap: Column, blacklist: Column) -> Column:
    """Vote after caps: 0 below the minimum or when blacklisted, the maximum when above it."""
    return (
        F.when((vote < F.coalesce(mincap, F.lit(0))) | F.coalesce(F.array_contains(blacklist, address), F.lit(False)), F.lit(0).cast("bigint"))
        .when(maxcap.isNotNull() & (maxcap != 0) & (vote > maxcap), maxcap)
        .otherwise(vote)
    )


def vote_weights(votes: DataFrame) -> DataFrame:
    """Valid vote of every roll entry under the caps of its block's plan in force, which ``votes`` holds.

    Blocks without a plan (producers left out of the ledger) use no caps.
    """
    return votes.withColumn(
        "valid_vote", valid_vote(F.col("vote"), F.col("address"), F.col("mincap"), F.col("maxcap"), F.col("blacklist"))
    )


def ledger_blocks(economics: DataFrame, starts: DataFrame, block_plans: DataFrame) -> DataFrame:
    """Blocks that enter the ledger, with economics and plan in force.

    A valid producer's blocks enter from the start height of its first
    allocating plan step.  ``pool`` is the voters' part of the net reward.
    """
    return (
        economics.join(starts.select("producer", "start_height"), "producer")
        .filter(F.col("height") >= F.col("start_height"))
        .join(block_plans.drop("producer"), "height")
        .withColumn("pool", F.coalesce(portion("net", "share"), F.lit(0).cast("bigint")))
    )


def block_totals(blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """Per ledger block: total votes, total valid votes and voter count (zeros without voters)."""
    sums = weights.groupBy("height").agg(
        F.sum("vote").alias("votes"),
        F.sum("valid_vote").alias("valid_votes"),
        F.count("*").alias("voter_count"),
    )
    zero = F.lit(0).cast("bigint")
    return blocks.join(sums, "height", "left").select(
        "height",
        "round",
        "producer",
        "timestamp",
        "reward",
        "funds",
        F.col("total_fee").alias("fees"),
        F.col("burned").alias("burned_fees"),
        F.coalesce("votes", zero).cast("bigint").alias("votes"),
        F.coalesce("valid_votes", zero).cast("bigint").alias("valid_votes"),
        F.coalesce("valid_votes", zero).cast("bigint").alias("org_valid_votes"),
        F.coalesce("voter_count", zero).alias("voter_count"),
    )


def _list_allocations(blocks: DataFrame, list_col: str, payee_type: int, producers: DataFrame | None) -> DataFrame:
    rows = blocks.select(
        "height", "round", "unix_time", "producer", "net", "earned_fees", F.posexplode(list_col).alias("payee_ord", "payee")
    )
    allotment = F.coalesce(portion("net", F.col("payee.share")), F.lit(0).cast("bigint"))
    if producers is not None:
        fee_takers = (
            producers.filter(F.col("reserve_gets_fees") & ~F.coalesce("share_earned_fees", F.lit(False))).select(
                "producer", F.lit(True).alias("gets_fees")
            )
        )
        rows = rows.join(fee_takers, "producer", "left")
        allotment = allotment + F.when(
            F.coalesce("gets_fees", F.lit(False)) & (F.col("payee_ord") == 0), F.col("earned_fees")
        ).otherwise(F.lit(0))
    return rows.select(
        "height",
        "round",
        "unix_time",
        "producer",
        F.col("payee_ord").cast("int").alias("payee_ord"),
        F.col("payee.address").alias("address"),
        F.col("payee.share").alias("share_ratio"),
        allotment.cast("bigint").alias("allotment"),
        F.lit(payee_type).alias("payee_type"),
    )


def reserve_allocations(blocks: DataFrame, producers: DataFrame) -> DataFrame:
    """Each reserve's part of every ledger block's net reward.

    The first reserve also takes the earned fees when the producer gives fees to
    its reserve and does not share them with voters.
    """
    return _list_allocations(blocks, "reserves", RESERVE, producers)


def donee_allocations(blocks: DataFrame) -> DataFrame:
    """Each donee's part of every ledger block's net reward."""
    return _list_allocations(blocks, "donations", DONEE, None)


def part_of_pool(valid_votes: str) -> Column:
    """A voter's pro-rata part of the block's pool: ``pool * valid_vote div valid_votes``, 0 when no valid vote was cast."""
    return F.when(F.col(valid_votes) > 0, mul_div("pool", "valid_vote", valid_votes)).otherwise(F.lit(0)).cast("bigint")


def pools(blocks: DataFrame, caps: DataFrame, totals: DataFrame) -> DataFrame:
    """Per ledger block, all that its voters' allotments depend on: the pool, the caps and the total of valid votes."""
    return (
        caps.join(blocks.select("height", "round", "unix_time", "pool", F.col("share").alias("share_ratio")), "height")
        .join(totals.select("height", "valid_votes"), "height")
    )


def voter_allocations(weights: DataFrame) -> DataFrame:
    """Each voter's pro-rata part of the block's voter pool; ``weights`` holds the columns of ``pools`` too.

    Zero-allotment rows are kept.
    """
    return weights.select(
        "height",
        "from_height",
        "round",
        "unix_time",
        "producer",
        "address",
        "balance",
        F.col("percent").alias("vote_percent"),
        "vote",
        "valid_vote",
        "share_ratio",
        "pool",
        "valid_votes",
        "mincap",
        "maxcap",
        "blacklist",
        part_of_pool("valid_votes").alias("allotment"),
    )


def allocate(reserves: DataFrame, voters: DataFrame, donees: DataFrame) -> DataFrame:
    """The booked ledger: reserves (type 0), voters (type 1) and donees (type 2), unpaid."""
    zero = F.lit(0).cast("bigint")
    zero_pct = F.lit(0).cast("decimal(5,2)")
    lists = reserves.unionByName(donees).select(
        "height",
        "address",
        "payee_type",
        "payee_ord",
        "producer",
        zero.alias("balance"),
        zero.alias("org_balance"),
        zero_pct.alias("vote_percent"),
        zero_pct.alias("org_vote_percent"),
        zero.alias("valid_vote"),
        "share_ratio",
        "allotment",
        "round",
        "unix_time",
    )
    vote_rows = voters.select(
        "height",
        "address",
        F.lit(VOTER).alias("payee_type"),
        F.lit(0).alias("payee_ord"),
        "producer",
        "balance",
        F.col("balance").alias("org_balance"),
        "vote_percent",
        F.col("vote_percent").alias("org_vote_percent"),
        "valid_vote",
        "share_ratio",
        "allotment",
        "round",
        "unix_time",
    )
    return lists.unionByName(vote_rows).select(
        *ALLOCATION_COLUMNS,
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("bigint").alias("settled"),
        "round",
        "unix_time",
    )

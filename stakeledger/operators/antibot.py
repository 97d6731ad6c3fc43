"""Anti-bot clawback: voters who move funds or cut their vote right after a block lose weight in it.

A voter's outgoing transfer or vote at height ``e`` is charged to a producer's
latest ledger block ``b < e`` when ``round(e) - round(b) <= 1`` and the voter
is on that block's roll.  Transfers lower the block's balance (floored at 0);
votes can only lower the percent.  Both only ever lower a value and do not
interact, so the event-by-event revisions collapse to one ``sum`` and one
``min`` per (block, voter); no ordered fold is needed.

The attribution is an interval join.  Every ledger block ``b`` covers the
heights ``(b, next ledger block of its producer]``, and an event can only hit a
block of its own or the previous round, so events are duplicated into those
two rounds and equi-joined to roll entries on ``(address, round)``.  Even the
busiest sending wallet then spreads over one join key per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.chain_time import round_of
from stakeledger.functions.money import portion
from stakeledger.operators.allocation import VOTER, part_of_pool, valid_vote
from stakeledger.sources.transactions import LEGS_SCHEMA, is_type


def outgoing_events(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Transfers and votes sent by an address, with what each transfer takes out of its balance.

    ``spent`` is the sum of the transfer's legs (or its top-level amount) plus
    its fee; it is computed inside the scan from the asset JSON.
    """
    multi = is_type(params.transfer)
    legacy = is_type(params.legacy_transfer)
    vote = is_type(params.vote) | is_type(params.legacy_vote)
    leg_sum = F.aggregate(
        F.coalesce(F.from_json("asset", LEGS_SCHEMA).transfers, F.array().cast("array<struct<recipientId:string,amount:string>>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x.amount.try_cast("bigint"), F.lit(0).cast("bigint")),
    )
    spent = (
        F.when(multi, leg_sum).when(legacy, F.coalesce("amount", F.lit(0).cast("bigint"))).otherwise(F.lit(0))
        + F.coalesce("fee", F.lit(0))
    )
    kind = F.when(vote, "vote").when(multi, "transfer").otherwise("legacy")
    return txs.filter(multi | legacy | vote).select(
        F.col("id").alias("transaction_id"),
        F.col("sender_id").alias("address"),
        F.col("block_height").alias("event_height"),
        kind.alias("kind"),
        F.when(~vote, spent).cast("bigint").alias("spent"),
    )


def _covered(ledger_blocks: DataFrame, producers: DataFrame) -> DataFrame:
    """Ledger blocks of producers with anti-bot on, each with its producer's next one."""
    guarded = producers.filter(F.coalesce("antibot", F.lit(True))).select("producer")
    return (
        ledger_blocks.select("height", "producer")
        .join(guarded, "producer", "left_semi")
        .withColumn("next_height", F.lead("height").over(Window.partitionBy("producer").orderBy("height")))
    )


def _by_round(events: DataFrame, params: ChainParams) -> DataFrame:
    """Events in their own and in the previous round, whose blocks they can be charged to."""
    at = round_of("event_height", params)
    return events.withColumn("round", F.explode(F.array(at, at - 1)))


def _charged() -> Column:
    return (F.col("height") < F.col("event_height")) & (F.col("next_height").isNull() | (F.col("event_height") <= F.col("next_height")))


def chargeable(
    ledger_blocks: DataFrame, votes: DataFrame, events: DataFrame, producers: DataFrame, params: ChainParams = DEFAULT_PARAMS
) -> DataFrame:
    """The pairs of ``height`` and ``address`` that an event can be charged to, if the address is on that block's roll.

    ``votes`` tells which producers an address ever voted for.
    """
    blocks = _covered(ledger_blocks, producers).withColumn("round", round_of("height", params))
    moves = _by_round(events, params).select("address", "event_height", "round")
    backers = votes.select("address", "producer").distinct()
    return moves.join(backers, "address").join(blocks, ["producer", "round"]).filter(_charged()).select("height", "address").distinct()


def antibot_attribution(
    ledger_blocks: DataFrame,
    roll: DataFrame,
    events: DataFrame,
    producers: DataFrame,
    params: ChainParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Each voter's transfer or vote charged to the producer's latest earlier ledger block.

    Only producers with anti-bot on (the default) take part; whitelisted
    addresses and the producer's own address are exempt.
    """
    exempt = (
        producers.select("producer", F.explode(F.array_union(F.coalesce("whitelist", F.array().cast("array<string>")), F.array("address"))).alias("address"))
        .distinct()
    )
    on_roll = (
        roll.select("height", "address")
        .join(_covered(ledger_blocks, producers), "height")
        .join(exempt, ["producer", "address"], "left_anti")
        .withColumn("round", round_of("height", params))
    )
    return (
        on_roll.join(_by_round(events, params), ["address", "round"])
        .filter(_charged())
        .select("height", "address", "transaction_id", "event_height", "kind", "producer", "spent")
    )


def clawback_transfers(attribution: DataFrame, balances: DataFrame) -> DataFrame:
    """Lowered balance per (block, voter) after transfers: ``greatest(0, org_balance - spent)``."""
    spent = (
        attribution.filter(F.col("kind") != "vote")
        .groupBy("height", "address")
        .agg(F.sum("spent").alias("spent"))
    )
    return spent.join(balances.select("height", "address", F.col("balance").alias("org_balance")), ["height", "address"]).select(
        "height",
        "address",
        "org_balance",
        F.col("spent").cast("bigint").alias("spent"),
        F.greatest(F.lit(0).cast("bigint"), F.col("org_balance") - F.col("spent")).alias("balance"),
    )


def clawback_votes(attribution: DataFrame, casts: DataFrame, balances: DataFrame) -> DataFrame:
    """Lowered percent per (block, voter) after votes: the least of the original and every new percent.

    A vote that does not name the block's producer, or an unvote, counts as 0.
    """
    named = casts.select(F.col("id").alias("transaction_id"), F.col("candidate").alias("producer"), F.col("percent").alias("new_percent"))
    votes = (
        attribution.filter(F.col("kind") == "vote")
        .join(named, ["transaction_id", "producer"], "left")
        .groupBy("height", "address")
        .agg(F.min(F.coalesce("new_percent", F.lit(0).cast("decimal(5,2)"))).alias("new_percent"))
    )
    return votes.join(
        balances.select("height", "address", F.col("percent").alias("org_vote_percent")), ["height", "address"]
    ).select(
        "height",
        "address",
        "org_vote_percent",
        F.least("org_vote_percent", "new_percent").alias("vote_percent"),
    )


def lowered_votes(voters: DataFrame, transfers: DataFrame, votes: DataFrame) -> DataFrame:
    """Voter allocations with the lowered balance and percent where a clawback gives one, and the valid vote they make."""
    return (
        voters.join(transfers.select("height", "address", F.col("balance").alias("cb_balance")), ["height", "address"], "left")
        .join(votes.select("height", "address", F.col("vote_percent").alias("cb_percent")), ["height", "address"], "left")
        .select(
            "height",
            "address",
            "producer",
            "from_height",
            "pool",
            "mincap",
            "maxcap",
            "blacklist",
            F.col("balance").alias("org_balance"),
            F.col("vote_percent").alias("org_vote_percent"),
            F.col("valid_vote").alias("booked_valid_vote"),
            F.coalesce("cb_balance", "balance").alias("balance"),
            F.coalesce("cb_percent", "vote_percent").alias("vote_percent"),
            (F.col("cb_balance").isNotNull() | F.col("cb_percent").isNotNull()).alias("clawed"),
        )
        .withColumn("vote", portion("balance", "vote_percent"))
        .withColumn("valid_vote", valid_vote(F.col("vote"), F.col("address"), F.col("mincap"), F.col("maxcap"), F.col("blacklist")))
    )


def revised_totals(totals: DataFrame, lowered: DataFrame) -> DataFrame:
    """Total of valid votes of every block with a clawback: the booked total and what its lowered voters lost."""
    change = lowered.filter("clawed").groupBy("height").agg(F.sum(F.col("valid_vote") - F.col("booked_valid_vote")).alias("change"))
    return totals.join(change, "height").select("height", (F.col("valid_votes") + F.col("change")).cast("bigint").alias("revised_votes"))


def redistribute(lowered: DataFrame, totals: DataFrame) -> DataFrame:
    """Voter allocations of blocks with a clawback, recomputed with the lowered values.

    The block's pool is divided over the new total of valid votes (see
    ``revised_totals``).  Reserves and donees are not touched.
    """
    return lowered.join(totals, "height").select(
        "height",
        "address",
        "balance",
        "org_balance",
        "vote_percent",
        "org_vote_percent",
        "valid_vote",
        part_of_pool("revised_votes").alias("allotment"),
    )


def with_revised_allotment(voters: DataFrame) -> DataFrame:
    """Voters without a clawback: their booked allotment, and the one from ``revised_votes`` where their block has these."""
    booked = part_of_pool("valid_votes")
    return voters.withColumns({
        "booked_allotment": booked,
        "allotment": F.when(F.col("revised_votes").isNotNull(), part_of_pool("revised_votes")).otherwise(booked),
    })


def unlowered(voters: DataFrame) -> DataFrame:
    """Voters without a clawback as rows of ``redistribute``."""
    return voters.select(
        "height",
        "address",
        "balance",
        F.col("balance").alias("org_balance"),
        F.col("percent").alias("vote_percent"),
        F.col("percent").alias("org_vote_percent"),
        "valid_vote",
        "allotment",
    )


def as_ledger_rows(voters: DataFrame) -> DataFrame:
    """Voters without a clawback and a payout as rows of ``apply_adjustments``."""
    return voters.select(
        "height",
        "address",
        F.lit(VOTER).alias("payee_type"),
        F.lit(0).alias("payee_ord"),
        "producer",
        "balance",
        F.col("balance").alias("org_balance"),
        F.col("percent").alias("vote_percent"),
        F.col("percent").alias("org_vote_percent"),
        "valid_vote",
        "share_ratio",
        "allotment",
        F.col("valid_vote").alias("booked_valid_vote"),
        "booked_allotment",
        "round",
        "unix_time",
    )


def apply_adjustments(allocations: DataFrame, revised: DataFrame, marks: DataFrame) -> DataFrame:
    """The ledger after clawback.

    Unpaid voter rows of revised blocks take the recomputed balance, percent,
    valid vote and allotment; rows already submitted for payment keep their
    booked values.  ``org_*`` columns always keep the booked values, and
    ``booked_valid_vote`` and ``booked_allotment`` those from before any revision.
    """
    key = ["height", "address", "payee_type", "payee_ord"]
    new = revised.select(
        "height",
        "address",
        F.lit(VOTER).alias("payee_type"),
        F.lit(0).alias("payee_ord"),
        F.col("balance").alias("new_balance"),
        F.col("vote_percent").alias("new_percent"),
        F.col("valid_vote").alias("new_valid"),
        F.col("allotment").alias("new_allotment"),
    )
    paid = marks.select(*key, F.lit(True).alias("frozen"))
    take = F.col("new_allotment").isNotNull() & F.col("frozen").isNull()
    return (
        allocations.join(new, key, "left")
        .join(paid, key, "left")
        .select(
            *key,
            "producer",
            F.when(take, F.col("new_balance")).otherwise(F.col("balance")).alias("balance"),
            "org_balance",
            F.when(take, F.col("new_percent")).otherwise(F.col("vote_percent")).alias("vote_percent"),
            "org_vote_percent",
            F.when(take, F.col("new_valid")).otherwise(F.col("valid_vote")).alias("valid_vote"),
            "share_ratio",
            F.when(take, F.col("new_allotment")).otherwise(F.col("allotment")).alias("allotment"),
            F.col("valid_vote").alias("booked_valid_vote"),
            F.col("allotment").alias("booked_allotment"),
            "round",
            "unix_time",
        )
    )

"""Human-readable views and the ledger reports.

Views give money in coins as exact DECIMAL(19,8) and times as UTC text.
Time ranges are ``[start, end)`` on block unix time.  "Latest" lookups are
arg-max aggregates (``max_by``) rather than sorts, so they stay one partial
aggregation per group at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.chain_time import round_of, unix_time, utc_text
from stakeledger.functions.money import bps, coins, round_half_up_div
from stakeledger.operators.allocation import DONEE, RESERVE, VOTER, valid_vote
from stakeledger.operators.settlement import KEY


def blocks_view(forged: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Forged ledger blocks in coins, with UTC time, earned rewards, earned fees and net reward."""
    earned_rewards = F.col("reward") - F.col("funds")
    earned_fees = F.col("fees") - F.col("burned_fees")
    return forged.select(
        "height",
        "round",
        "producer",
        utc_text(unix_time("timestamp", params)).alias("time"),
        coins("reward").alias("reward"),
        coins("funds").alias("funds"),
        coins("fees").alias("fees"),
        coins("burned_fees").alias("burned_fees"),
        coins(earned_rewards).alias("earned_rewards"),
        coins(earned_fees).alias("earned_fees"),
        coins(earned_rewards + earned_fees).alias("net_reward"),
        coins("valid_votes").alias("valid_votes"),
        "voter_count",
    )


def allocations_view(rows: DataFrame) -> DataFrame:
    """Ledger rows in coins, with the vote amount ``balance * percent / 100`` and settlement time."""
    vote_units = round_half_up_div(F.col("balance").cast("decimal(38,0)") * bps("vote_percent").cast("decimal(38,0)"), F.lit(10_000))
    return rows.select(
        *KEY,
        coins("balance").alias("balance"),
        "vote_percent",
        coins(vote_units).alias("vote"),
        coins("valid_vote").alias("valid_vote"),
        "share_ratio",
        coins("allotment").alias("allotment"),
        "transaction_id",
        F.when(F.col("settled").isNotNull(), utc_text("settled")).alias("settled_time"),
    )


def ledger_view(rows: DataFrame, forged: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Allocation rows with their block's round, producer, time and net reward."""
    blocks = blocks_view(forged, params).select("height", "round", "producer", "time", "net_reward")
    return allocations_view(rows).join(F.broadcast(blocks), "height", "left").select(
        *KEY, "round", "producer", "time", "net_reward", "allotment", "transaction_id", "settled_time"
    )


def audit_ledger(rows: DataFrame, forged: DataFrame) -> DataFrame:
    """Final allotment beside an estimate from before anti-bot reductions.

    ``org_allotment = (reward - funds) * share * org_balance * org_percent /
    10000 / org_valid_votes``, computed exactly on integers (shares and
    percents in basis points) and rounded half up; NULL without valid votes.
    """
    blocks = forged.select("height", (F.col("reward") - F.col("funds")).alias("earned"), "org_valid_votes")
    num = (
        F.col("earned").cast("decimal(38,0)")
        * bps("share_ratio").cast("decimal(38,0)")
        * F.col("org_balance").cast("decimal(38,0)")
        * bps("org_vote_percent").cast("decimal(38,0)")
    )
    den = F.col("org_valid_votes").cast("decimal(38,0)") * F.lit(100_000_000).cast("decimal(38,0)")
    return rows.join(F.broadcast(blocks), "height", "left").select(
        *KEY,
        "producer",
        "unix_time",
        "allotment",
        round_half_up_div(num, den).alias("org_allotment"),
        ((F.col("balance") < F.col("org_balance")) | (F.col("vote_percent") < F.col("org_vote_percent"))).alias("lowered"),
    )


def _latest_per_producer(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy("producer").agg(F.max(col).alias(col))


def ledger_at_round(view: DataFrame, round_: int = 0, height: int = 0, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Ledger rows of one round per producer, also given by any of its heights; 0 means each producer's latest round."""
    if height and not round_:
        round_ = (height - 1) // params.round_size + 1
    if round_:
        picked = view.filter(F.col("round") == round_)
    else:
        picked = view.join(_latest_per_producer(view, "round"), ["producer", "round"], "left_semi")
    return picked.select(*KEY, "round", "producer", "allotment")


def ledger_at_height(view: DataFrame, height: int = 0) -> DataFrame:
    """Ledger rows at one height; height 0 means each producer's latest ledger height."""
    if height:
        picked = view.filter(F.col("height") == height)
    else:
        picked = view.join(_latest_per_producer(view, "height"), ["producer", "height"], "left_semi")
    return picked.select(*KEY, "producer", "allotment")


def voters_at_height(rows: DataFrame, height: int = 0) -> DataFrame:
    """Voter rows at one height; height 0 means each producer's latest ledger height."""
    voters = rows.filter(F.col("payee_type") == VOTER)
    if height:
        picked = voters.filter(F.col("height") == height)
    else:
        picked = voters.join(_latest_per_producer(rows, "height"), ["producer", "height"], "left_semi")
    return picked.select("height", "address", "producer", "balance", "vote_percent", "valid_vote", "allotment")


def address_record(rows: DataFrame, addresses: DataFrame | None = None, height: int = 0) -> DataFrame:
    """Per (producer, address): the row at ``height``, or with height 0 the newest row of any payee type."""
    picked = rows if addresses is None else rows.join(addresses.select("address").distinct(), "address", "left_semi")
    if height:
        picked = picked.filter(F.col("height") == height)
    best = picked.groupBy("producer", "address").agg(
        F.max_by(F.struct("height", "payee_type", "payee_ord", "allotment", "balance"), F.struct("height", "payee_type", "payee_ord")).alias("r")
    )
    return best.select("producer", "address", "r.height", "r.payee_type", "r.payee_ord", "r.allotment", "r.balance")


def latest_voter_records(rows: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Newest voter row per (producer, address), for a list of addresses or for all."""
    voters = rows.filter(F.col("payee_type") == VOTER)
    if addresses is not None:
        voters = voters.join(addresses.select("address").distinct(), "address", "left_semi")
    cols = ["height", "balance", "org_balance", "vote_percent", "valid_vote", "allotment"]
    return (
        voters.groupBy("producer", "address")
        .agg(F.max_by(F.struct(*cols), "height").alias("r"))
        .select("producer", "address", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def ledger_tip(forged: DataFrame, producers: DataFrame) -> DataFrame:
    """Per tracked producer, its highest ledger block; tip 0 and NULLs for an empty ledger."""
    tips = forged.groupBy("producer").agg(
        F.max_by(F.struct("height", "round", "timestamp", "valid_votes"), "height").alias("t")
    )
    return (
        producers.select("producer")
        .join(tips, "producer", "left")
        .select(
            "producer",
            F.coalesce(F.col("t.height"), F.lit(0).cast("bigint")).alias("tip_height"),
            F.col("t.round").alias("round"),
            F.col("t.timestamp").alias("timestamp"),
            F.col("t.valid_votes").alias("valid_votes"),
        )
    )


def last_pay_attempt(rows: DataFrame) -> DataFrame:
    """Per producer, the highest ledger row that carries a payout transaction id."""
    return (
        rows.filter(F.col("transaction_id").isNotNull())
        .groupBy("producer")
        .agg(
            F.max_by(
                F.struct("height", "address", "payee_type", "transaction_id"),
                F.struct("height", "payee_type", "payee_ord", "address"),
            ).alias("r")
        )
        .select("producer", "r.height", "r.address", "r.payee_type", "r.transaction_id")
    )


def last_paid(rows: DataFrame) -> DataFrame:
    """Per producer, the latest settled payment: in its highest settled round, the latest settlement."""
    return (
        rows.filter(F.col("settled").isNotNull())
        .groupBy("producer")
        .agg(F.max(F.struct("round", "settled", "height", "transaction_id")).alias("r"))
        .select("producer", "r.round", "r.height", "r.transaction_id", "r.settled")
    )


def last_paid_detail(view: DataFrame, paid: DataFrame) -> DataFrame:
    """Every ledger row of each producer's last paid round, paid or not."""
    return view.join(F.broadcast(paid.select("producer", "round")), ["producer", "round"], "left_semi").select(
        *KEY, "producer", "round", "allotment", "transaction_id"
    )


def pending_summary(forged: DataFrame, rows: DataFrame, paid: DataFrame, starts: DataFrame) -> DataFrame:
    """Per producer, ledger blocks above the last paid height: rounds, heights and money totals.

    With no payment yet the boundary is the start of the producer's ledger, and
    that first block itself is excluded.
    """
    boundary = (
        starts.select("producer", "start_height")
        .join(paid.select("producer", F.col("height").alias("paid_height")), "producer", "full")
        .select("producer", F.coalesce("paid_height", "start_height").alias("boundary"))
    )
    blocks = forged.join(boundary, "producer").filter(F.col("height") > F.col("boundary"))
    by_type = rows.join(F.broadcast(blocks.select("height")), "height", "left_semi").groupBy("height").agg(
        *[
            F.sum(F.when(F.col("payee_type") == t, F.col("allotment")).otherwise(F.lit(0))).alias(n)
            for t, n in ((RESERVE, "reserve_total"), (VOTER, "voter_total"), (DONEE, "donee_total"))
        ]
    )
    zero = F.lit(0).cast("bigint")
    return (
        blocks.join(by_type, "height", "left")
        .groupBy("producer")
        .agg(
            F.min("round").alias("first_round"),
            F.max("round").alias("last_round"),
            F.count("round").alias("round_count"),
            F.min("height").alias("first_height"),
            F.max("height").alias("last_height"),
            F.count("*").alias("blocks"),
            F.sum("reward").alias("reward"),
            F.sum("funds").alias("funds"),
            F.sum("fees").alias("fees"),
            F.sum("burned_fees").alias("burned_fees"),
            F.coalesce(F.sum("reserve_total"), zero).cast("bigint").alias("reserve_total"),
            F.coalesce(F.sum("voter_total"), zero).cast("bigint").alias("voter_total"),
            F.coalesce(F.sum("donee_total"), zero).cast("bigint").alias("donee_total"),
        )
    )


def forging_stats(forged: DataFrame, start: int, end: int, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Per producer forging statistics over ledger blocks with unix time in ``[start, end)``."""
    if end <= start:
        raise ValueError("forging_stats needs start < end")
    t = unix_time("timestamp", params)
    return (
        forged.filter((t >= start) & (t < end))
        .groupBy("producer")
        .agg(
            F.min("round").alias("first_round"),
            F.max("round").alias("last_round"),
            F.count_distinct("round").alias("round_count"),
            F.min("height").alias("first_height"),
            F.max("height").alias("last_height"),
            F.count("*").alias("blocks"),
            F.sum("reward").alias("reward"),
            F.sum("funds").alias("funds"),
            F.sum("fees").alias("fees"),
            F.sum("burned_fees").alias("burned_fees"),
            F.sum(F.col("reward") - F.col("funds")).alias("earned_rewards"),
            F.sum(F.col("fees") - F.col("burned_fees")).alias("earned_fees"),
            round_half_up_div(F.sum("valid_votes"), F.count("*")).alias("avg_valid_votes"),
            F.avg("voter_count").cast("double").alias("avg_voter_count"),
        )
    )


def votes_at_next_block(voters: DataFrame, singles: DataFrame) -> DataFrame:
    """Voter rows with the voter's valid vote at its next row for the same producer, 0 for the newest (``next_vote``).

    ``voters`` come from spans over blocks that know their neighbours (see
    ``with_neighbours``).  Inside a span the vote stays the same, so only the
    caps of the next block matter.  Only the first and last rows of spans, and
    ``singles``, are put in order.
    """
    cols = ["producer", "address", "height", "unix_time", "vote_percent", "valid_vote"]
    goes_on = F.col("next_height").isNotNull() & (F.col("to_height").isNull() | (F.col("next_height") < F.col("to_height")))
    first = F.col("previous_height").isNull() | (F.col("previous_height") < F.col("from_height"))
    following = valid_vote(F.col("vote"), F.col("address"), F.col("next_caps.mincap"), F.col("next_caps.maxcap"), F.col("next_caps.blacklist"))
    rows = voters.withColumnRenamed("percent", "vote_percent")
    edges = rows.filter(first | ~goes_on).select(*cols, (~goes_on).alias("last")).unionByName(singles.select(*cols, F.lit(True).alias("last")))
    w = Window.partitionBy("producer", "address").orderBy("height")
    ends = edges.withColumn("next_vote", F.lead("valid_vote", 1, 0).over(w)).filter("last").drop("last")
    return rows.filter(goes_on).select(*cols, following.alias("next_vote")).unionByName(ends)


def with_neighbours(blocks: DataFrame) -> DataFrame:
    """Blocks with the heights of their producer's previous and next one, and the next one's caps."""
    w = Window.partitionBy("producer").orderBy("height")
    return blocks.withColumns({
        "previous_height": F.lag("height").over(w),
        "next_height": F.lead("height").over(w),
        "next_caps": F.lead(F.struct("mincap", "maxcap", "blacklist")).over(w),
    })


def voter_commitment(votes: DataFrame, start: int, end: int) -> DataFrame:
    """Per voter, blocks in ``[start, end)`` and how often the valid vote did not drop at the next block.

    The next row is the voter's next voter row for the same producer at any
    height, taken before the time filter; the newest row compares with 0.
    """
    if end <= start:
        raise ValueError("voter_commitment needs start < end")
    return (
        votes.filter((F.col("unix_time") >= start) & (F.col("unix_time") < end) & (F.col("vote_percent") > 0))
        .groupBy("producer", "address")
        .agg(F.count("*").alias("blocks"), F.count_if(F.col("valid_vote") <= F.col("next_vote")).alias("not_reduced"))
        .withColumn("vote_changes", F.col("blocks") - F.col("not_reduced"))
    )


def committed_voters(rows: DataFrame, commitment: DataFrame, forged: DataFrame, start: int, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Voters with no reduction in the range that already voted at the producer's first block of the range."""
    first = (
        forged.filter(unix_time("timestamp", params) >= start)
        .groupBy("producer")
        .agg(F.min("height").alias("height"))
    )
    at_first = (
        rows.filter((F.col("payee_type") == VOTER) & (F.col("valid_vote") > 0))
        .join(F.broadcast(first), ["producer", "height"], "left_semi")
        .select("producer", "address", "valid_vote")
    )
    steady = commitment.filter(F.col("vote_changes") == 0).select("producer", "address")
    return at_first.join(steady, ["producer", "address"], "left_semi")


def _allotment_measures(audit: DataFrame) -> DataFrame:
    return audit.groupBy("producer", "address").agg(
        F.count("*").alias("rows"),
        F.sum("org_allotment").cast("bigint").alias("org_allotment"),
        F.sum("allotment").cast("bigint").alias("allotment"),
    )


def antibot_report(audit: DataFrame, start: int, end: int) -> DataFrame:
    """Per address, over rows lowered by anti-bot in ``[start, end)``: count, original and final allotment."""
    if end <= start:
        raise ValueError("antibot_report needs start < end")
    return _allotment_measures(
        audit.filter(F.col("lowered") & (F.col("unix_time") >= start) & (F.col("unix_time") < end))
    )


def bot_scan(audit: DataFrame, addresses: DataFrame, start: int, end: int) -> DataFrame:
    """The anti-bot measures over all rows, of any payee type, of the listed addresses in ``[start, end)``."""
    if end <= start:
        raise ValueError("bot_scan needs start < end")
    picked = audit.filter((F.col("unix_time") >= start) & (F.col("unix_time") < end)).join(
        addresses.select("address").distinct(), "address", "left_semi"
    )
    return _allotment_measures(picked)


def missed_slot_list(missed: DataFrame, producer: str) -> DataFrame:
    """A producer's missed slots (exact, case-sensitive name)."""
    return missed.filter(F.col("producer") == producer).select("timestamp", "round", "height", "producer")


def missed_rounds(missed: DataFrame, blocks: DataFrame, height: int, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Missed slots below ``height`` in rounds where the producer forged nothing."""
    forged_rounds = blocks.select("producer", round_of("height", params).alias("round")).distinct()
    return (
        missed.filter(F.col("height") < height)
        .join(forged_rounds, ["producer", "round"], "left_anti")
        .select("timestamp", "round", "height", "producer")
    )

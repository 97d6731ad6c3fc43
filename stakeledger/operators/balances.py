"""Balance components over height ranges, and every voter's balance at every block.

Ranges are half-open on the left, ``(start, end]``.  Each component is a
grouped sum with partial (map-side) aggregation.  ``balances_asof`` replays the
whole history as signed deltas and takes a running sum per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.money import portion
from stakeledger.sources.transactions import LEGS_SCHEMA, is_type


def _in_range(col: str, start: int | None, end: int | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) > start)
    if end is not None:
        cond = cond & (F.col(col) <= end)
    return cond


def producer_income(
    economics: DataFrame, blocks: DataFrame, producers: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Per tracked producer, income ``reward - funds + fees - burned`` of the blocks it forged in range.

    Blocks are matched to producers by the generator's public key.
    """
    gen = blocks.select("height", "generator_public_key")
    keyed = producers.select("producer", "address", F.col("public_key").alias("generator_public_key"))
    return (
        economics.drop("producer")
        .filter(_in_range("height", start, end))
        .join(gen, "height")
        .join(keyed, "generator_public_key")
        .groupBy("producer", "address")
        .agg(
            F.count("*").alias("blocks"),
            F.sum(F.col("reward") - F.col("funds") + F.col("total_fee") - F.col("burned")).alias("income"),
        )
    )


def protocol_donations(blocks: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per receiving address, protocol donations paid out of block rewards in range."""
    return (
        blocks.filter(_in_range("height", start, end))
        .select("height", F.explode("donations").alias("address", "amount"))
        .groupBy("address")
        .agg(F.count("*").alias("blocks"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    )


def _value_legs(legs: DataFrame, start: int | None, end: int | None) -> DataFrame:
    return legs.filter(F.col("kind").isin("transfer", "legacy") & _in_range("block_height", start, end))


def inbound_transfers(legs: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per recipient, transfer value received in range; locks, claims and refunds excluded."""
    return (
        _value_legs(legs, start, end)
        .groupBy(F.col("recipient").alias("address"))
        .agg(F.count("*").alias("legs"), F.sum("amount").alias("amount"))
    )


def outbound_transfers(legs: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per sender, transfer value sent in range (fees not included)."""
    return (
        _value_legs(legs, start, end)
        .groupBy(F.col("sender_id").alias("address"))
        .agg(F.count("*").alias("legs"), F.sum("amount").alias("amount"))
    )


def lock_claims(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Claim transactions with the id of the lock each one releases."""
    return txs.filter(is_type(params.claim)).select(
        F.get_json_object("asset", "$.claim.lockTransactionId").alias("lock_id"),
        F.col("block_height").alias("claim_height"),
    )


def locks(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Lock transactions with their escrowed amount (a lock without an amount still counts, moving nothing)."""
    return txs.filter(is_type(params.lock)).select(
        F.col("id").alias("lock_id"), F.col("block_height").alias("lock_height"), "sender_id", "recipient_id", "amount"
    )


def _claimed_in_range(txs: DataFrame, start, end, params: ChainParams) -> DataFrame:
    claims = lock_claims(txs, params).filter(_in_range("claim_height", start, end))
    return locks(txs, params).filter(_in_range("lock_height", start, end)).join(claims, "lock_id", "left_semi")


def inbound_claimed_locks(
    txs: DataFrame, start: int | None = None, end: int | None = None, params: ChainParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per lock recipient, locks whose lock and claim both lie in range; a lock claimed twice counts once."""
    return (
        _claimed_in_range(txs, start, end, params)
        .groupBy(F.col("recipient_id").alias("address"))
        .agg(F.count("*").alias("locks"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    )


def outbound_claimed_locks(
    txs: DataFrame, start: int | None = None, end: int | None = None, params: ChainParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per lock sender, locks whose lock and claim both lie in range; open and refunded locks are never debited."""
    return (
        _claimed_in_range(txs, start, end, params)
        .groupBy(F.col("sender_id").alias("address"))
        .agg(F.count("*").alias("locks"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    )


def fees_paid(txs: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per sender, fees of every transaction sent in range, of any type."""
    return (
        txs.filter(_in_range("block_height", start, end))
        .groupBy(F.col("sender_id").alias("address"))
        .agg(F.count("*").alias("txs"), F.sum("fee").alias("fees"))
    )


def net_balance_change(
    economics: DataFrame,
    blocks: DataFrame,
    producers: DataFrame,
    txs: DataFrame,
    legs: DataFrame,
    start: int | None = None,
    end: int | None = None,
    params: ChainParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per address, income + donations + transfers in + claimed locks in - out - claimed out - fees, in range."""
    parts = [
        producer_income(economics, blocks, producers, start, end).select("address", F.col("income").alias("d")),
        protocol_donations(blocks, start, end).select("address", F.col("amount").alias("d")),
        inbound_transfers(legs, start, end).select("address", F.col("amount").alias("d")),
        inbound_claimed_locks(txs, start, end, params).select("address", F.col("amount").alias("d")),
        outbound_transfers(legs, start, end).select("address", (-F.col("amount")).alias("d")),
        outbound_claimed_locks(txs, start, end, params).select("address", (-F.col("amount")).alias("d")),
        fees_paid(txs, start, end).select("address", (-F.col("fees")).alias("d")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.sum(F.coalesce("d", F.lit(0))).cast("bigint").alias("delta"))
    )


def transfer_movements(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Fees and transfer values as ``(address, height, sequence, id, delta)`` rows, from one pass over the transactions.

    Every transaction debits its fee from its sender; every readable leg of a
    transfer (or the top-level amount of a legacy transfer) credits its
    recipient and debits the sender.  Locks move nothing here.
    """
    multi = is_type(params.transfer)
    legacy = is_type(params.legacy_transfer)
    move_type = "struct<address:string,delta:bigint>"
    parsed = F.from_json("asset", LEGS_SCHEMA).transfers
    legs = (
        F.when(multi, F.transform(parsed, lambda x: F.struct(x.recipientId.alias("address"), x.amount.try_cast("bigint").alias("delta"))))
        .when(legacy, F.array(F.struct(F.col("recipient_id").alias("address"), F.col("amount").alias("delta"))))
        .otherwise(F.array())
        .cast(f"array<{move_type}>")
    )
    # A transfer whose asset holds no legs still pays its fee, so a missing list is empty, not NULL.
    readable = F.filter(F.coalesce(legs, F.array().cast(f"array<{move_type}>")), lambda x: x.delta.isNotNull())
    moves = F.concat(
        F.array(F.struct(F.col("sender_id").alias("address"), (-F.col("fee")).alias("delta")).cast(move_type)),
        readable,
        F.transform(readable, lambda x: F.struct(F.col("sender_id").alias("address"), (-x.delta).alias("delta"))),
    )
    return txs.select(F.col("block_height").alias("height"), "sequence", "id", F.inline(moves))


def claimed_lock_movements(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Claimed locks as movements of their first claim (with its height, sequence and id), from one pass over locks and claims.

    Locks and claims are keyed by the lock id (a claim names it) and grouped
    once; open and refunded locks move nothing.
    """
    lock, claim = is_type(params.lock), is_type(params.claim)
    keyed = txs.filter(lock | claim).select(
        F.when(lock, F.col("id")).otherwise(F.get_json_object("asset", "$.claim.lockTransactionId")).alias("lock_id"),
        F.when(lock, F.struct("sender_id", "recipient_id", "amount")).alias("lock"),
        F.when(claim, F.struct(F.col("block_height").alias("height"), "sequence", "id")).alias("claim"),
    )
    claimed = (
        keyed.groupBy("lock_id")
        .agg(F.max("lock").alias("lock"), F.min("claim").alias("claim"))
        .filter(F.col("lock").isNotNull() & F.col("claim").isNotNull())
    )
    return claimed.select(
        "claim.*",
        F.inline(
            F.array(
                F.struct(F.col("lock.recipient_id").alias("address"), F.col("lock.amount").alias("delta")),
                F.struct(F.col("lock.sender_id").alias("address"), (-F.col("lock.amount")).alias("delta")),
            )
        ),
    )


def block_movements(economics: DataFrame, blocks: DataFrame, producers: DataFrame) -> DataFrame:
    """What blocks pay to their producers and as donations, as ``(address, height, delta)`` rows."""
    keyed = producers.select("address", F.col("public_key").alias("generator_public_key"))
    income = (
        economics.join(blocks.select("height", "generator_public_key"), "height")
        .join(keyed, "generator_public_key")
        .select("address", "height", (F.col("reward") - F.col("funds") + F.col("total_fee") - F.col("burned")).alias("delta"))
    )
    return income.unionByName(blocks.select("height", F.explode("donations").alias("address", "delta")))


def balance_deltas(
    economics: DataFrame,
    blocks: DataFrame,
    producers: DataFrame,
    txs: DataFrame,
    legs: DataFrame,
    params: ChainParams = DEFAULT_PARAMS,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Every balance movement of the chain as ``(address, height, delta)``, summed per address and height.

    ``addresses`` limits them to some addresses, before any sum is shuffled.

    The transactions table, the largest input, is read twice: once for fees
    and transfers, once for locks and claims.  A claimed lock moves its amount
    at the height of its first claim, from the lock's sender to its recipient;
    open and refunded locks move nothing.  Summing per (address, height) first
    bounds the rows of even the busiest wallet by the number of blocks.
    """
    union = block_movements(economics, blocks, producers)
    for p in (transfer_movements(txs, params), claimed_lock_movements(txs, params)):
        union = union.unionByName(p.select("address", "height", "delta"))
    if addresses is not None:
        union = union.join(addresses, "address", "left_semi")
    return (
        union.filter(F.col("address").isNotNull())
        .groupBy("address", "height")
        .agg(F.sum(F.coalesce("delta", F.lit(0))).alias("delta"))
    )


def balances_at(deltas: DataFrame, probes: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Balance of each probe ``(address, height)``: the sum of the address's deltas up to and including that height.

    A running sum per address would put a busy wallet's whole history in one
    task.  The sum is taken in two levels instead: heights are cut into buckets,
    bucket totals are summed per address (a short series), and the running sum
    inside one (address, bucket) adds the totals of all earlier buckets.

    Probes keep their other columns, so they need not be joined to the result.
    """
    width = params.height_bucket
    bucket = F.call_function("div", F.col("height"), F.lit(width))
    points = (
        deltas.select("address", "height", "delta", F.lit(False).alias("probe"))
        .unionByName(probes.withColumns({"delta": F.lit(0).cast("bigint"), "probe": F.lit(True)}), allowMissingColumns=True)
        .withColumn("bucket", bucket)
    )
    # Buckets that hold only probes get a total of 0, and so the balance carried into them.
    earlier = (
        points.groupBy("address", "bucket")
        .agg(F.sum("delta").alias("bucket_total"))
        .withColumn(
            "offset",
            F.coalesce(
                F.sum("bucket_total").over(
                    Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("address", "bucket", "offset")
    )
    inside = Window.partitionBy("address", "bucket").orderBy("height").rangeBetween(Window.unboundedPreceding, 0)
    return (
        points.withColumn("running", F.sum("delta").over(inside))
        .filter("probe")
        .join(earlier, ["address", "bucket"])
        .select(*probes.columns, (F.col("running") + F.col("offset")).cast("bigint").alias("balance"))
    )


def stakes(votes: DataFrame, deltas: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """What each voter's vote for a producer weighs, over the heights where it stays the same.

    ``votes`` holds spans of votes (see ``vote_spans``).  A span ends where the
    vote does and at each balance movement of the voter, also one of 0, so there
    are as many as votes and movements, however many blocks they cover.
    ``vote = balance * round(percent * 100) div 10000``, exact and truncating;
    balances are not floored.

    As in ``balances_at``, what earlier height buckets leave is carried into
    each bucket, so that no task holds the whole history of a busy wallet.
    """
    choice = F.struct("producer", "percent", "to_height")
    cast = votes.groupBy("address", F.col("from_height").alias("height")).agg(F.collect_list(choice).alias("choices"))
    points = deltas.unionByName(cast.withColumn("delta", F.lit(0).cast("bigint")), allowMissingColumns=True).withColumn(
        "bucket", F.call_function("div", F.col("height"), F.lit(params.height_bucket))
    )
    by_bucket = Window.partitionBy("address").orderBy("bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        points.groupBy("address", "bucket")
        .agg(
            F.sum("delta").alias("total"),
            F.max_by("choices", F.when(F.col("choices").isNotNull(), F.col("height"))).alias("latest"),
            F.min("height").alias("first"),
        )
        .select(
            "address",
            "bucket",
            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"),
            F.last("latest", ignorenulls=True).over(before).alias("carried_choices"),
            F.lead("first").over(by_bucket).alias("next_first"),
        )
    )
    inside = Window.partitionBy("address", "bucket").orderBy("height")
    so_far = inside.rangeBetween(Window.unboundedPreceding, 0)
    return (
        points.select(
            "address",
            "bucket",
            F.col("height").alias("from_height"),
            F.lead("height").over(inside).alias("next_height"),
            F.sum("delta").over(so_far).alias("running"),
            F.last("choices", ignorenulls=True).over(so_far).alias("choices"),
        )
        .join(carried, ["address", "bucket"])
        .select(
            "address",
            "from_height",
            F.coalesce("next_height", "next_first").alias("until"),
            (F.col("running") + F.col("carried")).cast("bigint").alias("balance"),
            F.inline(F.coalesce("choices", "carried_choices")),
        )
        .withColumn("to_height", F.least("to_height", "until"))
        .filter(F.col("to_height").isNull() | (F.col("from_height") < F.col("to_height")))
        .select("producer", "address", "from_height", "to_height", "balance", "percent", portion("balance", "percent").alias("vote"))
    )


def set_apart(stakes: DataFrame, lowered: DataFrame, paid: DataFrame) -> DataFrame:
    """Stakes cut into spans with and without rows that need a look of their own (``apart``).

    ``lowered`` holds voter rows with a clawback; each becomes a span of one
    height.  Since a movement ends a stake, only its last block can have one.  A
    stake with a row in ``paid`` stays whole and is set apart.
    """
    key = ["producer", "address", "from_height"]
    cuts = lowered.groupBy(*key).agg(F.sort_array(F.collect_set("height")).alias("cuts"))
    whole = paid.select(*key).distinct().withColumn("whole", F.lit(True))
    piece = lambda start, end, apart: F.struct(start.alias("from_height"), end.alias("to_height"), F.lit(apart).alias("apart"))
    start, end = F.col("from_height"), F.col("to_height")
    after = lambda h, i: F.array(piece(h, h + 1, True), piece(h + 1, F.coalesce(F.get("cuts", i + 1), end), False))
    pieces = (
        F.when(F.col("whole"), F.array(piece(start, end, True)))
        .when(F.col("cuts").isNull(), F.array(piece(start, end, False)))
        .otherwise(F.concat(F.array(piece(start, F.get("cuts", F.lit(0)), False)), F.flatten(F.transform("cuts", after))))
    )
    rows = stakes.join(cuts, key, "left").join(whole, key, "left")
    return rows.select(*(c for c in stakes.columns if c not in ("from_height", "to_height")), F.inline(pieces)).filter(
        F.col("to_height").isNull() | (F.col("from_height") < F.col("to_height"))
    )


def seeded_deltas(deltas: DataFrame, seeds: DataFrame) -> DataFrame:
    """Deltas that start from stored balance checkpoints.

    ``seeds`` holds ``(address, seed_height, seed_balance)``: a balance already
    known at a height.  For a seeded address only the movements after its seed
    height are replayed, on top of the seed; other addresses replay from 0.
    """
    s = seeds.select("address", "seed_height", "seed_balance")
    later = (
        deltas.join(s, "address", "left")
        .filter(F.col("seed_height").isNull() | (F.col("height") > F.col("seed_height")))
        .select("address", "height", "delta")
    )
    start = s.select("address", F.col("seed_height").alias("height"), F.col("seed_balance").alias("delta"))
    return later.unionByName(start).groupBy("address", "height").agg(F.sum("delta").alias("delta"))


def wallet_statements(
    economics: DataFrame, blocks: DataFrame, producers: DataFrame, txs: DataFrame, params: ChainParams = DEFAULT_PARAMS
) -> DataFrame:
    """Each wallet's account statement: every transaction and block that touched it, with the balance after it.

    Entries are in chain order, and what a block pays comes after its
    transactions, with no ``sequence`` and ``transaction_id``.  An entry whose
    movements cancel out stays.  As in ``balances_at``, the running balance is
    taken inside height buckets on top of the totals of earlier ones, so that
    no task holds the whole history of a busy wallet.
    """
    moves = transfer_movements(txs, params).unionByName(claimed_lock_movements(txs, params))
    moves = moves.unionByName(block_movements(economics, blocks, producers), allowMissingColumns=True)
    entries = (
        moves.filter(F.col("address").isNotNull())
        .groupBy("address", "height", "sequence", F.col("id").alias("transaction_id"))
        .agg(F.sum(F.coalesce("delta", F.lit(0))).cast("bigint").alias("change"))
        .withColumn("bucket", F.call_function("div", F.col("height"), F.lit(params.height_bucket)))
    )
    before = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = entries.groupBy("address", "bucket").agg(F.sum("change").alias("total")).select("address", "bucket", F.sum("total").over(before).alias("carried"))
    in_order = Window.partitionBy("address", "bucket").orderBy("height", F.asc_nulls_last("sequence"), F.asc_nulls_last("transaction_id"))
    running = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        entries.withColumn("running", running)
        .join(carried, ["address", "bucket"])
        .select("address", "height", "sequence", "transaction_id", "change", (F.col("running") + F.coalesce("carried", F.lit(0))).cast("bigint").alias("balance"))
    )

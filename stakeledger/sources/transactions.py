"""Decoding of transaction assets: transfer legs and votes.

A transaction's ``asset`` is JSON whose shape depends on its type.  These
functions turn it into flat, typed rows once, so every later operator works on
columns instead of JSON.  Each is a single filtered scan of the transactions
table with JVM-side JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams

LEGS_SCHEMA = "struct<transfers: array<struct<recipientId: string, amount: string>>>"
_CAND = "struct<candidate: string, percent: decimal(5,2)>"


def is_type(code: tuple[int, int]) -> Column:
    """Predicate for one (type_group, type) code."""
    return (F.col("type_group") == code[0]) & (F.col("type") == code[1])


def transfer_legs(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per value-moving leg of a transaction.

    A multi-leg transfer gives one row per element of ``asset.transfers`` in list
    order (``leg`` from 0), reading the amount from a JSON string or number.  A
    legacy transfer or a lock gives one row with ``leg = -1`` for its top-level
    amount.  Amounts that are not integers are dropped.  ``kind`` is
    ``transfer``, ``legacy`` or ``lock``.
    """
    multi = is_type(params.transfer)
    legacy = is_type(params.legacy_transfer)
    lock = is_type(params.lock)
    parsed = F.from_json("asset", LEGS_SCHEMA).transfers
    legs = (
        F.when(
            multi,
            F.transform(
                parsed,
                lambda x, i: F.struct(i.alias("leg"), x.recipientId.alias("recipient"), x.amount.alias("amount_text")),
            ),
        )
        .when(
            legacy | lock,
            F.array(
                F.struct(
                    F.lit(-1).alias("leg"),
                    F.col("recipient_id").alias("recipient"),
                    F.col("amount").cast("string").alias("amount_text"),
                )
            ),
        )
    )
    kind = F.when(multi, "transfer").when(legacy, "legacy").otherwise("lock")
    return (
        txs.filter(multi | legacy | lock)
        .select("id", "block_height", "sender_id", kind.alias("kind"), F.inline(legs))
        .select(
            "id",
            F.col("leg").cast("int").alias("leg"),
            "block_height",
            "sender_id",
            "recipient",
            F.col("amount_text").try_cast("bigint").alias("amount"),
            "kind",
        )
        .filter(F.col("amount").isNotNull())
    )


def _candidates() -> Column:
    """Candidate rows of a vote asset, or NULL for shapes that are not votes.

    Weighted form ``{"votes": {name: percent}}``: one entry per key, and an empty
    object is an unvote (candidate NULL, percent 0).  Legacy form
    ``{"votes": ["+name", "-name"]}``: the ``+`` entries alone count, at 100%;
    with only ``-`` entries it is an unvote.
    """
    raw = F.get_json_object("asset", "$.votes")
    weighted = F.from_json(raw, "map<string,decimal(5,2)>")
    legacy = F.from_json(raw, "array<string>")
    unvote = F.array(F.struct(F.lit(None).cast("string").alias("candidate"), F.lit(0).cast("decimal(5,2)").alias("percent")))
    plus = F.filter(legacy, lambda x: x.startswith("+"))
    return (
        F.when(weighted.isNotNull() & (F.size(weighted) == 0), unvote)
        .when(
            weighted.isNotNull(),
            F.transform(F.map_entries(weighted), lambda e: F.struct(e.key.alias("candidate"), e.value.alias("percent"))),
        )
        .when(
            F.size(plus) > 0,
            F.transform(
                plus,
                lambda x: F.struct(F.substring(x, 2, 1 << 30).alias("candidate"), F.lit(100).cast("decimal(5,2)").alias("percent")),
            ),
        )
        .when(F.exists(legacy, lambda x: x.startswith("-")), unvote)
        .cast(f"array<{_CAND}>")
    )


def vote_transactions(txs: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per vote transaction that names candidates, with the height of the sender's next vote.

    ``next_height`` is the block height of the sender's next vote transaction in
    (block_height, sequence) order, NULL for the latest.
    """
    votes = (
        txs.filter(is_type(params.vote) | is_type(params.legacy_vote))
        .select("id", "sender_id", "sender_public_key", "block_height", "sequence", _candidates().alias("cands"))
        .filter(F.col("cands").isNotNull())
    )
    w = Window.partitionBy("sender_id").orderBy("block_height", "sequence", "id")
    return votes.withColumn("next_height", F.lead("block_height").over(w))


def producer_keys(blocks: DataFrame) -> DataFrame:
    """Public key to username of every producer that forged a block."""
    return blocks.groupBy(F.col("generator_public_key").alias("key_public_key")).agg(
        F.min("producer").alias("key_username")
    )


def resolve_candidates(casts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace a candidate that is a producer's public key by that producer's username."""
    keys = producer_keys(blocks)
    return (
        casts.join(keys, casts.candidate == keys.key_public_key, "left")
        .withColumn("candidate", F.coalesce("key_username", "candidate"))
        .drop("key_public_key", "key_username")
    )


def vote_casts(txs: DataFrame, blocks: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Every vote transaction as one row per named candidate with a percent."""
    casts = vote_transactions(txs, params).select(
        "id", "sender_id", "sender_public_key", "block_height", "sequence", F.inline("cands")
    )
    return resolve_candidates(casts, blocks).select(
        "id", "sender_id", "sender_public_key", "block_height", "sequence", "candidate", "percent"
    )


def vote_history(txs: DataFrame, blocks: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Voting intervals: each vote backs a candidate from its height until the sender's next vote.

    One row per (vote transaction, named candidate); ``to_height`` is NULL while
    the vote is still the sender's latest.
    """
    rows = vote_transactions(txs, params).select(
        F.col("sender_id").alias("address"),
        F.col("sender_public_key").alias("public_key"),
        F.col("id").alias("transaction_id"),
        "block_height",
        "next_height",
        F.inline("cands"),
    )
    rows = resolve_candidates(rows.filter(F.col("candidate").isNotNull()), blocks)
    return rows.select(
        "address",
        "public_key",
        "transaction_id",
        "candidate",
        "percent",
        F.col("block_height").alias("from_height"),
        F.col("next_height").alias("to_height"),
    )

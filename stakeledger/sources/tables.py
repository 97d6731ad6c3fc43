"""Input tables of the ledger and how to load them.

Every table is read with an explicit schema so that a large folder of Parquet
files is never sampled for inference, and so that hand-built test rows carry
the same types as real ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams

SHARE_LIST = "array<struct<address:string,share:decimal(5,2)>>"

SCHEMAS: dict[str, str] = {
    "chain_blocks": (
        "height bigint, block_id string, timestamp bigint, producer string, "
        "generator_public_key string, number_of_transactions int, reward bigint, "
        "total_fee bigint, burned_fee bigint, donations map<string,bigint>"
    ),
    "chain_txs": (
        "id string, block_height bigint, sequence int, type_group int, type int, "
        "sender_id string, sender_public_key string, recipient_id string, amount bigint, "
        "fee bigint, asset string, memo string"
    ),
    "wallets": "address string, public_key string, balance bigint, votes map<string,decimal(5,2)>",
    "producers": (
        "producer string, address string, public_key string, reward_memo string, "
        "whitelist array<string>, reward_stamp boolean, exclude_self boolean, "
        "reserve_pays_fees boolean, antibot boolean, merge_addresses boolean, "
        "share_earned_fees boolean, reserve_gets_fees boolean, instant_pay boolean, "
        "has_second_signature boolean"
    ),
    "plans": (
        f"producer string, plan_idx int, height bigint, timestamp string, share decimal(5,2), "
        f"reserves {SHARE_LIST}, donations {SHARE_LIST}, mincap bigint, maxcap bigint, "
        f"blacklist array<string>, payperiod int, payoffset int, guardtime int"
    ),
    "missed_slots": "timestamp bigint, round bigint, height bigint, producer string",
    "node_events": (
        "seq bigint, kind string, received_at timestamp, height bigint, block_id string, "
        "producer string, transaction_id string"
    ),
    "payout_submissions": (
        "transaction_id string, producer string, address string, payee_type int, "
        "period string, amount bigint, submitted_at timestamp"
    ),
    "payout_items": (
        "transaction_id string, producer string, address string, payee_type int, "
        "period string, amount bigint, submitted_at timestamp"
    ),
    "address_lists": "list_name string, payload string",
}

@dataclass
class Chain:
    """The input tables of one ledger run."""

    spark: SparkSession
    blocks: DataFrame
    txs: DataFrame
    producers: DataFrame
    plans: DataFrame
    wallets: DataFrame | None = None
    missed_slots: DataFrame | None = None
    node_events: DataFrame | None = None
    payout_submissions: DataFrame | None = None
    address_lists: DataFrame | None = None
    params: ChainParams = field(default_factory=lambda: DEFAULT_PARAMS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def load_chain(spark: SparkSession, folder: str, params: ChainParams = DEFAULT_PARAMS) -> Chain:
    """Load all ledger input tables from a folder of Parquet tables.

    ``plans`` may repeat a row; copies are dropped.
    """
    producers = read_table(spark, folder, "producers")
    plans = read_table(spark, folder, "plans").dropDuplicates()
    return Chain(
        spark=spark,
        blocks=read_table(spark, folder, "chain_blocks"),
        txs=read_table(spark, folder, "chain_txs"),
        producers=producers,
        plans=plans,
        wallets=read_table(spark, folder, "wallets"),
        missed_slots=read_table(spark, folder, "missed_slots"),
        node_events=read_table(spark, folder, "node_events"),
        payout_submissions=read_table(spark, folder, "payout_submissions"),
        address_lists=read_table(spark, folder, "address_lists"),
        params=params,
    )

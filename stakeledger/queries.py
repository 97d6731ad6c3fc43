"""Named ledger queries over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet input
tables, and returns a DataFrame.  Parameters a report needs (height ranges,
time ranges, the run time ``now``) default to values that cover the whole
chain in the folder: heights ``(0, tip]``, times from the first to just past
the last block, and ``now`` at the last block's time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stakeledger.ledger import Ledger
from stakeledger.operators import allocation as A
from stakeledger.operators import balances as B
from stakeledger.operators import economics as E
from stakeledger.operators import extract_audit as EA
from stakeledger.operators import reports as R
from stakeledger.operators import roll as RL
from stakeledger.operators import settlement as S
from stakeledger.operators.billing import PERIOD
from stakeledger.plans import sharing as P
from stakeledger.session import materialize, new_work_dir
from stakeledger.sources import address_lists as AL
from stakeledger.sources import export as X
from stakeledger.sources import transactions as T
from stakeledger.sources.tables import Chain, load_chain, read_table

# Fee parameters of a pay run: fixed addon bytes and rate per byte, as the
# network's dynamic-fee rule uses them.
FEE_ADDON = 85
FEE_RATE = 10
TOP_VOTERS = 10


# DuckDB statements, over the input tables registered as views under their
# names, that state independently what some queries return.  Each file sits
# beside the code of its query and is named for what it computes.
_PACKAGE = Path(__file__).parent
CHECK_SQL_FILES = {
    "fees_paid": "operators/fees_paid.sql",
    "block_economics": "operators/block_economics.sql",
    "protocol_donations": "operators/protocol_donations.sql",
    "producer_income": "operators/producer_income.sql",
    "last_forged_block": "operators/last_forged_block.sql",
    "missed_rounds": "operators/missed_rounds.sql",
    "inbound_transfers": "operators/inbound_transfers.sql",
    "tx_transfer_legs": "sources/tx_transfer_legs.sql",
    "validate_address_lists": "sources/validate_address_lists.sql",
    "vote_weights": "operators/vote_weights.sql",
    "donee_allocations": "operators/donee_allocations.sql",
    "voter_allocations": "operators/voter_allocations.sql",
    "allocate": "operators/allocate.sql",
    "antibot_attribution": "operators/antibot_attribution.sql",
    "clawback_transfers": "operators/clawback_transfers.sql",
    "clawback_votes": "operators/clawback_votes.sql",
    "redistribute": "operators/redistribute.sql",
    "mark_submitted": "operators/mark_submitted.sql",
    "apply_adjustments": "operators/apply_adjustments.sql",
    "pay_period_labels": "operators/pay_period_labels.sql",
    "due_bill": "operators/due_bill.sql",
    "bill_items": "operators/bill_items.sql",
    "orders_by_period": "operators/orders_by_period.sql",
    "orders_merged": "operators/orders_merged.sql",
    "chunk_orders": "operators/chunk_orders.sql",
    "payment_memo": "operators/payment_memo.sql",
    "batch_fee": "operators/batch_fee.sql",
    "deduct_fee": "operators/deduct_fee.sql",
    "check_funds": "operators/check_funds.sql",
    "settle_payments": "operators/settle_payments.sql",
    "unsettle_reverted": "operators/unsettle_reverted.sql",
    "unsettled_payments": "operators/unsettled_payments.sql",
    "reconcile_payments": "operators/reconcile_payments.sql",
    "blocks_view": "operators/blocks_view.sql",
    "allocations_view": "operators/allocations_view.sql",
    "ledger_at_round": "operators/ledger_at_round.sql",
    "address_record": "operators/address_record.sql",
    "latest_voter_records": "operators/latest_voter_records.sql",
    "ledger_tip": "operators/ledger_tip.sql",
    "last_pay_attempt": "operators/last_pay_attempt.sql",
    "last_paid": "operators/last_paid.sql",
    "last_paid_detail": "operators/last_paid_detail.sql",
    "pending_summary": "operators/pending_summary.sql",
    "voter_commitment": "operators/voter_commitment.sql",
    "committed_voters": "operators/committed_voters.sql",
    "antibot_report": "operators/antibot_report.sql",
    "effective_plan_per_block": "plans/effective_plan_per_block.sql",
    "snapshot_roll": "operators/snapshot_roll.sql",
    "missed_slot_list": "operators/missed_slot_list.sql",
    "voter_roll": "operators/voter_roll.sql",
    "balances_asof": "operators/balances_asof.sql",
    "net_balance_change": "operators/net_balance_change.sql",
    "inbound_claimed_locks": "operators/inbound_claimed_locks.sql",
    "wallet_statements": "operators/wallet_statements.sql",
    "chain_extract_audit": "operators/chain_extract_audit.sql",
    "plan_changes": "plans/plan_changes.sql",
    "bot_scan": "operators/bot_scan.sql",
}


def check_sql() -> dict[str, str]:
    """Query name to the text of its DuckDB check statement.

    Statements about the ledger share the tables that ``ledger_tables.sql`` defines.
    """
    tables = (_PACKAGE / "ledger_tables.sql").read_text()
    texts = {name: (_PACKAGE / rel).read_text() for name, rel in CHECK_SQL_FILES.items()}
    return {name: f"{tables}SELECT * FROM (\n{text})" if "-- Reads the tables of ledger_tables.sql." in text else text for name, text in texts.items()}


@dataclass(frozen=True)
class ChainFacts:
    """Scalars of a chain that default parameters are derived from."""

    tip_height: int
    first_unix: int
    last_unix: int


def chain_facts(chain: Chain) -> ChainFacts:
    """Tip height and first and last block unix time, from one small aggregate."""
    row = chain.blocks.agg(F.max("height"), F.min("timestamp"), F.max("timestamp")).first()
    epoch = chain.params.epoch
    return ChainFacts(int(row[0] or 0), int((row[1] or 0) + epoch), int((row[2] or 0) + epoch))


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(load_chain(spark, folder))


# -- decoding and chain state -----------------------------------------------------------

def tx_transfer_legs(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).legs


def vote_casts(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).vote_casts


def vote_history(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).vote_history.drop("public_key")


def validate_address_lists(spark: SparkSession, folder: str) -> DataFrame:
    return AL.validate_address_lists(load_chain(spark, folder).address_lists)


def block_economics(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).economics.drop("timestamp")


def last_forged_block(spark: SparkSession, folder: str) -> DataFrame:
    return E.last_forged_block(load_chain(spark, folder).blocks)


def producer_income(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    c = L.chain
    return B.producer_income(L.economics, c.blocks, c.producers, 0, chain_facts(c).tip_height)


def protocol_donations(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return B.protocol_donations(c.blocks, 0, chain_facts(c).tip_height)


def inbound_transfers(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return B.inbound_transfers(L.legs, 0, chain_facts(L.chain).tip_height)


def outbound_transfers(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return B.outbound_transfers(L.legs, 0, chain_facts(L.chain).tip_height)


def inbound_claimed_locks(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return B.inbound_claimed_locks(c.txs, 0, chain_facts(c).tip_height, c.params)


def outbound_claimed_locks(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return B.outbound_claimed_locks(c.txs, 0, chain_facts(c).tip_height, c.params)


def fees_paid(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return B.fees_paid(c.txs, 0, chain_facts(c).tip_height)


def net_balance_change(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    c = L.chain
    return B.net_balance_change(L.economics, c.blocks, c.producers, c.txs, L.legs, 0, chain_facts(c).tip_height, c.params)


def voter_roll(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).roll


def snapshot_roll(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return RL.snapshot_roll(c.wallets, c.producers)


def balances_asof(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).balances.select("height", "address", "balance", "percent", "vote")


# -- plans ----------------------------------------------------------------------------

def normalize_plans(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).normalized_plans.select(
        "producer", "plan_idx", "height", "unix_time", "share", "mincap", "maxcap", "payperiod", "payoffset", "guardtime", "valid"
    )


def effective_plan_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).block_plans


def present_plan(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return L.present_plan(chain_facts(L.chain).last_unix)


def first_allocating_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).starts


def plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    return P.plan_changes(_ledger(spark, folder).block_plans)


# -- allocation -------------------------------------------------------------------------

def vote_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).weights.select("height", "address", "vote", "valid_vote")


def block_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).block_totals


def reserve_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).reserve_allocations.select("height", "payee_ord", "address", "share_ratio", "allotment")


def donee_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).donee_allocations.select("height", "payee_ord", "address", "share_ratio", "allotment")


def voter_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).voter_allocations.select(
        "height", "address", "balance", "vote_percent", "valid_vote", "share_ratio", "allotment"
    )


def allocate(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).allocate.drop("round", "unix_time")


# -- anti-bot -------------------------------------------------------------------------------

def antibot_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).attribution.select("height", "address", "transaction_id", "event_height", "kind")


def clawback_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).clawback_transfers


def clawback_votes(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).clawback_votes


def redistribute(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).redistribute


def apply_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).adjusted.select(*A.ALLOCATION_COLUMNS)


# -- payments -----------------------------------------------------------------------------

def mark_submitted(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).marks


def settle_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).settled


def unsettle_reverted(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).reverted


def unsettled_payments(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return S.unsettled_payments(L.marks, L.settled, L.payable(L.chain.payout_submissions))


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return S.reconcile_payments(L.chain.payout_submissions, L.marks, L.chain.txs)


# -- billing ------------------------------------------------------------------------------

def _now_ledger(spark: SparkSession, folder: str) -> tuple[Ledger, int]:
    L = _ledger(spark, folder)
    return L, chain_facts(L.chain).last_unix


def pay_period_labels(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.labels(now)


def due_bill(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.due_bill(now)


def bill_items(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.bill_items(now)


def orders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.orders_by_period(now)


def orders_merged(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.orders_merged(now)


def chunk_orders(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.chunks(now).drop(*PERIOD)


def payment_memo(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.memos(L.chunks(now), now)


def batch_fee(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.fees(L.chunks(now), now, FEE_ADDON, FEE_RATE, True)


def deduct_fee(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.pay_run(now, addon=FEE_ADDON, rate=FEE_RATE, paying_only=False)["items"].drop(*PERIOD)


def check_funds(spark: SparkSession, folder: str) -> DataFrame:
    L, now = _now_ledger(spark, folder)
    return L.pay_run(now, addon=FEE_ADDON, rate=FEE_RATE, paying_only=False)["funds"]


# -- stored ledger jobs --------------------------------------------------------------------


# -- views and reports -----------------------------------------------------------------------

def _range(L: Ledger) -> tuple[int, int]:
    f = chain_facts(L.chain)
    return f.first_unix, f.last_unix + 1


def blocks_view(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.blocks_view(L.forged_blocks, L.params)


def allocations_view(spark: SparkSession, folder: str) -> DataFrame:
    return R.allocations_view(_ledger(spark, folder).ledger_rows)


def ledger_view(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.ledger_view(L.ledger_rows, L.forged_blocks, L.params)


def audit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.audit_ledger(L.ledger_rows, L.forged_blocks).select(
        "height", "address", "payee_type", "payee_ord", "allotment", "org_allotment", "lowered"
    )


def ledger_at_round(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.ledger_at_round(R.ledger_view(L.ledger_rows, L.forged_blocks, L.params), 0)


def ledger_at_height(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.ledger_at_height(R.ledger_view(L.ledger_rows, L.forged_blocks, L.params), 0)


def voters_at_height(spark: SparkSession, folder: str) -> DataFrame:
    return R.voters_at_height(_ledger(spark, folder).ledger_rows, 0)


def address_record(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row of every address on the ledger."""
    return R.address_record(_ledger(spark, folder).newest_rows, None, 0)


def latest_voter_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_voter_records(_ledger(spark, folder).newest_rows, None)


def ledger_tip(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.ledger_tip(L.forged_blocks, L.chain.producers)


def last_pay_attempt(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_pay_attempt(_ledger(spark, folder).ledger_rows)


def last_paid(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_paid(_ledger(spark, folder).ledger_rows)


def last_paid_detail(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    view = R.ledger_view(L.ledger_rows, L.forged_blocks, L.params)
    return R.last_paid_detail(view, R.last_paid(L.ledger_rows))


def pending_summary(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    return R.pending_summary(L.forged_blocks, L.ledger_rows, R.last_paid(L.ledger_rows), L.starts)


def forging_stats(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    start, end = _range(L)
    return R.forging_stats(L.forged_blocks, start, end, L.params)


def voter_commitment(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    start, end = _range(L)
    return R.voter_commitment(L.successive_votes, start, end)


def committed_voters(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    start, end = _range(L)
    commitment = R.voter_commitment(L.successive_votes, start, end)
    return R.committed_voters(L.ledger_rows, commitment, L.forged_blocks, start, L.params)


def antibot_report(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    start, end = _range(L)
    return R.antibot_report(R.audit_ledger(L.ledger_rows, L.forged_blocks), start, end)


def bot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Bot scan over the accepted uploaded list with the most addresses."""
    L = _ledger(spark, folder)
    start, end = _range(L)
    accepted = AL.accepted_addresses(L.chain.address_lists)
    chosen = (
        accepted.groupBy("list_name")
        .count()
        .agg(F.min_by("list_name", F.struct((-F.col("count")).alias("c"), F.col("list_name"))).alias("list_name"))
    )
    addresses = accepted.join(chosen, "list_name", "left_semi")
    return R.bot_scan(R.audit_ledger(L.ledger_rows, L.forged_blocks), addresses, start, end)


def missed_slot_list(spark: SparkSession, folder: str) -> DataFrame:
    """Missed slots of the producer that missed the most (ties by name)."""
    c = load_chain(spark, folder)
    top = (
        c.missed_slots.groupBy("producer")
        .count()
        .agg(F.min_by("producer", F.struct((-F.col("count")).alias("c"), F.col("producer"))))
        .first()[0]
    )
    return R.missed_slot_list(c.missed_slots, top or "")


def missed_rounds(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return R.missed_rounds(c.missed_slots, c.blocks, chain_facts(c).tip_height + 1, c.params)


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The pending summary written as JSON lines."""
    return X.export_report(pending_summary(spark, folder), new_work_dir(spark, "export"))


# -- analyses ---------------------------------------------------------------------------------


def wallet_statements(spark: SparkSession, folder: str) -> DataFrame:
    L = _ledger(spark, folder)
    c = L.chain
    return B.wallet_statements(L.economics, c.blocks, c.producers, c.txs, c.params)


def chain_extract_audit(spark: SparkSession, folder: str) -> DataFrame:
    c = load_chain(spark, folder)
    return EA.chain_extract_audit(c.blocks, c.txs, c.node_events)


# -- streaming over the node's event feed ------------------------------------------------------

def _events_path(folder: str) -> str:
    return f"{folder}/node_events.parquet"

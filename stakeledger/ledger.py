"""Wiring of the ledger operators over one set of input tables.

``Ledger`` builds each derived DataFrame once, lazily, so that a report that
needs the allocations, the anti-bot revisions and the payment state shares one
logical plan.  Nothing is computed until an action runs on a result.

A ledger has a row for every voter at every block, many more than there are
votes, movements and blocks.  So these rows are never written or shuffled here.
What is stored are stakes, the spans of heights over which a voter's vote weighs
the same, and tables of blocks; ``on_blocks`` makes the rows from them wherever
they are read.  Only rows that a clawback or a payout singles out are kept.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.operators import allocation as A
from stakeledger.operators import antibot as AB
from stakeledger.operators import balances as B
from stakeledger.operators import billing as Y
from stakeledger.operators import economics as E
from stakeledger.operators import reports as RP
from stakeledger.operators import roll as R
from stakeledger.operators import settlement as S
from stakeledger.plans import sharing as P
from stakeledger.session import materialize
from stakeledger.sources import transactions as T
from stakeledger.sources.tables import Chain


class Ledger:
    """Derived tables of the reward ledger for one chain."""

    def __init__(
        self,
        chain: Chain,
        checkpoint: bool = True,
        from_height: int | None = None,
        seeds: DataFrame | None = None,
    ):
        """``from_height`` limits the ledger to blocks at or above a height (a catch-up run);
        ``seeds`` are stored balance checkpoints ``(address, seed_height, seed_balance)``
        that replace replaying those addresses' history up to the seed."""
        self.chain = chain
        self.params = chain.params
        self.checkpoint = checkpoint
        self.from_height = from_height
        self.seeds = seeds
        # Pay-run options: allocation keys already billed by earlier runs, and
        # whether periods close only after the plan's guard time.
        self.billed: DataFrame | None = None
        self.guarded = False

    @cached_property
    def blocks(self) -> DataFrame:
        """Blocks the ledger is computed for."""
        b = self.chain.blocks
        return b if self.from_height is None else b.filter(F.col("height") >= self.from_height)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a ledger table that many later steps read, cutting its lineage."""
        return materialize(df) if self.checkpoint else df

    # -- decoded transactions -------------------------------------------------
    @cached_property
    def legs(self) -> DataFrame:
        return T.transfer_legs(self.chain.txs, self.params)

    @cached_property
    def vote_casts(self) -> DataFrame:
        return T.vote_casts(self.chain.txs, self.chain.blocks, self.params)

    @cached_property
    def vote_history(self) -> DataFrame:
        return T.vote_history(self.chain.txs, self.chain.blocks, self.params)

    # -- plans ------------------------------------------------------------------
    @cached_property
    def normalized_plans(self) -> DataFrame:
        return P.normalize_plans(self.chain.plans, self.chain.producers, self.params)

    @cached_property
    def plan_lists(self) -> DataFrame:
        return P.plan_lists(self.normalized_plans)

    @cached_property
    def starts(self) -> DataFrame:
        return P.first_allocating_plan(self.normalized_plans)

    @cached_property
    def block_plans(self) -> DataFrame:
        return P.effective_plan_per_block(self.blocks, self.plan_lists, self.params)

    def present_plan(self, now: int) -> DataFrame:
        return P.present_plan(self.plan_lists, now)

    # -- chain state --------------------------------------------------------------
    @cached_property
    def economics(self) -> DataFrame:
        return E.block_economics(self.chain.blocks, self.chain.producers, self.params)

    @cached_property
    def ledger_economics(self) -> DataFrame:
        e = self.economics
        return e if self.from_height is None else e.filter(F.col("height") >= self.from_height)

    @cached_property
    def deltas(self) -> DataFrame:
        c = self.chain
        return B.balance_deltas(self.economics, c.blocks, c.producers, c.txs, self.legs, self.params)

    @cached_property
    def roll(self) -> DataFrame:
        return R.voter_roll(self.vote_history, self.blocks, self.chain.producers)

    @cached_property
    def vote_spans(self) -> DataFrame:
        return self._keep(R.vote_spans(self.vote_history, self.chain.producers))

    @cached_property
    def voter_deltas(self) -> DataFrame:
        """The balance movements that stakes are made from.

        Once the votes are stored, addresses that never voted for a tracked producer are left out.
        """
        c = self.chain
        voters = self.vote_spans.select("address").distinct() if self.checkpoint else None
        deltas = B.balance_deltas(self.economics, c.blocks, c.producers, c.txs, self.legs, self.params, voters)
        return self._keep(deltas if self.seeds is None else B.seeded_deltas(deltas, self.seeds))

    @cached_property
    def stakes(self) -> DataFrame:
        return self._keep(B.stakes(self.vote_spans, self.voter_deltas, self.params))

    @cached_property
    def caps(self) -> DataFrame:
        """Tracked blocks with the caps of the plan in force."""
        tracked = R.tracked_blocks(self.blocks, self.chain.producers).select("height", "producer")
        return self._keep(tracked.join(self.block_plans.select("height", "mincap", "maxcap", "blacklist"), "height", "left"))

    @cached_property
    def balances(self) -> DataFrame:
        """Each roll entry's balance replayed from full history, and its vote weight."""
        return R.on_blocks(self.stakes, self.caps.select("height", "producer"))

    # -- allocation ---------------------------------------------------------------
    @cached_property
    def weights(self) -> DataFrame:
        return A.vote_weights(R.on_blocks(self.stakes, self.caps))

    @cached_property
    def ledger_blocks(self) -> DataFrame:
        return self._keep(A.ledger_blocks(self.ledger_economics, self.starts, self.block_plans))

    @cached_property
    def ledger_weights(self) -> DataFrame:
        """Vote weights of ledger blocks only."""
        return A.vote_weights(R.on_blocks(self.stakes, self.caps.join(self.ledger_blocks.select("height"), "height", "left_semi")))

    @cached_property
    def block_totals(self) -> DataFrame:
        return self._keep(A.block_totals(self.ledger_blocks, self.ledger_weights))

    @cached_property
    def pools(self) -> DataFrame:
        return self._keep(A.pools(self.ledger_blocks, self.caps, self.block_totals))

    @cached_property
    def reserve_allocations(self) -> DataFrame:
        return A.reserve_allocations(self.ledger_blocks, self.chain.producers)

    @cached_property
    def donee_allocations(self) -> DataFrame:
        return A.donee_allocations(self.ledger_blocks)

    @cached_property
    def voter_allocations(self) -> DataFrame:
        return A.voter_allocations(A.vote_weights(R.on_blocks(self.stakes, self.pools)))

    @cached_property
    def allocate(self) -> DataFrame:
        return A.allocate(self.reserve_allocations, self.voter_allocations, self.donee_allocations)

    # -- anti-bot ---------------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return AB.outgoing_events(self.chain.txs, self.params)

    @cached_property
    def charged(self) -> DataFrame:
        """Vote weights of the voters and blocks that an event can be charged to."""
        c = self.chain
        wanted = AB.chargeable(self.ledger_blocks, self.vote_spans, self.events, c.producers, self.params)
        return self._keep(A.vote_weights(R.on_blocks(self.stakes, self.pools, wanted)))

    @cached_property
    def attribution(self) -> DataFrame:
        return self._keep(AB.antibot_attribution(self.ledger_blocks, self.charged, self.events, self.chain.producers, self.params))

    @cached_property
    def clawback_transfers(self) -> DataFrame:
        return AB.clawback_transfers(self.attribution, self.charged)

    @cached_property
    def clawback_votes(self) -> DataFrame:
        return AB.clawback_votes(self.attribution, self.vote_casts, self.charged)

    def _lowered(self, voters: DataFrame) -> DataFrame:
        return AB.lowered_votes(voters, self.clawback_transfers, self.clawback_votes)

    @cached_property
    def lowered(self) -> DataFrame:
        """Voters with a clawback, at the blocks it is for."""
        return self._keep(self._lowered(A.voter_allocations(self.charged)).filter("clawed"))

    @cached_property
    def revised_totals(self) -> DataFrame:
        return self._keep(AB.revised_totals(self.block_totals, self.lowered))

    @cached_property
    def parts(self) -> DataFrame:
        """The stakes, cut so that rows with a clawback or a payout lie in spans of their own, marked ``apart``."""
        voters = self.marks.filter(F.col("payee_type") == A.VOTER)
        return self._keep(B.set_apart(self.stakes, self.lowered, R.on_blocks(self.stakes, self.pools.select("height", "producer"), voters)))

    @cached_property
    def revised_pools(self) -> DataFrame:
        return self._keep(self.pools.join(self.revised_totals, "height", "left"))

    @cached_property
    def plain_voters(self) -> DataFrame:
        """Voter rows without a clawback and a payout; blocks with a clawback divide their pool anew."""
        return self._plain(None)

    def _plain(self, wanted: DataFrame | None, partitions: int | None = None) -> DataFrame:
        spans = self.parts.filter("not apart")
        if partitions is not None:
            spans = spans.repartition(partitions, *Y.PAYEE)
        return AB.with_revised_allotment(A.vote_weights(R.on_blocks(spans, self.revised_pools, wanted)))

    @cached_property
    def single_voters(self) -> DataFrame:
        """Booked voter rows that may have a clawback or a payout."""
        return self._keep(A.voter_allocations(A.vote_weights(R.on_blocks(self.parts.filter("apart"), self.pools))))

    @cached_property
    def redistribute(self) -> DataFrame:
        return AB.redistribute(self._lowered(self.single_voters), self.revised_totals).unionByName(
            AB.unlowered(self.plain_voters.filter(F.col("revised_votes").isNotNull()))
        )

    @cached_property
    def single_rows(self) -> DataFrame:
        """Rows of reserves, donees and ``single_voters`` after anti-bot revisions (rows already paid stay frozen)."""
        booked = A.allocate(self.reserve_allocations, self.single_voters, self.donee_allocations)
        return self._keep(AB.apply_adjustments(booked, AB.redistribute(self._lowered(self.single_voters), self.revised_totals), self.marks))

    @cached_property
    def adjusted(self) -> DataFrame:
        """The ledger after anti-bot revisions."""
        return self.single_rows.unionByName(AB.as_ledger_rows(self.plain_voters))

    @cached_property
    def forged_blocks(self) -> DataFrame:
        """The forged-blocks table: block totals with valid votes after anti-bot."""
        change = self.single_rows.groupBy("height").agg(F.sum(F.col("valid_vote") - F.col("booked_valid_vote")).alias("change"))
        return self._keep(
            self.block_totals.join(change, "height", "left")
            .withColumn("valid_votes", (F.col("valid_votes") + F.coalesce("change", F.lit(0))).cast("bigint"))
            .drop("change")
        )

    # -- payment state ------------------------------------------------------------------
    def payable(self, submissions: DataFrame) -> DataFrame:
        """Booked rows that ``submissions`` can have paid.

        A leg without a period pays all earlier rows of its address; one with a
        period only rows of that period, which are looked up one by one.
        """
        subs = S.distinct_submissions(submissions)
        last = subs.filter(F.col("period").isNull()).groupBy("producer", "address").agg(F.max("next_second").alias("last_paid"))
        earlier = R.on_blocks(self.stakes.join(last, ["producer", "address"]), self.pools).filter(F.col("unix_time") < F.col("last_paid"))
        asked = S.paid_blocks(self.pools, subs, self.plan_lists, A.VOTER)
        of_periods = R.on_blocks(self.stakes.join(last, ["producer", "address"], "left"), self.pools, asked)
        others = of_periods.filter(F.col("last_paid").isNull() | (F.col("unix_time") >= F.col("last_paid")))
        voters = A.voter_allocations(A.vote_weights(earlier.unionByName(others)))
        return A.allocate(self.reserve_allocations, voters, self.donee_allocations)

    @cached_property
    def marks(self) -> DataFrame:
        submissions = self.chain.payout_submissions
        return self._keep(S.mark_submitted(self._keep(self.payable(submissions)), submissions, self.plan_lists))

    @cached_property
    def settled(self) -> DataFrame:
        return S.settle_payments(self.marks, self.chain.txs, self.chain.blocks, self.params)

    @cached_property
    def reverted(self) -> DataFrame:
        return S.unsettle_reverted(self.marks, self.chain.node_events)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """Every ledger row with its payout id and settlement time."""
        return self.paid_rows.unionByName(AB.as_ledger_rows(self.plain_voters), allowMissingColumns=True)

    @cached_property
    def paid_rows(self) -> DataFrame:
        """``single_rows`` with their payout id and settlement time; no other row has one."""
        return self._keep(S.settlement_reconciliation(self.single_rows, self.marks, self.settled, self.reverted))

    @cached_property
    def successive_votes(self) -> DataFrame:
        """Voter rows with the voter's valid vote at its next row for the same producer."""
        voters = A.vote_weights(R.on_blocks(self.parts.filter("not apart"), RP.with_neighbours(self.pools)))
        return RP.votes_at_next_block(voters, self.single_rows.filter(F.col("payee_type") == A.VOTER))

    @cached_property
    def newest_rows(self) -> DataFrame:
        """Ledger rows that hold the newest one of every producer and address, and of every voter."""
        newest = self.plain_voters.groupBy("producer", "address").agg(F.max("height").alias("height"))
        return self.paid_rows.unionByName(AB.as_ledger_rows(self._plain(newest)), allowMissingColumns=True)

    # -- billing (parameterised by the run time ``now``) -----------------------------------
    def labels(self, now: int) -> DataFrame:
        return Y.pay_period_labels(self.ledger_blocks, self.present_plan(now), now, self.guarded)

    def unpaid(self, partitions: int | None = None) -> DataFrame:
        """Ledger rows after anti-bot revisions that no payout has paid.

        With ``partitions``, all rows of a producer's payee lie in one of so many partitions.
        """
        singles = self.single_rows.join(self.marks.select(*S.KEY), S.KEY, "left_anti")
        if partitions is not None:
            singles = singles.repartition(partitions, *Y.PAYEE)
        return singles.unionByName(AB.as_ledger_rows(self._plain(None, partitions)))

    def due_bill(self, now: int, partitions: int | None = None) -> DataFrame:
        return Y.due_bill(self.unpaid(partitions), self.labels(now), self.chain.producers)

    @cached_property
    def bill_partitions(self) -> int:
        """Partitions that hold about a million voter rows each."""
        rows = self.block_totals.agg(F.sum("voter_count")).first()[0] or 0
        return max(int(self.chain.spark.conf.get("spark.sql.shuffle.partitions")), rows // 1_000_000 + 1)

    def bill_items(self, now: int) -> DataFrame:
        """Due amounts per payee and period.

        There can be nearly as many as ledger rows.  So stakes are dealt out by
        payee before the rows are made from them, and the rows are summed where they are.
        """
        return Y.bill_items(self.due_bill(now, self.bill_partitions))

    def orders_by_period(self, now: int) -> DataFrame:
        return Y.orders_by_period(self.bill_items(now), self.chain.producers)

    def orders_merged(self, now: int) -> DataFrame:
        return Y.orders_merged(self.bill_items(now), self.chain.producers)

    def chunks(self, now: int, limit: int | None = None, paying_only: bool = False) -> DataFrame:
        items = self.bill_items(now)
        if paying_only:
            paying = self.present_plan(now).filter(F.col("payperiod") != 0).select("producer")
            items = items.join(paying, "producer", "left_semi")
        p = self.chain.producers
        rows = Y.order_items(items, Y.orders_by_period(items, p), Y.orders_merged(items, p))
        return Y.chunk_orders(rows, limit or self.params.batch_limit)

    def memos(self, chunks: DataFrame, now: int) -> DataFrame:
        return Y.payment_memo(chunks, self.chain.producers, self.present_plan(now))

    def fees(self, chunks: DataFrame, now: int, addon: int, rate: int, dynamic: bool) -> DataFrame:
        return Y.batch_fee(chunks, self.memos(chunks, now), self.chain.producers, addon, rate, dynamic)

    def pay_run(self, now: int, limit: int | None = None, addon: int = 0, rate: int = 1, dynamic: bool = True,
                paying_only: bool = True) -> dict[str, DataFrame]:
        """All stages of one pay run: chunks, memos, fees, fee-deducted items and funding."""
        # Every later step reads the batches, so they are computed once.
        chunks = self._keep(self.chunks(now, limit, paying_only))
        memos = self.memos(chunks, now)
        fees = Y.batch_fee(chunks, memos, self.chain.producers, addon, rate, dynamic)
        items = Y.deduct_fee(chunks, fees, self.chain.producers)
        funds = Y.check_funds(items, fees, self.chain.wallets, self.chain.producers)
        return {"chunks": chunks, "memos": memos, "fees": fees, "items": items, "funds": funds}

    # -- convenience ----------------------------------------------------------------
    def tip_height(self) -> int:
        """Highest block height of the chain (one small aggregate)."""
        return int(self.chain.blocks.agg(F.max("height")).first()[0] or 0)

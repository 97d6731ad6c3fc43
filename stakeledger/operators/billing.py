"""Billing and payment batching: from unpaid allocations to funded payment batches.

The pay run bills every positive, unpaid row of a closed pay period, sums it
per (period, payee type, address), makes one pay order per period (or one
merged order per producer), cuts each order into batches of at most N
recipients, prices each batch, lets a reserve pay the fee where it can, and
checks which batches the producer's wallet can fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.operators.periods import label_text, period_cutoff, period_label
from stakeledger.operators.settlement import KEY
from stakeledger.session import materialize

PERIOD = ["y", "m", "d", "q"]
PAYEE = ["producer", "address"]


def _merging(producers: DataFrame) -> DataFrame:
    return (
        producers.select("producer", F.coalesce("merge_addresses", F.lit(False)).alias("merge"))
    )


def pay_period_labels(blocks: DataFrame, present: DataFrame, now: int, guarded: bool = False) -> DataFrame:
    """Each ledger block's pay period under the plan in force at ``now``, and whether it has closed.

    With ``guarded`` a period counts as closed only once it has been over for
    the plan's guard time (minutes), so late revisions can still land first.
    """
    plan = present.select("producer", "payperiod", "payoffset", "guardtime")
    at = F.lit(now).cast("bigint")
    if guarded:
        at = at - F.coalesce(F.col("guardtime"), F.lit(0)).cast("bigint") * 60
    cutoff = period_cutoff(at, F.col("payperiod"), F.col("payoffset"))
    return blocks.select("height", "producer", "unix_time").join(plan, "producer").select(
        "height",
        "producer",
        *period_label(F.col("unix_time"), F.col("payperiod"), F.col("payoffset")),
        cutoff.alias("cutoff"),
        (F.col("unix_time") < cutoff).alias("closed"),
    )


def due_bill(unpaid: DataFrame, labels: DataFrame, producers: DataFrame) -> DataFrame:
    """Rows due for payment: positive, not submitted, in a closed period.

    With ``exclude_self`` (the default) the producer's own address is left out.
    """
    own = (
        producers.filter(F.coalesce("exclude_self", F.lit(True))).select("producer", F.col("address").alias("own_address"))
    )
    return (
        unpaid.filter(F.col("allotment") > 0)
        .join(F.broadcast(labels.filter("closed").select("height", *PERIOD)), "height")
        .join(F.broadcast(own), "producer", "left")
        .filter(F.col("own_address").isNull() | (F.col("address") != F.col("own_address")))
        .select(*KEY, "producer", *PERIOD, "allotment")
    )


def bill_items(bill: DataFrame) -> DataFrame:
    """Due amounts summed per producer, period, payee type and address."""
    return bill.groupBy("producer", *PERIOD, "payee_type", "address").agg(
        F.sum("allotment").alias("amount"), F.count("*").alias("rows")
    )


def orders_by_period(items: DataFrame, producers: DataFrame) -> DataFrame:
    """One pay order per period of each non-merging producer, numbered in period order from 1."""
    per = (
        items.join(_merging(producers), "producer")
        .filter(~F.col("merge"))
        .groupBy("producer", *PERIOD)
        .agg(F.count("*").alias("items"), F.sum("amount").alias("amount"))
    )
    w = Window.partitionBy("producer").orderBy(*PERIOD)
    return per.select("producer", *PERIOD, F.dense_rank().over(w).cast("int").alias("order_no"), "items", "amount")


def orders_merged(items: DataFrame, producers: DataFrame) -> DataFrame:
    """For merging producers: one order, summed per address over all periods and payee types."""
    return (
        items.join(_merging(producers), "producer")
        .filter(F.col("merge"))
        .groupBy("producer", "address")
        .agg(F.min("payee_type").alias("payee_type"), F.sum("amount").alias("amount"))
    )


def order_items(items: DataFrame, orders: DataFrame, merged: DataFrame) -> DataFrame:
    """Items of every pay order with their order number and period (NULL for merged orders)."""
    by_period = items.join(F.broadcast(orders.select("producer", *PERIOD, "order_no")), ["producer", *PERIOD]).select(
        "producer", "order_no", *PERIOD, "payee_type", "address", "amount"
    )
    nulls = [F.lit(None).cast(t).alias(c) for c, t in (("y", "string"), ("m", "string"), ("d", "string"), ("q", "int"))]
    single = merged.select("producer", F.lit(1).alias("order_no"), *nulls, "payee_type", "address", "amount")
    return by_period.unionByName(single)


def running_total(rows: DataFrame, order: list[str], sort: list[str], value: str, name: str) -> DataFrame:
    """Inclusive running sum of ``value`` within each ``order`` group by ``sort``, without one task per group.

    Rows are range-partitioned on ``order + sort``, so every partition holds a
    contiguous slice of the global sort.  Each slice is summed locally, and
    the total of the group's rows in earlier partitions (a table of one row
    per partition and group) is added as the offset.  A group as large as a
    third of the data is thus handled by many tasks.  The slices are written
    out once: range boundaries come from a sample, so computing them twice could
    cut the rows in two different ways.
    """
    ranged = materialize(rows.repartitionByRange(*order, *sort).withColumn("_part", F.spark_partition_id()), "slices")
    local = Window.partitionBy("_part", *order).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_local", F.sum(value).over(local))
    earlier = Window.partitionBy(*order).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        summed.groupBy("_part", *order)
        .agg(F.sum(value).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    return (
        summed.join(offsets, ["_part", *order])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def order_positions(rows: DataFrame, order: list[str], sort: list[str]) -> DataFrame:
    """0-based position of each row within its order by ``sort``, without sorting an order in one task."""
    return (
        running_total(rows.withColumn("_one", F.lit(1).cast("bigint")), order, sort, "_one", "_count")
        .withColumn("position", F.col("_count") - 1)
        .drop("_one", "_count")
    )


def chunk_orders(order_rows: DataFrame, limit: int) -> DataFrame:
    """Cut each order into batches of at most ``limit`` recipients, in (payee type, address) order."""
    return order_positions(order_rows, ["producer", "order_no"], ["payee_type", "address"]).select(
        "producer",
        "order_no",
        F.call_function("div", F.col("position"), F.lit(limit)).cast("int").alias("chunk"),
        F.pmod(F.col("position"), F.lit(limit)).cast("int").alias("position_in_chunk"),
        *PERIOD,
        "payee_type",
        "address",
        "amount",
    )


def utf16_units(text) -> F.Column:
    """Length of a string in UTF-16 code units, as wallets count memo size."""
    return F.call_function("div", F.octet_length(F.encode(text, "UTF-16BE")), F.lit(2)).cast("int")


def payment_memo(chunks: DataFrame, producers: DataFrame, present: DataFrame) -> DataFrame:
    """Memo of every batch: the producer's memo or ``<producer> rewards``, stamped with the period."""
    batches = chunks.groupBy("producer", "order_no", "chunk").agg(*[F.first(c).alias(c) for c in PERIOD])
    settings = (
        producers.select(
            "producer",
            "reward_memo",
            F.coalesce("reward_stamp", F.lit(True)).alias("stamp"),
            F.coalesce("merge_addresses", F.lit(False)).alias("merge"),
        )
    )
    plan = present.select("producer", "payperiod")
    base = F.when(F.col("reward_memo").isNull() | (F.col("reward_memo") == ""), F.concat(F.col("producer"), F.lit(" rewards"))).otherwise(
        F.col("reward_memo")
    )
    per = F.when(F.col("payperiod") == 0, F.lit(24)).otherwise(F.col("payperiod"))
    stamp = F.concat(F.lit(" for "), label_text(*[F.col(c) for c in PERIOD]), F.lit("/"), F.call_function("div", F.lit(24), per).cast("string"))
    memo = F.when(F.col("stamp") & ~F.col("merge") & F.col("y").isNotNull(), F.concat(base, stamp)).otherwise(base)
    return (
        batches.join(settings, "producer")
        .join(plan, "producer", "left")
        .select("producer", "order_no", "chunk", memo.alias("memo"))
        .withColumn("memo_units", utf16_units(F.col("memo")))
    )


def batch_fee(chunks: DataFrame, memos: DataFrame, producers: DataFrame, addon: int, rate: int, dynamic: bool) -> DataFrame:
    """Network fee of every batch from its size in bytes.

    ``size = 125 + 64 (second signature) + memo units + 29 * recipients``;
    ``fee = (addon + ceil(size / 2)) * rate`` with a rate of at most 0 read as 1,
    and 0 when dynamic fees are off.
    """
    second = producers.select("producer", F.coalesce("has_second_signature", F.lit(False)).alias("second"))
    counts = chunks.groupBy("producer", "order_no", "chunk").agg(F.count("*").cast("int").alias("recipients"))
    size = F.lit(125) + F.when(F.col("second"), F.lit(64)).otherwise(F.lit(0)) + F.col("memo_units") + F.col("recipients") * 29
    r = rate if rate > 0 else 1
    fee = (F.lit(addon) + F.call_function("div", F.col("size") + 1, F.lit(2))).cast("bigint") * r if dynamic else F.lit(0).cast("bigint")
    return (
        counts.join(memos, ["producer", "order_no", "chunk"])
        .join(second, "producer")
        .withColumn("size", size.cast("int"))
        .select("producer", "order_no", "chunk", "recipients", "size", fee.cast("bigint").alias("fee"))
    )


def deduct_fee(chunks: DataFrame, fees: DataFrame, producers: DataFrame) -> DataFrame:
    """Charge each batch's fee to its first reserve item that covers it, else to the producer.

    Only producers with ``reserve_pays_fees`` (the default) that do not merge
    let a reserve pay.  A reserve item left at 0 is dropped.
    """
    rule = (
        producers.select(
            "producer",
            (F.coalesce("reserve_pays_fees", F.lit(True)) & ~F.coalesce("merge_addresses", F.lit(False))).alias("reserve_pays"),
        )
    )
    batch = Window.partitionBy("producer", "order_no", "chunk")
    can_pay = F.col("reserve_pays") & (F.col("payee_type") == 0) & (F.col("amount") >= F.col("fee"))
    rows = (
        chunks.join(fees.select("producer", "order_no", "chunk", "fee"), ["producer", "order_no", "chunk"])
        .join(rule, "producer")
        .withColumn("payer_pos", F.min(F.when(can_pay, F.col("position_in_chunk"))).over(batch))
    )
    pays = F.col("position_in_chunk") == F.col("payer_pos")
    return (
        rows.withColumn("amount", F.when(pays, F.col("amount") - F.col("fee")).otherwise(F.col("amount")))
        .filter(~(pays & (F.col("amount") == 0)))
        .select(
            "producer",
            "order_no",
            "chunk",
            "position_in_chunk",
            "address",
            "payee_type",
            "amount",
            F.when(F.col("payer_pos").isNotNull(), "reserve").otherwise("producer").alias("fee_payer"),
            *PERIOD,
        )
    )


def check_funds(items: DataFrame, fees: DataFrame, wallets: DataFrame, producers: DataFrame) -> DataFrame:
    """Which batches the producer's wallet can fund, trying each in order and skipping the unaffordable.

    A skipped batch leaves the balance as it was and later batches are still
    tried, so this is more than a running total.  Up to the first batch that the
    balance cannot cover it is one; the batches from there on are settled by
    ``fund_by_halves``.
    """
    paid = items.groupBy("producer", "order_no", "chunk").agg(F.sum("amount").alias("paid"))
    start = (
        producers.select("producer", "address").join(wallets.select("address", "balance"), "address", "left").select(
            "producer", F.coalesce("balance", F.lit(0).cast("bigint")).alias("start_balance")
        )
    )
    cost = (
        fees.select("producer", "order_no", "chunk", "fee")
        .join(paid, ["producer", "order_no", "chunk"], "left")
        .join(start, "producer", "left")
        .select(
            "producer",
            "order_no",
            "chunk",
            (F.coalesce("paid", F.lit(0)) + F.col("fee")).cast("bigint").alias("cost"),
            F.coalesce("start_balance", F.lit(0).cast("bigint")).alias("start_balance"),
        )
    )
    batch = F.struct("order_no", "chunk")
    ran = running_total(cost, ["producer"], ["order_no", "chunk"], "cost", "spent")
    shortfall = (
        ran.filter(F.col("spent") > F.col("start_balance"))
        .groupBy("producer")
        .agg(F.min_by(F.struct(batch.alias("at"), (F.col("start_balance") - F.col("spent") + F.col("cost")).alias("left")), batch).alias("s"))
        .select("producer", F.col("s.at").alias("short_at"), F.col("s.left").alias("left"))
    )
    marked = ran.join(shortfall, "producer", "left")
    before = F.col("short_at").isNull() | (batch < F.col("short_at"))
    prefix = marked.filter(before).select(
        "producer",
        "order_no",
        "chunk",
        "cost",
        F.lit(True).alias("funded"),
        (F.col("start_balance") - F.col("spent")).cast("bigint").alias("balance_after"),
    )
    rest = marked.filter(~before).select("producer", "order_no", "chunk", "cost", F.col("left").alias("balance"))
    return prefix.unionByName(fund_by_halves(rest))


def fund_by_halves(batches: DataFrame) -> DataFrame:
    """Fund each producer's batches in order from its ``balance``, skipping those that it does not cover.

    This goes in phases, all producers side by side.  As long as more than half
    of the balance that a phase began with is left, every batch of at most that
    half is funded, so a running total settles them.  The phase ends with the
    batch that takes the balance to the half or below, and the next one begins
    after it.  A balance of b with batches of at least c takes about log2(b / c)
    phases, and no producer's batches ever meet in one row.
    """
    decided = None
    rest = materialize(batches, "unfunded")
    while not rest.isEmpty():
        small = 2 * F.col("cost") <= F.col("balance")
        ran = _total_so_far(rest.withColumn("_paid", F.when(small, F.col("cost")).otherwise(F.lit(0))), "_paid", "_spent")
        left = F.col("balance") - F.col("_spent")
        fits = ~small & (F.col("cost") <= left)
        last = (small & (F.col("cost") > 0) & (2 * left <= F.col("balance"))) | fits
        ran = ran.select("producer", "order_no", "chunk", "cost", "balance", last.alias("_last"), (small | fits).alias("_fits"), (left - F.when(fits, F.col("cost")).otherwise(F.lit(0))).alias("_left"))
        place = F.struct("order_no", "chunk")
        ends = ran.filter("_last").groupBy("producer").agg(F.min(F.struct("order_no", "chunk", "_left")).alias("_end"))
        over = F.col("_end").isNotNull() & (place > F.struct("_end.order_no", "_end.chunk"))
        ran = materialize(ran.join(ends, "producer", "left").withColumn("_over", over), "funding")
        done = ran.filter("not _over").select("producer", "order_no", "chunk", "cost", F.col("_fits").alias("funded"), F.col("_left").cast("bigint").alias("balance_after"))
        decided = done if decided is None else decided.unionByName(done)
        rest = ran.filter("_over").select("producer", "order_no", "chunk", "cost", F.col("_end._left").cast("bigint").alias("balance"))
    if decided is None:
        return rest.select("producer", "order_no", "chunk", "cost", F.lit(True).alias("funded"), F.col("balance").alias("balance_after"))
    return decided


def _total_so_far(batches: DataFrame, value: str, name: str) -> DataFrame:
    """Running total of ``value`` over each producer's batches, this one included, taken in stretches of 4,096 batches."""
    stretch = ["producer", "order_no", "_stretch"]
    rows = batches.withColumn("_stretch", F.shiftright("chunk", 12))
    earlier = Window.partitionBy("producer").orderBy("order_no", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*stretch).agg(F.sum(value).alias("_sum")).select(*stretch, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*stretch).orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(sums, stretch).withColumn(name, F.col("_earlier") + F.sum(value).over(inside)).drop("_stretch", "_earlier")

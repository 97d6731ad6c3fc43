"""Who voted for a producer at each of its blocks.

``voter_roll`` is an as-of join: a sender is on a block's roll if its latest
vote at or below the block names the block's producer.  Each vote opens a span
``[from_height, to_height)`` that ends at the sender's next vote, so the join is
a range join of spans against blocks.  Spark has no range-join strategy, so
``on_blocks`` cuts each producer's blocks into stretches, finds the stretches
that a span meets and equi-joins to their blocks, with the range test kept as a
residual filter.  Stretches count blocks, not heights, so gaps in the heights
cost nothing.  Only tables of blocks are broadcast: the rows of the roll, which
are many more than votes and blocks together, are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.functions.money import portion

# Blocks of one producer that a span is compared with one by one.
STRETCH = 128


def tracked_blocks(blocks: DataFrame, producers: DataFrame) -> DataFrame:
    """Blocks forged by producers listed in the settings."""
    return blocks.join(producers.select("producer"), "producer", "left_semi")


def on_blocks(spans: DataFrame, blocks: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Every (span, block) where the span's producer forged the block at a height in ``[from_height, to_height)``.

    A span without ``to_height`` is still open.  Rows have the columns of both
    tables.  ``wanted`` limits them to some pairs of ``height`` and ``address``,
    which are then looked up instead of listing every block of a span.
    """
    if wanted is not None:
        return _looked_up(spans, blocks.join(wanted.select("height", "address").distinct(), "height"))
    place = F.row_number().over(Window.partitionBy("producer").orderBy("height")) - 1
    held = blocks.withColumn("_stretch", F.call_function("div", place, F.lit(STRETCH)))
    bounds = held.groupBy("producer", "_stretch").agg(F.min("height").alias("_first"), F.max("height").alias("_last"))
    still_open = F.col("to_height").isNull()
    met = (F.col("from_height") <= F.col("_last")) & (still_open | (F.col("to_height") > F.col("_first")))
    pieces = spans.join(F.broadcast(bounds), "producer").filter(met).drop("_first", "_last")
    rows = pieces.join(F.broadcast(held), ["producer", "_stretch"])
    return rows.filter((F.col("from_height") <= F.col("height")) & (still_open | (F.col("height") < F.col("to_height")))).drop("_stretch")


def _looked_up(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """The spans that hold at the asked heights of an address.

    An address backs a producer with one vote at a time, so only the spans that
    begin last before a height can hold there.  A running maximum finds where
    they begin; nothing is listed for the blocks in between.
    """
    key = ["producer", "address"]
    begins = spans.select(*key, F.col("from_height").alias("_at"), "from_height")
    points = begins.unionByName(asked.select(*key, F.col("height").alias("_at"), "height"), allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    latest = points.withColumn("from_height", F.max("from_height").over(so_far)).filter("height is not null and from_height is not null")
    held = spans.join(latest.drop("_at"), [*key, "from_height"]).filter(F.col("to_height").isNull() | (F.col("height") < F.col("to_height")))
    return held.join(asked, [*key, "height"])


def vote_spans(history: DataFrame, producers: DataFrame) -> DataFrame:
    """The vote intervals of ``vote_history`` that back a tracked producer, without those that end where they begin."""
    kept = history.filter(F.col("to_height").isNull() | (F.col("from_height") < F.col("to_height")))
    return kept.withColumnRenamed("candidate", "producer").join(producers.select("producer"), "producer", "left_semi")


def voter_roll(history: DataFrame, blocks: DataFrame, producers: DataFrame) -> DataFrame:
    """Every (tracked block, voter) with the voter's percent for the block's producer.

    ``history`` holds vote intervals (see ``vote_history``).  Zero-percent
    matches are kept; unvotes never match.
    """
    rows = on_blocks(vote_spans(history, producers), tracked_blocks(blocks, producers).select("height", "producer"))
    return rows.select("height", "producer", "address", "public_key", "percent")


def snapshot_roll(wallets: DataFrame, producers: DataFrame) -> DataFrame:
    """Current voters of each tracked producer from the wallet snapshot.

    A wallet votes for a producer when its votes map has the producer's username
    or public key as a key with a percent above 0; if it has both, they add up.
    """
    keys = (
        producers.select("producer", F.explode(F.array("producer", "public_key")).alias("key")).distinct()
    )
    votes = wallets.select("address", "balance", F.explode("votes").alias("key", "percent")).filter(
        F.col("percent") > 0
    )
    whole = votes.join(keys, "key").groupBy("producer", "address").agg(F.first("balance").alias("balance"), F.sum("percent").cast("decimal(5,2)").alias("percent"))
    return whole.withColumn("vote", portion("balance", "percent"))

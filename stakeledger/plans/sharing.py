"""Resolution of each producer's sparse, ordered list of sharing plans.

A producer lists plan steps in its own order.  A step becomes active once both
its height and its time are reached, and every field of the plan in force comes
from the last listed active step that sets it.  Steps are never sorted by
height or time.

The plan list of all producers is a small settings table.  It is collapsed to
one array per producer and attached to blocks with a broadcast hash join, so
resolving the plan of every block needs no shuffle of the blocks; the merge
itself runs as higher-order array functions inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams
from stakeledger.functions.chain_time import unix_time
from stakeledger.sources.tables import SHARE_LIST

# Pay periods (hours) a plan may use; anything else falls back to 24.
VALID_PAY_PERIODS = [0, 1, 2, 3, 4, 6, 8, 12, 24]
DEFAULT_PAY_PERIOD = 24
DEFAULT_PAY_OFFSET = 0
DEFAULT_GUARD_TIME = 10

# Fields merged from the active plan steps, in output order.
PLAN_FIELDS = ["share", "reserves", "donations", "mincap", "maxcap", "blacklist", "payperiod", "payoffset", "guardtime"]

_ZONED_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def parse_plan_time(text: Column) -> Column:
    """Plan time text as unix seconds: digits, or ISO-8601 with ``Z`` or an offset; else NULL."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
        .when(t.rlike(_ZONED_ISO), F.unix_seconds(t.try_cast("timestamp")))
    )


def normalize_plans(plans: DataFrame, producers: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """Validated plan steps with parsed times, bounded settings and caps in base units.

    Adds a placeholder step ``plan_idx = -1`` (height 0, time 0, share 0, no
    reserves) for a producer whose first step starts above height 0.  A missing
    or zero time, and a missing height, mean 0 on the first step and "inherit"
    on later ones.  ``valid`` is false for every step of a producer whose first
    step lacks a share or a non-empty reserve list; such producers are left out
    of the ledger.
    """
    tracked = plans.join(producers.select("producer"), "producer", "left_semi")
    first = F.col("plan_idx") == F.min("plan_idx").over(Window.partitionBy("producer"))
    t = parse_plan_time(F.col("timestamp"))
    t = F.when(t != 0, t)
    steps = tracked.select(
        "producer",
        "plan_idx",
        F.when(first, F.coalesce("height", F.lit(0))).otherwise(F.col("height")).alias("height"),
        F.when(first, F.coalesce(t, F.lit(0))).otherwise(t).cast("bigint").alias("unix_time"),
        "share",
        "reserves",
        "donations",
        (F.col("mincap") * params.coin).alias("mincap"),
        (F.col("maxcap") * params.coin).alias("maxcap"),
        "blacklist",
        F.when(F.col("payperiod").isin(VALID_PAY_PERIODS) | F.col("payperiod").isNull(), F.col("payperiod"))
        .otherwise(DEFAULT_PAY_PERIOD)
        .alias("payperiod"),
        F.when(F.col("payoffset").between(0, 23) | F.col("payoffset").isNull(), F.col("payoffset"))
        .otherwise(DEFAULT_PAY_OFFSET)
        .alias("payoffset"),
        F.when(F.col("guardtime").between(0, 59) | F.col("guardtime").isNull(), F.col("guardtime"))
        .otherwise(DEFAULT_GUARD_TIME)
        .alias("guardtime"),
        first.alias("is_first"),
    )
    heads = steps.filter("is_first").select(
        "producer",
        (F.col("share").isNotNull() & (F.coalesce(F.size("reserves"), F.lit(0)) > 0)).alias("valid"),
        (F.col("height") > 0).alias("needs_placeholder"),
    )
    placeholder = heads.filter("needs_placeholder").select(
        "producer",
        F.lit(-1).alias("plan_idx"),
        F.lit(0).cast("bigint").alias("height"),
        F.lit(0).cast("bigint").alias("unix_time"),
        F.lit(0).cast("decimal(5,2)").alias("share"),
        F.array().cast(SHARE_LIST).alias("reserves"),
        F.lit(None).cast(SHARE_LIST).alias("donations"),
        F.lit(None).cast("bigint").alias("mincap"),
        F.lit(None).cast("bigint").alias("maxcap"),
        F.lit(None).cast("array<string>").alias("blacklist"),
        F.lit(None).cast("int").alias("payperiod"),
        F.lit(None).cast("int").alias("payoffset"),
        F.lit(None).cast("int").alias("guardtime"),
    )
    return (
        steps.drop("is_first")
        .unionByName(placeholder)
        .join(heads.select("producer", "valid"), "producer")
    )


def plan_lists(normalized: DataFrame) -> DataFrame:
    """One row per valid producer with its steps as an array in list order.

    Each step carries ``eff_height`` and ``eff_time``: its own height and time,
    or the previous listed step's when it inherits.
    """
    w = Window.partitionBy("producer").orderBy("plan_idx").rowsBetween(Window.unboundedPreceding, 0)
    steps = normalized.filter("valid").select(
        "producer",
        F.struct(
            "plan_idx",
            F.last("height", ignorenulls=True).over(w).alias("eff_height"),
            F.last("unix_time", ignorenulls=True).over(w).alias("eff_time"),
            *PLAN_FIELDS,
        ).alias("step"),
    )
    return steps.groupBy("producer").agg(F.array_sort(F.collect_list("step")).alias("steps"))


def _merge(active: Column) -> list[Column]:
    """Each plan field from the last active step that sets it, with defaults."""

    def last_set(name: str) -> Column:
        return F.try_element_at(F.filter(F.transform(active, lambda s: s[name]), lambda v: v.isNotNull()), F.lit(-1))

    return [
        last_set("share").alias("share"),
        F.coalesce(last_set("reserves"), F.array().cast(SHARE_LIST)).alias("reserves"),
        F.coalesce(last_set("donations"), F.array().cast(SHARE_LIST)).alias("donations"),
        F.coalesce(last_set("mincap"), F.lit(0).cast("bigint")).alias("mincap"),
        F.when(last_set("maxcap") != 0, last_set("maxcap")).alias("maxcap"),
        F.coalesce(last_set("blacklist"), F.array().cast("array<string>")).alias("blacklist"),
        F.coalesce(last_set("payperiod"), F.lit(DEFAULT_PAY_PERIOD)).alias("payperiod"),
        F.coalesce(last_set("payoffset"), F.lit(DEFAULT_PAY_OFFSET)).alias("payoffset"),
        F.coalesce(last_set("guardtime"), F.lit(DEFAULT_GUARD_TIME)).alias("guardtime"),
    ]


def effective_plan_per_block(blocks: DataFrame, lists: DataFrame, params: ChainParams = DEFAULT_PARAMS) -> DataFrame:
    """The plan in force at every block of a valid tracked producer.

    A step is active when its effective height is at most the block height and
    its effective time at most the block's unix time.
    """
    b = blocks.select("height", "producer", unix_time("timestamp", params).alias("unix_time"))
    joined = b.join(lists, "producer")
    active = F.filter("steps", lambda s: (s.eff_height <= F.col("height")) & (s.eff_time <= F.col("unix_time")))
    return joined.select("height", "producer", *_merge(active))


def plan_at_time(rows: DataFrame, lists: DataFrame, time_col: str) -> DataFrame:
    """Attach to each row its producer's plan in force at the row's own unix time (heights ignored)."""
    active = F.filter("steps", lambda s: s.eff_time <= F.col(time_col))
    return rows.join(lists, "producer").select(rows.columns + _merge(active))


def present_plan(lists: DataFrame, now: int) -> DataFrame:
    """Each valid producer's plan at unix time ``now``, whatever the height."""
    active = F.filter("steps", lambda s: s.eff_time <= F.lit(now))
    merged = lists.select("producer", *_merge(active))
    return merged.select("producer", "share", "payperiod", "payoffset", "guardtime", "mincap", "maxcap")


def first_allocating_plan(normalized: DataFrame) -> DataFrame:
    """Per valid producer, the first listed step that allocates anything, which starts its ledger.

    A step allocates when its own share, or its first reserve's share, is above 0.
    ``start_height`` is the step's effective (possibly inherited) height.
    """
    w = Window.partitionBy("producer").orderBy("plan_idx").rowsBetween(Window.unboundedPreceding, 0)
    steps = normalized.filter("valid").select(
        "producer",
        "plan_idx",
        F.last("height", ignorenulls=True).over(w).alias("eff_height"),
        ((F.col("share") > 0) | (F.try_element_at("reserves", F.lit(1)).share > 0)).alias("allocates"),
    )
    return (
        steps.filter(F.coalesce("allocates", F.lit(False)))
        .groupBy("producer")
        .agg(F.min_by(F.struct("plan_idx", "eff_height"), "plan_idx").alias("s"))
        .select("producer", F.col("s.plan_idx").alias("plan_idx"), F.col("s.eff_height").alias("start_height"))
    )


def plan_changes(block_plans: DataFrame) -> DataFrame:
    """Blocks at which a producer's plan in force differs from its previous block's.

    The first block of each producer is always listed, with ``prev_height`` NULL.
    """
    w = Window.partitionBy("producer").orderBy("height")
    fields = F.struct(*PLAN_FIELDS)
    return (
        block_plans.select("producer", "height", fields.alias("plan"))
        .withColumn("prev_plan", F.lag("plan").over(w))
        .withColumn("prev_height", F.lag("height").over(w))
        .filter(F.col("prev_height").isNull() | ~F.col("plan").eqNullSafe(F.col("prev_plan")))
        .select("producer", "height", "prev_height")
    )

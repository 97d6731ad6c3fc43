"""The trie of conversation prefixes: which conversations share their first turns, and what sharing them saves.

Every distinct sequence of first turns is a node.  Totals of whole subtrees
come from time-forward processing: nodes are sorted deepest first, and each
one sends its totals to its parent through a priority queue, where they wait
until the parent's turn comes.  Memory holds neither the trie nor its edges.

Shards are processed side by side.  A shard holds the paths of some of the
conversations, so a node near the root can stand in several.  What such a node
owns is counted in one of them, and its totals are the sums over the shards.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.llm.totals import running_total
from stakeledger.llm.words import WORD
from stakeledger.session import materialize

# A node's name: the sum of one random-looking number for each of its turns and their places.
NAME = "decimal(38,0)"
# Turns of one conversation that a shard takes at once, and rows of a shard on average.
STRETCH = 4096
SHARD_ROWS = 1 << 20


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``most`` of them in memory.

    When it is full, its content goes to a sorted temporary file of this task,
    from which items come back in order.  The file vanishes with the task.
    """

    def __init__(self, most: int = 1 << 18):
        self.most = most
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # a heap of each file's next item, a number and the rest
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.most:
            file = tempfile.TemporaryFile()
            for waiting in sorted(self.heap):
                pickle.dump(waiting, file)
            file.seek(0)
            self.heap = []
            self.spilled += 1
            self._advance(self.spilled, self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

    def _advance(self, number: int, rest: Iterator[tuple]) -> None:
        for item in rest:
            heapq.heappush(self.runs, (item, number, rest))
            return

    def peek(self) -> tuple | None:
        return min(([self.heap[0]] if self.heap else []) + ([self.runs[0][0]] if self.runs else []), default=None)

    def pop(self) -> tuple:
        if not self.runs or (self.heap and self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, rest = heapq.heappop(self.runs)
        self._advance(number, rest)
        return item


def pass_up(nodes: Iterator[tuple[int, str, str | None, int, int]], queue: SpillingQueue) -> Iterator[tuple[str, int, int]]:
    """Total the leaves and saved tokens below and at every node.

    ``nodes`` come as (depth, name, parent's name, leaves, saved), deepest
    first, then by name; rows of one node add up.  The parent of a node at the
    first depth of a stretch belongs to another shard and gets nothing here.
    """
    for (depth, name, up), rows in groupby(nodes, lambda row: row[:3]):
        leaves = saved = 0
        for row in rows:
            leaves, saved = leaves + row[3], saved + row[4]
        while (first := queue.peek()) and first[:2] == (-depth, name):
            _, _, more_leaves, more_saved = queue.pop()
            leaves, saved = leaves + more_leaves, saved + more_saved
        if depth % STRETCH and (leaves or saved):
            queue.push((1 - depth, up, leaves, saved))
        yield name, leaves, saved


def _shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = pass_up((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), SpillingQueue())
    while part := list(islice(totals, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], ["name", "leaves", "saved"])


def _hash_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per name of its texts, which come in order, joined by commas."""
    texts = (row for batch in batches for row in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()))

    def hashed() -> Iterator[tuple[str, str]]:
        for name, rows in groupby(texts, lambda row: row[0]):
            state = sha256(next(rows)[1].encode())
            for _, ids in rows:
                state.update(b"," + ids.encode())
            yield name, state.hexdigest()

    names = hashed()
    while part := list(islice(names, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], ["name", "ends_sha256"])


def _number(text: Column) -> Column:
    """A number of 96 bits from a text's SHA-256."""
    digits = F.sha2(text, 256)
    half = lambda at: F.conv(F.substring(digits, at, 12), 16, 10).cast("decimal(15,0)")
    return (half(1) * F.lit(2**48).cast("decimal(15,0)") + half(13)).cast("decimal(29,0)")


def _named_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, its words, the name of the prefix that it ends and that of the one before.

    A name is a running sum over the turns of a conversation, so it takes no
    more work in long ones.  Two of 10^11 different prefixes share a name with
    a probability below one in a million.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = materialize(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"), F.lit(1).alias("one"),
        ),
        "turns",
    )
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(2**62))))
    rows = running_total(rows, "conv_id", "part", [F.col("turn").asc_nulls_first(), F.col("content")], "one", "before")
    rows = rows.select("conv_id", (F.col("before") + 1).alias("depth"), "content", "words")
    rows = rows.withColumn("number", _number(F.concat_ws(":", "depth", "content"))).withColumn("part", F.floor(F.col("depth") / STRETCH))
    rows = running_total(rows, "conv_id", "part", [F.col("depth")], "number", "up").withColumn("up", F.col("up").cast(NAME))
    return rows.select("conv_id", "depth", "words", (F.col("up") + F.col("number")).cast(NAME).alias("name"), "up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations' turns.

    ``turns`` has ``conv_id``, ``turn`` (null first), ``role`` and ``text``
    (null is empty); ``conversations`` adds conversations by ``conv_id`` that
    may have no turns.  A node at depth d is a distinct sequence of d first
    turns, the root that of none; its members start with it.  Returns

    * ``conv_id``: the smallest member, which with ``depth`` names the node,
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root,
    * ``n_convs`` and ``n_children``: members and child nodes,
    * ``n_leaves``: nodes without children in its subtree, itself included,
    * ``saved_tokens``: words that are read once instead of once per member, in the subtree,
    * ``ends_sha256``: the hash of the ascending ids, joined by commas, of the
      members that end here.

    Turns with equal numbers keep a fixed order by content.  Rows without a
    ``conv_id`` belong to no conversation.  Without conversations there are no nodes.
    """
    named = _named_prefixes(turns)
    everyone = named.select("conv_id") if conversations is None else named.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    no_turns = everyone.distinct().select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("words"), F.lit(0).cast(NAME).alias("name"), F.lit(None).cast(NAME).alias("up"))
    steps = materialize(named.unionByName(no_turns), "steps")

    nodes = steps.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("up").alias("up")
    )
    children = nodes.where("up is not null").groupBy(F.col("up").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")

    # A node's own leaf and savings are counted on the path of its smallest member.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    paths = steps.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]).withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    paths = materialize(paths.select("conv_id", "stretch", "depth", "name", "up", "leaves", "saved"), "paths")
    totals = _subtree_totals(paths)

    last = steps.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    some = last.groupBy("name", F.shiftright("conv_id", 12).alias("some")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = some.withColumn("name", F.col("name").cast("string")).repartition("name").sortWithinPartitions("name", "some").select("name", "ids").mapInArrow(_hash_joined, "name string, ends_sha256 string")

    parents = nodes.where("n_children > 0").select(F.col("name").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name")
        .join(ends.withColumn("name", F.col("name").cast(NAME)), "name", "left")
        .join(parents, "up", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _subtree_totals(paths: DataFrame) -> DataFrame:
    """Leaves and saved tokens of every node's subtree, from what each path owns.

    A shard takes one stretch of each of its paths.  What a path owns further
    down reaches the stretch above at its lowest node, so long conversations
    are dealt over many tasks.
    """
    down = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    roots = paths.groupBy("conv_id", "stretch").agg(
        F.max_by(F.struct("depth", "name", "up"), "depth").alias("last"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    roots = roots.select("conv_id", "stretch", "last.*", F.sum("leaves").over(down).alias("leaves"), F.sum("saved").over(down).alias("saved")).where("leaves > 0 or saved > 0")
    shards = 1 + paths.count() // SHARD_ROWS
    rows = paths.unionByName(roots).repartition(shards, "conv_id", "stretch")
    text = lambda c: F.col(c).cast("string").alias(c)
    return (
        rows.select("depth", text("name"), text("up"), "leaves", "saved")
        .sortWithinPartitions(F.col("depth").desc(), "name")
        .mapInArrow(_shard_totals, "name string, leaves bigint, saved bigint")
        .groupBy(F.col("name").cast(NAME).alias("name"))
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )

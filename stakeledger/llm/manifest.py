"""A Merkle manifest of a corpus: one hash for all of it, and for each document the proof that it belongs.

Every document is a leaf of its source's tree, and the sources' roots are the
leaves of one more tree.  A node is the hash of up to 16 consecutive children.
The trees are hashed in blocks of 4,096 leaves, which depend on nothing else;
the blocks' tops are the leaves of the next pass, so the largest source takes
one more pass for every factor of 4,096, and no task sees more than one block.
Then the hashes beside each block's way to the root are handed down the same
passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.operators.billing import order_positions
from stakeledger.session import materialize

FAN = 16
LEVELS = 3  # in a block
BLOCK = FAN**LEVELS

WAY = "array<struct<left:string,right:string>>"


class Subtree:
    """The tree above a block's nodes, in which every parent keeps copies of its hash state.

    ``states[level][i]`` is the state of node i's parent just before node i goes
    in.  A changed node therefore costs one resumed hash per level, of itself
    and the siblings to its right.
    """

    def __init__(self, nodes: list[bytes], levels: int):
        self.nodes, self.states = [nodes], []
        for _ in range(levels):
            parents, states = [], []
            for at in range(0, len(nodes), FAN):
                parent = sha256()
                for child in nodes[at : at + FAN]:
                    states.append(parent.copy())
                    parent.update(child)
                parents.append(parent.hexdigest().encode())
            self.states.append(states)
            self.nodes.append(parents)
            nodes = parents

    def siblings(self, i: int) -> Iterator[tuple[bytes, bytes]]:
        """The other children of each parent on node i's way up: those to the left and to the right, joined."""
        for nodes in self.nodes[:-1]:
            first = i - i % FAN
            yield b"".join(nodes[first:i]), b"".join(nodes[i + 1 : first + FAN])
            i //= FAN

    def fold(self, i: int, node: bytes) -> bytes:
        """The block's top if node i were ``node``."""
        for states, nodes in zip(self.states, self.nodes):
            parent = states[i].copy()
            parent.update(node)
            parent.update(b"".join(nodes[i + 1 : i - i % FAN + FAN]))
            node, i = parent.hexdigest().encode(), i // FAN
        return node


def _subtree(block: pa.Table) -> Subtree:
    """The tree of a block's rows, which must be in order; ``total`` is the number of nodes of the whole pass."""
    total, levels = block.column("total")[0].as_py(), 0
    while levels < LEVELS and total > 1:
        total, levels = -(-total // FAN), levels + 1
    return Subtree([h.encode() for h in block.column("hash").to_pylist()], levels)


def _tops(block: pa.Table) -> pa.Table:
    """A block's top as a node of the next pass."""
    tree, total = _subtree(block.sort_by("at")), block.column("total")[0].as_py()
    return pa.table({
        "tree": block.column("tree")[:1], "at": block.column("block")[:1],
        "total": pa.array([-(-total // BLOCK)], pa.int64()), "hash": [tree.nodes[-1][0].decode()],
    })


def _ways(block: pa.Table, top: pa.Table) -> pa.Table:
    """The way to the root from each node of a block, given that from the block's top."""
    block = block.sort_by("at")
    tree, rest = _subtree(block), top.column("way")[0].as_py()
    ways = [[{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] + rest for i in range(block.num_rows)]
    subroot = pa.array([top.column("subroot")[0].as_py()] * block.num_rows, pa.string())
    way = pa.array(ways, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
    return pa.table({"tree": block.column("tree"), "at": block.column("at"), "subroot": subroot, "way": way})


def _proofs(block: pa.Table, top: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root that follows from its siblings and the document as it was found."""
    block = block.sort_by("at")
    tree, n = _subtree(block), block.num_rows
    way = [(s["left"].encode(), s["right"].encode()) for s in top.column("way")[0].as_py()]
    beside = b"".join(left + right for left, right in way)
    states = [(sha256(left), right) for left, right in way]  # above the block, all leaves pass through the same slots
    proofs, folded = [], []
    for i, found in enumerate(block.column("found").to_pylist()):
        proofs.append(sha256(b"".join(left + right for left, right in tree.siblings(i)) + beside).hexdigest())
        node = tree.fold(i, found.encode())
        for state, right in states:
            parent = state.copy()
            parent.update(node)
            parent.update(right)
            node = parent.hexdigest().encode()
        folded.append(node.decode())
    subroot = pa.array([top.column("subroot")[0].as_py()] * n, pa.string())
    return pa.table({"doc_id": block.column("doc_id"), "leaf": block.column("hash"), "subroot": subroot, "proof_sha256": proofs, "folded_root": folded})


def _numbered(rows: DataFrame, sort: list[str]) -> DataFrame:
    """Add each row's place in its tree, its block and the tree's number of rows."""
    rows = materialize(rows, "hashes")  # so that no text is hashed twice
    totals = rows.groupBy("tree").agg(F.count("*").alias("total"))
    placed = order_positions(rows, ["tree"], sort).withColumnRenamed("position", "at")
    return materialize(placed.join(totals, "tree").withColumn("block", F.shiftright("at", (BLOCK - 1).bit_length())), "nodes")


def _passes(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every pass, from the leaves to the trees' roots (which have ``total`` 1 and no pass above them)."""
    passes = [leaves]
    while (passes[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tops = passes[-1].groupBy("tree", "block").applyInArrow(_tops, "tree string, at bigint, total bigint, hash string")
        passes.append(materialize(tops.withColumn("block", F.shiftright("at", (BLOCK - 1).bit_length())), "nodes"))
    return passes


def _down(nodes: DataFrame, tops: DataFrame, step, columns: str) -> DataFrame:
    """Bring each block of a pass together with the way from its top, a node of the pass above."""
    tops = tops.withColumnRenamed("at", "block").groupBy("tree", "block")
    return nodes.groupBy("tree", "block").cogroup(tops).applyInArrow(step, columns)


def document_hash(doc_id="doc_id", source="source", lang="lang", n_chars="n_chars", text="text") -> Column:
    """SHA-256 of a document's columns, each written as its number of UTF-8 bytes, a colon and its value, or ``-`` if null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c for c in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(docs: DataFrame) -> DataFrame:
    """Hash a corpus into one root, prove each document's place in it and verify the documents as they are found.

    ``docs`` has one row per document: ``doc_id``, ``source``, ``hash`` (the
    lowercase hex digest of the document as it was recorded) and ``found`` (that
    of the document as it is now).  A source's leaves stand in the order of
    doc_id; sources stand in bytewise order, null first.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the root of its source), ``root``,
    ``proof_sha256`` (the hash of all siblings on the way to the root, joined
    level by level, each from left to right), ``folded_root`` (the root that
    follows from ``found`` and these siblings) and ``verified`` (it is the
    root).  Rows that share a doc_id or have none are leaves of their own,
    ordered by digest.  An empty table gives no rows.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    passes = _passes(_numbered(docs.select(tree.alias("tree"), "doc_id", "hash", "found"), ["doc_id", "hash", "found"]))
    subroots = _numbered(passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash"), ["of"])
    upper = _passes(subroots)
    top = upper[-1].first()

    columns = f"tree string, at bigint, subroot string, way {WAY}"
    ways = upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.array().cast(WAY).alias("way"))
    for nodes in reversed(upper[:-1]):
        ways = _down(nodes, ways, _ways, columns)
    ways = ways.join(subroots.select("at", "of", "hash"), "at").select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("hash").alias("subroot"), "way")
    for nodes in reversed(passes[1:-1]):
        ways = _down(nodes, ways, _ways, columns)
    proofs = _down(passes[0], ways, _proofs, "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(top and top["hash"]).cast("string")
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))

"""Near-duplicate embeddings through hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.components import connected_components
from stakeledger.llm.nearest import usable
from stakeledger.session import materialize

SHARD = 2048  # vectors in a shard, about
DEGREE = 16  # neighbours of a node in each layer
AUDITED, RECALL = 64, 1.0  # queries whose links are counted exactly, and the part of these that a beam must find


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar nodes that each query reaches from its entry node: nodes (-1: none) and similarities.

    All queries walk in step.  Each step visits the neighbours of the four best
    nodes that a query has not left from yet.
    """
    n = len(queries)
    rows = np.arange(n)
    seen = np.zeros((n, len(vectors)), bool)
    seen[rows, entry] = True
    node, left = np.full((n, beam), -1, np.int32), np.ones((n, beam), bool)
    alike = np.full((n, beam), -np.inf, np.float32)
    node[:, 0], left[:, 0] = entry, False
    alike[:, 0] = np.einsum("ij,ij->i", queries, vectors[entry])
    wide = min(4, beam)
    while len(rows):
        open_ = np.where(left[rows], -np.inf, alike[rows])
        best = np.argpartition(-open_, wide - 1, axis=1)[:, :wide]
        there = np.take_along_axis(open_, best, 1) > -np.inf
        going = there.any(axis=1)
        rows, best, there = rows[going], best[going], there[going]
        if not len(rows):
            break
        left[rows[:, None], best] = True
        near = np.where(there[:, :, None], graph[node[rows[:, None], best]], -1).reshape(len(rows), -1)
        near.sort(axis=1)
        new = near >= 0
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        new &= ~seen[rows[:, None], near]
        which, column = np.nonzero(new)
        found = near[which, column]
        seen[rows[which], found] = True
        score = np.full(near.shape, -np.inf, np.float32)
        score[which, column] = np.einsum("ij,ij->i", queries[rows[which]], vectors[found])
        score = np.concatenate([alike[rows], score], axis=1)
        top = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        alike[rows] = np.take_along_axis(score, top, 1)
        node[rows] = np.take_along_axis(np.concatenate([node[rows], near], axis=1), top, 1)
        left[rows] = np.take_along_axis(np.concatenate([left[rows], np.zeros(near.shape, bool)], axis=1), top, 1)
    return np.where(alike > -np.inf, node, -1), alike


def _connect(graph: np.ndarray, vectors: np.ndarray, new: np.ndarray, node: np.ndarray) -> None:
    """Link new nodes with those found for them, both ways, keeping each node's nearest and a few far ones."""
    source = np.concatenate([np.repeat(new, node.shape[1]), node.ravel()])
    target = np.concatenate([node.ravel(), np.repeat(new, node.shape[1])])
    good = (source >= 0) & (target >= 0) & (source != target)
    touched = np.unique(source[good])
    held = graph[touched]
    source = np.concatenate([source[good], np.repeat(touched, held.shape[1])[held.ravel() >= 0]])
    target = np.concatenate([target[good], held.ravel()[held.ravel() >= 0]])
    pairs = np.unique(source.astype(np.int64) * len(vectors) + target)
    source, target = pairs // len(vectors), pairs % len(vectors)
    alike = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-alike, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    count = np.bincount(source, minlength=len(vectors))[source]
    # Three quarters of the places go to the nearest nodes, the rest evenly to the others.
    near = DEGREE * 3 // 4
    far = near + (place - near) * (DEGREE - near) // np.maximum(count - near, 1)
    slot = np.where((place < near) | (count <= DEGREE), place, far)
    graph[touched] = -1
    graph[source[::-1], slot[::-1]] = target[::-1]


def build_layers(vectors: np.ndarray, beam: int = 48) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph over unit vectors, from the top: nodes of the layer and their neighbours.

    Every layer holds a sixteenth of the nodes of the one below.  Nodes enter a
    layer in batches that double it, each from the nearest node of the layer above.
    """
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > DEGREE:
        sizes.append(-(-sizes[-1] // DEGREE))
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    for size in reversed(sizes):
        members = order[:size]
        own = vectors[members]
        entry = descend(vectors, layers, own)
        graph = np.full((size, DEGREE), -1, np.int32)
        at = 1
        while at < size:
            to = min(size, at * 2)
            node, _ = beam_search(own[:at], graph[:at], np.minimum(entry[at:to], at - 1), own[at:to], min(beam, at))
            _connect(graph, own, np.arange(at, to), node)
            at = to
        layers.append((members, graph))
    return layers


def descend(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the next layer: the place there of the nearest node found in the layers given.

    A layer's nodes are the first nodes of the one below, so places carry over.
    """
    entry = np.zeros(len(queries), np.int64)
    for members, graph in layers:
        node, alike = beam_search(vectors[members], graph, entry, queries, min(4, len(members)))
        entry = node[np.arange(len(queries)), alike.argmax(axis=1)]
    return entry


def links_in_shard(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more, both given as unit vectors in double precision.

    Beams double until they find the links of audited queries that a full
    comparison finds, and for every query whose beam holds nothing but links.
    What beams find is compared again in double precision.
    """
    small, asked = vectors.astype(np.float32), queries.astype(np.float32)
    members, graph = layers[-1]
    entry = descend(small, layers[:-1], asked)
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    truth = queries[audited] @ vectors.T >= least
    beam, todo, found = 64, np.arange(len(queries)), []
    passed = False
    while len(todo):
        beam = min(beam, len(members))
        node, alike = beam_search(small[members], graph, entry[todo], asked[todo], beam)
        full = (alike.min(axis=1) >= least - 1e-3) & (beam < len(members))
        who, column = np.nonzero(alike >= least - 1e-3)
        query, vector = todo[who], members[node[who, column]]
        real = np.einsum("ij,ij->i", queries[query], vectors[vector]) >= least
        query, vector = query[real], vector[real]
        if not passed:
            got = np.zeros_like(truth)
            at = np.searchsorted(audited, query)
            inside = (at < len(audited)) & (audited[np.minimum(at, len(audited) - 1)] == query)
            got[at[inside], vector[inside]] = True
            ready = ~full[np.searchsorted(todo, audited)]
            passed = (got & truth)[ready].sum() >= RECALL * truth[ready].sum() or beam == len(members)
            if not passed:
                beam *= 2
                continue
        done = ~full[np.searchsorted(todo, query)]
        found.append((query[done], vector[done]))
        todo, beam = todo[full], beam * 2
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _unit(rows: list[np.ndarray]) -> np.ndarray:
    whole = np.stack(rows).astype(np.float64)
    return whole / np.sqrt((whole * whole).sum(axis=1))[:, None]


def _index(frame: pd.DataFrame) -> pd.DataFrame:
    """One shard as a row: its nodes, their copies, unit vectors and graph layers."""
    vectors = _unit(frame["vector"].tolist())
    layers = build_layers(vectors.astype(np.float32))
    return pd.DataFrame(
        {
            "label": [frame["label"].iloc[0]], "shard": [frame["shard"].iloc[0]], "nodes": [frame["node"].tolist()], "copies": [frame["copies"].tolist()],
            "vectors": [vectors.tobytes()], "members": [[m.astype(np.int64).tobytes() for m, _ in layers]], "graphs": [[g.tobytes() for _, g in layers]],
        }
    )


def _search(least: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                vectors = np.frombuffer(row.vectors, np.float64).reshape(len(row.nodes), -1)
                queries = np.frombuffer(row.vectors_2, np.float64).reshape(len(row.nodes_2), -1)
                layers = [(np.frombuffer(m, np.int64), np.frombuffer(g, np.int32).reshape(-1, DEGREE)) for m, g in zip(row.members, row.graphs)]
                query, vector = links_in_shard(vectors, layers, queries, least)
                same = row.shard == row.shard_2
                if same:  # a link counts for both ends, whichever of them found it
                    query, vector = query[query != vector], vector[query != vector]
                    both = np.unique(np.concatenate([query * len(vectors) + vector, vector * len(vectors) + query]))
                    query, vector = both // len(vectors), both % len(vectors)
                shift = 0 if same else len(queries)
                n = shift + len(vectors)
                root = local_roots(n, query, vector + shift)
                links = np.bincount(query, np.asarray(row.copies, float)[vector], n)
                if not same:
                    links += np.bincount(vector + shift, np.asarray(row.copies_2, float)[query], n)
                names = np.concatenate([row.nodes_2, row.nodes]) if shift else np.asarray(row.nodes)
                linked = links > 0
                yield pd.DataFrame({"node": names[linked], "root": names[root[linked]], "links": links[linked].astype(np.int64)})

    return run


def embedding_links(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and find their groups.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Equal vectors of a
    label are one node.  A label's nodes are dealt into shards of about 2,048,
    each with a graph of its own; every shard is searched for the nodes of every
    shard of its label.  Recall is audited in each search and was complete on
    all tables measured; a link that is returned is certain.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest vec_id that can be reached, its
    own included) and ``kept`` (vec_id = component_id).  Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without a label
    link with nothing.  Vectors of different lengths never link.  An empty table
    gives no rows.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), F.col("label").cast("string").alias("label"))
    whole = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("group", F.when(whole, F.concat_ws("/", F.size("vector"), "label")))
    nodes = rows.where("group is not null").groupBy("group", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    nodes = materialize(nodes.withColumn("node", F.concat_ws(":", F.coalesce("vec_id", F.lit(-1)), F.xxhash64("group", "vector"))), "nodes")
    shards = nodes.groupBy("group").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = nodes.join(shards, "group").select(F.col("group").alias("label"), F.pmod(F.xxhash64("node"), F.col("shards")).alias("shard"), "node", "copies", "vector")
    index = materialize(
        dealt.groupBy("label", "shard").applyInPandas(_index, "label string, shard long, nodes array<string>, copies array<long>, vectors binary, members array<binary>, graphs array<binary>"),
        "graphs",
    )
    asked = index.select("label", *(F.col(c).alias(f"{c}_2") for c in ("shard", "nodes", "copies", "vectors")))
    named = index.select("label", "shard")
    pairs = named.join(named.withColumnRenamed("shard", "shard_2"), "label").where("shard_2 <= shard")
    pairs = pairs.join(asked, ["label", "shard_2"]).join(index, ["label", "shard"]).repartition(max(1, min(pairs.count(), 10_000)), "label", "shard", "shard_2")
    found = materialize(pairs.mapInPandas(_search(least), "node string, root string, links long"), "links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = placed.join(smallest, "component").join(counts, "node", "left").select(
        "group", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["group", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group among those of its label with a cosine of 0.93 or more."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Exact search for the vectors with the largest inner products, through vector approximations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 256  # cells per component of the approximation: one byte each
CANDIDATES, QUERIES = 4096, 2048  # rows in a block of each side


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))



def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows with vectors of one length as one row: their ids and their components, each in one binary."""
    vectors = np.stack(rows["vector"]).astype(np.float64)
    return pd.DataFrame({"width": [vectors.shape[1]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as blocks of at most ``CANDIDATES`` rows of one part."""
    for frame in frames:
        for at in range(0, len(frame), CANDIDATES):
            part = frame.iloc[at : at + CANDIDATES]
            for (name, _), rows in part.groupby(["part", part["vector"].map(len)]):
                yield _block(rows).assign(part=name)


def scan_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of one block that reach ``least``: query positions, vector ids and scores.

    Every component is first replaced by its cell, one of 256 equal parts of the
    component's range in the block.  A score lies within a known distance of the
    product with the cells' middles, so the kth largest lower bound, of this
    block or of those before it (``least``), rules out most vectors.  Exact
    vectors are then read in the order of their upper bounds, in waves, until a
    query's kth exact score is above the next bound.  ``least`` rises to each
    query's kth best score so far as this block shows it.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.where(high > low, (high - low) / CELLS, 1.0)
    cells = np.minimum(((vectors - low) / width).astype(np.int64), CELLS - 1)
    middles = queries @ (low + (cells + 0.5) * width).T
    # Half a cell in every component, and a little for rounding.
    slack = (np.abs(queries) @ (width / 2) + 1e-9 * (1 + np.abs(queries) @ np.maximum(np.abs(low), np.abs(high))))[:, None]
    middles[query_ids[:, None] == ids[None, :]] = -np.inf
    bound = least[:, None]
    if k < len(ids):
        bound = np.maximum(bound, np.partition(middles, len(ids) - k, axis=1)[:, len(ids) - k, None] - slack)
    who, what = np.nonzero((middles + slack >= bound) & (middles > -np.inf))
    upper = (middles[who, what] + slack[who, 0])
    order = np.lexsort((-upper, who))
    who, what, upper = who[order], what[order], upper[order]
    first = np.searchsorted(who, np.arange(len(queries) + 1))
    place = np.arange(len(who)) - first[who]
    exact = np.full(len(who), -np.inf)
    at, step = 0, 2 * k
    while True:
        wave = np.flatnonzero((place >= at) & (place < at + step) & (upper >= least[who]))
        if not len(wave):
            break
        exact[wave] = np.einsum("ij,ij->i", queries[who[wave]], vectors[what[wave]])
        at, step = at + step, step * 2
        ranked = exact[np.lexsort((-exact, who))]
        full = np.flatnonzero(np.diff(first) >= k)
        least[full] = np.maximum(least[full], ranked[first[full] + k - 1])
    order = np.lexsort((ids[what], -exact, who))
    keep = order[(place < k) & (exact[order] >= least[who]) & (exact[order] > -np.inf)]
    return who[keep], ids[what[keep]], exact[keep]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query vector.

    Both tables have ``id`` (long) and ``vector`` (array of numbers).  Every
    block of about 2,048 queries visits every part of the vectors, and there
    goes through blocks of 4,096, keeping each query's kth best score so far.  A
    task thus holds one block of each side at any size, and each visit gives at
    most k rows a query and block.  A vector with a query's own id is not among
    its results; ties go to the smaller id.  Rows with null ids, with vectors
    that are null or empty or hold null or non-finite components, and pairs of
    different lengths take no part.  If either table is empty, so is the result.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (double).
    """
    spark = vectors.sparkSession
    good = F.col("id").isNotNull() & usable(F.col("vector"))
    as_doubles = F.col("vector").cast("array<double>").alias("vector")
    vectors, queries = vectors.where(good).select("id", as_doubles), queries.where(good).select("id", as_doubles)
    blocks = max(1, -(-queries.count() // QUERIES))
    # Parts of 16 blocks, or smaller ones as long as some cores would have none.
    n = -(-vectors.count() // CANDIDATES)
    parts = max(1, -(-n // 16), min(n, 2 * spark.sparkContext.defaultParallelism))
    asked = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.size("vector")).applyInPandas(
        lambda key, rows: _block(rows).assign(block=key[0]), "block int, width int, ids binary, vectors binary"
    )
    asked = asked.select("block", "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition(parts, "part")
    packed = dealt.mapInPandas(_pack, "width int, ids binary, vectors binary, part int")
    visits = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = visits.join(asked, ["part", "block", "width"])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = {}  # per block of queries, the kth best scores so far
        for frame in frames:
            for row in frame.itertuples():
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                so_far = least.setdefault((row.block, row.width), np.full(len(query_ids), -np.inf))
                who, what, score = scan_block(
                    ids, np.frombuffer(row.vectors, np.float64).reshape(len(ids), -1),
                    query_ids, np.frombuffer(row.queries, np.float64).reshape(len(query_ids), -1), k, so_far,
                )
                yield pd.DataFrame({"query_id": query_ids[who], "id": what, "score": score})

    found = pairs.select("block", "width", "ids", "vectors", "query_ids", "queries").mapInPandas(scan, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, scored in whole 64ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = top_products(whole, whole.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))

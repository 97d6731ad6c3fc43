"""Packing documents into training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.totals import hash_part, running_total
from stakeledger.llm.words import WORD
from stakeledger.session import materialize


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper limits of at most ``buckets`` length buckets that need the least padding in all.

    ``lengths`` rise; ``counts`` says how many documents have each.  Dynamic
    programming over the number of buckets and the last length covered.  A
    bucket from length i to j pads its documents to lengths[j], so with the
    documents before i counted in docs[i], the best i for j has the least
    best[i - 1] - docs[i] * lengths[j].  These are lines over rising lengths,
    and each round keeps only those that are lowest somewhere ahead.
    """
    lengths = [int(x) for x in lengths]
    docs = [0, *np.cumsum(counts, dtype=np.int64).tolist()]
    n = len(lengths)
    best, cuts = [docs[j + 1] * lengths[j] for j in range(n)], []
    for _ in range(min(buckets, n) - 1):
        before, lowest, at = [0, *best[:-1]], [], 0
        cut = np.zeros(n, np.int64)
        for j, length in enumerate(lengths):
            while len(lowest) - at >= 2:
                a, b = lowest[-2:]
                # The last line is never lowest if the new one passes the line before it first.
                if (before[j] - before[a]) * (docs[b] - docs[a]) > (before[b] - before[a]) * (docs[j] - docs[a]):
                    break
                lowest.pop()
            lowest.append(j)
            value = lambda i: before[i] - docs[i] * length
            while at + 1 < len(lowest) and value(lowest[at + 1]) <= value(lowest[at]):
                at += 1
            cut[j] = lowest[at]
            best[j] = value(lowest[at]) + docs[j + 1] * length
        cuts.append(cut)
    limits, j = [lengths[-1]], n - 1
    for cut in reversed(cuts):
        j = int(cut[j]) - 1
        if j < 0:
            break
        limits.append(lengths[j])
    return limits[::-1]


def pack_by_length(docs: DataFrame, length: Column | None = None, buckets: int = 16, budget: int = 65_536, time: Column | None = None) -> DataFrame:
    """Put every document into a batch of documents of similar length.

    ``length`` is a document's number of tokens (by default its words).  The
    global histogram of lengths decides the buckets, so that each one's limit is
    its longest document.  (A corpus of N tokens has at most sqrt(2 N) different
    lengths above 0, which the driver can hold.)  A bucket with the limit L fills batches of budget // L documents, at least one, each padded to L.

    ``time`` says when in training, from 0 to 1, a document is due.  Each bucket
    is filled in this order, so its batches follow the curriculum and copies of
    a document for different times lie apart.  Without it, the order is random
    but fixed, and equal rows take neighbouring slots.

    Returns all columns of ``docs`` in the struct ``row``, with ``length``,
    ``padded_length`` (the bucket's limit), ``batch`` (from 0 in each bucket)
    and ``slot`` (from 0 in each batch).  Null and empty texts have length 0 and
    share a bucket with the shortest.  An empty table gives no rows.
    """
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0))
    order = F.xxhash64("doc_id", "text")
    due = F.lit(0.0) if time is None else F.coalesce(time, F.lit(0.0))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(length if length is not None else words, F.lit(0)).cast("long").alias("length"),
        order.alias("_order"), due.alias("_time"), (hash_part(order) if time is None else F.floor(due * 4096)).alias("_part"), F.lit(1).alias("_one"),
    )
    # Only counts are written; lengths are found again when the documents move, which is cheaper than a copy of them.
    counts = materialize(rows.groupBy("length", "_part").agg(F.sum("_one").alias("_one")), "lengths")
    histogram = sorted((r["length"], r["n"]) for r in counts.groupBy("length").agg(F.sum("_one").alias("n")).collect())
    limits = best_limits(*np.array(histogram, np.int64).T, buckets) if histogram else [0]
    # Never null, or Spark would test it for null in the scan and count the words once for every limit.
    limit = F.coalesce(F.element_at(F.filter(F.array(*(F.lit(x).cast("long") for x in limits)), lambda x: x >= F.col("length")), 1), F.lit(limits[-1]).cast("long"))
    placed = running_total(
        rows.withColumn("padded_length", limit), "padded_length", "_part", [F.col("_time"), F.col("_order")], "_one", "_at", counts.withColumn("padded_length", limit)
    )
    size = F.greatest(F.floor(F.lit(budget) / F.greatest(F.col("padded_length"), F.lit(1))), F.lit(1))
    return placed.select(
        "row", "length", "padded_length",
        F.floor(F.col("_at") / size).cast("long").alias("batch"),
        (F.col("_at") % size).cast("int").alias("slot"),
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's batch and slot in padded batches of up to 65,536 tokens."""
    packed = pack_by_length(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return packed.select("row.doc_id", "length", "padded_length", "batch", "slot")

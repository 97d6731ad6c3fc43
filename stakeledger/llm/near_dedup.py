"""Near-duplicate documents by SetSketch signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.components import connected_components
from stakeledger.llm.words import mix, slices, span_hashes, split_words, word_hashes
from stakeledger.session import materialize

# SetSketch parameters: a register holds the truncated logarithm to BASE of the
# smallest of exponentially distributed values with the rate RATE.
BASE, RATE = 1.001, 20.0
REGISTERS, BAND = 120, 5  # registers in a sketch, and in each of its bands
RANDOM_HEADS = 1  # turns of comparing a band's sets with one random set of it
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_TEXT_BITS = np.uint64(12)  # texts of one slice are numbered above the hashes
PARITY_WORDS = 32  # 64-bit words of a set's parity bits


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as rising 52-bit hashes, and where each text's begin.

    A shingle is ``size`` words in a row, or all words of a shorter text; A-Z count as a-z.
    """
    words = split_words(column, lower=True)
    names, counts = word_hashes(words), np.diff(words.first)
    start = np.arange(len(names))
    left = words.first[1:][words.text] - start
    begins = (left >= size) | ((start == words.first[:-1][words.text]) & (left > 0))
    start = start[begins]
    hashes = span_hashes(names, start, start + np.minimum(left[begins], size))
    text = np.repeat(np.arange(len(counts)), np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))).astype(np.uint64)
    keys = np.sort((text << (np.uint64(64) - _TEXT_BITS)) | (hashes >> _TEXT_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << (np.uint64(64) - _TEXT_BITS))
    return keys << _TEXT_BITS, np.append(first, len(keys))


def set_names(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A 128-bit name for each text's set of shingles."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
    both = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
    return [row.tobytes() for row in both]


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The SetSketch registers of each non-empty set, one row a set.

    A register of a union is the larger of the registers of its parts.
    """
    least = np.empty((REGISTERS, len(first) - 1), np.uint64)
    hashes = mix(hashes)
    for i, factor in enumerate(_FACTORS):
        np.minimum.reduceat(hashes * factor, first[:-1], out=least[i])
    smallest = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def parity_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set and each of 2,048 classes of shingles, whether the set holds an odd number of the class; one row of 64-bit words a set.

    Two sets differ in at least as many shingles as in bits.
    """
    bits = PARITY_WORDS * 64
    odd = np.zeros((len(first) - 1, bits), np.uint8)
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * bits + (hashes >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    place, count = np.unique(place, return_counts=True)
    odd.ravel()[place] = count & 1
    return np.packbits(odd, axis=1).view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes each pair's registers most likely, given the sizes of both sets.

    It depends only on how many registers are larger on either side.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = chance(u - v * grid), chance(v - u * grid)
    fit = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.clip(1 - p - q, 1e-12, 1))
    fit[grid > np.minimum(u / v, v / u) + 0.005] = -np.inf
    return grid[0, fit.argmax(axis=1)]


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_name`` and ``registers`` (both null for an empty set) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingles(part.column("text"), size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                names = set_names(hashes, first)
                rows = dict(zip(full.tolist(), registers(hashes, np.append(first[full], len(hashes))))) if len(full) else {}
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(counts.astype(np.int64)),
                        pa.array([names[i] if i in rows else None for i in range(len(counts))], pa.binary()),
                        pa.array([rows[i].tobytes() if i in rows else None for i in range(len(counts))], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_name", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_name binary, registers binary")


def _plausible(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose sketches suggest a similarity of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("registers_a", "registers_b"))
                likely = likely_similarity(a, b, *(batch.column(c).to_numpy().astype(np.float64) for c in ("n_a", "n_b")))
                yield batch.select(["a", "b"]).filter(pa.array(likely >= least))

    side = lambda s: sets.select(F.col("set_name").alias(s), F.col("registers").alias(f"registers_{s}"), F.col("n_shingles").alias(f"n_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a binary, b binary")


def _full_sets(docs: DataFrame, sets: DataFrame, names: DataFrame, size: int) -> DataFrame:
    """All shingles of the sets named and their parity bits, from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingles(part.column("text"), size)
                parity = parity_bits(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(set_names(hashes, first), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(parity) + 1) * PARITY_WORDS, pa.int32()), pa.array(parity.ravel())),
                    ],
                    names=["set_name", "shingles", "parity"],
                )

    wanted = names.join(sets, "set_name").select("doc_id").distinct()
    full = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text").mapInArrow(run, "set_name binary, shingles array<long>, parity array<long>")
    return materialize(full.join(names, "set_name", "left_semi").dropDuplicates(["set_name"]), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are at least ``percent`` % similar."""
    pairs = materialize(_plausible(pairs, sets, percent / 100 - 0.15), "plausible")
    side = lambda s: full.select(F.col("set_name").alias(s), F.col("shingles").alias(f"shingles_{s}"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    similar = 100 * F.col("common") >= percent * (F.size("shingles_a") + F.size("shingles_b") - F.col("common"))
    return compared.where(similar).select("a", "b")


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (``set_name``, ``component``) after those that links join have become one."""
    end = lambda s: groups.select(F.col("set_name").alias(s), F.col("component").alias(f"component_{s}"))
    ends = links.join(end("a"), "a").join(end("b"), "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    merged = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return materialize(groups.join(merged, "component", "left").select("set_name", F.coalesce("merged", "component").alias("component")), "groups")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of bands that still hold more than one group, with their groups."""
    placed = members.join(groups, "set_name")
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("band")
    return materialize(placed.join(mixed, "band"), "apart")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % similar.

    Equal sets are one node from the start.  Sets that agree in a whole band of
    registers are candidates.  Each is first compared with the most copied set
    of its band, then with a few random ones it is not yet connected to, which
    joins a group of copies without pairing its members.  In the end all pairs
    of a band that are still apart are compared, so no link between groups is
    missed; parity bits rule out most of these pairs for certain.  A pair is compared by its whole sets if its sketches make a
    similarity near the limit likely.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that can be reached over links, its own included) and ``kept``
    (doc_id = component_id).  Null texts and texts without words have no
    shingles and link with nothing.  Rows that repeat a doc_id are told apart by
    their text; rows with a null doc_id are kept and have a null component
    unless they share one with others.  An empty table gives no rows.
    """
    sketches = materialize(sketch(docs, size), "sketches")
    sets = materialize(
        sketches.where("n_shingles > 0").groupBy("set_name")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")),
        "sets",
    )
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    members = sets.select("set_name", "copies", "n_shingles", F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = materialize(members.join(shared, "band"), "bands")
    names = members.select("set_name").distinct()
    full = _full_sets(docs, sets, names, size)
    groups = names.withColumn("component", F.col("set_name"))
    pair = (F.least("set_name", "head").alias("a"), F.greatest("set_name", "head").alias("b"))
    for turn in range(1 + RANDOM_HEADS):
        weight = F.xxhash64(F.lit(turn), "band", "set_name") if turn else F.col("copies")
        apart = _apart(members, groups)
        head = apart.groupBy("band").agg(F.max(F.struct(weight.alias("weight"), F.col("set_name"), F.col("component"))).alias("head"))
        tried = apart.join(head.select("band", F.col("head.set_name").alias("head"), F.col("head.component").alias("other")), "band").where("component != other")
        groups = _merge(groups, _verified(tried.select(*pair).distinct(), sets, full, percent))

    apart = _apart(members, groups)
    # Sets that meet in several bands are paired only in the first of them.
    own = apart.groupBy("set_name").agg(F.collect_list("band").alias("bands"))
    sides = materialize(apart.join(own, "set_name").join(full.select("set_name", "parity"), "set_name"), "sides")
    other = sides.select("band", *(F.col(c).alias(f"{c}_2") for c in ("set_name", "component", "n_shingles", "parity", "bands")))
    first_band = F.array_min(F.array_intersect("bands", "bands_2")) == F.col("band")
    # The parity bits prove most pairs of a large group to be too different before they become rows.
    differ = F.aggregate(F.zip_with("parity", "parity_2", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = F.col("n_shingles") + F.col("n_shingles_2")
    alike = (100 + percent) * F.greatest(differ, F.abs(F.col("n_shingles") - F.col("n_shingles_2"))) <= (100 - percent) * both
    rest = sides.join(other, "band").where((F.col("component") != F.col("component_2")) & (F.col("set_name") < F.col("set_name_2")) & alike & first_band)
    groups = _merge(groups, _verified(rest.select(F.col("set_name").alias("a"), F.col("set_name_2").alias("b")), sets, full, percent))

    named = sets.join(groups, "set_name", "left").select("set_name", "doc_id", F.coalesce("component", "set_name").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_name").join(named.select("set_name", "component").join(smallest, "component"), "set_name", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group by two-word shingles, 80 % similar or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2)

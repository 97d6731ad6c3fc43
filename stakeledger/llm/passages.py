"""Removing passages that already stand earlier in a corpus, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.words import Words, mix, slices, span_hashes, split_words, word_hashes

BUCKET_BYTES = 16 << 20  # text whose windows meet in one bucket, about


def _pack(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places in rising order as each document's id, its number of places, and their distances."""
    cut = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, int)
    steps = np.diff(starts, prepend=0)
    steps[cut] = starts[cut]
    return docs[cut].tobytes(), np.diff(np.append(cut, len(docs))).astype(np.int32).tobytes(), steps.astype(np.int32).tobytes()


def _unpack(docs: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    docs, counts, steps = np.frombuffer(docs, np.int64), np.frombuffer(counts, np.int32), np.frombuffer(steps, np.int32)
    total = np.cumsum(steps, dtype=np.int64)
    cut = np.cumsum(counts) - counts
    return np.repeat(docs, counts), total - np.repeat(total[cut] - steps[cut], counts)


def _unpack_all(rows: list[dict], *names: str) -> tuple[np.ndarray, np.ndarray]:
    """The places in three columns of several packed rows."""
    ids, place = zip(*(_unpack(*(row[c] for c in names)) for row in rows))
    return np.concatenate(ids), np.concatenate(place)


def _short(hashes: np.ndarray, bits: int) -> bytes:
    """Seven bytes of each hash after its first ``bits`` bits, which the bucket's number tells."""
    rest = (hashes << np.uint64(bits)) >> np.uint64(8)
    return np.ascontiguousarray(rest.view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()


def _copies(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the first of their hash, and which start later than that one."""
    order = np.lexsort((starts, docs, hashes))
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    first, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    first[order] = new
    later[order] = (docs != docs[head]) | (starts != starts[head])
    return first, later


def copied_windows(docs: DataFrame, length: int) -> DataFrame:
    """Where windows of ``length`` words start that also start earlier.

    Windows meet in buckets by their hash.  Each slice of a partition sends one
    row to a bucket, with the places and hashes of the windows that come first
    in the slice and only the places of their copies, so a passage that is
    everywhere adds one entry a slice.  What a bucket finds goes on in one row
    for each group of documents, where the finds of all buckets meet.  A larger
    corpus gets more buckets and more groups.

    Returns one row for each document with such windows: ``doc_id`` and
    ``starts``, rising 32-bit word numbers in a binary.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    bits = max(4, (size // BUCKET_BYTES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", most_bytes=4 << 20, most_rows=1 << 20):
                part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(zero_copy_only=False), kind="stable")))
                words = split_words(part.column("text"))
                text, start = words.text, np.arange(len(words.start))
                whole = words.first[1:][text] - start >= length
                hashes = span_hashes(word_hashes(words), start[whole], start[whole] + length)
                place = (start - words.first[text])[whole]
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text[whole]]
                first, later = _copies(hashes, ids, place)
                bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[b] : cuts[b + 1]]
                    heads, rest = own[first[own]], own[later[own] & ~first[own]]
                    rows.append((int(b), _short(hashes[heads], bits), *_pack(ids[heads], place[heads]), *_pack(ids[rest], place[rest])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 7)] if rows else [pa.array([], t) for t in [pa.int32()] + [pa.binary()] * 7], names=sent)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint8) for r in rows]).reshape(-1, 7)
        hashes = np.pad(hashes, ((0, 0), (0, 1))).view(np.uint64).ravel()
        ids, place = _unpack_all(rows, "docs", "counts", "steps")
        later = _copies(hashes, ids, place)[1]
        ids_again, place_again = _unpack_all(rows, "docs_again", "counts_again", "steps_again")
        ids, place = np.concatenate([ids[later], ids_again]), np.concatenate([place[later], place_again])
        group = (mix(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
        order = np.lexsort((place, ids, group))
        ids, place = ids[order], place[order]
        cuts = np.searchsorted(group[order], np.arange((1 << bits) + 1))
        full = np.flatnonzero(np.diff(cuts))
        packed = [_pack(ids[cuts[g] : cuts[g + 1]], place[cuts[g] : cuts[g + 1]]) for g in full]
        return pa.table([pa.array(full, pa.int32()), *(pa.array([row[i] for row in packed], pa.binary()) for i in range(3))], names=["group", "docs", "counts", "steps"])

    def gather(table: pa.Table) -> pa.Table:
        ids, place = _unpack_all(table.to_pylist(), "docs", "counts", "steps")
        order = np.lexsort((place, ids))
        ids, place = ids[order], place[order].astype(np.int32)
        cut = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        return pa.table({"doc_id": pa.array(ids[cut]), "starts": pa.array([p.tobytes() for p in np.split(place, cut[1:])], pa.binary())})

    sent = ["bucket", "hashes", "docs", "counts", "steps", "docs_again", "counts_again", "steps_again"]
    windows = docs.select("doc_id", "text").mapInArrow(send, "bucket int, " + ", ".join(f"{c} binary" for c in sent[1:]))
    found = windows.groupBy("bucket").applyInArrow(compare, "group int, docs binary, counts binary, steps binary")
    return found.groupBy("group").applyInArrow(gather, "doc_id long, starts binary")


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between."""
    start, end = words.start[kept], words.end[kept]
    sizes = end - start + 1
    to = np.concatenate([[0], np.cumsum(sizes)])
    out = words.data[np.minimum(np.repeat(start - to[:-1], sizes) + np.arange(to[-1]), len(words.data) - 1)] if len(start) else np.zeros(0, np.uint8)
    out[to[1:] - 1] = 32
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    offsets = to[first]
    # A text's last space goes: its bytes are copied without it.
    last = to[first[1:][first[1:] > first[:-1]]] - 1
    offsets = offsets - np.concatenate([[0], np.cumsum(first[1:] > first[:-1])])
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.delete(out, last)))


def remove_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same
    one.  Windows are judged on the input.  Two windows are the same if their
    hashes are, of which 60 bits or more are compared.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words left with one space between.  Null and empty texts have
    no words and give an empty text; texts under ``length`` words are never
    changed.  Rows that repeat a doc_id count as one document, so equal rows do
    not remove each other.  Null ids count as the smallest.
    """
    # The smallest long stands for a null id while documents are compared.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    found = copied_windows(docs, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                change = np.zeros(len(words.start) + length + 1, np.int64)
                for first, end, starts in zip(words.first, words.first[1:], part.column("starts").to_pylist()):
                    if starts:
                        at = np.unique(np.frombuffer(starts, np.int32)) + first
                        at = at[at + length <= end]
                        change[at] += 1
                        change[at + length] -= 1
                gone = np.cumsum(change)[: len(words.start)] > 0
                total = np.concatenate([[0], np.cumsum(gone)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(total)), _join_words(words, ~gone)],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    left = docs.join(found, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
    return left.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages of 20 or more words found earlier are removed."""
    left = remove_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

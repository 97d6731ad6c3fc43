"""A quality classifier for whole texts: hashed word n-grams and logistic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.words import mix, slices, split_words, word_hashes

TRAINING_ROWS = 6_000  # most labelled rows to learn from
BUCKETS = 1 << 18  # places that n-grams are hashed to


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed words and word pairs of each text, as places, values and where each text's begin.

    Each text's values have the length 1 in all, so long and short texts weigh alike.
    """
    words = split_words(column)
    names, text = word_hashes(words), words.text
    pair = text[1:] == text[:-1]
    names = np.concatenate([names, mix(names[:-1] * np.uint64(3) + names[1:])[pair]])
    text = np.concatenate([text, text[1:][pair]])
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(18)) | (names >> np.uint64(46)), return_counts=True)
    text, places = (keys >> np.uint64(18)).astype(np.int64), (keys & np.uint64(BUCKETS - 1)).astype(np.int32)
    values = np.log1p(counts)
    length = np.sqrt(np.bincount(text, values**2, minlength=len(column)))
    return places, (values / length[text]).astype(np.float32), np.searchsorted(text, np.arange(len(column) + 1))


@dataclass
class Ftrl:
    """Logistic regression trained by follow-the-regularised-leader with a rate for each place."""

    rate: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 5, seed: int = 1) -> tuple[np.ndarray, float]:
        """Weights and bias after ``passes`` over (places, values, label) examples in random order."""
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        order = np.random.default_rng(seed)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                places, values, label = examples[i]
                places, values = np.append(places, BUCKETS), np.append(values, 1.0)
                weights = self._weights(z[places], n[places])
                gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
                more = n[places] + gradient**2
                z[places] += gradient - (np.sqrt(more) - np.sqrt(n[places])) / self.rate * weights
                n[places] = more
        weights = self._weights(z, n)
        return weights[:-1].astype(np.float32), float(weights[-1])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.rate + self.l2))


def train_quality(labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit the classifier on ``text`` and ``label`` (0 or 1) of at most ``most_rows`` rows.

    The rows are those with the smallest hashes of their text, so the choice is
    random yet the same in every run.  Executors turn the texts into features;
    only these come to the driver.  Rows with a null text or label are left
    out.  With no rows left, every score is one half.
    """
    rows = labelled.where("text is not null and label is not null").select("text", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("at"))
    rows = rows.orderBy("at", "label").limit(most_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                places, values, first = ngram_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("at"), part.column("label"), *(pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (places, values))],
                    names=["at", "label", "places", "values"],
                )

    found = rows.mapInArrow(features, "at long, label int, places binary, values binary").collect()
    found.sort(key=lambda r: (r["at"], r["label"]))
    return Ftrl().fit([(np.frombuffer(r["places"], np.int32), np.frombuffer(r["values"], np.float32), r["label"]) for r in found])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) of every whole text.

    The score is the sparse dot product of a text's features with the weights.
    Null and empty texts have no features and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                places, values, first = ngram_features(part.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(weights[places] * values, dtype=np.float64)])
                total = sums[first[1:]] - sums[first[:-1]] + bias
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    # The labels are chosen before their texts are read, so only these few rows travel.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)
    model = train_quality(docs.join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))

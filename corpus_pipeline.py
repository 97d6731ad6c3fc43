"""Prepares a document corpus for training, from raw texts to packed batches.

``run`` applies the stages in ``STAGES`` in turn.  Each stage takes all
documents that the one before kept, and each result is written as Parquet to
the shared folder before the next stage reads it, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.language import UNKNOWN, identify_languages, train_languages
from stakeledger.llm.lines import delete_repeated_lines
from stakeledger.llm.mixing import mix_sources, training_order
from stakeledger.llm.near_dedup import near_duplicates
from stakeledger.llm.packing import pack_by_length
from stakeledger.session import materialize


def _free(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores added as it takes to be none of the columns'."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def _by_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a name for each row's doc_id and text, since ids can be missing or shared by different texts; also returns its column."""
    row = _free(docs, "_row")
    return docs.withColumn(row, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")), row


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which at least half the words are in one known language.

    The languages are learned from the documents' own ``lang``.  Null texts and
    texts without a letter go.  The column ``lang`` stays as it was.
    """
    rows, row = _by_row(docs)
    found = identify_languages(rows.select(F.col(row).alias("doc_id"), "text"), train_languages(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(known, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier, from three lines or 20 words on; documents left without text go."""
    deleted = _free(docs, "lines_deleted")
    left = delete_repeated_lines(docs, deleted=deleted).where((F.col(deleted) == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % similar or more.

    It is the one with the smallest doc_id; documents without an id come last.
    Rows that are equal in doc_id and text count as one document.
    """
    rows, row = _by_row(docs)
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), size=5, percent=80)
    groups = found.select(F.col("doc_id").alias(row), "component_id").distinct().join(rows.select(row, "doc_id").distinct(), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").dropDuplicates([row]).select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, to meet the sources' weights, in the order of training.

    The column ``training_time`` says when, from 0 to 1, each copy is due.
    """
    return training_order(mix_sources(docs), "training_time")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into a padded batch; returns its text with the batch and slot.

    Batches of one length are numbered by training time; those of different
    lengths can be brought into one order by their ``training_time``.
    """
    placed = pack_by_length(docs, time=F.col("training_time"))
    return placed.select("row.doc_id", "row.text", "row.training_time", "length", "padded_length", "batch", "slot")


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

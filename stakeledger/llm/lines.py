"""Deleting runs of lines that already stand earlier in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.words import WORD
from stakeledger.session import materialize


def _runs(text: Column, min_lines: int, min_words: int) -> Column:
    """The runs of lines of a text that are worth deleting if they stand earlier, as an array.

    These are the runs of ``min_lines`` lines and the shorter ones of at least
    ``min_words`` words.  A run is left out if its parts without the first and
    without the last line are both long enough, since they cover it.  A text
    that is too short to hold any run is one as a whole, equal only to other
    whole texts.  Each has ``line`` (its first, from 0), ``lines`` (how many)
    and ``name``; equal runs have equal names.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(line).alias("name"), F.regexp_count(line, F.lit(WORD)).alias("words")))

    def from_line(all_lines: Column, at: Column) -> Column:
        here = [F.get(all_lines, at + k) for k in range(min_lines)]
        words = lambda first, end: sum((x["words"] for x in here[first:end]), F.lit(0))
        runs = []
        for n in range(1, min_lines + 1):
            enough = (words(0, n) >= min_words) if n < min_lines else F.lit(True)
            covered = (words(0, n - 1) >= min_words) & (words(1, n) >= min_words) if n > 1 else F.lit(False)
            run = F.struct(at.alias("line"), F.lit(n).alias("lines"), F.xxhash64(*(x["name"] for x in here[:n])).alias("name"))
            runs.append(F.when((at + n <= F.size(all_lines)) & enough & ~covered, run))
        return F.array_compact(F.array(*runs))

    def of_text(all_lines: Column) -> Column:
        n = F.size(all_lines)
        words = F.aggregate(all_lines, F.lit(0), lambda total, line: total + line["words"])
        whole = F.array(F.struct(F.lit(0).alias("line"), n.alias("lines"), F.xxhash64(F.lit("whole"), text).alias("name")))
        parts = F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda at: from_line(all_lines, at)))
        return F.when((n < min_lines) & (words > 0) & (words < min_words), whole).otherwise(parts)

    # The array of one element binds the lines to a name, so that they are made once for each text.
    return F.flatten(F.transform(F.array(lines), of_text))


def repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 20) -> DataFrame:
    """Where runs of lines start that also stand earlier in the corpus.

    Runs have ``min_lines`` lines, or fewer with ``min_words`` words or more.
    Of equal runs, the first in (doc_id, line) order is the original and the
    others are copies.

    Returns ``doc_id``, ``text_hash`` (which tells rows with one doc_id apart)
    and ``runs``, an array of ``line`` (from 0) and ``lines``.
    """
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(_runs(F.col("text"), min_lines, min_words)))
    runs = runs.withColumn("place", F.struct("doc_id", "text_hash", "line"))
    # Written first, so that the join can split the rows of a run with very many copies.
    originals = materialize(runs.groupBy("name").agg(F.min("place").alias("original"), F.max("place").alias("last")).where("original < last").drop("last"), "repeated-lines")
    return (
        runs.join(originals, "name")
        .where("original < place")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("line", "lines")).alias("runs"))
    )


def delete_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 20, deleted: str = "lines_deleted") -> DataFrame:
    """The documents without the runs of lines found earlier that have ``min_lines`` lines or ``min_words`` words.

    Earlier means a smaller doc_id, or the same document further up.  Maximal
    repeated runs are deleted whole, since the shortest runs that are long
    enough cover them.  Shorter runs, such as a heading, stay, but a text below
    both limits goes if an earlier document has the same text.  All columns
    stay; ``text`` is rewritten, and the column ``deleted`` counts what went.  A
    document that only repeats others keeps an empty text.  Null texts stay
    null, and rows that are equal in doc_id and text count as one document.
    """
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = repeated_runs(docs, min_lines, min_words).withColumnRenamed("doc_id", "_doc").withColumnRenamed("text_hash", "_hash")
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["line"], run["line"] + run["lines"] - 1))))
    lines = F.split("row.text", "\n")
    left = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")),
        lambda i: F.get(F.col("_lines"), i),
    )
    kept = joined.withColumn("_gone", gone).withColumn("_lines", lines)
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return kept.select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != deleted),
        F.when(F.col("runs").isNull(), 0).otherwise(F.size("_gone")).alias(deleted),
    )


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after repeated runs of three lines, or of 20 words, and more are deleted."""
    return delete_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))

"""Token counts of whole texts, looked up word by word instead of tokenized.

A tokenizer that drops white space gives a text as many tokens as its words
have, so only the lengths of words are needed.  They are found in two tiers:
a table of frequent words, broadcast once, and a cache that each Python worker
fills with the others as it meets them.  No word is ever shuffled.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakeledger.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"

COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"

# Longer words are rare and stay out of the table and the caches, which bounds both.
LONGEST_KEPT = 64


class WordLengths(dict):
    """Tokens per word (as UTF-8 bytes); words that are missing are encoded and kept."""

    def __init__(self, tokenizer: str, frequent: dict[bytes, int], most_words: int = 1 << 20):
        super().__init__(frequent)
        self.frequent = frequent
        self.most_words = most_words
        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        if self.tokens("a \n b") != self.tokens("a") + self.tokens("b"):
            raise ValueError("This tokenizer gives tokens to white space, so its words cannot be counted one by one.")

    def tokens(self, text: str) -> int:
        return len(self.encoder.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> int:
        n = self.tokens(word.decode("utf-8", "replace"))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most_words:  # start again from the frequent words
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: bytes) -> int:
        """Tokens of a whole text.  ``bytes.split`` cuts at ASCII white space only, which no token crosses."""
        return sum(map(self.__getitem__, text.split()))


def frequent_words(texts: DataFrame, tokenizer: str, rows: int = 1000, most_chars: int = 16384, most_words: int = 1 << 16) -> dict[bytes, int]:
    """Token counts of words that occur often at the start of the table: at most ``most_words`` of ``LONGEST_KEPT`` bytes.

    They come from the first ``most_chars`` characters of ``rows`` texts.  A
    word that is not among them costs each worker one encoding, so this choice
    changes the time taken and never a count.
    """
    seen = Counter()
    for (text,) in texts.where("text is not null").select(F.left("text", F.lit(most_chars))).take(rows):
        seen.update(w for w in text.encode().split() if len(w) <= LONGEST_KEPT)
    lengths = WordLengths(tokenizer, {})
    return {word: lengths[word] for word, times in seen.most_common(most_words) if times > 1}


# The cache of this Python worker, by the name of the count it serves; later tasks of the worker find it filled.
_caches: dict[str, WordLengths] = {}


def worker_cache(name: str, shared: Broadcast) -> WordLengths:
    if name not in _caches:
        _caches.clear()
        _caches[name] = WordLengths(*shared.value)
    return _caches[name]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document as the tokenizer file gives them, without tokens added at the ends.

    Strings of special tokens inside texts count as the library treats them by
    default: as one special token.  Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per
    row of ``docs``.  A null text counts as empty, with 0 of both; other columns
    play no part.  An empty table gives no rows.  The tokenizer file must be
    readable where this is called; executors get its text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    name = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent_words(texts, tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_cache(name, shared)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                tokens = [lengths.count(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return texts.mapInArrow(count, COUNTS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of a folder; ``TOKENIZER_DIR`` names the folder of tokenizer files."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

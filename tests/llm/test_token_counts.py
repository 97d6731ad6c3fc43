"""Token counts against the tokenizer applied to whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from stakeledger.llm.token_counts import TOKENIZER_FILE, WordLengths, count_tokens

# Made-up texts with control strings and characters that split or change in odd ways.
TEXTS = [
    None, "", " \n\t ", "The cat's hat isn't THE hat.", "a\x1cb\u0085c d　e", "<|endoftext|>x <|ENDOFTEXT|> < |endoftext|>",
    "é ́a İ ΣΣ 你好世界 \U0001f600\U0001f600", "x" * 30_000, "word " * 3000, "1234 5-6,7", "same text", "same text",
]


def test_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens int, n_bytes string").repartition(3)
    got = {r.doc_id: r for r in count_tokens(docs, path).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 2048), text
    assert count_tokens(docs.limit(0), path).count() == 0


def test_a_full_cache_starts_again_and_counts_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    small, large = WordLengths(tokenizer, {b"the": 1}, most_words=3), WordLengths(tokenizer, {})
    text = " ".join(f"the word{i}" for i in range(20)).encode()
    assert small.count(text) == large.count(text)
    assert len(small) <= 3 and small[b"the"] == 1


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            WordLengths(file.read(), {})

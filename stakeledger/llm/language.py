"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakeledger.llm.words import _BYTE_VALUES, LETTERS, Words, mix, slices, span_hashes, split_words, word_hashes

UNKNOWN = "und"
PLACES = 1 << 17  # places that word features are hashed to
SPAN = 16  # words in a training span
BLOCK = 32  # words that are worked through one after another; blocks go side by side


def word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of the chosen words, and where each word's begin.

    These are the word itself (the lexicon), its first and last two, three and
    four bytes, and all runs of three bytes.
    """
    start, end = words.start[chosen], words.end[chosen]
    values = _BYTE_VALUES[words.data]
    fixed = [(start, end)]
    for n in (2, 3, 4):
        fixed += [(start, np.minimum(start + n, end)), (np.maximum(end - n, start), end)]
    grams = np.maximum(end - start - 2, 1)
    first = np.concatenate([[0], np.cumsum(grams + len(fixed))])
    out = np.empty(first[-1], np.int64)
    for i, (a, b) in enumerate(fixed):
        out[first[:-1] + i] = mix(span_hashes(values, a, b) + np.uint64(i)) >> np.uint64(47)
    inside = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    begin = np.repeat(start, grams) + inside
    hashes = span_hashes(values, begin, np.minimum(begin + 3, np.repeat(end, grams)))
    out[np.repeat(first[:-1] + len(fixed), grams) + inside] = mix(hashes + np.uint64(99)) >> np.uint64(47)
    return out, first


def _letters_only(column: pa.Array) -> Words:
    return split_words(pc.utf8_lower(column.fill_null("")), kind=LETTERS)


@dataclass
class LanguageModel:
    """Weights of word features for each language, and of each language after each other."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def shares(self, column: pa.Array) -> np.ndarray:
        """The expected part of each text's words in each language; zeros for a text without words."""
        words = _letters_only(column)
        if not len(words.start):
            return np.zeros((len(column), len(self.languages)))
        _, chosen, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        places, first = word_features(words, chosen)
        scores = np.add.reduceat(self.weights[places], first[:-1], axis=0)
        scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -12))[which].astype(np.float64)
        return expected_shares(scores, words.first, np.exp(self.steps - self.steps.max()))


def expected_shares(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Mean posteriors of the states of chains, by forward-backward.

    ``scores`` (positive) has a row for each word of all chains, chain i being
    the words first[i] to first[i + 1]; ``steps`` the factors of one state after
    another.  A long chain is cut into blocks: the product of a block's steps
    carries the messages across it, so all blocks of all chains run side by side
    and the result is that of one pass over each chain.
    """
    k = scores.shape[1]
    count = np.diff(first)
    blocks = -(-count // BLOCK)
    start = np.concatenate([[0], np.cumsum(blocks)])
    chain = np.repeat(np.arange(len(count)), blocks)
    nth = np.arange(start[-1]) - start[chain]
    begin = first[chain] + nth * BLOCK
    size = np.minimum(first[chain + 1] - begin, BLOCK)
    # Blocks in order of size, so that the ones still running are always in front.
    order = np.argsort(-size, kind="stable")
    running = [int(x) for x in np.searchsorted(-size[order], -np.arange(BLOCK), side="left")]
    at, opens = begin[order], nth[order] == 0
    across = np.broadcast_to(np.eye(k), (len(order), k, k)).copy()
    for t, n in enumerate(running):
        if not n:
            break
        moved = across[:n] @ steps
        if t == 0:
            moved[opens[:n]] = across[:n][opens[:n]]
        across[:n] = moved * scores[at[:n] + t][:, None, :]
    whole = np.empty_like(across)
    whole[order] = across / across.max(axis=(1, 2), keepdims=True)
    before, after = np.ones((len(order), k)), np.ones((len(order), k))
    by_place = np.argsort(nth, kind="stable")
    cuts = np.searchsorted(nth[by_place], np.arange(1, blocks.max(initial=0)))
    for group in np.split(by_place, cuts)[1:]:
        message = np.einsum("ni,nij->nj", before[group - 1], whole[group - 1])
        before[group] = message / message.sum(axis=1, keepdims=True)
    for group in np.split(by_place, cuts)[:0:-1]:
        message = np.einsum("nij,nj->ni", whole[group], after[group])
        after[group - 1] = message / message.sum(axis=1, keepdims=True)
    forward = np.zeros((BLOCK, len(order), k))
    message = before[order]
    for t, n in enumerate(running):
        if not n:
            break
        moved = message[:n] @ steps
        if t == 0:
            moved[opens[:n]] = message[:n][opens[:n]]
        moved *= scores[at[:n] + t]
        message[:n] = moved / moved.sum(axis=1, keepdims=True)
        forward[t, :n] = message[:n]
    total = np.zeros((len(order), k))
    message = after[order]
    for t in range(BLOCK - 1, -1, -1):
        n = running[t]
        if not n:
            continue
        posterior = forward[t, :n] * message[:n]
        total[:n] += posterior / posterior.sum(axis=1, keepdims=True)
        back = (message[:n] * scores[at[:n] + t]) @ steps.T
        message[:n] = back / back.sum(axis=1, keepdims=True)
    by_chain = np.zeros((len(count), k))
    np.add.at(by_chain, chain[order], total)
    return by_chain / np.maximum(count, 1)[:, None]


def fit(spans: list[tuple[str, str]], passes: int = 4, batch: int = 64, seed: int = 3) -> LanguageModel:
    """Train on (language, text) spans by gradient steps on the likelihood of whole chains.

    A chain joins four spans.  Half of the joints change to a random language,
    as in code-switched text, which teaches the transitions.
    """
    languages = sorted({language for language, _ in spans})
    k = len(languages)
    weights, steps = np.zeros((PLACES, k), np.float32), np.zeros((k, k))
    squares, step_squares = np.full((PLACES, k), 1e-2, np.float32), np.full((k, k), 1e-2)
    if not spans:
        return LanguageModel([], weights, steps)
    words = _letters_only(pa.array([text for _, text in spans]))
    places, first = word_features(words, np.arange(len(words.start)))
    label = np.array([languages.index(language) for language, _ in spans])
    random = np.random.default_rng(seed)
    of = [np.flatnonzero(label == i) for i in range(k)]
    length = 4 * SPAN
    for _ in range(passes * len(spans) // (4 * batch) + 1):
        state = np.empty((batch, 4), int)
        state[:, 0] = random.integers(k, size=batch)
        for j in range(1, 4):
            state[:, j] = np.where(random.random(batch) < 0.5, state[:, j - 1], random.integers(k, size=batch))
        span = np.array([[of[s][random.integers(len(of[s]))] for s in row] for row in state])
        word = np.full((batch, length), -1)
        truth = np.zeros((batch, length), int)
        for i in range(batch):
            own = np.concatenate([np.arange(words.first[s], words.first[s + 1]) for s in span[i]])[:length]
            word[i, : len(own)] = own
            truth[i, : len(own)] = np.repeat(state[i], [words.first[s + 1] - words.first[s] for s in span[i]])[:length]
        there = word >= 0
        flat = word[there]
        sizes = first[flat + 1] - first[flat]
        used = places[np.repeat(first[flat] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        cuts = np.cumsum(sizes) - sizes
        scores = np.ones((batch, length, k))
        raw = np.add.reduceat(weights[used], cuts, axis=0)
        scores[there] = np.exp(np.maximum(raw - raw.max(axis=1, keepdims=True), -12))
        move = np.exp(steps - steps.max())
        forward, back = np.ones((length, batch, k)), np.ones((length, batch, k))
        forward[0] = scores[:, 0]
        for t in range(1, length):
            forward[t] = (forward[t - 1] @ move) * scores[:, t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            live = there[:, t + 1, None]
            back[t] = np.where(live, (back[t + 1] * scores[:, t + 1]) @ move.T, 1.0)
            back[t] /= back[t].sum(axis=1, keepdims=True)
        posterior = (forward * back).transpose(1, 0, 2)
        posterior /= posterior.sum(axis=2, keepdims=True)
        wanted = np.eye(k)[truth]
        slope = np.repeat((posterior - wanted)[there], sizes, axis=0).astype(np.float32)
        touched, where = np.unique(used, return_inverse=True)
        gradient = np.stack([np.bincount(where, slope[:, j], len(touched)) for j in range(k)], axis=1) / batch
        squares[touched] += gradient**2
        weights[touched] -= (0.3 * gradient / np.sqrt(squares[touched])).astype(np.float32)
        pairs = np.zeros((k, k))
        for t in range(1, length):
            live = there[:, t]
            joint = forward[t - 1][live, :, None] * move * (scores[live, t] * back[t][live])[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(pairs, (truth[live, t - 1], truth[live, t]), 1.0)
        pairs /= batch
        step_squares += pairs**2
        steps -= 0.3 * pairs / np.sqrt(step_squares)
    return LanguageModel(languages, weights, steps)


def train_languages(labelled: DataFrame, most_rows: int = 1_500, most_languages: int = 100) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``most_rows`` different texts of each language.

    These are the texts with the smallest hashes.  Each gives four spans of 16
    words, evenly spread over the whole text.  Rows with a null text or language
    are left out, and so are languages beyond the ``most_languages`` that have
    the most rows.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("at"))
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    chosen = rows.select("lang", "at").distinct().join(common.select("lang"), "lang")
    # The first of each of 256 parts of a language, then the first of all, so that no task sorts a whole language.
    for keys in (["lang", F.pmod("at", F.lit(256))], ["lang"]):
        chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("at"))).where(F.col("n") <= most_rows)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = text.split()
                for at in sorted({i * max(len(words) - SPAN, 0) // 3 for i in range(4)}):
                    found.append((lang, " ".join(words[at : at + SPAN])))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["lang", "text"])

    found = rows.join(F.broadcast(chosen.select("lang", "at")), ["lang", "at"], "left_semi").select("lang", "text").mapInArrow(spans, "lang string, text string")
    letters = found.where(F.col("text").rlike(r"\p{L}")).distinct().collect()
    return fit(sorted((r["lang"], r["text"]) for r in letters))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    Forward-backward gives each word's chance of each language; the language
    with most of a text's words wins, and its part of the words is the score.
    Null texts and texts without a letter are ``und`` with the score 0, as is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text", most_bytes=2 << 20):
                text = part.column("text")
                shares = model.shares(text) if model.languages else np.zeros((len(text), 1))
                known = pc.match_substring_regex(text, r"\pL").fill_null(False).to_numpy(zero_copy_only=False) & (shares.sum(axis=1) > 0)
                best = np.where(known, shares.argmax(axis=1), -1)
                score = np.where(known, np.minimum(shares.max(axis=1), 1.0), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

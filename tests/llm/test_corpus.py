"""Corpus tools against brute force, round trips and held-out rows, on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from stakeledger.llm.chat import format_conversations, read_back
from stakeledger.llm.embedding_dedup import embedding_links
from stakeledger.llm.language import expected_shares, identify_languages, train_languages
from stakeledger.llm.lines import delete_repeated_lines
from stakeledger.llm.near_dedup import near_duplicates, parity_bits
from stakeledger.llm.nearest import top_products
from stakeledger.llm.packing import best_limits, pack_by_length
from stakeledger.llm.passages import remove_passages
from stakeledger.llm.quality import score_quality, train_quality

DOCS = "doc_id long, text string, lang string, source string, size string, time string"


def _texts(n: int, seed: int = 1) -> list[str | None]:
    """Made-up texts: random words, with copies, near copies, one long text, an empty one and a null."""
    pick = random.Random(seed)
    words = [f"w{i}é" for i in range(300)]
    own = [" ".join(pick.choices(words, k=pick.randrange(1, 80))) for _ in range(n)]
    long = " ".join(pick.choices(words, k=5000))
    near = [re.sub(r"w1\w*", "X", t, count=1) for t in own[:10]]
    return own + own[:5] + near + [long, "Start " + long, "", " \n\t ", None, own[0] + "\n" + own[1] + "  " + own[0]]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns carry names that the tools use for their own results.
    rows = [(i, t, "xx" if i % 3 else None, [None, "a", "b", "é"][i % 4], "s", "t") for i, t in enumerate(_texts(60))]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_found_earlier_are_removed(docs):
    seen, want = set(), {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = _words(row.text)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[row.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_passages(docs).collect()} == want


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_a_full_comparison(docs, size):
    sets = {}
    for row in docs.collect():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = _words(words)
        sets[row.doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = near_duplicates(docs, size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_parity_bits_never_differ_more_than_the_sets():
    pick = np.random.default_rng(5)
    common = pick.integers(0, 2**64, 3000, np.uint64)
    sets = [np.unique(np.concatenate([common[: pick.integers(0, 3000)], pick.integers(0, 2**64, pick.integers(0, 900), np.uint64)])) for _ in range(30)]
    bits = parity_bits(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            differ = sum(int(v).bit_count() for v in (x ^ y).view(np.uint64))
            assert differ <= len(np.setxor1d(a, b)) and differ % 2 == len(np.setxor1d(a, b)) % 2


def test_groups_of_far_copies_keep_every_link(spark):
    """Made-up copies of one text with a fifth of the words changed, some of them in pairs that differ little."""
    pick = random.Random(11)
    base = [f"b{i}" for i in range(150)]
    texts = []
    for i in range(120):
        words = [w if pick.random() > 0.1 else f"x{pick.randrange(10**6)}" for w in base]
        texts.append(" ".join(words))
        if i % 10 == 0:
            texts.append(" ".join(words[:-5]))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_runs_of_lines_found_earlier_are_deleted(spark):
    rows = [(1, "a\nb\nc\nd", "x"), (2, "q\nb\nc\nd\nz", "x"), (3, "b\nc", "x"), (4, None, "x"), (5, "", "x"), (6, "k\nk\nk\nk\nk", "x")]
    left = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_deleted string"))
    assert {r.doc_id: (r.text, r.lines_deleted) for r in left.collect()} == {
        1: ("a\nb\nc\nd", 0), 2: ("q\nz", 3), 3: ("b\nc", 0), 4: (None, 0), 5: ("", 0), 6: ("k", 4),
    }


def test_long_passages_on_few_lines_are_deleted(spark):
    """Made-up texts of short and long lines against a search for every repeated run."""
    pick = random.Random(8)
    lines = [" ".join(f"w{i}x{k}" for k in range(pick.choice([1, 3, 11, 12, 25]))) for i in range(25)] + [""]
    texts = ["\n".join(pick.choices(lines, k=pick.randrange(1, 6))) for _ in range(150)]
    seen, whole, want = set(), set(), {}
    for doc, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for end in range(1, len(own) + 1):
            for start in range(end):
                run = tuple(own[start:end])
                if (end - start >= 3 or len(_words(" ".join(run))) >= 20) and (run in seen):
                    gone |= {*range(start, end)}
                seen.add(run)
        if text in whole and _words(text):
            gone = {*range(len(own))}
        whole.add(text)
        want[doc] = ("\n".join(x for i, x in enumerate(own) if i not in gone), len(gone))
    left = delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines_deleted) for r in left.collect()} == want


def test_bucket_limits_are_the_best_and_batches_hold_their_budget(docs):
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])
    cost = lambda limits: sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts))
    best = min(cost([*c, 30]) for c in combinations(lengths[:-1], 2))
    assert cost(best_limits(lengths, counts, 3)) == best
    packed = pack_by_length(docs, budget=500).collect()
    assert len(packed) == docs.count()
    places = {(r.padded_length, r.batch, r.slot) for r in packed}
    assert len(places) == len(packed)
    assert all(r.length <= r.padded_length and (r.slot + 1) * r.padded_length <= max(500, r.padded_length) for r in packed)


def test_padding_is_the_least_possible(spark):
    pick = np.random.default_rng(9)
    for _ in range(60):
        lengths = np.unique(pick.integers(0, 400, 60))
        counts = pick.integers(1, 50, len(lengths))
        docs = np.concatenate([[0], np.cumsum(counts)])
        least = np.concatenate([[0], docs[1:] * lengths])
        for buckets in range(1, 7):
            limits = np.array(best_limits(lengths, counts, buckets))
            assert len(limits) <= buckets and (counts * limits[np.searchsorted(limits, lengths)]).sum() == least[-1]
            least = np.array([0, *(min(least[i] + (docs[j + 1] - docs[i]) * lengths[j] for i in range(j + 1)) for j in range(len(lengths)))])
    packed = pack_by_length(spark.createDataFrame([(i, "a " * (1000 + i % 2)) for i in range(6)], "doc_id long, text string"))
    assert all(r.padded_length == r.length for r in packed.collect())


def test_batches_follow_the_training_time(spark, docs):
    mixed = corpus_pipeline.mixed_by_source(spark, docs, "")
    packed = corpus_pipeline.packed(spark, mixed.repartition(3), "").collect()
    assert len(packed) == mixed.count()
    for limit in {r.padded_length for r in packed}:
        bucket = sorted((r for r in packed if r.padded_length == limit), key=lambda r: (r.batch, r.slot))
        assert [r.training_time for r in bucket] == sorted(r.training_time for r in bucket)


def test_conversations_come_back_whole_from_their_windows(spark):
    import hashlib

    pick = random.Random(3)
    marks = ["<|end|>", "[INST]", "\\", "</s>", "hello", "<|context user|>", "\n", "é", "<\\|"]
    # Made-up turns full of strings that look like template marks.
    turns = [(c, t, ["system", "user", "assistant", None][0 if t == 0 else 1 + t % 2], "".join(pick.choices(marks, k=pick.randrange(0, 40))) or None) for c in range(4) for t in range(12)]
    turns[-3] = (3, 9, "context user", "looks like repeated context")
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=120, history=40)
    assert windows.groupBy("conv_id").count().filter("count > 1").count() == 4
    for row in read_back(windows).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learned = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == 12 and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_vector_search_and_links_equal_a_full_comparison(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(40, 16))
    vectors = np.repeat(centres, 8, axis=0) + random_.normal(size=(320, 16)) * 0.15
    vectors[1] = vectors[0]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [0.0] * 16, 1), (905, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(320)[:, None] % 2 == np.arange(320)[None, :] % 2) & ~np.eye(320, dtype=bool)
    got = {r.vec_id: r for r in embedding_links(table).collect()}
    assert [got[i].n_links for i in range(320)] == linked.sum(axis=1).tolist()
    assert all(got[i].component_id == got[int(j)].component_id for i, j in zip(*np.nonzero(linked)))
    assert all(got[i[0]].n_links == 0 and got[i[0]].kept for i in odd)

    whole = spark.createDataFrame([(i, [int(8 * x) for x in v]) for i, v, _ in rows], "id long, vector array<long>")
    ints = np.array([[int(8 * x) for x in v] for v in vectors])
    found = {}
    for r in top_products(whole, whole.filter("id % 20 = 0"), 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for query in range(0, 320, 20):
        scores = sorted((-int(ints[i] @ ints[query]), i) for i in range(320) if i != query)[:5]
        assert [found[query][k] for k in range(1, 6)] == [(i, -s) for s, i in scores]


def test_vector_search_over_many_blocks(spark):
    random_ = np.random.default_rng(8)
    vectors = random_.integers(-40, 40, (9000, 6))
    vectors[5000:5600] = vectors[3]  # ties within and across blocks
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    odd = spark.createDataFrame([(9001, None), (9002, []), (9003, [1.0, float("inf")] * 3), (9004, [1.0, 2.0]), (None, [99.0] * 6)], "id long, vector array<double>")
    found = {}
    for r in top_products(table.unionByName(odd), table.where("id % 3 = 0"), 7).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    assert len(found) == 3000
    for query, ranks in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(9000), -scores))[:8] if i != query][:7]
        assert ranks == {k + 1: (i, scores[i]) for k, i in enumerate(best)}
    assert top_products(table.limit(0), table).count() == top_products(table, table.limit(0)).count() == 0


def test_forward_backward_equals_sums_over_all_paths():
    from itertools import product

    random_ = np.random.default_rng(4)
    scores, steps = random_.random((45, 2)) + 0.1, random_.random((2, 2)) + 0.1
    got = expected_shares(scores, np.array([0, 3, 3, 45]), steps)
    paths = {p: scores[0, p[0]] * np.prod([steps[a, b] * scores[i + 1, b] for i, (a, b) in enumerate(zip(p, p[1:]))]) for p in product(range(2), repeat=3)}
    assert got[0, 1] == pytest.approx(sum(w * sum(p) / 3 for p, w in paths.items()) / sum(paths.values()))
    forward, back = [scores[3]], [np.ones(2)]
    for i in range(4, 45):
        forward.append((forward[-1] @ steps) * scores[i])
        back.append(steps @ (back[-1] * scores[48 - i]))
    both = np.array(forward) * np.array(back[::-1])
    assert got[2] == pytest.approx((both / both.sum(axis=1, keepdims=True)).mean(axis=0))
    assert got[1].tolist() == [0, 0]


def test_classifiers_on_held_out_rows(spark):
    pick = random.Random(6)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ter", "ein"]}
    made = lambda lang: " ".join("".join(pick.choices(sounds[lang], k=pick.randrange(1, 4))) for _ in range(30))
    rows = [(i, made(lang), lang, i % 2) for i in range(400) for lang in [["aa", "bb"][i % 2]]]
    table = spark.createDataFrame(rows + [(900, None, "aa", 1), (901, "12 .", "bb", 0), (902, "", None, None)], "doc_id long, text string, lang string, label int")
    learned = table.filter("doc_id % 4 < 2")
    langs = {r.doc_id: r for r in identify_languages(table, train_languages(learned)).collect()}
    scores = {r.doc_id: r.score for r in score_quality(table, train_quality(learned)).collect()}
    assert all(langs[i].lang_pred == lang for i, _, lang, _ in rows)
    assert all((scores[i] >= 0.5) == (label == 1) for i, _, _, label in rows)
    assert all(langs[i].lang_pred == "und" and 0 <= scores[i] <= 1 for i in (900, 901, 902))

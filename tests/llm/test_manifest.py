"""The corpus manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from stakeledger.llm.manifest import document_hash, manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string"


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])])


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """A tree's root and, per node, its siblings level by level."""
    place, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(nodes)))
            siblings[i] += [nodes[j] for j in run if j != at]
            place[i] = at // 16
        nodes = [_hash(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def _check(spark, rows, changed=()):
    docs = spark.createDataFrame([(*r, "an unrelated column") for r in rows], SCHEMA).repartition(5)
    found = F.when(F.col("doc_id").isin(*changed), document_hash(text=F.lower("text"))).otherwise(document_hash()) if changed else document_hash()
    got = {r.doc_id: r for r in manifest(docs.select("doc_id", "source", document_hash().alias("hash"), found.alias("found"))).collect()}
    assert len(got) == len(rows)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    for s, upper in zip(sources, above):
        for r, own in zip(sorted((r for r in rows if r[1] == s), key=lambda r: r[0]), trees[s][1]):
            out = got[r[0]]
            assert (out.leaf, out.subroot, out.root, out.proof_sha256) == (_leaf(r), trees[s][0], root, _hash(own + upper))
            assert out.verified == (out.folded_root == root) == (r[0] not in changed or r[4] is None or r[4] == r[4].lower())


def test_manifest_equals_a_plain_tree(spark):
    many = [(i * 7 - 100, "a large source", "en", i, f"Text {i}") for i in range(4300)]
    odd = [
        (100_001, None, None, None, None),
        (100_002, None, "fr", 3, ""),
        (100_003, "", "de", 1, "É\n" * 2000),
        (100_004, "é", "de", 1, "same"),
    ]
    sources = [(200_000 + i, f"s{i % 20}", "en", 1, "Same text") for i in range(21)]
    _check(spark, many + odd + sources, changed=(-100, 600, 100_001, 100_004, 200_003))


def test_manifest_of_one_document_and_of_none(spark):
    _check(spark, [(5, "only", "en", 4, "Text")], changed=(5,))
    _check(spark, [(5, "x", "en", 4, "Text"), (6, None, "en", 4, "Text")])
    assert manifest(spark.createDataFrame([], "doc_id bigint, source string, hash string, found string")).count() == 0


def test_rows_with_equal_ids_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(None, "s", "a"), (None, "s", "a"), (1, "s", "b"), (1, "s", "c")], "doc_id bigint, source string, hash string")
    got = manifest(docs.withColumn("found", F.col("hash"))).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert got[0].root == _hash(["a", "a", "b", "c"])

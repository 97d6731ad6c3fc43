"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_with_missing_or_shared_ids_stay(spark):
    pick = random.Random(12)
    made = lambda: " ".join("".join(pick.choices(["ka", "to", "mi", "ru"], k=pick.randrange(2, 5))) for _ in range(40))
    texts = [made() for _ in range(40)]
    ids = [None, None, 7, 7, *range(10, 46)]
    copies = [(None, texts[0]), (7, texts[2]), (3, texts[5]), (99, texts[6]), (None, texts[7] + " x")]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in [*zip(ids, texts), *copies]], "doc_id long, text string, lang string")
    known = corpus_pipeline.in_known_language(spark, docs, "")
    assert known.count() == docs.count() and known.columns == docs.columns
    kept = corpus_pipeline.one_of_each_group(spark, known, "").collect()
    want = dict(zip(texts, ids)) | {texts[5]: 3}
    assert len(kept) == len(want) and {r.text: r.doc_id for r in kept} == want


def test_columns_with_clashing_names_stay(spark):
    pick = random.Random(2)
    made = lambda: " ".join("".join(pick.choices(["ka", "to", "mi", "ru"], k=3)) for _ in range(30))
    common = "\n".join(made() for _ in range(4))
    docs = spark.createDataFrame([(i, f"{common}\n{made()}", "aa", f"r{i}", 5, "s") for i in range(12)], "doc_id long, text string, lang string, _row string, lines_deleted int, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    rows = docs.collect()
    assert len(rows) == 12 and all((r._row, r.lines_deleted) == (f"r{r.doc_id}", 5) for r in rows)
    assert sum(common in r.text for r in rows) == 1


def test_the_whole_pipeline_keeps_clean_texts(spark, tmp_path):
    pick = random.Random(9)
    made = lambda: " ".join("".join(pick.choices(["ka", "to", "mi", "ru"], k=pick.randrange(2, 6))) for _ in range(50))
    texts = [made() for _ in range(60)]
    rows = [(i, t, "aa", f"source {i % 3}", len(t)) for i, t in enumerate([*texts, texts[0], texts[1] + " end"])]
    odd = [(100, None, None, None, None), (101, "", "aa", None, 0), (102, "12 34 !", "aa", "source 1", 7)]
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.text for r in packed} <= set(texts)
    assert len({r.doc_id for r in packed}) > 45
    assert len({(r.padded_length, r.batch, r.slot) for r in packed}) == len(packed)

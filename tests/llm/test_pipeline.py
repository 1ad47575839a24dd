"""The corpus pipeline on a small folder of documents made up for this test."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline

TONGUES = {"one": "kalo mitu sera nolu tame riko".split(), "two": "wisten kjemp oldrig thorn gryft skawl".split()}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_one_document_of_a_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join("".join(rng.choice(TONGUES["one"], 2)) for _ in range(60)) for _ in range(3)]
    ids = [(7, 7, 9, None), (None, None, None), (5, 5)]
    docs = spark.createDataFrame([(i, t, "one", "web", 0, "x") for own, t in zip(ids, texts) for i in own], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, (7, None, 5))) and len(kept) == 3


def test_mix_meets_its_targets_without_ids(spark):
    rng = np.random.default_rng(3)
    rows = [(None, " ".join(rng.choice(TONGUES["one"], 20)), "one", source, 0, "x") for source, n in (("a", 300), ("b", 100), ("c", 40)) for _ in range(n)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").groupBy("source").count().collect()
    # Weights 1, 2 and 3 share 440 documents; c stops at three passes, and a and b share the rest.
    assert all(abs(r["count"] - {"a": 320 / 3, "b": 640 / 3, "c": 120}[r.source]) <= 1 for r in mixed) and len(mixed) == 3


def test_all_stages(spark):
    rng = np.random.default_rng(1)
    rows = []
    for n in range(240):
        lang = ("one", "two")[n % 2]
        words = ["".join(rng.choice(TONGUES[lang], 2)) for _ in range(60)]
        rows.append([n, " ".join(words), lang, ("web", "books", None)[n % 3], 0, "x"])
    rows[1][1] = rows[0][1].replace("kalo", "KALO")  # one text in two spellings
    rows[2][1] += " mail ann@example.org now"
    rows[3][0] = None
    rows += [[1000, None, None, "web", None, "x"], [1001, "", "one", "web", 0, "x"], [1002, "12 34 !", "two", None, 0, "x"]]
    folder = tempfile.mkdtemp(prefix="loanlens-corpus-")
    schema = "doc_id long, text string, lang string, source string, n_chars long, turn string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        after[name] = docs.collect()
    known, unique, clean, mixed = after.values()
    assert {r.doc_id for r in known} == {r[0] for r in rows[:240]}
    assert {r.doc_id for r in unique} == {r.doc_id for r in known} - {1}
    assert len(clean) == len(unique) and [r.text[-10:] for r in clean if r.doc_id == 2] == ["[email] now"[-10:]]
    assert 0.9 < sum(len(r.text.split()) for r in mixed) / sum(len(r.text.split()) for r in clean) < 1.1
    assert {r.source for r in mixed} == {"web", "books", None}

    coded = corpus_pipeline.run(spark, folder)
    assert coded.columns == ["doc_id", "source", "n_pieces", "ids"] and coded.count() == len(mixed)
    assert corpus_pipeline.STAGES[-1][1](spark, docs.filter("false"), folder).count() == 0

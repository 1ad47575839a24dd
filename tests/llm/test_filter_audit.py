"""The filter audit against a plain count over all documents and orders. Texts are made up for these tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from loanlens.llm import filter_audit

WORDS = [f"word{i}" for i in range(300)]


def _audit(rows, labels) -> dict:
    """Rows are (doc_id, text, lang)."""
    smallest, docs, out = {}, [], Counter()
    rank = lambda i: (i is None, i or 0)
    for i, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", (True, 0)), rank(i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": rank(i) > smallest[text]}
        docs.append((lang or "", {f for f, bad in fails.items() if bad}, [q for j, q, _ in labels if j == i and i is not None], [t for j, _, t in labels if j == i and i is not None]))
    orders, parts = ["".join(o) for o in permutations("ABCDE")], {d[0] for d in docs}
    for part, failed, good, toxic in docs:
        for order in orders:
            hit = next((f for f in order if f in failed), None)
            for step, f in enumerate(order, 1):
                key = (part, order, step)
                out[*key, "kept"] += not failed & set(order[:step])
                out[*key, "removed"] += f == hit
                out[*key, "redundant"] += f in failed and f != hit
                out[*key, "unique_fails"] += failed == {f}
                out[*key, "good_lost"] += f == hit and 1 in good
                out[*key, "toxic_lost"] += f == hit and 1 in toxic
            if hit:
                out[part, hit, "all"] += 1
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(p, o, s): (*(out[p, o, s, n] for n in names), out[p, o[s - 1], "all"]) for p in parts for o in orders for s in range(1, 6)}


def test_audit_equals_a_plain_count(spark, tmp_path):
    rng, texts = np.random.default_rng(1), [None, "", "x", "A B C", "x" * 50_000, "é ß 漢字 \x1f", "ONE " * 200]
    for n in range(60):
        size = int(rng.choice([99, 100, 150]))
        words = rng.permutation(WORDS)[:size] if n % 3 else rng.choice(WORDS[:60], size)
        text = " ".join(words)
        texts.append(text.upper() if n % 7 == 0 else text + " 5%" if n % 5 == 0 else text)
    rows = [(int(i), texts[int(rng.integers(len(texts)))], str(rng.choice(["en", "de"])) if i % 9 else None) for i in rng.permutation(400)]
    rows += [(5, texts[9], "en"), (5, texts[9], "de"), (None, texts[9], "en"), (None, "only here", ""), (None, "only here", ""), (-3, "", "fr")]
    labels = [(int(i), *(None if v > 1 else int(v) for v in rng.integers(0, 3, 2))) for i in range(0, 400, 2)] + [(2, 1, 1), (None, 1, 1)]
    # The smaller ids of a text can arrive in any later file.
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, flags int").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    counts = filter_audit.count_failures(spark, f"{tmp_path}/documents.parquet", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), batches=3)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(counts).collect()}
    assert found == _audit(rows, labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = filter_audit.count_failures(spark, f"{tmp_path}/documents.parquet", spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_filters(counts).count() == 0

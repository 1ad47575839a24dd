"""Ranked search against scores worked out for every document. Texts are made up for these tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from loanlens.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def _ranking(docs, items, k: int = 10) -> set:
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), set()
    for item in {i for i, _ in items}:
        own, found = {t for i, text in items if i == item for t in _terms(text)}, []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                found.append((-score, i is None, i or 0))
        out |= {(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("at_once", [5000, 7])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    rng = np.random.default_rng(1)
    words = np.array([f"{a}{b}{c}" for a in "btkÉé" for b in "aeio" for c in ("", "n", "R2")])
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: "".join(w + str(rng.choice([" ", ", ", "\n", "-"])) for w in rng.choice(words, n, p=chance / chance.sum()))
    docs = [(int(i), text(int(rng.integers(1, 60)))) for i in rng.permutation(900)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "tan " * 30_000), (None, docs[0][1]), (None, docs[0][1]), (5, docs[3][1]), (5, docs[3][1]), (-1, docs[3][1])]
    items = [(i, text(int(rng.integers(1, 40)))) for i in range(25)] + [(30, docs[0][1]), (31, docs[3][1]), (32, None), (33, "unseen"), (34, "tan"), (34, "KIN"), (None, "tan")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    table = spark.createDataFrame([(*d, "a", "b") for d in docs], "doc_id long, text string, id string, n string").repartition(3)
    found = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _ranking(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_joint_maxima_skip_more_lists():
    """Two terms that never meet: their maxima add up to more than the threshold, their joint bound doesn't."""
    block = {"docs": np.arange(4), "terms": np.array([1, 2]), "ends": np.array([2, 4]), "places": np.array([0, 1, 2, 3]), "scores": np.array([5, 6, 5, 6]),
             "pairs": np.empty(0, np.int64), "joint": np.empty(0, np.int64), "seeds": np.empty(0, np.int64)}
    best = dict(scores=np.array([9]), docs=np.array([7]))
    assert lexical_search.search_block([lexical_search.Item(1, [(1, 2)], [0], **best)], block, 1) == (0, 2)
    assert lexical_search.search_block([lexical_search.Item(1, [(1,), (2,)], [-1, -1], **best)], block, 1) == (1, 2)

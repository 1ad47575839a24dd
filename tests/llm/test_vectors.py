"""Vector search and vector near-duplicates against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import vector_dedup, vector_search
from loanlens.llm.common import usable_vector

SCHEMA = "vec_id long, label int, embedding array<float>, id string, pivot string, vector string"


def _vectors(seed: int, groups: int = 12, size: int = 15, width: int = 12) -> list[tuple]:
    """Clusters of near vectors, repeated vectors, and rows that can't be compared."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=width)
        for _ in range(size):
            rows.append((g % 3, (centre + rng.normal(size=width) * rng.choice([0.05, 0.3])).astype(np.float32).tolist()))
    rows += [rows[0]] * 40 + [(None, rows[0][1]), (1, None), (1, [None] + rows[1][1][1:]), (1, [float("nan")] * width), (1, [0.0] * width),
                              (1, [float("inf")] * width)]
    return [(i * 5, label, v, "x", "y", "z") for i, (label, v) in enumerate(rows)]


def _sound(v) -> bool:
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_search_equals_brute_force(spark):
    rows = _vectors(1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    scaled = table.filter(usable_vector("embedding")).select("vec_id", vector_search.scaled_integers("embedding", 64).alias("vector"))
    found = vector_search.top_inner_products(scaled, F.col("vec_id") % 20 == 0, k=20).collect()
    whole = {r[0]: np.floor(np.array(r[2], dtype=np.float64) * 64).astype(int) for r in rows if _sound(r[2])}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_search_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, None)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(few, F.lit(True), k=20).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 11), (1, 1, 0, 11)}
    assert vector_search.top_inner_products(few.filter("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("part_rows", [vector_dedup.PART_ROWS, 7])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    rows = _vectors(2)
    found = vector_dedup.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    unit = {r[0]: (r[1], np.array(r[2], dtype=float) / np.linalg.norm(np.array(r[2], dtype=float))) for r in rows
            if r[1] is not None and _sound(r[2]) and any(r[2])}
    links = {i: {j for j, (other, w) in unit.items() if i != j and label == other and v @ w >= 0.93} for i, (label, v) in unit.items()}
    want = set()
    for i in (r[0] for r in rows):
        reached, waiting = {i}, [i]
        while waiting:
            new = links.get(waiting.pop(), set()) - reached
            reached |= new
            waiting += new
        want.add((i, len(links.get(i, ())), min(reached), min(reached) == i))
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == want


def test_similar_vectors_of_an_empty_table(spark):
    assert vector_dedup.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

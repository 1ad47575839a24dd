"""The distributed rank equals a plain window rank, whatever the partitioning."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.ranking import exact_percentiles, rank_within, running_sums


def test_rank_within_equals_window(spark):
    rng = random.Random(7)
    # Few distinct values, so there are heavy ties; ties are broken by the id.
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 5)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "s string, v double, id int").repartition(13)
    order = [F.col("v").desc(), F.col("id")]
    got = {r.id: r["rank"] for r in rank_within(df, ["s"], order, partitions=5).collect()}
    w = Window.partitionBy("s").orderBy(*order)
    want = {r.id: r.rk for r in df.select("id", F.row_number().over(w).alias("rk")).collect()}
    assert got == want


def test_running_sums_equal_direct_prefix(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", None]), i, rng.randint(0, 4)) for i in range(2000)]
    df = spark.createDataFrame(rows, "s string, k int, c long").repartition(9)
    got = {r.k: r._before_c for r in running_sums(df, ["s"], [F.col("k").asc()], ["c"], partitions=6).collect()}
    want = {}
    totals = {}
    for s, k, c in sorted(rows, key=lambda t: t[1]):
        want[k] = totals.get(s, 0)
        totals[s] = totals.get(s, 0) + c
    assert got == want


def test_exact_percentiles_equal_numpy(spark):
    rng = random.Random(5)
    # One group holds most rows, values repeat heavily, some values are null and one
    # group has a single row.
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", rng.random() * 100) for _ in range(37)]
    rows += [("hot", None), ("cold", None), ("one", 4.5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: [r[f"_p{i}"] for i in range(len(qs))] for r in exact_percentiles(df, ["g"], "v", qs).collect()}
    assert set(got) == {"hot", "cold", "one"}
    for g, vals in got.items():
        xs = np.array([v for k, v in rows if k == g and v is not None])
        assert vals == pytest.approx(list(np.quantile(xs, qs)), rel=1e-12, abs=1e-12)


def test_exact_percentiles_match_spark_percentile_without_keys(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(float(rng.randint(-20, 20)),) for _ in range(999)], "v double")
    got = exact_percentiles(df, [], "v", [0.1, 0.5, 0.9]).collect()[0]
    want = df.agg(F.percentile("v", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("p")).collect()[0].p
    assert [got._p0, got._p1, got._p2] == pytest.approx(want, abs=1e-12)


def test_exact_percentiles_keep_a_null_group(spark):
    rng = random.Random(9)
    rows = [(None, float(rng.randint(0, 9))) for _ in range(500)] + [("k", 1.0), ("k", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r._p0 for r in exact_percentiles(df, ["g"], "v", [0.5]).collect()}
    assert got["k"] == 2.0
    assert got[None] == pytest.approx(float(np.quantile([v for g, v in rows if g is None], 0.5)))

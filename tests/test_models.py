"""Segmentation and default-model properties on data built in the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from loanlens.operators import default_model as dm
from loanlens.operators import ranking
from loanlens.operators import segmentation as seg
from loanlens.operators.ranking import rank_within
from loanlens.plans import models

CENTRES = np.array([[-3.0, -3.0, 0.0], [3.0, -3.0, 0.5], [-3.0, 3.0, -0.5], [3.0, 3.0, 4.0]])


def _groups(spark, per=150, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for g, c in enumerate(CENTRES):
        pts = c + rng.normal(0, 0.3, size=(per, 3))
        for i, p in enumerate(pts):
            rows.append((f"L{g}-{i}", "2025-01-01", float(p[0]), float(p[1]), float(p[2]), g))
    return spark.createDataFrame(rows, "loan_id string, report_date_local string, z_balance double, z_duration double, z_delay double, g int")


def _agreement(rows):
    counts = {}
    for r in rows:
        counts[(r.g, r.cluster)] = counts.get((r.g, r.cluster), 0) + 1
    best = sum(max(v for (g, _), v in counts.items() if g == gg) for gg in {g for g, _ in counts})
    mapping = {gg: max((v, c) for (g, c), v in counts.items() if g == gg)[1] for gg in {g for g, _ in counts}}
    assert len(set(mapping.values())) == len(mapping)
    return best / len(rows)


def test_gmm_recovers_planted_groups(spark):
    out = seg.gmm_clusters(_groups(spark)).collect()
    assert _agreement(out) >= 0.95
    for r in out:
        probs = [r[f"cluster_prob_{i}"] for i in range(4)]
        assert sum(probs) == pytest.approx(1.0, abs=1e-6)
        assert r.cluster == int(np.argmax(probs))


@pytest.mark.parametrize("seed", range(5, 12))
def test_gmm_finds_groups_in_many_layouts(spark, seed):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-10, 10, (4, 3))
    while min(np.linalg.norm(a - b) for i, a in enumerate(centres) for b in centres[:i]) <= 6:
        centres = rng.uniform(-10, 10, (4, 3))
    group = rng.choice(4, 1200, p=[0.55, 0.25, 0.15, 0.05])
    x = centres[group] + rng.normal(0, 0.5, (1200, 3)) * ([1, 3, 0.3] if seed % 2 else 1)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    rows = spark.createDataFrame([(str(i), "", *map(float, p), int(g)) for i, (p, g) in enumerate(zip(x, group))],
                                 "loan_id string, report_date_local string, z_balance double, z_duration double, z_delay double, g int")
    assert _agreement(seg.gmm_clusters(rows).collect()) >= 0.95


def test_clusters_of_few_or_equal_rows(spark):
    rows = _groups(spark, per=1)
    for some in (rows.limit(0), rows.limit(2), rows.limit(1).union(rows.limit(1)), rows.withColumns({c: F.lit(0.0) for c in seg.SEGMENT_FEATURES})):
        n = some.count()
        assert seg.kmeans_clusters(some).filter("cluster between 0 and 3").count() == n
        assert seg.gmm_clusters(some).filter("abs(cluster_prob_0 + cluster_prob_1 + cluster_prob_2 + cluster_prob_3 - 1) < 1e-6").count() == n


def test_cluster_transitions(spark):
    rows = [(" A", "2025-01-06", 0), ("a", "2025-01-12", 1), ("a", "2025-01-12 10:00:00", 2), ("a", "2025-01-13", 2), ("a", "2025-01-20", 0), ("a", "2025-02-03", 1),
            ("b", "2025-01-19", 2), ("b", "2025-01-20", 2), ("", "2025-01-06", 3), ("", "2025-01-13", 3), (None, "2025-01-13", 3), ("c", "soon", 3)]
    found = seg.cluster_transitions(spark.createDataFrame(rows, "loan_id string, report_date_local string, cluster int")).collect()
    assert sorted(map(tuple, found)) == [(2, 0, 1, pytest.approx(1 / 3)), (2, 2, 2, pytest.approx(2 / 3))]


def test_kmeans_is_a_local_optimum(spark):
    out = seg.kmeans_clusters(_groups(spark)).collect()
    assert _agreement(out) >= 0.95
    pts = np.array([[r.z_balance, r.z_duration, r.z_delay] for r in out])
    lab = np.array([r.cluster for r in out])
    centres = np.array([pts[lab == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((pts[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).all()
    assert list(np.argsort(centres[:, 0], kind="stable")) == [0, 1, 2, 3]


def test_cluster_profile_and_interval(spark):
    rows = [(0, 100.0, 30, 0, "Estonia", "a"), (0, 300.0, 60, 20, "Netherlands", "b"), (0, 200.0, 30, 12, "Netherlands", None),
            (1, 50.0, 90, 0, None, "c")]
    df = spark.createDataFrame(rows, "cluster int, outstanding_balance double, loan_duration int, delayed_days int, country string, loan_id string")
    prof = {r.cluster: r for r in seg.cluster_profile(df).collect()}
    assert prof[0].median_balance == 200.0 and prof[0].avg_delayed_days == pytest.approx(32 / 3)
    assert prof[0].delay_rate == pytest.approx(2 / 3) and prof[0].loan_count == 2 and prof[0].top_country == "Netherlands"
    assert prof[1].top_country is None
    assert seg.riskiest_cluster(seg.cluster_profile(df)).first().cluster == 0
    ci = {r.cluster: r for r in seg.cluster_delay_interval(df).collect()}
    p = 2 / 3
    assert ci[0].lower == pytest.approx(max(0.0, p - 1.96 * (p * (1 - p) / 3) ** 0.5))
    assert ci[1].upper == 0.0


def _model_rows(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    zb, zd = rng.normal(size=n), rng.choice([-1.0, -0.5, 0.5, 1.0], size=n)
    c = rng.choice([0.0, 1.0], size=n)
    p = 1 / (1 + np.exp(-(-3.0 + 1.5 * zb - 1.0 * zd + 0.5 * c)))
    y = (rng.uniform(size=n) < p).astype(int)
    rows = [(f"L{i}", "2025-01-01", float(zb[i]), float(zd[i]), float(c[i]), int(y[i])) for i in range(n)]
    # A few exact repeats of minority rows.
    rows += [r for r in rows if r[5] == 1][:3]
    return spark.createDataFrame(rows, "loan_id string, report_date_local string, z_balance double, z_duration double, country_Netherlands double, in_default int")


@pytest.mark.parametrize("limits", [{}, {"block_vectors": 12}])
def test_nearest_neighbours_equal_brute_force(spark, limits):
    rng = np.random.default_rng(8)
    names = ["z_balance", "z_duration", "country_Netherlands"]
    # Few distinct values, so that distances tie; one far vector, and some that stand for several rows.
    points = np.unique(np.column_stack([rng.integers(0, 60, 300) / 8.0, rng.choice([-1.0, 0.5, 2.0], 300), rng.integers(0, 2, 300) * 1.0]), axis=0)
    points = np.vstack([points, [400.0, 2.0, 1.0]])
    counts = rng.choice([1, 1, 1, 2, 7], len(points))
    vectors = spark.createDataFrame([(*map(float, p), int(n)) for p, n in zip(points, counts)], [*names, "n"])
    got = {tuple(r[c] for c in names): [tuple(s) for s in r.slots] for r in dm.nearest_neighbours(vectors, **limits).collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        others = [(((q - p) ** 2).sum(), *q) for j, q in enumerate(points) for _ in range(counts[j] - (i == j))]
        assert got[tuple(p)] == [tuple(q) for _, *q in sorted(others)[:5]]


def test_smote_properties(spark):
    rows = _model_rows(spark)
    out = dm.smote(rows).collect()
    orig = [r for r in out if not r.is_synthetic]
    syn = [r for r in out if r.is_synthetic]
    assert len(orig) == rows.count()
    counts = {}
    for r in out:
        counts[r.in_default] = counts.get(r.in_default, 0) + 1
    assert counts[0] == counts[1]
    minority = np.array([[r.z_balance, r.z_duration, r.country_Netherlands] for r in orig if r.in_default == 1])
    assert all(r.in_default == 1 and r.loan_id is None for r in syn)
    # Every synthetic point lies on a segment from a minority row to one of its 5 nearest other rows.
    for r in syn[:200]:
        s = np.array([r.z_balance, r.z_duration, r.country_Netherlands])
        ok = False
        for i, x in enumerate(minority):
            d = ((minority - x) ** 2).sum(axis=1)
            d[i] = np.inf
            kth = np.sort(d)[4]
            for j in np.where(d <= kth + 1e-12)[0]:
                v, w = minority[j] - x, s - x
                t = float(v @ w / (v @ v)) if v @ v > 0 else 0.0
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * v, s, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = dm.smote(rows).filter("is_synthetic").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, syn))


def test_stratified_split_sizes(spark):
    rows = dm.smote(_model_rows(spark))
    split = dm.stratified_split(rows)
    got = {(r.in_default, r.split): r["count"] for r in split.groupBy("in_default", "split").count().collect()}
    for c in (0, 1):
        n = got[(c, "test")] + got[(c, "train")]
        assert got[(c, "test")] == int(np.ceil(0.3 * n))


def _newton(X, y, iters=50):
    Xb = np.column_stack([np.ones(len(X)), X])
    w = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + pen @ w
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb + pen
        w -= np.linalg.solve(H, g)
    return w


def test_logistic_regression_matches_numpy(spark):
    train = _model_rows(spark).withColumn("split", F.lit("train"))
    model = dm.fit_default_model(train)
    data = train.collect()
    X = np.array([[r.z_balance, r.z_duration, r.country_Netherlands] for r in data])
    y = np.array([r.in_default for r in data], dtype=float)
    w = _newton(X, y)
    assert model.intercept == pytest.approx(w[0], abs=1e-4)
    assert list(model.coefficients) == pytest.approx(list(w[1:]), abs=1e-4)
    coef = {r.feature: r.coefficient for r in dm.model_coefficients(model, spark).collect()}
    assert list(coef) == ["z_balance", "z_duration", "country_Netherlands"]


def test_regression_reads_rows_in_even_parts(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 50)
    rows, parts, fit = _model_rows(spark).coalesce(1), [], dm.LogisticRegression.fit
    monkeypatch.setattr(dm.LogisticRegression, "fit", lambda self, data: (parts.extend(data.rdd.glom().map(len).collect()), fit(self, data))[1])
    model = dm.fit_default_model(rows)
    data = rows.toPandas()
    assert sum(parts) == len(data) and max(parts) <= 100
    exact = _newton(data[dm.MODEL_FEATURES].to_numpy(), data["in_default"].to_numpy(dtype=float))
    assert [model.intercept, *model.coefficients] == pytest.approx(list(exact), abs=1e-4)


def test_auc_and_report_match_brute_force(spark):
    rng = np.random.default_rng(9)
    y = rng.integers(0, 2, size=300)
    score = np.round(rng.uniform(size=300) * 0.5 + 0.3 * y, 2)
    pred = (score > 0.5).astype(int)
    df = spark.createDataFrame([(int(a), float(b), int(c)) for a, b, c in zip(y, score, pred)],
                               "in_default int, probability double, prediction int")
    pos, neg = score[y == 1], score[y == 0]
    want = ((pos[:, None] > neg[None]).sum() + 0.5 * (pos[:, None] == neg[None]).sum()) / (len(pos) * len(neg))
    assert dm.roc_auc(df).first().auc == pytest.approx(want)
    rep = {r.label: r for r in dm.classification_report(df).collect()}
    tp = ((pred == 1) & (y == 1)).sum()
    prec1, rec1 = tp / (pred == 1).sum(), tp / (y == 1).sum()
    assert rep["1"].precision == pytest.approx(prec1) and rep["1"].recall == pytest.approx(rec1)
    assert rep["accuracy"].precision == pytest.approx((pred == y).mean()) and rep["accuracy"].support == 300
    assert rep["macro avg"].f1 == pytest.approx((rep["0"].f1 + rep["1"].f1) / 2)


def test_scores_follow_the_fitted_formula(spark):
    rows = _model_rows(spark)
    model = dm.fit_default_model(rows)
    b = [*model.coefficients.toArray(), model.intercept]
    for r in dm.score(model, rows, out="pd").collect():
        assert r.pd == pytest.approx(1 / (1 + np.exp(-(b[0] * r.z_balance + b[1] * r.z_duration + b[2] * r.country_Netherlands + b[3]))))
    assert b[0] > 0 > b[1]


def test_pd_scores_cover_all_usable_rows(spark, sf_small):
    scored = models.pd_scores(spark, sf_small)
    rows = models.default_model_rows(spark, sf_small)
    assert scored.count() == rows.count() and scored.filter("pd between 0 and 1").count() == rows.count()
    # The model ranks by term and balance, so rows that agree in what it sees have one probability.
    assert scored.groupBy("outstanding_balance", "loan_duration", "country").agg(F.count_distinct(F.round("pd", 12)).alias("n")).filter("n > 1").isEmpty()


def test_split_reads_its_rows_three_times(spark):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda i: read.add(1) or str(i)).asNondeterministic()
    rows = spark.range(2000).select(seen("id").alias("loan_id"), F.lit("2025-01-01").alias("report_date_local"), F.lit(0.5).alias("z_balance"),
                                    F.lit(0.5).alias("z_duration"), F.lit(1.0).alias("country_Netherlands"), (F.col("id") % 3 == 0).cast("int").alias("in_default"), F.lit(False).alias("is_synthetic"))
    assert len(dm.stratified_split(rows).collect()) == 2000
    assert read.value <= 3 * 2000


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_split_ranks_only_rows_near_the_cut(spark, monkeypatch, share):
    rows = spark.range(6000).select(F.col("id").cast("string").alias("loan_id"), F.lit("2025-01-01").alias("report_date_local"), F.lit(0.5).alias("z_balance"),
                                    F.lit(0.5).alias("z_duration"), F.lit(1.0).alias("country_Netherlands"), (F.col("id") % 3 == 0).cast("int").alias("in_default"), F.lit(False).alias("is_synthetic"))
    ranked = []
    monkeypatch.setattr(dm, "rank_within", lambda df, *a: ranked.append(df.count()) or rank_within(df, *a))
    got = dm.stratified_split(rows, test_share=share).collect()
    assert len(got) == 6000 and ranked[0] < 60
    for label in (0, 1):
        keys = {r.loan_id: "|".join([r.loan_id, "2025-01-01", "0.5", "0.5", "1.0", "false"]) for r in got if r.in_default == label}
        order = sorted(keys, key=lambda i: hashlib.md5(f"42:{keys[i]}".encode()).hexdigest())
        assert {r.loan_id for r in got if r.in_default == label and r.split == "test"} == set(order[: math.ceil(share * len(order) - 1e-9)])


def test_segment_features_are_standardised_once(spark):
    rows = spark.createDataFrame([(1.0, 5), (3.0, 5)], "a double, b int")
    scored = seg.standardize(rows, {"z_a": "a", "z_b": "b"})
    assert "Aggregate" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, scored.collect())) == [(1.0, 5, -1.0, 0.0), (3.0, 5, 1.0, 0.0)]

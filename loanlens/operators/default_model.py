"""Probability-of-default model: feature rows, SMOTE rebalancing, stratified split,
L2-penalised logistic regression and its evaluation.

Order of steps follows the analysis this library reproduces: features are standardised
and the classes rebalanced before the train/test split, so test metrics include synthetic
rows; pass original rows only to get a leak-free holdout.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.ranking import broadcast_if_small, dealt_evenly, rank_within, running_sums
from loanlens.operators.segmentation import standardize
from loanlens.session import checkpoint_root, ship_package

MODEL_FEATURES = ["z_balance", "z_duration", "country_Netherlands"]
_KEY = ["z_balance", "z_duration", "country_Netherlands"]


def default_model_rows(flags: DataFrame, *, positive_country: str = "Netherlands") -> DataFrame:
    """Rows with balance, term and country present: standardised balance and term, a country
    indicator (the alphabetically first country is the baseline) and ``in_default``.

    All input columns are kept alongside, so scores can be reported with the raw values.
    """
    usable = flags.filter(
        F.col("outstanding_balance").isNotNull() & F.col("loan_duration").isNotNull() & F.col("country").isNotNull()
    )
    z = standardize(usable, {"z_balance": "outstanding_balance", "z_duration": "loan_duration"})
    return z.withColumn(
        "country_Netherlands", F.when(F.col("country") == positive_country, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def country_indicators(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``indicators``: a 0 or 1 for each country but the first, in code point order.

    The countries, one short text each, are gathered into a single row.
    """
    countries = F.broadcast(rows.agg(F.array_sort(F.collect_set("country")).alias("_countries")))
    others = F.slice("_countries", 2, F.greatest(F.size("_countries"), F.lit(1)))
    marks = F.transform(others, lambda c: F.when(c == F.col("country"), 1.0).otherwise(0.0))
    return rows.join(countries).withColumn("indicators", marks).drop("_countries")


def _unit(h: Column) -> Column:
    """A hash mapped to [0, 1)."""
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


_VECTOR = ", ".join(f"{c} double" for c in _KEY)
_NEIGHBOUR = ", ".join(f"nb_{c} double" for c in _KEY)


_LINE = ["country_Netherlands", "z_duration"]


def _nearest_on_line(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The nearest vectors of a block for each query that visits it.

    A block is a stretch of vectors with one country and term, so the nearest by balance are the
    nearest of all: ``k + 1`` on each side of the query, itself among them.
    """

    def search(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = [*_KEY, "d2", *(f"nb_{c}" for c in _KEY), "mult"]
        if not len(visitors) or not len(block):
            return pd.DataFrame(columns=columns)
        block = block.sort_values("z_balance")
        points, counts, queries = block[_KEY].to_numpy(), block["n"].to_numpy(), visitors[_KEY].to_numpy()
        at = np.searchsorted(points[:, 0], queries[:, 0])[:, None] + np.arange(-k - 1, k + 2)
        who, side = np.nonzero((at >= 0) & (at < len(points)))
        at, gaps = at[who, side], queries[who] - points[at[who, side]]
        others = counts[at] - (gaps == 0).all(axis=1)
        d2 = gaps[:, 0] ** 2 + gaps[:, 1] ** 2 + gaps[:, 2] ** 2
        return pd.DataFrame(np.column_stack([queries[who], d2, points[at], others]), columns=columns)[others > 0].astype({"mult": "int64"})

    return search


def _first_rows(found: DataFrame, k: int) -> DataFrame:
    """The candidates that make up each vector's ``k`` nearest rows, with ``_before``, the rows that come before them."""
    w = Window.partitionBy(*_KEY).orderBy("d2", *[f"nb_{c}" for c in _KEY])
    before = F.coalesce(F.sum("mult").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.withColumn("_before", before).filter(F.col("_before") < k)


def nearest_neighbours(vectors: DataFrame, *, k: int = 5, block_vectors: int = 20_000) -> DataFrame:
    """Exact ``k`` nearest other rows for each distinct feature vector.

    ``vectors`` has one row per distinct vector with its multiplicity ``n``. Vectors of one country and
    term lie on a line, on which the nearest are next to each other in order of balance. So a vector
    first looks at its neighbours on its own line, in a block of about ``block_vectors``. The ``k``-th of
    them tells how far it must look, and it visits only those other lines that are as near, at the place
    where its balance belongs. Lines are as many as there are pairs of term and country, and a vector
    visits one or two blocks of each. Its own duplicates count as neighbours at distance 0. Returns
    one row per vector with ``slots``: the neighbour vectors, repeated by multiplicity, nearest first, at
    most ``k``. The only row of a table gets no row.
    """
    ship_package(vectors.sparkSession)
    ranked = rank_within(vectors.select(*_KEY, "n"), _LINE, [F.col("z_balance").asc()]).checkpoint()
    blocks = ranked.select(*[F.col(c).alias(f"at_{c}") for c in _LINE], F.floor((F.col("rank") - 1) / block_vectors).alias("block"), "n", *[F.col(c).alias(c) for c in _KEY])
    place = [*(f"at_{c}" for c in _LINE), "block"]

    def visit(queries: DataFrame) -> DataFrame:
        """Candidates for ``queries``, which have the line to look at and ``position``, the vectors before theirs on it."""
        ends = [F.floor(F.greatest(F.col("position") + n, F.lit(0)) / block_vectors) for n in (-k - 1, k + 1)]
        visitors = queries.select(*_KEY, *place[:-1], F.explode(F.sequence(*ends)).alias("block"))
        return visitors.groupBy(*place).cogroup(blocks.groupBy(*place)).applyInPandas(_nearest_on_line(k), f"{_VECTOR}, d2 double, {_NEIGHBOUR}, mult long")

    own = _first_rows(visit(ranked.select(*_KEY, *[F.col(c).alias(f"at_{c}") for c in _LINE], (F.col("rank") - 1).alias("position"))), k).checkpoint()
    reach = own.groupBy(*_KEY).agg(F.when(F.sum("mult") >= k, F.max("d2")).alias("reach"))
    lines = broadcast_if_small(ranked.select(*[F.col(c).alias(f"at_{c}") for c in _LINE]).distinct())
    gap = sum(((F.col(c) - F.col(f"at_{c}")) ** 2 for c in _LINE), F.lit(0.0))
    # A vector without any neighbour on its line has no row in ``own``.
    far = ranked.select(*_KEY).join(reach, _KEY, "left").join(lines, (gap > 0) & (F.col("reach").isNull() | (gap <= F.col("reach"))))
    queries = far.select(*_KEY, *place[:-1], F.col("z_balance").alias("b"), F.lit(0).alias("one"))
    points = ranked.select(*_KEY, *[F.col(c).alias(f"at_{c}") for c in _LINE], F.col("z_balance").alias("b"), F.lit(1).alias("one"))
    placed = running_sums(queries.union(points), place[:-1], [F.col(c).asc() for c in ("b", "one", *_LINE)], ["one"])
    others = visit(placed.filter("one = 0").withColumnRenamed("_before_one", "position"))

    kept = _first_rows(own.drop("_before").union(others), k)
    slot = F.struct(*[F.col(f"nb_{c}").alias(c) for c in _KEY])
    times = F.least(F.col("mult"), F.lit(k) - F.col("_before")).cast("int")
    expanded = kept.select(*_KEY, "d2", F.explode(F.array_repeat(slot, times)).alias("slot"))
    return expanded.groupBy(*_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("d2", "slot"))), lambda s: s["slot"]).alias("slots")
    )


def row_key(*cols: str) -> Column:
    """Text key of a row from its columns (doubles in their exact string form)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def smote(rows: DataFrame, *, label: str = "in_default", k: int = 5, seed: int = 42) -> DataFrame:
    """The rows and their :func:`synthetic_rows`, which make both classes equally large.

    Returns the input columns used by the model plus ``is_synthetic`` (ids are null on synthetic rows).
    """
    return original_rows(rows, label=label).unionByName(synthetic_rows(rows, label=label, k=k, seed=seed))


def original_rows(rows: DataFrame, *, label: str = "in_default") -> DataFrame:
    """The input columns used by the model, marked as not synthetic."""
    return rows.select("loan_id", "report_date_local", *_KEY, label, F.lit(False).alias("is_synthetic"))


def synthetic_rows(rows: DataFrame, *, label: str = "in_default", k: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``majority - minority`` synthetic minority rows (SMOTE, Chawla et al. 2002).

    Each synthetic row is ``x + u * (y - x)`` for a minority row x, one of its ``k`` nearest
    other minority rows y and ``u`` in [0, 1), all drawn from seeded hashes. Synthetic rows
    are spread as evenly as possible over the minority rows (their counts differ by at most
    one), in an order given by a seeded hash.
    """
    base = original_rows(rows, label=label)
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    minority_label = min(counts, key=lambda c: (counts[c], c), default=None)
    m, big = counts.get(minority_label, 0), max(counts.values(), default=0)
    extra = big - m
    if extra == 0:
        return base.limit(0)
    minority = base.filter(F.col(label) == minority_label).select(
        *_KEY, label, row_key("loan_id", "report_date_local", *_KEY).alias("_key")
    )
    vectors = minority.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"))
    slots = nearest_neighbours(vectors, k=k)
    order = [F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("_key"))), F.col("_key")]
    ranked = rank_within(minority.withColumn("_one", F.lit(1)), ["_one"], order)
    r = F.col("rank")
    share = F.floor(F.lit(extra) * r / F.lit(m)) - F.floor(F.lit(extra) * (r - 1) / F.lit(m))
    with_slots = ranked.withColumn("_count", share.cast("int")).filter(F.col("_count") > 0).join(slots, _KEY, "left")
    seq = with_slots.select("*", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_j"))
    h_pick = F.xxhash64(F.lit(seed), F.lit("pick"), F.col("_key"), F.col("_j"))
    h_gap = F.xxhash64(F.lit(seed), F.lit("gap"), F.col("_key"), F.col("_j"))
    n_slots = F.coalesce(F.size(F.col("slots")), F.lit(0))
    pick = F.when(n_slots > 0, F.col("slots")[F.pmod(h_pick, n_slots).cast("int")])
    u = _unit(h_gap)
    return seq.select(
        F.lit(None).cast("string").alias("loan_id"),
        F.lit(None).cast("string").alias("report_date_local"),
        *[
            (F.col(c) + u * (F.coalesce(pick[c], F.col(c)) - F.col(c))).alias(c)
            for c in _KEY
        ],
        F.col(label),
        F.lit(True).alias("is_synthetic"),
    )


def stratified_split(rows: DataFrame, *, label: str = "in_default", test_share: float = 0.3, seed: int = 42,
                     key_cols: tuple[str, ...] = ("loan_id", "report_date_local", *_KEY, "is_synthetic")) -> DataFrame:
    """Marks exactly ``ceil(test_share * n)`` rows of each class 'test', chosen by a seeded hash order.

    The first digits of a row's hash tell on which side of the cut it lies. Only the rows that share
    these digits with the cut are ranked, so the others are neither moved nor sorted.
    """
    keyed = rows.withColumn("_key", row_key(*key_cols))
    keyed = keyed.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("_key"))))
    keyed = keyed.withColumn("_digits", F.substring("_h", 1, 4))
    counts = keyed.groupBy(label, "_digits").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(label)
    before = F.sum("_n").over(whole.orderBy("_digits")) - F.col("_n")
    tested = F.ceil(F.sum("_n").over(whole) * F.lit(test_share) - F.lit(1e-9))
    cut = counts.select(label, F.col("_digits").alias("_cut"), "_n", (tested - before).alias("_left"), before.alias("_before"))
    # Without any test rows the cut lies before the first row.
    cut = cut.filter(((F.col("_left") > 0) | (F.col("_before") == 0)) & (F.col("_left") <= F.col("_n"))).select(label, "_cut", "_left")
    # One row per class, found once for both of the passes below.
    cut = rows.sparkSession.createDataFrame(cut.collect(), cut.schema)
    joined = keyed.join(F.broadcast(cut), label, "inner")
    clear = joined.filter(F.col("_digits") != F.col("_cut")).select(
        *rows.columns, F.when(F.col("_digits") < F.col("_cut"), "test").otherwise("train").alias("split")
    )
    # Ranking reads its rows several times, and each time all hashes would be computed again.
    checkpoint_root(rows.sparkSession)
    ranked = rank_within(joined.filter(F.col("_digits") == F.col("_cut")).checkpoint(), [label], [F.col("_h"), F.col("_key")])
    return clear.union(ranked.select(*rows.columns, F.when(F.col("rank") <= F.col("_left"), "test").otherwise("train").alias("split")))


def fit_default_model(train: DataFrame, *, label: str = "in_default", max_iter: int = 1000) -> LogisticRegressionModel:
    """Logistic regression minimising summed log-loss + 0.5 * |b|^2 (intercept unpenalised).

    Spark minimises mean log-loss + regParam / 2 * |b|^2, so regParam = 1 / n gives the same
    optimum; standardisation is off so the penalty applies to the reported coefficients.
    """
    train = dealt_evenly(train.select(*MODEL_FEATURES, F.col(label).cast("double").alias("label")))
    data = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(train).select("features", "label")
    lr = LogisticRegression(regParam=1.0 / max(train.count(), 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=1e-12)
    return lr.fit(data)


def score(model: LogisticRegressionModel, rows: DataFrame, *, out: str = "probability") -> DataFrame:
    """Adds the probability of class 1 as ``out``."""
    feats = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_features").transform(rows)
    scored = model.setFeaturesCol("_features").setProbabilityCol("_prob").setPredictionCol("_pred").setRawPredictionCol("_raw").transform(feats)
    return scored.select(*rows.columns, vector_to_array("_prob")[1].alias(out))


def predict(model: LogisticRegressionModel, test: DataFrame, *, label: str = "in_default") -> DataFrame:
    """Test rows with ``probability`` of default and ``prediction`` (1 when above 0.5)."""
    scored = score(model, test)
    return scored.select(
        *MODEL_FEATURES,
        label,
        "probability",
        F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def model_coefficients(model: LogisticRegressionModel, spark) -> DataFrame:
    """One row per feature with its fitted coefficient (intercept not listed)."""
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(MODEL_FEATURES, [float(c) for c in coef])), "feature string, coefficient double")


def classification_report(pred: DataFrame, *, label: str = "in_default", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro / weighted averages."""
    cm = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    per = cm.groupBy().agg(
        *[
            F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), F.col("n")).otherwise(0)).alias(f"tp{c}")
            for c in (0, 1)
        ],
        *[F.sum(F.when(F.col(prediction) == c, F.col("n")).otherwise(0)).alias(f"pp{c}") for c in (0, 1)],
        *[F.sum(F.when(F.col(label) == c, F.col("n")).otherwise(0)).alias(f"ap{c}") for c in (0, 1)],
        F.sum("n").alias("total"),
    )

    def safe(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = []
    for c in (0, 1):
        p = safe(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = safe(F.col(f"tp{c}"), F.col(f"ap{c}"))
        f1 = safe(2 * p * r, p + r)
        rows.append(per.select(F.lit(str(c)).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                               F.col(f"ap{c}").cast("long").alias("support")))
    classes = rows[0].unionByName(rows[1])
    acc = per.select(safe(F.col("tp0") + F.col("tp1"), F.col("total")).alias("a"), F.col("total").cast("long").alias("t"))
    accuracy = acc.select(F.lit("accuracy").alias("label"), F.col("a").alias("precision"), F.col("a").alias("recall"),
                          F.col("a").alias("f1"), F.col("t").alias("support"))
    macro = classes.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                        F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"))
    tot = F.sum("support")
    weighted = classes.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"),
        tot.cast("long").alias("support"),
    )
    return classes.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def roc_auc(pred: DataFrame, *, label: str = "in_default", score_col: str = "probability") -> DataFrame:
    """Exact area under the ROC curve: share of (positive, negative) pairs ranked correctly, ties half.

    Rows collapse to one per distinct score first; the negatives below each score are a
    running total over the range-partitioned distinct scores, so no task sees them all.
    """
    per = pred.groupBy(score_col).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cum = running_sums(per, [], [F.col(score_col).asc()], ["neg"]).withColumnRenamed("_before_neg", "neg_below")
    agg = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("auc"))

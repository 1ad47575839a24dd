"""Segmenting snapshot rows: standardised features, Gaussian mixture, k-means, profiles.

The models are fitted by :mod:`loanlens.operators.clustering`. An outline of
the rows, whose size does not grow with them, comes to the driver, and so do centres and components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import parse_date_text
from loanlens.operators import clustering
from loanlens.operators.ranking import exact_percentiles
from loanlens.operators.risk import modal_value

SEGMENT_FEATURES = {"z_balance": "outstanding_balance", "z_duration": "loan_duration", "z_delay": "delayed_days"}
_DEC = "decimal(38,6)"


def _finite(df: DataFrame, c: str) -> Column:
    """Non-null, and for floating columns also not NaN or infinite (integers are always finite)."""
    if df.schema[c].dataType.typeName() not in ("double", "float"):
        return F.col(c).isNotNull()
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def standardize(df: DataFrame, features: dict[str, str]) -> DataFrame:
    """Adds z-scores ``(x - mean) / population std`` (0 when the std is 0) for each feature.

    Moments are exact decimal sums. They are computed right away, once for all later passes over the rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for z, src in features.items():
        x = F.col(src).cast(_DEC)
        aggs += [F.sum(x).alias(f"_s1_{z}"), F.sum(x * x).alias(f"_s2_{z}")]
    stats = df.agg(*aggs)
    cols = []
    for z in features:
        mean = F.col(f"_s1_{z}").cast("double") / F.col("_n")
        var = F.col(f"_s2_{z}").cast("double") / F.col("_n") - mean * mean
        cols += [mean.alias(f"_m_{z}"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"_sd_{z}")]
    found = stats.select(*cols).first()
    out = [F.col(c) for c in df.columns]
    for z, src in features.items():
        mean, sd = found[f"_m_{z}"], found[f"_sd_{z}"]
        out.append(((F.col(src).cast("double") - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)).alias(z))
    return df.select(*out)


def feature_rows(flags: DataFrame) -> DataFrame:
    """Rows with finite balance, term and delay, standardised (all flag columns kept)."""
    usable = flags.filter(
        _finite(flags, "outstanding_balance") & _finite(flags, "loan_duration") & _finite(flags, "delayed_days")
    )
    return standardize(usable, SEGMENT_FEATURES)


def _added(rows: DataFrame, **cols: Column) -> DataFrame:
    return rows.select(*rows.columns, *[c.alias(n) for n, c in cols.items()])


def _starts(rows: DataFrame, key_cols: list[str], k: int, starts: int, seed: int) -> tuple[DataFrame, clustering.Blocks, np.ndarray | None]:
    """The standardised features in blocks, their outline, and the first centres of every start; None without any rows."""
    blocks = clustering.packed(clustering.spread_points(rows, list(SEGMENT_FEATURES), key_cols))
    if blocks.count() == 0:
        return blocks, None, None
    rough = clustering.outline(blocks)
    return blocks, rough, clustering.first_centres(rough, k=k, starts=starts, seed=seed)


def gmm_clusters(rows: DataFrame, *, k: int = 4, starts: int = 10, seed: int = 42, max_iter: int = 300, tol: float = 1e-5,
                 key_cols: tuple[str, ...] = ("loan_id", "report_date_local")) -> DataFrame:
    """Gaussian-mixture segments with posterior probabilities, numbered by mean z_balance.

    A mixture has many local optima, and an outline of the rows is quick to search. So it is fitted there
    from every different result of ``starts`` k-means runs, and from ten times as many sets of rows drawn
    far from each other. The ``starts`` most likely fits go
    on over all rows, and the best is kept. Adds ``cluster`` and ``cluster_prob_0`` .. ``cluster_prob_{k-1}``.
    """
    zs = list(SEGMENT_FEATURES)
    blocks, rough, centres = _starts(rows, list(key_cols), k, 10 * starts, seed)
    if centres is None:
        return _added(rows, cluster=F.lit(0), **{f"cluster_prob_{i}": F.lit(0.0) for i in range(k)})
    settled = clustering.distinct_optima(clustering.rough_optima(rough, centres[:starts], max_iter=max_iter))
    weights, means, covs = clustering.mixture_optimum(blocks, np.concatenate([settled, centres]), max_iter=max_iter, tol=tol, rough=rough, keep=starts)
    blocks.unpersist()
    order = np.argsort(means[:, 0], kind="stable")
    scored = clustering.with_memberships(rows, zs, weights[order], means[order], covs[order])
    cluster = (F.array_position("_probs", F.array_max("_probs")) - 1).cast("int")
    return scored.select(*rows.columns, cluster.alias("cluster"), *[F.col("_probs")[i].alias(f"cluster_prob_{i}") for i in range(k)])


def kmeans_clusters(rows: DataFrame, *, k: int = 4, starts: int = 10, seed: int = 42, max_iter: int = 300,
                    key_cols: tuple[str, ...] = ("loan_id", "report_date_local")) -> DataFrame:
    """K-means segments, best of ``starts`` seeded runs by within-cluster squared distance.

    Each run iterates until no centre moves (or ``max_iter``), so the kept result is a local
    optimum. Clusters are numbered by ascending centre z_balance. Adds ``cluster``.
    """
    zs = list(SEGMENT_FEATURES)
    blocks, rough, centres = _starts(rows, list(key_cols), k, starts, seed)
    if centres is None:
        return _added(rows, cluster=F.lit(0))
    best = clustering.kmeans_optima(blocks, centres, max_iter=max_iter, rough=rough)[0][0]
    blocks.unpersist()
    return _added(rows, cluster=clustering.nearest_centre(zs, best[np.argsort(best[:, 0], kind="stable")]))


def cluster_transitions(assigned: DataFrame) -> DataFrame:
    """How often loans go from one segment to another, or stay, from one calendar week to the next.

    A loan's segment of a week is that of its last day in it, the greatest if rows of that day differ.
    """
    day, loan = parse_date_text("report_date_local"), F.lower(F.trim("loan_id"))
    days = assigned.select(loan.alias("loan_id"), day.alias("day"), "cluster").filter("loan_id != '' and day is not null")
    weeks = days.groupBy("loan_id", F.date_trunc("week", "day").cast("date").alias("week")).agg(F.max(F.struct("day", "cluster"))["cluster"].alias("from_cluster"))
    following = F.lead(F.struct("week", "from_cluster")).over(Window.partitionBy("loan_id").orderBy("week"))
    moves = weeks.withColumn("next", following).filter(F.col("next.week") == F.date_add("week", 7))
    counts = moves.groupBy("from_cluster", F.col("next.from_cluster").alias("to_cluster")).agg(F.count(F.lit(1)).alias("n_moves"))
    return counts.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_cluster")))


def cluster_profile(assigned: DataFrame, *, delay_days: int = 10) -> DataFrame:
    """Per cluster: means and medians of balance, term and delay, delay rate, row count, main country.

    Medians are exact; with four clusters a single segment can hold most rows, so they are
    computed by :func:`exact_percentiles` over all range partitions, not in one task per cluster.
    """
    stats = assigned.groupBy("cluster").agg(
        F.avg(F.col("outstanding_balance").cast(_DEC)).cast("double").alias("avg_balance"),
        F.avg(F.col("loan_duration").cast("double")).alias("avg_duration"),
        F.avg(F.col("delayed_days").cast("double")).alias("avg_delayed_days"),
        F.avg((F.col("delayed_days") > delay_days).cast("int")).alias("delay_rate"),
        F.count("loan_id").alias("loan_count"),
    )
    for c, name in (("outstanding_balance", "median_balance"), ("loan_duration", "median_duration"),
                    ("delayed_days", "median_delayed_days")):
        med = exact_percentiles(assigned, ["cluster"], c, [0.5]).select("cluster", F.col("_p0").alias(name))
        stats = stats.join(med, "cluster", "left")
    top = modal_value(assigned, ["cluster"], "country").select("cluster", F.col("country").alias("top_country"))
    return stats.join(top, "cluster", "left").select(
        "cluster", "avg_balance", "median_balance", "avg_duration", "median_duration", "avg_delayed_days",
        "median_delayed_days", "delay_rate", "loan_count", "top_country",
    )


def cluster_delay_interval(assigned: DataFrame, *, delay_days: int = 10, z: float = 1.96) -> DataFrame:
    """Delay rate per cluster with a normal-approximation 95% interval clipped to [0, 1]."""
    agg = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("delayed_days") > delay_days).cast("int")).alias("delay_rate")
    )
    half = F.lit(z) * F.sqrt(F.col("delay_rate") * (1 - F.col("delay_rate")) / F.col("n"))
    return agg.select(
        "cluster",
        "n",
        "delay_rate",
        F.greatest(F.lit(0.0), F.col("delay_rate") - half).alias("lower"),
        F.least(F.lit(1.0), F.col("delay_rate") + half).alias("upper"),
    )


def riskiest_cluster(profile: DataFrame) -> DataFrame:
    """The cluster with the highest mean delay (smallest number on ties)."""
    return profile.orderBy(F.col("avg_delayed_days").desc(), "cluster").limit(1).select(
        "cluster", "avg_delayed_days", "delay_rate", "loan_count"
    )

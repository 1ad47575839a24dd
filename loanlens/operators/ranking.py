"""Exact ranking within very large strata without a single-task window.

``Window.partitionBy(stratum).orderBy(...)`` runs each stratum in one task; with two
countries or two classes that is two tasks for the whole table. Instead the rows are
range-partitioned on (stratum, order) so every partition holds a contiguous slice of
the global order (Spark's range partitioner splits heavy ties too, because the order
keys end in a row hash). Each row gets its position inside its partition, the per
(partition, stratum) counts give each slice its offset, and rank = offset + position.
The count table has one row per partition and stratum, so it is small and checked
before being broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import checkpoint_root

BROADCAST_ROW_LIMIT = 2_000_000
#: Rows of a task that keeps them in memory.
TASK_ROWS = 1_000_000


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """Reproducible pseudo-random text key: md5 of the seed and the given text columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is at most ``limit``, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= limit else df


def dealt_evenly(df: DataFrame) -> DataFrame:
    """``df`` in parts of about ``TASK_ROWS`` rows, if it has fewer parts than that takes.

    A model keeps its training rows in memory, where a part of a well compressed table is many times larger.
    Rows are dealt out by their number, so equal ones don't meet in one part.
    """
    parts = -(-df.count() // TASK_ROWS)
    if parts <= df.rdd.getNumPartitions():
        return df
    return df.withColumn("_turn", F.monotonically_increasing_id()).repartition(parts, "_turn").drop("_turn")


def rank_within(df: DataFrame, strata: list[str], order: list[Column], *, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank`` (1-based, long): each row's position within its stratum by ``order``.

    ``order`` must be a total order up to rows that are interchangeable. The ranked rows
    are checkpointed to the shared checkpoint folder, which fixes the positions and cuts
    lineage before they are read twice.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(s).asc_nulls_first() for s in strata] + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid", *strata).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*strata).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        *[F.col(s).alias(f"_o_{s}") for s in strata],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        "_first",
    )
    offsets = broadcast_if_small(offsets)
    cond = ranged["_pid"] == offsets["_opid"]
    for s in strata:
        cond = cond & ranged[s].eqNullSafe(offsets[f"_o_{s}"])
    joined = ranged.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return joined.select(*[ranged[c] for c in df.columns], rank.alias("rank"))


def running_sums(df: DataFrame, strata: list[str], order: list[Column], sums: list[str], *,
                 partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_before_<c>`` for each ``c`` in ``sums``: the total of ``c`` over the rows
    of the same stratum that come strictly before in ``order`` (a total order).

    Same layout as :func:`rank_within`: rows are range-partitioned on (stratum, order), each
    slice is summed inside its own partition, and the per (partition, stratum) totals give
    the slice offsets. No task ever holds more than one range partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(s).asc_nulls_first() for s in strata] + order
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid", *strata).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*strata).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(s).alias(f"_o_{s}") for s in strata],
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    offsets = broadcast_if_small(offsets)
    within = Window.partitionBy("_pid", *strata).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        *df.columns, "_pid", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in sums]
    )
    cond = local["_pid"] == offsets["_opid"]
    for s in strata:
        cond = cond & local[s].eqNullSafe(offsets[f"_o_{s}"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"_before_{c}") for c in sums],
    )


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per ``keys``, one column ``_p<i>`` per ``qs[i]``.

    Same definition as Spark's ``percentile``: position ``q * (n - 1)`` in the sorted values,
    linear between its two neighbours; nulls are ignored. Instead of one buffer per group,
    the rows collapse to (keys, value, count) with a map-side combine, running counts give
    each distinct value its index range, and the six-or-so wanted indices per group are
    found with a broadcast join against that table. Any group size, including a group
    holding most of the rows, is spread over every range partition.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = running_sums(counted, keys, [F.col("_v").asc()], ["_c"])
    sizes = counted.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    picks = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        picks.append(sizes.select(*keys, F.lit(i).alias("_q"), pos.alias("_pos"),
                                  F.floor(pos).cast("long").alias("_idx"), F.lit("lo").alias("_side")))
        picks.append(sizes.select(*keys, F.lit(i).alias("_q"), pos.alias("_pos"),
                                  F.ceil(pos).cast("long").alias("_idx"), F.lit("hi").alias("_side")))
    wanted = picks[0]
    for p in picks[1:]:
        wanted = wanted.unionByName(p)
    wanted = broadcast_if_small(wanted.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "_q", "_pos", "_idx", "_side"))
    cond = (F.col("_before__c") <= F.col("_idx")) & (F.col("_idx") < F.col("_before__c") + F.col("_c"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_w_{k}"))
    hit = ranged.join(wanted, cond, "inner").select(*keys, "_q", "_pos", "_idx", "_side", "_v")
    per_q = hit.groupBy(*keys, "_q").agg(
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_side") == "lo", F.col("_idx"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_idx"))).alias("_hi"),
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
    )
    interp = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi")
    )
    wide = per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, interp)).alias(f"_p{i}") for i in range(len(qs))]
    )
    return wide

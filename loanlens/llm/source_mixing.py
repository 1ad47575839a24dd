"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read up to ``max_passes`` times. A
copy's virtual finish time is the source's words up to its end, divided by the source's target.
All copies are then put in one global order of finish time, which is cut at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import saved
from loanlens.operators.ranking import running_sums


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_passes: int = 3) -> DataFrame:
    """``sources`` (source, source_size) plus ``target``, the words that the mix takes of each.

    In order of name, null last, the sources weigh 1, 2, 3, 1, 2, 3 and so on, and share the sum
    of all sizes. A target stops at ``max_passes`` times its source's size; what is left over goes to
    the others by weight. That puts every open source at one common level of words per unit of
    weight, found here from running sums over the sources, one row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_passes
    rated = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("fills_at", cap / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rated = rated.select(
        "*",
        F.sum("source_size").over(everything).alias("budget"),
        F.coalesce(F.sum(cap).over(before), F.lit(0)).alias("full"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("open"),
    )
    reached = F.when(F.col("full") + F.col("fills_at") * F.col("open") >= F.col("budget") * (1 - 1e-12), (F.col("budget") - F.col("full")) / F.col("open"))
    level = F.min_by(reached, F.when(reached.isNotNull(), F.struct("fills_at", "full"))).over(everything)
    return rated.select("source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_passes: int = 3, seed: int = 7,
                shuffle_by: tuple[str, ...] = ()) -> DataFrame:
    """``(<id_col>, size, source_size, target, taken, copies)`` for every row of ``docs``.

    ``copies`` is how often the mix holds the document, whole each time, and ``taken`` the words
    that makes. A source ends within about half a document of its target. Null sources form one
    source; null and wordless texts have size 0 and aren't taken. The order depends only on the
    ids and ``seed``, so reruns agree; with ``shuffle_by``, these columns take the place of the ids,
    which then only part equals. An empty table gives an empty result.
    """
    turn = F.xxhash64(F.lit(seed), *(shuffle_by or (id_col,)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"), turn.alias("turn"))
    rows = saved(rows, "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_passes)
    queued = running_sums(rows, ["source"], [F.col("turn").asc(), F.col("id").asc(), F.col("size").asc()], ["size"])
    targets = targets.withColumnRenamed("source", "name")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def finish(n: Column) -> Column:
        return (F.col("_before_size") + n * F.col("source_size") + F.col("size")) / F.col("target")

    # A copy takes part if more than half of it lies within the source's target.
    passes = F.filter(
        F.sequence(F.lit(0), F.lit(max_passes - 1)),
        lambda n: (F.col("size") > 0) & (F.col("_before_size") + n * F.col("source_size") + F.col("size") / 2 <= F.col("target")),
    )
    queued = saved(queued.withColumn("times", F.transform(passes, finish)), "queues")
    line = queued.select("size", "turn", "id", F.explode("times").alias("time"))
    order = ["time", "turn", "id"]
    placed = running_sums(line, [], [F.col(c).asc() for c in [*order, "size"]], ["size"])
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("budget"))
    within = placed.join(F.broadcast(budget), F.col("_before_size") + F.col("size") / 2 <= F.col("budget"))
    last = F.broadcast(within.agg(F.max(F.struct(*order)).alias("last")))
    taken = F.size(F.filter("times", lambda t: F.struct(t.alias("time"), F.col("turn"), F.col("id")) <= F.col("last")))
    return queued.crossJoin(last).withColumn("copies", F.when(F.size("times") > 0, taken).otherwise(0)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies"
    )

"""Exact top-k search by inner product over a paged M-tree, for many queries at once.

Inner products are made a metric first: one more coordinate brings every vector to the same
length, and then the largest product is the smallest distance. The tree has three levels.
A bounded set of pivots routes vectors to subtrees of bounded size. Each subtree holds pages,
each with its routing vector, covering radius, distance to the parent, and the distances of its
entries to the routing vector. A query first searches its nearest subtree. The score of its k-th
hit then rules out subtrees, pages and entries through the triangle inequality.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import saved, usable_vector
from loanlens.session import ship_package

PIVOTS = 64
SUBTREE_ROWS = 32_768
PAGE_ROWS = 512
BLOCK_QUERIES = 2_048
FOUND = "query_id long, vec_id long, score long"


def scaled_integers(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _lifted(x: np.ndarray, reach: float) -> np.ndarray:
    """Rows with the coordinate that brings them all to the squared length ``reach``."""
    return np.column_stack([x, np.sqrt(np.maximum(reach - (x**2).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _pages(x: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows into pages of near rows: halve at the median distance to a far row until they fit."""
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= PAGE_ROWS:
            yield rows
            continue
        far = x[rows[np.argmax(_distances(x[rows[:1]], x[rows])[0])]]
        order = np.argsort(_distances(far[None], x[rows])[0], kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


class _Best:
    """The k best (score, then smaller id) hits of each query of a block."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor
        self.ids = np.zeros((queries, 0), dtype=np.int64)
        self.scores = np.zeros((queries, 0))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        new = np.full((len(self.ids), scores.shape[1]), -np.inf)
        new[rows] = scores
        all_ids = np.hstack([self.ids, np.broadcast_to(ids, new.shape)])
        all_scores = np.hstack([self.scores, new])
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
        self.ids, self.scores = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
        if self.ids.shape[1] == self.k:
            self.floor = np.maximum(self.floor, self.scores[:, -1])


def _search(queries: pd.DataFrame, pages: pd.DataFrame, k: int, width: int, reach: float) -> pd.DataFrame:
    """Best-first search of a block of queries in one subtree."""
    q = _matrix(queries["vector"], width)
    own, lifted = queries["query_id"].to_numpy(), np.column_stack([q, np.zeros(len(q))])
    length = (q**2).sum(1) + reach
    best = _Best(len(q), k, queries["floor"].fillna(-np.inf).to_numpy(dtype=float))

    def limit(rows: np.ndarray) -> np.ndarray:
        """Distance beyond which nothing can enter a query's best k, ties included."""
        return np.sqrt(np.maximum(length[rows] - 2 * best.floor[rows], 0)) + 1e-6 * np.sqrt(length[rows])

    everyone = np.arange(len(q))
    to_parent = _distances(lifted, np.array([pages["parent"].iloc[0]]))[:, 0]
    queue = []
    for n, page in enumerate(pages.itertuples()):
        rows = everyone[np.abs(to_parent - page.parent_distance) - page.radius <= limit(everyone)]
        if len(rows):
            centre = _distances(lifted[rows], np.array([page.centre]))[:, 0]
            heapq.heappush(queue, (float((centre - page.radius).min()), n, rows, centre))
    while queue:
        _, n, rows, centre = heapq.heappop(queue)
        page = pages.iloc[n]
        stay = centre - page["radius"] <= limit(rows)
        rows, centre = rows[stay], centre[stay]
        if not len(rows):
            continue
        away = np.asarray(page["distances"])
        # Entries are in order of their distance to the centre: those outside every query's ring are skipped.
        first = np.searchsorted(away, (centre - limit(rows)).min(), "left")
        last = np.searchsorted(away, (centre + limit(rows)).max(), "right")
        if first == last:
            continue
        ids = np.asarray(page["ids"])[first:last]
        x = np.frombuffer(page["vectors"]).reshape(-1, width)[first:last]
        scores = q[rows] @ x.T
        scores[(ids == own[rows][:, None]) | (scores < best.floor[rows][:, None])] = -np.inf
        hit = np.isfinite(scores)
        used, kept = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
        if len(used):
            best.add(rows[used], ids[kept], scores[np.ix_(used, kept)])
    query, place = np.nonzero(np.isfinite(best.scores))
    return pd.DataFrame({"query_id": own[query], "vec_id": best.ids[query, place], "score": best.scores[query, place].astype(np.int64)})


def top_inner_products(vectors: DataFrame, is_query: Column, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query row's ``k`` largest inner products with other rows.

    ``vectors`` holds a unique id and an array of whole numbers, small enough that their products
    are exact in double precision. Ties go to the smaller id; a query with fewer other rows gets
    all of them. Null vectors and those with null components take no part, and shorter vectors
    count as padded with zeros. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.filter(usable_vector(vector_col) & F.col(id_col).isNotNull())
    rows = saved(rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")), "search-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, reach = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    width, reach = width or 1, reach or 0.0
    # No list of k hits needs more than k + 1 copies of a vector, one of which may be the query's own row.
    copy = Window.partitionBy("vector").orderBy("vec_id")
    entries = rows.withColumn("copy", F.row_number().over(copy)).filter(F.col("copy") <= k + 1).select("vec_id", "vector")
    sample = entries.orderBy(F.xxhash64("vector", "vec_id")).limit(PIVOTS).toPandas()
    pivots = _lifted(_matrix(sample["vector"], width), reach)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch["vector"], width), reach), pivots)
            near = away.argmin(axis=1)
            yield batch.assign(pivot=near, away=away[np.arange(len(near)), near])

    routed = saved(entries.mapInPandas(route, "vec_id long, vector array<double>, pivot int, away double"), "search-routes")
    # One row for each pivot, of which there are at most PIVOTS.
    trees = routed.groupBy("pivot").agg(F.max("away").alias("radius"), F.ceil(F.count(F.lit(1)) / SUBTREE_ROWS).cast("int").alias("slices")).toPandas()
    slices = spark.createDataFrame(trees[["pivot", "slices"]], "pivot int, slices int")
    cut = routed.join(F.broadcast(slices), "pivot").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(group["vector"], width)
        lifted, ids, made = _lifted(x, reach), group["vec_id"].to_numpy(), []
        for rows in _pages(lifted):
            centre = lifted[rows].mean(axis=0)
            away = _distances(centre[None], lifted[rows])[0]
            order = np.argsort(away, kind="stable")
            made.append({
                "pivot": key[0], "slice": key[1], "parent": pivots[key[0]], "centre": centre, "radius": away.max(),
                "parent_distance": _distances(centre[None], pivots[key[0]][None])[0, 0],
                "ids": ids[rows[order]], "distances": away[order], "vectors": x[rows[order]].tobytes(),
            })
        return pd.DataFrame(made)

    pages = saved(
        cut.groupBy("pivot", "slice").applyInPandas(
            build, "pivot int, slice int, parent array<double>, centre array<double>, radius double, "
            "parent_distance double, ids array<long>, distances array<double>, vectors binary"),
        "search-pages",
    )

    def visits(first: bool):
        """The subtrees that each query searches: its nearest one, or all others that may still hold a hit."""

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                q = _matrix(batch["vector"], width)
                away = _distances(np.column_stack([q, np.zeros(len(q))]), pivots[trees["pivot"]])
                near = away.argmin(axis=1)
                floor = batch["floor"].fillna(-np.inf).to_numpy(dtype=float)
                length = (q**2).sum(1) + reach
                limit = np.sqrt(np.maximum(length - 2 * floor, 0)) + 1e-6 * np.sqrt(length)
                for n, tree in enumerate(trees.itertuples()):
                    home = near == n
                    go = home if first else ~home & (away[:, n] - tree.radius <= limit)
                    for part in range(tree.slices) if go.any() else ():
                        yield batch[go].assign(pivot=tree.pivot, slice=part)

        return choose

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInPandas(visits(first), "query_id long, vector array<double>, floor double, pivot int, slice int")
        blocks = asked.count() // BLOCK_QUERIES + 1
        sent = sent.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        dealt = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def search(queries: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            if not len(queries) or not len(subtree):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return _search(queries, subtree, k, width, reach)

        key = ["pivot", "slice", "block"]
        return saved(sent.groupBy(key).cogroup(dealt.groupBy(key)).applyInPandas(search, FOUND), "search-hits")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector", F.lit(None).cast("double").alias("floor"))
    near = searched(queries, True)
    floors = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    rest = searched(queries.drop("floor").join(floors, "query_id", "left").select("query_id", "vector", "floor"), False)
    ranked = near.union(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

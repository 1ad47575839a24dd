"""Near-duplicate vectors: an exact cosine join through low-dimensional subspaces.

For unit vectors, cosine >= c means a squared distance of at most 2 - 2c. The vectors are
rotated onto their principal axes and cut into blocks, and each block gets a share of that
distance, in proportion to its variance. A pair within the whole distance must be within the
share of at least one block. So each block is range-joined on its own, and the full vectors of
the pairs found are compared exactly. A pair found by several blocks counts in the first only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import saved, usable_vector
from loanlens.llm.components import connected_components
from loanlens.session import ship_package

#: Rows that one task compares with as many others; longer strips are split into such parts.
PART_ROWS = 20_000
#: Pairs whose coordinates are held at once.
PAIRS_AT_ONCE = 200_000


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, short ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.maximum(np.abs(out).max(axis=1, initial=0, keepdims=True), np.finfo(float).tiny)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(classes: DataFrame, width: int, blocks: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Principal axes of all vectors, dealt out to blocks in turn, and each block's share of the variance.

    The driver gets one matrix of width x width sums, whatever the number of vectors.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = unit_rows(batch["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(width * width), "part": total.ravel()})

    sums = classes.select("vector").mapInPandas(moments, "at int, part double").groupBy("at").agg(F.sum("part").alias("part"))
    total = np.zeros(width * width)
    for row in sums.collect():
        total[row["at"]] = row["part"]
    variance, axes = np.linalg.eigh(total.reshape(width, width))
    order = np.argsort(-variance)
    parts = [order[b::blocks] for b in range(min(blocks, width))]
    shares = np.array([max(variance[p].sum(), 1e-6) for p in parts])
    return [axes[:, p] for p in parts], shares / shares.sum()


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (parent[at] != at).any():
        at = parent[at]
    return at


def _compare(left: np.ndarray, right: np.ndarray, ordered: np.ndarray, axes: list[np.ndarray], budgets: np.ndarray, block: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that are similar enough and belong to this block; ``ordered`` masks out pairs."""
    a, b = left @ axes[block], right @ axes[block]
    near = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T <= budgets[block] + 1e-9
    i, j = np.nonzero(near & ordered)
    for at in range(0, len(i), PAIRS_AT_ONCE):
        u, v = i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]
        x, y = left[u], right[v]
        own = np.ones(len(u), dtype=bool)
        for earlier in range(block):
            own &= (((x - y) @ axes[earlier]) ** 2).sum(1) > budgets[earlier]
        own &= (((x - y) @ axes[block]) ** 2).sum(1) <= budgets[block]
        own &= (x * y).sum(1) >= least
        yield u[own], v[own]


def similar_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    min_cosine: float = 0.93, blocks: int = 4,
) -> DataFrame:
    """``(<id_col>, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows with equal, non-null labels link when the cosine of their vectors reaches
    ``min_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row that stays for its component.
    Vectors that are null, zero or hold null or non-finite components link with nothing; shorter
    vectors count as padded with zeros. Equal vectors are compared once, whatever their number.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    linkable = F.col("label").isNotNull() & usable_vector("vector") & F.exists("vector", lambda x: x != 0)
    classes = saved(
        rows.filter(linkable).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    axes, shares = _axes(classes, width, blocks)
    # The share is rounded up a little, so that rounding can't lose a pair in every block.
    budgets = (2 - 2 * min_cosine) * shares * (1 + 1e-9) + 1e-12
    steps = np.sqrt(budgets)

    def strips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unit_rows(batch["vector"], width)
            for b, own in enumerate(axes):
                at = np.floor(x @ own[:, 0] / steps[b]).astype(np.int64)
                for home in (True, False):
                    yield batch.assign(block=b, strip=at if home else at + 1, home=home)

    kinds = dict(classes.dtypes)
    place = ["block", "label", "strip"]
    schema = f"label {kinds['label']}, vector {kinds['vector']}, rep long, copies long, block int, strip long, home boolean"
    laid = classes.mapInPandas(strips, schema)
    crowded = laid.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")).filter("parts > 1")
    laid = laid.join(crowded, place, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    laid = laid.withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    as_right = F.transform(others, lambda i: F.struct(i.alias("i"), F.col("part").alias("j")))
    as_left = F.transform(others, lambda j: F.struct(F.col("part").alias("i"), j.alias("j")))
    laid = laid.withColumn("cell", F.explode(F.when(F.col("home"), F.array_union(as_left, as_right)).otherwise(as_right)))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        block, cell = int(first["block"]), first["cell_i"]
        x, rep, copies = unit_rows(group["vector"], width), group["rep"].to_numpy(), group["copies"].to_numpy()
        home, part = group["home"].to_numpy(), group["part"].to_numpy()
        right = np.flatnonzero(part == first["cell_j"])
        left = np.flatnonzero(home & (part == cell))
        links, parent = np.zeros(len(rep), dtype=np.int64), np.arange(len(rep))
        for at in range(0, len(left), 256):
            some = left[at : at + 256]
            ordered = ~home[right] | (rep[some][:, None] < rep[right])
            for i, j in _compare(x[some], x[right], ordered, axes, budgets, block, min_cosine):
                i, j = some[i], right[j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                for one in np.unique(i):
                    roots = _roots(parent, np.append(j[i == one], one))
                    parent[roots] = roots.min()
        linked = np.flatnonzero(links)
        return pd.DataFrame({"rep": rep[linked], "links": links[linked], "root": rep[_roots(parent, linked)]})

    cells = laid.select("label", "vector", "rep", "copies", "block", "strip", "home", "part", F.col("cell.i").alias("cell_i"), F.col("cell.j").alias("cell_j"))
    found = saved(cells.groupBy(*place, "cell_i", "cell_j").applyInPandas(join, "rep long, links long, root long"), "vector-links")
    groups = connected_components(found.select("rep", "root"))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    smallest = groups.select(F.col("node").alias("rep"), "component")
    told = classes.join(counts, "rep", "left").join(smallest, "rep", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    alone = rows.filter(~F.coalesce(linkable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    done = rows.filter(linkable).join(told, ["label", "vector"]).select("id", "n_links", "component_id").union(alone)
    return done.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

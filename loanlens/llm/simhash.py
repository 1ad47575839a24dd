"""Near-duplicate documents by SimHash, linked where fingerprints differ in a few bits.

Two fingerprints at most 2r bits apart have a common neighbour within r bits of each. So every
distinct fingerprint emits all variants within r bits, and equal variants meet. Emitting them
whole would shuffle thousands of rows per fingerprint. Instead, only the flips of the leading
bits are dealt out, with the flips still allowed; the task that gets a prefix makes the other
flips itself. Prefixes with too many variants for one task are split by further bits.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import saved
from loanlens.llm.components import connected_components
from loanlens.session import ship_package

#: Leading bits that are dealt out at once; later steps apply to crowded prefixes only.
PREFIX_BITS = (10, 18, 26, 34, 42, 50, 58, 64)
#: Variants that one task makes of one prefix at most.
TASK_VARIANTS = 8_000_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)))
    shingles = [b" ".join(words)] if len(words) < shingle_words else map(b" ".join, runs)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Long column with the SimHash of each text.

    A-Z are lower-cased, words end at ASCII white space, and a shingle is ``shingle_words``
    words joined by spaces, counted as often as it occurs. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes (seed 42). Null and wordless texts get 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _flips(start: int, stop: int, most: int) -> list[tuple[int, int]]:
    """(mask, number of bits) for each way to flip up to ``most`` of the bits start to stop, 0 the highest."""
    bits = [1 << (63 - i) for i in range(start, stop)]
    return [(sum(c), n) for n in range(most + 1) for c in combinations(bits, n)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _deal(rows: DataFrame, start: int, stop: int, most: int) -> DataFrame:
    """Extend each row's prefix to ``stop`` bits in all ways that its remaining flips allow."""
    band = F.lit(_signed(((1 << (stop - start)) - 1) << (64 - stop)))
    ways = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.lit(n).alias("n")) for m, n in _flips(start, stop, most)])
    made = rows.select("prefix", "fp", "flips", F.explode(ways).alias("way")).filter("way.n <= flips")
    variant = F.col("fp").bitwiseXOR(F.col("way.mask")).bitwiseAND(band)
    return made.select(F.col("prefix").bitwiseOR(variant).alias("prefix"), "fp", (F.col("flips") - F.col("way.n")).alias("flips"))


def _meet(group: pd.DataFrame, start: int, most: int) -> pd.DataFrame:
    """Links between fingerprints of one prefix that share a variant."""
    fps, left = group["fp"].to_numpy().astype(np.uint64), group["flips"].to_numpy()
    low = np.uint64((1 << (64 - start)) - 1)
    variants, sources = [], []
    for n in range(most + 1):
        masks = np.array([m for m, k in _flips(start, 64, n) if k == n], dtype=np.uint64)
        own = np.flatnonzero(left >= n)
        if len(own) and len(masks):
            variants.append(((fps[own] & low)[:, None] ^ masks).ravel())
            sources.append(np.repeat(own, len(masks)))
    value, source = np.concatenate(variants), np.concatenate(sources)
    order = np.argsort(value)
    value, source = value[order], source[order]
    same = np.flatnonzero(value[1:] == value[:-1])
    a, b = fps[source[same]], fps[source[same + 1]]
    links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    links = links[(links[:, 0] != links[:, 1]) & (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= 2 * most)]
    return pd.DataFrame(links.astype(np.int64), columns=["a", "b"])


def _meeting(start: int, most: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda group: _meet(group, start, most)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one long column of distinct values. Those that meet at a variant are
    chained, not paired with each other: each is within half the distance of the variant, so
    the chain holds true links only and joins all of them. ``max_distance`` must be even.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even and not negative")
    most, start = max_distance // 2, 0
    rows = fingerprints.select(F.lit(0).cast("long").alias("prefix"), F.col(fingerprints.columns[0]).alias("fp"), F.lit(most).alias("flips"))
    found = None
    for stop in PREFIX_BITS:
        rows = _deal(rows, start, stop, most)
        start = stop
        to_make = sum((F.when(F.col("flips") >= n, comb(64 - stop, n)).otherwise(0) for n in range(most + 1)), F.lit(0))
        crowded = rows.groupBy("prefix").agg(F.sum(to_make).alias("n")).filter(F.col("n") > TASK_VARIANTS).select("prefix")
        crowded = saved(crowded, "crowded-prefixes")
        last = stop == 64 or crowded.isEmpty()
        here = rows if last else rows.join(crowded, "prefix", "left_anti")
        links = here.groupBy("prefix").applyInPandas(_meeting(stop, most), "a long, b long")
        found = links if found is None else found.union(links)
        if last:
            return found
        rows = rows.join(crowded, "prefix", "left_semi")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and the
    component is the smallest id that links reach, the row's own included. Null ids name no
    component. Repeated rows are returned as often as they occur, other columns are ignored,
    and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    made = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    classes = saved(made.groupBy("fp").agg(F.min("id").alias("first")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.select("fp"), max_distance))
    joined = classes.join(groups, classes["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    names = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    named = joined.join(names, "group").select("fp", "component_id")
    return made.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""The best documents for texts by their words, exactly, with MaxScore over bounds for pairs of terms.

A document's score is a sum over terms, so the greatest score of each term in a block of documents
bounds what the block can offer, and terms whose bounds together stay below the tenth best score so
far need no look at their lists. Two common terms seldom reach their maxima in one document. So the
index also holds, for pairs of terms, the greatest sum that documents with both reach. These joint
maxima add up to much less, and more lists and whole blocks are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import saved
from loanlens.session import ship_package

#: Lower-cases A-Z and makes spaces of all other ASCII characters but digits and letters.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Texts searched for in one pass, which bounds what is sent to every task.
ITEMS_AT_ONCE = 5_000
#: The rank of a null document id, after all others.
LAST = np.iinfo(np.int64).max


def terms(text: str | bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(FOLD).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n, terms, counts)`` for every row: its number of terms, and how often those of ``vocabulary`` occur.

    ``vocabulary`` numbers the terms from 1.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up, width = known.value.get, len(known.value) + 1
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                sizes.append(len(words))
                found.append(np.fromiter(filter(None, map(look_up, words)), dtype=np.int64))
            doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
            both, counts = np.unique(doc * width + np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            ends = pa.array(np.searchsorted(both, np.arange(len(found) + 1) * width), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (both % width, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def term_weights(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the weight of each term by number; 0 for one that no document holds."""
    n, total = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("count") + 1))).cast("long")
    weights = np.zeros(size + 1, dtype=np.int64)
    for term, w in holders.select("term", weight).collect():
        weights[term] = w
    return n, total, weights


@dataclass
class Item:
    """A text to search for: its terms in pairs, most common first; a term may be left alone."""

    item_id: int | None
    units: list[tuple[int, ...]]
    pairs: list[int] = field(default_factory=list)
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    docs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def threshold(self, k: int) -> int:
        """The score that a document must reach to be among the best ``k`` so far."""
        return int(self.scores[-1]) if len(self.scores) == k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray, k: int) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[:k]
        self.scores, self.docs = scores[best], docs[best]


BLOCK = "docs array<long>, terms array<int>, ends array<int>, places array<int>, scores array<long>, pairs array<int>, joint array<long>, seeds array<long>"


def build_index(counted: DataFrame, n_docs: int, n_terms: int, weights: np.ndarray, pairs: list[tuple[int, int]], k: int) -> DataFrame:
    """Blocks of documents with a list for each term and the joint maximum of each pair of ``pairs``.

    ``seeds`` holds, for each pair, the ``k``-th greatest joint score in the block: so many documents
    are at least as good, which gives a search a threshold before it has read a list.
    """
    ship_package(counted.sparkSession)
    sent = counted.sparkSession.sparkContext.broadcast((weights, pairs))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = sent.value
        for batch in batches:
            size = 10 + 90 * batch["n"].to_numpy() * n_docs // max(n_terms, 1)
            place = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
            term, tf = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * size[place]))
            order = np.argsort(term, kind="stable")
            order = order[score[order] > 0]
            term, place, score = term[order], place[order], score[order]
            own, starts = np.unique(term, return_index=True)
            ends = np.append(starts[1:], len(term)) if len(own) else starts
            lists = {t: slice(a, b) for t, a, b in zip(own.tolist(), starts.tolist(), ends.tolist())}
            first, met = np.zeros(batch.num_rows, dtype=np.int64), []
            for i, (a, b) in enumerate(pairs):
                if a in lists and b in lists:
                    first[place[lists[a]]] = score[lists[a]]
                    other = first[place[lists[b]]]
                    joint = (score[lists[b]] + other)[other > 0]
                    first[place[lists[a]]] = 0
                    if len(joint):
                        met.append((i, joint.max(), np.partition(joint, -k)[-k] if len(joint) >= k else 0))
            numbers = [np.array(x, dtype=np.int64) for x in zip(*met)] or [np.empty(0, np.int64)] * 3
            row = [batch["id"].to_numpy(), own, ends, place, score, *numbers]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind)) for x, kind in zip(row, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCK.split(", ")])

    return counted.filter("size(terms) > 0").mapInArrow(index, BLOCK)


def search_block(items: list[Item], block: dict[str, np.ndarray], k: int) -> tuple[int, int]:
    """Merge the block's best documents into the items; return how many lists were read whole, and how many there were."""
    starts = np.append(0, block["ends"][:-1])
    lists = dict(zip(block["terms"].tolist(), zip(starts.tolist(), block["ends"].tolist())))
    highest = dict(zip(lists, np.maximum.reduceat(block["scores"], starts).tolist())) if len(starts) and lists else {}
    joint = dict(zip(block["pairs"].tolist(), zip(block["joint"].tolist(), block["seeds"].tolist())))
    read = total = 0
    for item in items:
        bounds, floor = [], item.threshold(k)
        for unit, pair in zip(item.units, item.pairs):
            both, seed = joint.get(pair, (0, 0))
            floor = max(floor, seed)
            if bound := max(both, *(highest.get(t, 0) for t in unit)):
                bounds.append((bound, [t for t in unit if t in lists]))
        bounds.sort(key=lambda b: b[0])
        total += sum(len(own) for _, own in bounds)
        # Documents that hold only terms of the first units can't reach the floor.
        rest, spare = 0, 0
        while spare < len(bounds) and rest + bounds[spare][0] < floor:
            rest += bounds[spare][0]
            spare += 1
        if spare == len(bounds):
            continue
        scores = np.zeros(len(block["docs"]), dtype=np.int64)
        for _, own in bounds[spare:]:
            for a, b in (lists[t] for t in own):
                scores[block["places"][a:b]] += block["scores"][a:b]
                read += 1
        left = np.flatnonzero((scores > 0) & (scores + rest >= floor))
        for bound, own in reversed(bounds[:spare]):
            if not len(left):
                break
            for a, b in (lists[t] for t in own):
                places = block["places"][a:b]
                at = np.minimum(np.searchsorted(places, left), b - a - 1)
                scores[left] += np.where(places[at] == left, block["scores"][a:b][at], 0)
            rest -= bound
            left = left[scores[left] + rest >= floor]
        item.add(scores[left], block["docs"][left], k)
    return read, total


def _pair_up(found: dict, weights: np.ndarray) -> tuple[list[Item], list[tuple[int, int]]]:
    """The items with their terms in pairs by weight, and all different pairs."""
    items, numbers = [], {}
    for item_id, own in found.items():
        own = sorted((t for t in own if weights[t] > 0), key=lambda t: (weights[t], t))
        units = [tuple(own[i : i + 2]) for i in range(0, len(own), 2)]
        items.append(Item(item_id, units, [numbers.setdefault(u, len(numbers)) if len(u) == 2 else -1 for u in units]))
    return items, list(numbers)


def best_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   query_col: str = "text") -> DataFrame:
    """``(<item_col>, rank, <id_col>, score)``: the ``k`` rows of ``docs`` with the highest scores above 0 for each item.

    Equal scores rank by id, null ids last. Rows of ``queries`` with one id are one item with the terms of
    all; items without terms find nothing. Null text has no terms, repeated rows of ``docs`` are ranked each,
    and empty tables give an empty result. Items are searched for in passes of a bounded number, and only
    those of one pass, with their terms, reach the driver and the tasks.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(item_col).cast("long").alias("item"), F.col(query_col).alias("text"))
    passes = max(1, -(-items.select("item").distinct().count() // ITEMS_AT_ONCE))
    found = None
    for turn in range(passes):
        own: dict = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).collect():
            own.setdefault(item, set()).update(terms(text))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*own.values())), 1)}
        counted = saved(count_terms(docs, vocabulary, id_col=id_col, text_col=text_col), "term-counts")
        n_docs, n_terms, weights = term_weights(counted, len(vocabulary))
        wanted, pairs = _pair_up({item: [vocabulary[t] for t in words] for item, words in own.items()}, weights)
        blocks = saved(build_index(counted, n_docs, n_terms, weights, pairs, k), "search-index")
        best = _search(blocks, wanted, k)
        found = best if found is None else found.union(best)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc", "copy"))
    ranked = saved(found, "found-documents").withColumn("rank", place).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.when(F.col("doc") < int(LAST), F.col("doc")).alias(id_col), "score")


def _search(blocks: DataFrame, items: list[Item], k: int) -> DataFrame:
    """Each task's best documents for every item; the threshold carries over from block to block."""
    sent = blocks.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Item(i.item_id, i.units, i.pairs) for i in sent.value]
        for batch in batches:
            for row in range(batch.num_rows):
                search_block(own, {name: batch[name][row].values.to_numpy() for name in batch.schema.names}, k)
        for i in own:
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.item_id] * len(i.docs), pa.int64()), pa.array(i.docs), pa.array(i.scores), pa.array(np.arange(len(i.docs)))], ["item", "doc", "score", "copy"]
            )

    return blocks.mapInArrow(search, "item long, doc long, score long, copy long")

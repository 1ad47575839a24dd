"""Toxicity scores by weak supervision.

Lexicons learned from labelled texts, and some patterns, vote on every document. A generative
model of the votes estimates how accurate each voter is and which voters depend on each other,
from the counts of vote patterns over all documents. Its posteriors are the labels on which a
linear classifier learns; that one scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Set
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: Patterns that vote: words masked by signs, and shouting.
MASKED, SHOUTED = re.compile(r"\b\w[*#@$]{2,}\w*"), re.compile(r"[A-Z]{3,}\W*!{2,}")
#: Quick test for texts without masked words.
SIGNS = re.compile(r"[*#@$]{2}")
LEXICONS = 2 * len(STEMS) + 2
VOTERS = LEXICONS + 2


def terms(text: str | None) -> set[str]:
    """The text's lower-case words, and the first letters of the longer ones, written with a dash."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


def term_odds(sample: DataFrame, *, min_evidence: float = 1.0, min_odds: float = 4.0, most: int = 4000) -> pd.DataFrame:
    """The at most ``most`` terms that toxic texts of ``sample`` (text, toxic) hold far more often than others.

    Its log-likelihood ratio against an equal share of both kinds must exceed the logarithm of the
    number of texts by ``min_evidence``: more texts bring more rare terms that only look toxic by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(terms(text))
                found[toxic][""] += 1
        for toxic, own in enumerate(found):
            if own:
                yield pd.DataFrame({"term": pd.Series(list(own), dtype=object), "toxic": toxic, "n": list(own.values())})

    counts = sample.mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    total = counts.filter("term = ''").first() or {"bad": 0, "good": 0}
    odds = (F.col("bad") + 0.5) / (total["bad"] + 1) / ((F.col("good") + 0.5) / (total["good"] + 1))
    toxic_share = (total["bad"] + 0.5) / (total["bad"] + total["good"] + 1)
    evidence = sum(
        F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col("bad") + F.col("good")) / share)).otherwise(0.0)
        for n, share in (("bad", toxic_share), ("good", 1 - toxic_share))
    )
    picked = counts.filter("term != ''").withColumn("odds", odds).filter((evidence >= min_evidence + log(total["bad"] + total["good"] + 1)) & (F.col("odds") >= min_odds))
    return picked.orderBy(F.desc("odds"), "term").limit(most).toPandas()


def lexicons(odds: pd.DataFrame) -> dict[str, int]:
    """Each term's voter: one for the stronger and one for the weaker half of words and of each stem length."""
    kinds = odds["term"].map(lambda t: len(t) - 1 if t.endswith("-") else 0)
    voters = {}
    for n, kind in enumerate((0, *STEMS)):
        own = odds["term"][kinds == kind].tolist()
        voters |= {t: 2 * n + (i >= (len(own) + 1) // 2) for i, t in enumerate(own)}
    return voters


def term_finder(known: Set[str]) -> Callable[[str], set[str]]:
    """A function from a text to those of the terms ``known`` that it has.

    Few words begin like a known term, and only those are cut into stems.
    """
    least = min(STEMS)
    starts = {t.removesuffix("-")[:least] for t in known}

    def find(text: str) -> set[str]:
        tokens = set(text.lower().split())
        words = {t for t in tokens if t.isalpha()}
        words.update(LETTERS.findall(" ".join(tokens - words)))
        words = [w for w in words if w[:least] in starts]
        return set().union(*(known & terms(w) for w in words))

    return find


def voting(voters: dict[str, int]) -> Callable[[str | None], int]:
    """A function from a text to the voters that speak up, as the bits of a number."""
    find = term_finder(voters.keys())

    def votes(text: str | None) -> int:
        text = text or ""
        masked = bool(SIGNS.search(text) and MASKED.search(text))
        shouted = "!!" in text and bool(SHOUTED.search(text))
        return reduce(or_, (1 << voters[t] for t in find(text)), masked << LEXICONS | shouted << LEXICONS + 1)

    return votes


def posteriors(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of toxicity for each vote pattern, by expectation maximisation.

    ``counts`` has how many documents vote so; ``known`` has a column of labelled clean and one of
    labelled toxic documents, which start the model and stay as its anchor. Within a class, every
    voter depends on one other: the tree that the mutual information between voters supports best.
    """
    bits = (patterns[:, None] >> np.arange(VOTERS)) & 1
    share = (known + np.array([0.9, 0.1])) / (known.sum(axis=1, keepdims=True) + 1)
    for _ in range(rounds):
        weight = known + counts[:, None] * share
        pair = np.empty((2, VOTERS, VOTERS, 2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair[..., a, b] = np.einsum("ky,ki,kj->yij", weight, bits == a, bits == b) + 0.25
        joint = pair / pair.sum(axis=(-1, -2), keepdims=True)
        left, right = joint.sum(-1, keepdims=True), joint.sum(-2, keepdims=True)
        total = weight.sum(axis=0)
        bound = ((joint * np.log(joint / (left * right))).sum(axis=(-1, -2)) * (total / total.sum())[:, None, None]).sum(axis=0)
        odds = np.tile(np.log((total + 1) / (total + 1).sum()), (len(bits), 1))
        inside, parent = [0], {}
        while len(inside) < VOTERS:
            out = [i for i in range(VOTERS) if i not in inside]
            a, b = np.unravel_index(bound[np.ix_(inside, out)].argmax(), (len(inside), len(out)))
            parent[out[b]] = inside[a]
            inside.append(out[b])
        for y in (0, 1):
            odds[:, y] += np.log(left[y, 0, 0, :, 0])[bits[:, 0]]
            for child, of in parent.items():
                given = joint[y, of, child] / left[y, of, child]
                odds[:, y] += np.log(given[bits[:, of], bits[:, child]])
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    return share[:, 1]


@dataclass
class ToxicityModel:
    """Weights of the terms that count; the score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def scoring(self) -> Callable[[str | None], float]:
        """A function from a text to its score."""
        find = term_finder(self.weights.keys())

        def score(text: str | None) -> float:
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(find(text or ""))), -30, 30))))

        return score


def fit_linear(found: list[np.ndarray], target: np.ndarray, size: int, *, rounds: int = 400, l2: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of ``target`` on which of ``size`` terms each text has, by accelerated gradient steps."""
    row, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate([*found, np.empty(0, dtype=int)]).astype(int)
    scale = np.sqrt(np.bincount(column, minlength=size) + 1)
    w, b, last_w, last_b = np.zeros(size), -2.0, np.zeros(size), -2.0
    step = 4 * len(found) / max(1.0, np.bincount(row, 1 / scale[column] ** 2 * len(found), minlength=len(found)).max() + len(found))
    for n in range(rounds):
        ahead = n / (n + 3)
        v, c = w + ahead * (w - last_w), b + ahead * (b - last_b)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, (v / scale)[column], minlength=len(found)) * np.sqrt(len(found)) + c, -30, 30)))
        error = (p - target) / len(found)
        last_w, last_b = w, b
        w = v - step * (np.bincount(column, error[row], minlength=size) / scale * np.sqrt(len(found)) + l2 * v)
        b = c - step * error.sum()
    return w / scale * np.sqrt(len(found)), b


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
          labelled_texts: int = 4000, classifier_texts: int = 20_000) -> ToxicityModel | None:
    """Learn from the whole of ``docs`` and the labels given; ``None`` if toxic or clean labels are missing.

    ``labelled_texts`` bounds the texts of each label from which lexicons are learned, and
    ``classifier_texts`` those on which the classifier is fitted, both picked by a hash of the id.
    Vote patterns are counted over all documents. ``labels`` must not hold the rows kept for tests.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    truth = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).filter("toxic in (0, 1) and id is not null")
    truth = truth.groupBy("id").agg(F.max("toxic").alias("toxic"))
    picked = truth.filter("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(labelled_texts).union(
        truth.filter("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(labelled_texts)
    )
    sample = rows.join(F.broadcast(picked), "id").select("text", "toxic")
    # Near copies mostly share their smallest hash of five words: one of them is enough, or their chance words would look toxic.
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"(?=(?<!\S)(\S+(?:\s+\S+){0,4}))"), F.lit(1))
    sample = sample.withColumn("family", F.array_min(F.transform(runs, lambda r: F.xxhash64(r)))).dropDuplicates(["family"]).drop("family")
    odds = term_odds(sample)
    if odds.empty:
        return None
    voters = lexicons(odds)

    @F.pandas_udf("int")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        votes = voting(voters)
        for texts in batches:
            yield pd.Series([votes(t) for t in texts], dtype="int32")

    counted = rows.select(vote("text").alias("votes")).groupBy("votes").count().toPandas()
    labelled = sample.select(vote("text").alias("votes"), "toxic").groupBy("votes").pivot("toxic", [0, 1]).count().na.fill(0).toPandas()
    table = counted.merge(labelled, how="left", on="votes").fillna(0)
    patterns = table["votes"].to_numpy()
    toxic = dict(zip(patterns.tolist(), posteriors(patterns, table["count"].to_numpy(), table[["0", "1"]].to_numpy())))

    names = sorted(voters)
    number = {t: i for i, t in enumerate(names)}

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes, find = voting(voters), term_finder(number.keys())
        for batch in batches:
            found = [[number[t] for t in find(text or "")] for text in batch["text"]]
            yield pd.DataFrame({"found": found, "target": [toxic[votes(t)] for t in batch["text"]]})

    some = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(classifier_texts).distinct()
    lessons = rows.join(F.broadcast(some), "id").select("text").mapInPandas(learn, "found array<int>, target double").toPandas()
    weights, bias = fit_linear([np.asarray(f, dtype=int) for f in lessons["found"]], lessons["target"].to_numpy(), len(names))
    return ToxicityModel({t: float(w) for t, w in zip(names, weights) if abs(w) > 1e-3}, float(bias))


def toxicity(model: ToxicityModel | None, text: str | Column) -> Column:
    """Score from 0 to 1 of each whole text. Null counts as empty; without a model every score is 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scoring()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return scores(text)

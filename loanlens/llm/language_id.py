"""Language identification by sparse multinomial logistic regression on character n-grams.

Letters and the spaces between words are cut into n-grams, hashed into a fixed number of buckets
and weighted by TF-IDF. The model learns online by follow-the-regularised-leader with an elastic
net, which keeps most weights at zero. Held-back examples then set the temperature that makes the
probabilities fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import ship_package

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
CHUNK = 1 << 20
#: Odd multipliers that mix in the first, second and third character of an n-gram.
PRIMES = np.array([2_654_435_761, 2_246_822_519, 3_266_489_917], dtype=np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the whole text's n-grams of one to three characters fall in, and how many fall in each."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), CHUNK):
        # Parts overlap by two characters, so that no n-gram is lost; those within the overlap count twice.
        codes = np.frombuffer(text[at : at + CHUNK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = (codes >= 128) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, np.uint32(32))
        codes = codes[np.concatenate([[True], letter[1:] | letter[:-1]])]
        mixed, found = np.zeros(len(codes) + 1, dtype=np.uint32), []
        for n, prime in enumerate(PRIMES):
            mixed = (mixed[:-1] ^ codes[n:]) * prime
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """What :func:`train` learns; ``weights`` has a row for each bucket and a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        z = np.zeros((len(texts), len(self.languages)))
        for row, text in enumerate(texts):
            at, times = ngram_counts(text)
            z[row] = self.features(at, times) @ self.weights[at] / self.temperature
        p = np.exp(z - z.max(axis=1, keepdims=True, initial=-np.inf))
        return p / p.sum(axis=1, keepdims=True)

    def features(self, at: np.ndarray, times: np.ndarray) -> np.ndarray:
        """TF-IDF of the buckets ``at``, scaled to length 1."""
        x = np.sqrt(times) * self.idf[at]
        return x / (np.sqrt(x @ x) or 1)


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int, *, passes: int = 4, rate: float = 2.0,
                  beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights after ``passes`` over sparse ``(buckets, values, language)`` examples."""
    z, n = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / rate + l2), 0)

    for _ in range(passes):
        for at, x, language in examples:
            w = leader(z[at], n[at])
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[language] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return leader(z, n)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts in the one column, and of those that hold each bucket, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                total[ngram_counts(text)[0]] += 1
                rows += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.append(rows, total)})

    found = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    all_counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    all_counts[found["bucket"] + 1] = found["n"]
    return int(all_counts[0]), all_counts[1:]


def train(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", per_language: int = 400) -> LanguageModel | None:
    """Learn the languages of ``docs`` from its text and non-null labels; ``None`` if it has no such row.

    N-gram frequencies cover all of these rows. The weights are fitted on at most ``per_language``
    texts of each language, picked by a hash of the text; every fifth sets the temperature instead.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & has_letter("text"))
    n, found_in = document_frequencies(rows.select("text"))
    if not n:
        return None
    # Ranking hashes instead of texts keeps whole texts out of the sort.
    picks = rows.select("lang", F.xxhash64("text").alias("h")).distinct()
    # Counts of hash ranges tell which ranges hold the first hashes of a language, so that only those are ranked.
    picks = picks.withColumn("range", F.shiftright("h", 52))
    ranges = picks.groupBy("lang", "range").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("lang").orderBy("range")) - F.col("rows")
    picks = picks.join(ranges.withColumn("before", before).filter(F.col("before") < per_language).select("lang", "range"), ["lang", "range"], "left_semi")
    picks = picks.select("lang", "h", F.row_number().over(Window.partitionBy("lang").orderBy("h")).alias("n")).filter(F.col("n") <= per_language)
    sample = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(picks), ["lang", "h"]).dropDuplicates(["lang", "h"])

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, times = zip(*map(ngram_counts, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"lang": batch["lang"], "n": batch["n"], "at": at, "times": times})

    taken = sample.select("lang", "n", "text").mapInPandas(sparse, "lang string, n int, at array<int>, times array<long>").toPandas()
    taken = taken.sort_values(["n", "lang"], ignore_index=True)
    languages = sorted(taken["lang"].unique())
    model = LanguageModel(languages, np.log((1 + n) / (1 + found_in)) + 1, np.zeros((BUCKETS, len(languages))))
    examples = []
    for row in taken.itertuples():
        examples.append((np.asarray(row.at), model.features(row.at, row.times), languages.index(row.lang)))
    held = [e for e, n_ in zip(examples, taken["n"]) if n_ % 5 == 0]
    model.weights = follow_leader([e for e, n_ in zip(examples, taken["n"]) if n_ % 5] or examples, len(languages))
    if held:
        logits = np.array([x @ model.weights[at] for at, x, _ in held])
        truth = np.array([language for *_, language in held])

        def loss(t: float) -> float:
            z = logits / t
            z = z - z.max(axis=1, keepdims=True)
            return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]).mean())

        model.temperature = min(np.geomspace(0.2, 5, 60), key=loss)
    return model


def has_letter(text: str | Column) -> Column:
    """True where the text has a letter of any script; false for null."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).rlike(r"\p{L}"), F.lit(False))


def predict(model: LanguageModel | None, text: str | Column) -> Column:
    """Struct ``(lang_pred, score)``: the likeliest language and its probability.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if there
    is no model.
    """
    text = F.col(text) if isinstance(text, str) else text
    kind = "struct<lang_pred string, score double>"
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf(kind)
    def classify(texts: pd.Series) -> pd.DataFrame:
        p = model.probabilities([t or "" for t in texts])
        return pd.DataFrame({"lang_pred": [model.languages[i] for i in p.argmax(axis=1)], "score": p.max(axis=1)})

    return F.when(has_letter(text), classify(text)).otherwise(unknown)

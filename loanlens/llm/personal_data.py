"""Find personal data: fixed patterns, and a semi-Markov conditional random field for other spellings.

The field scores whole spans of up to a few words by their features, and dynamic programming picks
the boundaries and kinds that are likeliest together. It learns from the spans that the patterns
find, and from copies in which phone numbers are written in other ways. What it finds besides the
patterns, such as phone numbers without a plus sign, is added to them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A clue to personal data, and how much text on either side is looked at.
CLUE = re.compile(r"[0-9@]")
AROUND = 48
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'<>[]{}*#$%&"
#: Words that a span may hold: phone numbers are written in up to about eight groups.
MOST_WORDS = 8
#: Own words of a window, and characters up to which a word is looked at from its start.
WINDOW_WORDS, LONG_WORD = 100, 256
SAMPLE_TEXTS = 2000

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain from left to right, looked up from each @ so that long words cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        # Without a match, the next local part can't reach over this @ either.
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every address and number that keeps its pattern's rules, by start, then kind."""
    if not CLUE.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _word_start(text: str, at: int, free: int) -> int:
    """``at`` moved to the start of its word, or to its end where the word reaches back over ``free`` or very far."""
    far = max(free, at - LONG_WORD)
    start = at
    while start > far and not text[start - 1].isspace():
        start -= 1
    if start > far or start == 0:
        return start
    space = re.compile(r"\s").search(text, at)
    return space.start() if space else len(text)


def windows(text: str) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """The words around each clue, as start and end without punctuation; clues close together share a window.

    Windows begin and end between words. A long one is cut into several that overlap by the longest
    span. Each comes with its number of own words: spans that start later belong to the next one.
    """
    at = 0
    while clue := CLUE.search(text, at):
        start, end = _word_start(text, max(at, clue.start() - AROUND), at), clue.end()
        while after := CLUE.search(text, end, end + AROUND):
            end = after.end()
        last, words = min(len(text), end + AROUND // 2), []
        for m in WORD.finditer(text, start, last):
            left = m.start() + len(m[0]) - len(m[0].lstrip(EDGES))
            right = m.end() - (len(m[0]) - len(m[0].rstrip(EDGES)))
            if left < right:
                words.append((left, right))
        for i in range(0, max(1, len(words) - MOST_WORDS), WINDOW_WORDS):
            some = words[i : i + WINDOW_WORDS + MOST_WORDS]
            yield some, len(some) if i + len(some) == len(words) else WINDOW_WORDS
        at = max(last, end)


#: Ways to write a phone number without a plus sign, in groups of digits.
SPELLINGS = ("3 3 4", "3-3-4", "3.3.4", "(3) 3-4", "3 4 4", "4 3 3", "2 2 2 2 2", "5 6", "3-4", "5 5", "2-4-4")


def respelled(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with every phone number written another way, and all spans where they then stand.

    The spelling follows from the number's digits, so reruns agree.
    """
    parts, moved, free, shift = [], [], 0, 0
    for start, kind, end in spans:
        if start < free:
            continue
        written = text[start:end]
        if KINDS[kind] == "phone":
            digits = re.sub(r"[^0-9]", "", written)
            take = iter(digits[-10:] * 2)
            written = re.sub("[0-9]", lambda m: "".join(next(take) for _ in range(int(m[0]))), SPELLINGS[int(digits) % len(SPELLINGS)])
        parts += [text[free:start], written]
        moved.append((start + shift, kind, start + shift + len(written)))
        shift += len(written) - (end - start)
        free = end
    return "".join(parts) + text[free:], moved


def features(span: str, before: str) -> list[bool]:
    """What the field knows of a span, given the word before it."""
    digits = re.sub(r"[^0-9]", "", span)
    letters = sum(map(str.isalpha, span))
    n, parts = len(digits), span.split(".")
    groups = re.findall(r"[0-9]+", span)
    return [
        True, n == 0, 0 < n < 7, 7 <= n < 10, n == 10, n == 11, 12 <= n < 14, 14 <= n < 20, n >= 20,
        letters == 0, letters > 0, letters > n, "@" in span[1:-1], "@" in span and "." in span.partition("@")[2],
        span.count("@") > 1, span[0] == "+", "(" in span and ")" in span, span.count("(") != span.count(")"),
        "-" in span, " " in span, span.count(" ") > 2, len(parts) == 4, len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
        14 <= n < 20 and luhn(digits), 14 <= n < 20 and not luhn(digits), len(groups) == 1, len(groups) == 4, len(groups) > 5,
        "=" in span or "/" in span, bool(re.search(r"[^\w@.+() -]", span)), len(span) > 40,
        bool(re.search(r"(?i)card|visa|konto|tarjeta|carte", before)), bool(re.search(r"(?i)phone|tel|call|fax|mobil", before)), bool(re.search(r"(?i)mail", before)),
    ]


WIDTH = len(features("0", ""))
Segments = list[tuple[int, int]]


def segments(text: str, words: list[tuple[int, int]]) -> tuple[Segments, np.ndarray]:
    """Every run of up to MOST_WORDS words that holds a clue, as first and next word, and its features."""
    runs, rows = [], []
    for i, (start, _) in enumerate(words):
        for j in range(i + 1, min(i + MOST_WORDS, len(words)) + 1):
            span = text[start : words[j - 1][1]]
            if CLUE.search(text, words[j - 1][0], words[j - 1][1]) and CLUE.search(text, start, words[i][1]):
                runs.append((i, j))
                rows.append(features(span, text[words[i - 1][0] : words[i - 1][1]] if i else ""))
    return runs, np.array(rows, dtype=float).reshape(-1, WIDTH)


def _forward(n: int, runs: Segments, score: np.ndarray) -> np.ndarray:
    """Log-sum of the scores of all labellings of the first 0 to n words; words outside a span score 0."""
    total = np.full(n + 1, -np.inf)
    total[0] = 0
    ending: dict[int, list[int]] = {}
    for at, (_, j) in enumerate(runs):
        ending.setdefault(j, []).append(at)
    for j in range(1, n + 1):
        total[j] = total[j - 1]
        for at in ending.get(j, ()):
            total[j] = np.logaddexp(total[j], total[runs[at][0]] + score[at])
    return total


def fit(examples: list[tuple[int, Segments, np.ndarray, np.ndarray]], *, rounds: int = 60, rate: float = 0.5, l2: float = 1e-3) -> np.ndarray:
    """Weights, a row for each kind, that make the given labellings likeliest.

    An example has the number of words, the runs, their features, and each run's kind or -1.
    """
    weights, squares = np.zeros((len(KINDS), WIDTH)), np.full((len(KINDS), WIDTH), 1e-8)
    for _ in range(rounds):
        slope = -l2 * len(examples) * weights
        for n, runs, x, kinds in examples:
            score = x @ weights.T
            joint = np.logaddexp.reduce(score, axis=1)
            ahead = _forward(n, runs, joint)
            behind = _forward(n, [(n - j, n - i) for i, j in runs], joint)
            outside = np.array([ahead[i] + behind[n - j] for i, j in runs]) - ahead[n]
            expected = np.exp(score + outside[:, None])
            slope += ((kinds[:, None] == np.arange(len(KINDS))) - expected).T @ x
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def decode(n: int, runs: Segments, score: np.ndarray) -> list[tuple[int, int]]:
    """The best labelling of n words, as (run, kind)."""
    best, back = [0.0], [(-1, -1)]
    kinds, top = score.argmax(axis=1), score.max(axis=1)
    ending: dict[int, list[int]] = {}
    for at, (_, j) in enumerate(runs):
        ending.setdefault(j, []).append(at)
    for j in range(1, n + 1):
        best.append(best[j - 1])
        back.append((-1, -1))
        for at in ending.get(j, ()):
            if best[runs[at][0]] + top[at] > best[j]:
                best[j], back[j] = best[runs[at][0]] + top[at], (at, int(kinds[at]))
    found, j = [], n
    while j:
        at, kind = back[j]
        if at >= 0:
            found.append((at, kind))
        j = runs[at][0] if at >= 0 else j - 1
    return found[::-1]


def find_spans(text: str | None, weights: np.ndarray | None, margin: float = 1.0) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and those together with what the field adds.

    A span must beat the words standing alone by ``margin``, and must not overlap a pattern span.
    """
    text = text or ""
    base = pattern_spans(text)
    if weights is None:
        return base, base
    more, taken = [], sorted((s, e) for s, _, e in base)
    free = 0
    for words, own in windows(text):
        runs, x = segments(text, words)
        if runs:
            for at, kind in decode(len(words), runs, x @ weights.T - margin):
                start, end = words[runs[at][0]][0], words[runs[at][1] - 1][1]
                near = bisect_left(taken, (end, 0))
                if runs[at][0] < own and start >= free and not any(e > start for _, e in taken[max(0, near - 4) : near]):
                    more.append((start, kind, end))
                    free = end
    return base, sorted({*base, *more})


def train(docs: DataFrame, *, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> np.ndarray | None:
    """Fit the field on the windows of at most ``sample_texts`` texts with a clue, picked by hash; ``None`` without any.

    Only the words, features and pattern kinds of the windows reach the driver, at most 8 windows for each way a text is written.
    """
    ship_package(docs.sparkSession)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for text in batch["text"]:
                spans = pattern_spans(text)
                versions = [(text, spans)]
                if any(KINDS[k] == "phone" for _, k, _ in spans):
                    versions.append(respelled(text, spans))
                for written, marked in versions:
                    kinds = {(s, e): k for s, k, e in marked}
                    for _, (words, _) in zip(range(8), windows(written)):
                        runs, x = segments(written, words)
                        if runs:
                            named = [kinds.get((words[i][0], words[j - 1][1]), -1) for i, j in runs]
                            made.append((len(words), [i for i, _ in runs], [j for _, j in runs], x.ravel().tolist(), named))
            yield pd.DataFrame(made, columns=["n", "first", "after", "x", "kinds"])

    clued = docs.select(F.col(text_col).alias("text")).filter(F.col("text").rlike("[0-9@]")).withColumn("turn", F.xxhash64("text"))
    picked = clued.select("turn").distinct().orderBy("turn").limit(sample_texts)
    sample = clued.join(F.broadcast(picked), "turn").dropDuplicates(["turn"]).orderBy("turn").select("text")
    rows = sample.mapInPandas(learn, "n int, first array<int>, after array<int>, x array<float>, kinds array<int>").toPandas()
    if rows.empty:
        return None
    return fit([(r.n, list(zip(r.first, r.after)), np.asarray(r.x, dtype=float).reshape(-1, WIDTH), np.asarray(r.kinds)) for r in rows.itertuples()])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def personal_data(weights: np.ndarray | None, text: str | Column) -> Column:
    """Struct of ``n_email, n_ip, n_card, n_phone``, ``base`` and ``spans`` for each whole text.

    The counts and ``base`` are those of the patterns; ``spans`` has the field's finds as well. A
    span is written kind:start:end, in characters from 0 with the end left out, by start and joined
    by commas. Null counts as empty.
    """
    counts = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join([*(f"{c} long" for c in counts), "base string", "spans string"]))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text, weights)
            kinds = [k for _, k, _ in base]
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), _written(base), _written(spans)))
        return pd.DataFrame(rows, columns=[*counts, "base", "spans"])

    return find(text)


def redact(weights: np.ndarray | None, text: str | Column) -> Column:
    """The text with every span replaced by its kind in brackets, such as ``[email]``; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, free = [], 0
            for start, kind, end in find_spans(text, weights)[1]:
                if start >= free:
                    parts += [text[free:start], f"[{KINDS[kind]}]"]
                free = max(free, end)
            out.append(text if text is None else "".join(parts) + text[free:])
        return pd.Series(out, dtype=object)

    return clean(text)

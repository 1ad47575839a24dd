"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

The best split of a word is the one with the highest sum of piece scores. Words that start alike
share that work: the distinct words of a batch are sorted, which is the order of a walk through
their trie, and each word goes on from the forward scores of the prefix it shares with the last.
Memory grows in proportion to a word's length, so texts without spaces need no special care.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ship_package

#: A word with the spaces before it. No piece has a space after another character, so no best split crosses these.
MARKED_WORD = re.compile(" *[^ ]+| +")
TEXTS_AT_ONCE = 512
REMEMBERED_WORDS = 200_000
#: Words share the work on their first characters, up to this many. Longer words are not remembered either.
SHARED_CHARS = 64
NOWHERE = (None, None, b"")


def _number(piece: int) -> bytes:
    return array("i", [piece]).tobytes()


def _words(text: str) -> list[str]:
    """The marked words of the text with a space before it, each without its first space."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in MARKED_WORD.findall(" " + text)]
    return text.split(" ")


class Pieces:
    """A vocabulary with byte pieces for characters that it lacks."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        size = read.get_piece_size()
        special = [read.is_control(i) or read.is_unknown(i) or read.is_byte(i) or read.is_unused(i) for i in range(size)]
        # Pieces mark a space with U+2581. Here they hold the space itself, so the mark stays free for texts that contain it.
        self.texts = ["" if s else read.id_to_piece(i).replace("▁", " ") for i, s in enumerate(special)]
        self.scores = {t: (read.get_score(i), i) for i, t in enumerate(self.texts) if t}
        if all(score == int(score) for score, _ in self.scores.values()):
            # Merge models store ranks, not log-probabilities. By Zipf's law, a piece's frequency is in proportion to 1 / rank.
            total = log(sum(1 / (n + 1) for n in range(len(self.scores))))
            self.scores = {t: (-log(1 - score) - total, i) for t, (score, i) in self.scores.items()}
        # What each id stands for, in UTF-8.
        self.raw = [t.encode() for t in self.texts]
        self.byte_ids = {b: read.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        # Trie of the pieces. A node has the nodes that characters lead to, and the score and id of the piece that ends there.
        self.root: dict = {}
        for text, (score, i) in self.scores.items():
            nodes = self.root
            for char in text[:-1]:
                nodes = nodes.setdefault(char, [{}, None, b""])[0]
            nodes.setdefault(text[-1], [{}, None, b""])[1:] = score, _number(i)
        self.unknown = min(s for s, _ in self.scores.values()) - 10
        self.known: dict[str, bytes] = {}

    def split_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word's best split, as 32-bit numbers."""
        out, last, root, unknown = {}, "", self.root, self.unknown
        # For each length of prefix: the score of its best split, and where that split's last piece starts and which it is.
        best, starts, pieces = array("d", [0.0]), array("q", [0]), [b""]
        # Pieces begun but not ended, for short prefixes only, so that long words take little memory.
        begun = [[]]
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word), SHARED_CHARS)
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], starts[shared + 1 :], pieces[shared + 1 :], begun[shared + 1 :]
            open_pieces = begun[-1]
            for at, char in enumerate(word[shared:], shared):
                going, here = [], best[-1]
                nodes, score, piece = root.get(char, NOWHERE)
                if nodes:
                    going.append((here, at, nodes))
                # A character that is no piece itself can still stand alone, as bytes.
                top, start, chosen = here + (unknown if score is None else score), at, self.as_bytes(char) if score is None else piece
                for base, begin, nodes in open_pieces:
                    if node := nodes.get(char):
                        nodes, score, piece = node
                        if nodes:
                            going.append((base, begin, nodes))
                        if score is not None and base + score > top:
                            top, start, chosen = base + score, begin, piece
                best.append(top)
                starts.append(start)
                pieces.append(chosen)
                open_pieces = going
                if at < SHARED_CHARS:
                    begun.append(going)
            split, end = [], len(word)
            while end:
                split.append(pieces[end])
                end = starts[end]
            out[word], last = b"".join(reversed(split)), word
        return out

    def as_bytes(self, char: str) -> bytes:
        return b"".join(_number(self.byte_ids[b]) for b in char.encode())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the leading space that the vocabulary expects."""
        words = [_words(t) for t in texts]
        new = set(chain.from_iterable(words)) - self.known.keys()
        ids = {w[1:]: i for w, i in self.split_words({" " + w for w in new}).items()}
        if len(self.known) + len(ids) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in set(chain.from_iterable(words)) & self.known.keys()}
        self.known |= ids
        known = self.known.__getitem__
        coded = [np.frombuffer(b"".join(map(known, w)), dtype=np.int32) for w in words]
        for word in [w for w in ids if len(w) > SHARED_CHARS]:
            del self.known[word]
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the leading space."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encoder(spark: SparkSession, model_file: str):
    """A function that turns a text column into an ``array<int>`` column of piece ids.

    Null stays null, and an empty text gives an empty array. ``model_file`` is read by the
    driver and sent to the executors; vocabularies are small and of fixed size.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, done = _pieces(model.value), []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            done += pieces.encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
        ends = np.cumsum([0, *map(len, done)], dtype=np.int32)
        ids = np.concatenate([np.empty(0, dtype=np.int32), *done])
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=texts.is_null())

    # Spark repeats a deterministic function for each use of its column.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, model_file: str):
    """The reverse of :func:`encoder`: a function from a column of ids to the column of texts."""
    ship_package(spark)
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = _pieces(model.value)
        return pa.array((pieces.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists), pa.string())

    return decode


def token_count(ids: Column) -> Column:
    """Number of ids; null for null."""
    return F.when(ids.isNotNull(), F.size(ids)).cast("long")

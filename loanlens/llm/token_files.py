"""Token ids of a corpus as Arrow files of equal-length sequences, for training to read at random.

The ids of all documents, in order and each with an end id, form one long line that is cut into
sequences of a fixed length. A file holds them in batches of fixed-size lists: the ids, a mask of the
places in use, and a mask of the places where a document ends. All lie in the file as they do in
memory, so a reader that maps the file gets any sequence without copying or parsing what is before it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import saved
from loanlens.llm.warc import _store
from loanlens.session import checkpoint_root, ship_package, unique_name

#: Sequences in a batch of a file.
BATCH_SEQUENCES = 512
#: Words encoded as lines of one text.
LINES = 256
#: White space by Unicode. Where a space has some on both sides, or stands after some at the end, a token can hold several.
SPACE = r"[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SPACE_RUN = f"{SPACE} ({SPACE}|$)"
NEXT_WORD = re.compile(r" (?=\S)")


class Encoder:
    """A tokenizer that encodes each different word of a batch once.

    Byte-level vocabularies never join a word with what follows the next single space, so texts are
    cut there. The different words are then encoded as lines of a few long texts, which no token
    crosses either. Other vocabularies get whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer, rules = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        before, added = rules.get("pre_tokenizer") or {}, rules["added_tokens"]
        self.by_word = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"] and not rules.get("normalizer")
        self.by_word &= not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in added)
        self.added, self.line_end = [t["content"] for t in added], self.tokenizer.token_to_id("Ċ")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lists(self, found: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, self.dtype), *found])))

    def _words(self, words: pa.Array, mark: str) -> pa.Array:
        """The ids of every word with ``mark`` before it, as a large list."""
        plain = pc.match_substring_regex(words, f"^[^{SPACE[1:-1]}]+$").to_numpy(zero_copy_only=False)
        lines, found, apart = words.filter(pa.array(plain)).to_pylist(), [], np.flatnonzero(~plain).tolist()
        places, plain = [], np.flatnonzero(plain)
        for at in range(0, len(lines), LINES):
            some = lines[at : at + LINES]
            text = "".join(f"{mark}{w}\n" for w in some)
            if any(t in text for t in self.added):
                apart += plain[at : at + LINES].tolist()
                continue
            ids = self._encode([text])[0]
            ends = np.flatnonzero(ids == self.line_end)
            found.append(pa.LargeListArray.from_arrays(pa.array(np.append(0, ends - np.arange(len(ends)))), pa.array(np.delete(ids, ends))))
            places.append(plain[at : at + LINES])
        found.append(self._lists(self._encode([mark + words[i].as_py() for i in apart])))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([*places, np.array(apart, dtype=np.int64)]))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a large list. Texts must not be null."""
        if not self.by_word or not len(texts):
            return self._lists(self._encode(texts.to_pylist()))
        words = pc.split_pattern(texts, " ")
        runs = np.flatnonzero(pc.match_substring_regex(texts, SPACE_RUN))
        if len(runs):
            place = np.arange(len(texts))
            place[runs] = len(texts) + np.arange(len(runs))
            words = pa.concat_arrays([words, pa.array([NEXT_WORD.split(texts[int(i)].as_py()) for i in runs], words.type)]).take(pa.array(place))
        # All but the first word of a text have a space before them.
        each, starts = words.values.dictionary_encode(), words.offsets.to_numpy()[:-1]
        lists = pa.concat_arrays([self._words(each.dictionary, " "), self._words(words.values.take(pa.array(starts)), "")])
        chosen = each.indices.to_numpy().copy()
        chosen[starts] = len(each.dictionary) + np.arange(len(texts))
        ids = lists.take(pa.array(chosen))
        ends = ids.offsets.to_numpy()
        return pa.LargeListArray.from_arrays(pa.array(np.append(ends[starts], ends[-1])), ids.values)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


class SequenceWriter:
    """Writes documents' ids into an Arrow file of sequences of ``length`` ids."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        numbers = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([
            ("ids", pa.list_(numbers, length)), ("used", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length)),
            # The documents that end in the sequence, in order.
            ("documents", pa.list_(pa.int64())),
        ])
        self.length, self.file = length, pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends, self.documents, self.waiting, self.written = [], [], [], 0, 0

    def add(self, documents: pa.Array, ids: pa.Array, end_id: int) -> None:
        """Append each document's ids and an end id."""
        ends = np.zeros(len(ids.values) + len(ids), dtype=bool)
        ends[ids.offsets.to_numpy()[1:] + np.arange(len(ids))] = True
        line = np.full(len(ends), end_id, dtype=ids.values.type.to_pandas_dtype())
        line[~ends] = ids.values.to_numpy()
        self.ids.append(line)
        self.ends.append(ends)
        self.documents.append(documents)
        self.waiting += len(line)
        if self.waiting >= BATCH_SEQUENCES * self.length:
            self._write(self.waiting // self.length // BATCH_SEQUENCES * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        ids, ends, documents = np.concatenate(self.ids), np.concatenate(self.ends), pa.concat_arrays(self.documents)
        for at in range(0, sequences, BATCH_SEQUENCES):
            n = min(BATCH_SEQUENCES, sequences - at)
            cut = slice(at * self.length, (at + n) * self.length)
            lines, marks, used = ids[cut], ends[cut], np.arange(n * self.length) < len(ids[cut])
            lines, marks = (np.pad(x, (0, n * self.length - len(x))) for x in (lines, marks))
            ended = np.concatenate([[0], marks.reshape(n, -1).sum(axis=1).cumsum()])
            own, documents = documents[: ended[-1]], documents[ended[-1] :]
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (lines, used, marks)]
            columns.append(pa.ListArray.from_arrays(pa.array(ended, pa.int32()), own))
            self.file.write_batch(pa.RecordBatch.from_arrays([c.cast(t.type) for c, t in zip(columns, self.schema)], schema=self.schema))
        done = min(sequences * self.length, len(ids))
        self.ids, self.ends, self.documents = [ids[done:].copy()], [ends[done:].copy()], [documents]
        self.waiting, self.written = self.waiting - done, self.written + done

    def close(self) -> int:
        """Write what is left, the last sequence filled up with unused places; return the number of ids in the file."""
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()
        return self.written


class Sequences:
    """The sequences of one file by number, as views of the file: ``ids, used, ends = sequences[n]``.

    ``source`` is a memory map, or any file that pyarrow can read at random.
    """

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        last = self.file.num_record_batches - 1
        # All batches but the last are equally large.
        self.size = self.file.get_batch(0).num_rows if last >= 0 else 1
        self.count = last * self.size + self.file.get_batch(last).num_rows if last >= 0 else 0

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, n: int) -> tuple[pa.Array, pa.Array, pa.Array]:
        if not 0 <= n < self.count:
            raise IndexError(n)
        batch, row = self.file.get_batch(n // self.size), n % self.size
        return tuple(batch.column(c)[row].values for c in ("ids", "used", "ends"))


def write_sequences(docs: DataFrame, folder: str, vocabulary_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 2048, end_id: int = 2) -> DataFrame:
    """Write the ids of all rows of ``docs`` into files below ``folder``; return ``(part, file, n_ids, n_documents)``.

    Documents follow each other by ascending id, null ids first; equal ids in an order that text and row
    fix. Null text is empty and leaves an end id only, and repeated rows are all written. Each file holds
    the documents of one range of ids, so its last sequence may have unused places. An empty table makes
    no file. Each attempt of a task writes a file of its own, and only those of finished tasks are returned.
    ``vocabulary_file`` is read by the driver and ``folder`` must be a place that all executors share.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Hash and row number spread an id that very many rows share.
    rows = rows.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["id", "hash", "row"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, documents, part = _encoder(vocabulary.value), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, root = _store(folder)
                store.create_dir(root, recursive=True)
                name, part = f"tokens-{uuid.uuid4().hex}.arrow", batch["part"][0].as_py()
                sink = store.open_output_stream(f"{root}/{name}", compression=None)
                out = SequenceWriter(sink, length, encoder.dtype)
            out.add(batch["id"], encoder.encode(batch["text"]), end_id)
            documents += batch.num_rows
        if out is not None:
            written = out.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "n_ids": written, "n_documents": documents}], pa.schema(
                [("part", pa.int32()), ("file", pa.string()), ("n_ids", pa.int64()), ("n_documents", pa.int64())]
            ))

    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "id", "text")
    return saved(placed.mapInArrow(write, "part int, file string, n_ids long, n_documents long"), "token-files")


DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>"


def _documents(sequences: pa.ipc.RecordBatchFileReader, start: int, with_ids: bool) -> Iterator[dict[str, list]]:
    """Columns of the documents that end in each batch of a file."""
    crc, size, parts = 0, 0, []
    for i in range(sequences.num_record_batches):
        batch = sequences.get_batch(i)
        used = batch["used"].flatten().true_count
        ids = batch["ids"].flatten().to_numpy()[:used].astype("<u4")
        raw, out, at = memoryview(ids).cast("B") if used else b"", {c.split()[0]: [] for c in DOCUMENTS.split(", ")}, 0
        for doc_id, end in zip(batch["documents"].flatten().to_pylist(), np.flatnonzero(batch["ends"].flatten().to_numpy(zero_copy_only=False)).tolist()):
            size += end + 1 - at
            for name, value in (("doc_id", doc_id), ("start", start), ("n_tokens", size), ("ids_crc32", zlib.crc32(raw[4 * at : 4 * end + 4], crc))):
                out[name].append(value)
            if with_ids:
                out["ids"].append(np.concatenate([*parts, ids[at : end + 1]]))
            start, at, crc, size, parts = start + size, end + 1, 0, 0, []
        crc, size = zlib.crc32(raw[4 * at :], crc), size + used - at
        parts += [ids[at:]] if with_ids else []
        yield out


def read_documents(files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The documents in the files that :func:`write_sequences` lists, with the ``columns`` of ``DOCUMENTS`` that are asked for.

    ``start`` is the number of ids of all documents before, ``n_tokens`` counts the end id, and
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """
    ship_package(files.sparkSession)
    schema = ", ".join(c for c in DOCUMENTS.split(", ") if not columns or c.split()[0] in columns)
    names, kinds = [c.split()[0] for c in schema.split(", ")], {"ids": pa.list_(pa.int64())}
    # One row per file.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                store, path = _store(file)
                with store.open_input_file(path) as source:
                    for out in _documents(pa.ipc.open_file(source), start, "ids" in names):
                        yield pa.RecordBatch.from_arrays([pa.array(out[n], kinds.get(n, pa.int64())) for n in names], names)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", before).repartition(n, "file").mapInArrow(read, schema)


def token_folder(spark) -> str:
    """A new folder for token files below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{unique_name('tokens')}"

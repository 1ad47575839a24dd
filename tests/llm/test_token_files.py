"""Token files against the tokenizer on whole texts. Texts are made up for these tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlens.llm import token_files

PARTS = ["a", "Word", "it's", " ", "  ", "\n", "\t", " \n ", " ", " ", "\x1f", "漢字", "\U0001F600", "12", "#", "<|endoftext|>", "é", "...", "\x85", "don't "]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_apart_equal_whole_texts(name):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), np.random.default_rng(1)
    texts = ["", " ", "   ", "\n", *("".join(rng.choice(PARTS, rng.integers(1, 12))) for _ in range(3000)), "".join(rng.choice([*"abcdefgh"], 30_000))]
    with open(path, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    tokenizer = Tokenizer.from_file(path)
    for some in (texts[:1500], texts[1500:], texts[:1500], []):
        found = encoder.encode(pa.array(some, pa.string()))
        assert found.to_pylist() == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


@pytest.mark.parametrize("length", [7, 2048])
def test_files_round_trip(spark, tmp_path, monkeypatch, length):
    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 5)
    rng, tokenizer = np.random.default_rng(2), Tokenizer.from_file(VOCABULARY)
    rows = [(int(i), " ".join(rng.choice(PARTS, rng.integers(0, 30)))) for i in rng.permutation(300)]
    rows += [(1000, None), (1001, ""), (1002, "word " * 20_000), (None, "no id"), (None, None), (7, "twice"), (7, "twice"), (-5, "first")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, id string, part string, row string").repartition(4)
    files = token_files.write_sequences(docs, str(tmp_path), VOCABULARY, length=length)
    found = token_files.read_documents(files).orderBy("start").collect()
    ids = {t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows}
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert sorted((r.doc_id or -9, r.ids) for r in found) == sorted((i or -9, ids[t]) for i, t in rows)
    start = 0
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()))
        start += len(r.ids)

    line, total = [i for r in found for i in r.ids], 0
    for file in files.orderBy("part").collect():
        sequences = token_files.Sequences(pa.memory_map(file.file.removeprefix("file:")))
        parts = [sequences[n] for n in range(len(sequences))]
        assert all(len(x) == length for p in parts for x in p)
        own = [i for ids, used, _ in parts for i, u in zip(ids.to_pylist(), used.to_pylist()) if u]
        assert own == line[total : total + file.n_ids] and sum(e.true_count for _, _, e in parts) == file.n_documents
        # A sequence is a view of the mapped file.
        assert all(p[0].buffers()[1].address == sequences[n][0].buffers()[1].address for n, p in enumerate(parts))
        with pytest.raises(IndexError):
            sequences[len(sequences)]
        total += file.n_ids
    assert total == len(line)


def test_no_documents(spark, tmp_path):
    files = token_files.write_sequences(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), VOCABULARY)
    assert files.count() == token_files.read_documents(files).count() == 0

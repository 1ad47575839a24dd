"""Prepare a corpus for training a language model, in stages that each write their result as Parquet.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the
columns of the ``documents`` table; the last returns piece ids instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import language_id, personal_data, piece_codec, simhash, source_mixing
from loanlens.llm.common import free_name, read, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those where no language reaches a probability of one half."""
    found = free_name(docs.columns, "found")
    told = docs.withColumn(found, language_id.predict(language_id.train(docs), "text"))
    return told.filter((F.col(f"{found}.lang_pred") != "und") & (F.col(f"{found}.score") >= 0.5)).select(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and that column's name.

    Ids may repeat or be missing. The rows are written with their numbers, which another pass could deal out differently.
    """
    row = free_name(docs.columns, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: that with the smallest id, one without an id last."""
    numbered, row = _numbered(docs)
    # Among equal ids, the text decides before the row number does, so that reruns agree.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"), F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.select(key.alias("key"), "text"), id_col="key", shingle_words=4, max_distance=4)
    dropped = groups.filter(F.col("key.row") != F.col("component_id.row")).select(F.col("key.row").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew."""
    clean = docs.withColumn("text", personal_data.redact(personal_data.train(docs), "text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources does: not at all, or up to three times."""
    numbered, row = _numbered(docs)
    mix = source_mixing.mix_sources(numbered, id_col=row, shuffle_by=("doc_id", "text")).filter("copies > 0")
    turn = free_name(numbered.columns, "turn")
    copies = mix.select(row, F.sequence(F.lit(1), "copies").alias(turn))
    return numbered.join(copies, row).withColumn(turn, F.explode(turn)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    encode = piece_codec.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = docs.select("doc_id", "source", encode("text").alias("ids"))
    return coded.select("doc_id", "source", piece_codec.token_count(F.col("ids")).alias("n_pieces"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "stage")
    return docs

"""The operators of this subpackage applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    filter_audit, language_id, lexical_search, license_scan, personal_data, piece_codec, simhash, source_mixing, token_files, toxicity, vector_dedup, vector_search, warc,
)
from loanlens.llm.common import in_fold, read


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of scaled components."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", vector_search.scaled_integers("embedding", 64).alias("vector"), F.col("embedding"))
    vectors = vectors.filter(vector_search.usable_vector("embedding"))
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query_id").cast("long"), F.col("rank").cast("int"), "vec_id", "score")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives the text back.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, decode = piece_codec.encoder(spark, model), piece_codec.decoder(spark, model)
    coded = read(spark, tables_dir, "documents").select("doc_id", "text", encode("text").alias("ids"))
    return coded.select("doc_id", piece_codec.token_count(F.col("ids")).alias("n_pieces"), "ids", decode("ids").eqNullSafe(F.col("text")).alias("round_trip"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list the records."""
    archives = warc.write_archives(read(spark, tables_dir, "pages"), warc.archive_folder(spark))
    return warc.read_archives(archives, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified"])


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near-duplicates within its label: their number, their group, and which one stays."""
    return vector_dedup.similar_vectors(read(spark, tables_dir, "embeddings"), min_cosine=0.93)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over four-word shingles, and its group of documents within four bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes, three passes at most."""
    return source_mixing.mix_sources(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity. The labels of a third of the ids, marked ``held_out``, are kept for tests."""
    docs, held_out = read(spark, tables_dir, "documents"), in_fold("doc_id", 3, 1)
    model = toxicity.train(docs, read(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language. A fifth of the ids, marked ``held_out``, are kept for tests."""
    docs, held_out = read(spark, tables_dir, "documents"), in_fold("doc_id", 5, 0)
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def found_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = read(spark, tables_dir, "documents")
    weights = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.personal_data(weights, "text").alias("found"))
    counts = [f"found.n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as Arrow files, read them back, and list where each document lies.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_sequences(read(spark, tables_dir, "documents"), token_files.token_folder(spark), vocabulary)
    return token_files.read_documents(files, ["doc_id", "start", "n_tokens", "ids_crc32"])


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, step by step, in all orders."""
    documents = f"{tables_dir.rstrip('/')}/documents.parquet"
    return filter_audit.audit_filters(filter_audit.count_failures(spark, documents, read(spark, tables_dir, "labels")))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighted by how rare the shared words are."""
    return lexical_search.best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))

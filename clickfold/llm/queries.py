"""Corpus jobs over a folder of tables, with production settings.

Each takes a Spark session and the folder that holds ``documents.parquet``
or ``embeddings.parquet``. Tokenizer files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm import credentials, language_model, mixing, near_duplicates, packing, passages, pieces, quality, token_files, vectors
from clickfold.sources.storage import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, by group."""
    return near_duplicates.near_duplicates(_documents(spark, root), length=3, percent=85)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words left and removed per document once repeated passages are gone."""
    found = passages.without_repeated_passages(_documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, by group."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of secrets per document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return credentials.find_credentials(_documents(spark, root)).select(
        "doc_id", *map(count, credentials.BASE), _digest(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.words_taken(mixing.mix_sources(_documents(spark, root), SOURCE_WEIGHTS))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict per document."""
    judged = quality.judged_documents(_documents(spark, root))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token ids, and describe each document as read back from the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), tokenizer_file(WORD_TOKENIZER), path, END_ID)
    ids = F.col("ids")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    decoded = pieces.decode_pieces(pieces.encode_pieces(_documents(spark, root), model, END_ID), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest(F.col("text")).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them, chosen by a checksum of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_documents(spark, root), held_out)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces_found = packing.pack_documents(_documents(spark, root), tokenizer_file(BYTE_TOKENIZER), PACKED_END_ID)
    return pieces_found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

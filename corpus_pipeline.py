"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage gets what the one before has kept, as a table that was written
and read again, so a stop costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm import credentials, mixing, near_duplicates, pieces, quality, queries
from clickfold.sources.storage import save_scratch


def quality_rules(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.passing_documents(documents)


def near_dedup(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(documents)


def secret_scan(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    masked = credentials.without_credentials(documents)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in documents.columns else masked


def source_mix(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return mixing.mixed_documents(documents, mixing.mix_sources(documents, queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return pieces.encode_pieces(documents, queries.tokenizer_file(queries.PIECE_MODEL), queries.END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("secrets", secret_scan),
    ("source mix", source_mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns ``doc_id, ids``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        documents, _ = save_scratch(stage(spark, documents, root), name.replace(" ", "-"))
    return documents

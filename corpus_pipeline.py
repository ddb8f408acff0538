"""From raw documents to training tokens, in five stages, each written as Parquet before the next one reads it.

Every stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.bpe import encode_documents, tokenizer_ranks
from driftwatch.llm.mixing import mix_documents
from driftwatch.llm.near_copies import drop_near_copies
from driftwatch.llm.quality import keep_clean
from driftwatch.llm.repeated_text import drop_repeats
from driftwatch.session import fresh_work_dir


def _counted(docs: DataFrame) -> DataFrame:
    """Brings n_chars in line with a text that has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops failing lines, and documents that fail or lose too much."""
    return _counted(keep_clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has."""
    return _counted(drop_repeats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of every document of the mix."""
    return encode_documents(docs, tokenizer_ranks())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeats),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table. Results between stages go below the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

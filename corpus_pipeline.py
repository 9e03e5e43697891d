"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept and writes its own result, so a
failed run can be looked at stage by stage and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from costindex.llm.exact_dedup import drop_exact_duplicates
from costindex.llm.mixing import mixed_documents
from costindex.llm.packing import TOKENIZER_FILE, pack_documents
from costindex.llm.quality import drop_low_quality
from costindex.llm.similar import drop_similar
from costindex.sources.sinks import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group that shares most of its five-word shingles."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the mix into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

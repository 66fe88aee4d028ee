"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns packed pieces.  Between stages the result is
written as Parquet, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homemart.llm.line_dedup import without_dropped_lines
from homemart.llm.mixing import mixed_documents
from homemart.llm.packing import packed
from homemart.llm.simhash import without_near_duplicates
from homemart.llm.text import stored
from homemart.llm.toxicity import fit_toxicity, toxicity_of


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on all labels takes for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    toxicity = toxicity_of(spark, fit_toxicity(docs, labels))
    return docs.where(toxicity("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id already holds."""
    return without_dropped_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take one and a half times the words that are left, sources weighing 3, 1, 2 in turn."""
    return mixed_documents(docs, weights=[3, 1, 2])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

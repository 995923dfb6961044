"""Prepare a corpus of documents for training a language model.

Stages run in order. Each one's result is written as Parquet and read again as
the next one's documents:

1. toxicity: documents that a learned model finds toxic are dropped.
2. near_copies: one document of every group of near duplicates stays.
3. repeated_passages: passages that occur elsewhere too are cut from the texts.
4. source_mix: sources are repeated or thinned out to their target weights.
5. packing: the texts' tokens are packed into training sequences.

All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pluvia.llm.mixing import mix_sources
from pluvia.llm.near_copies import drop_near_copies
from pluvia.llm.packing import pack_documents
from pluvia.llm.repeated_passages import remove_repeated_passages
from pluvia.llm.storage import stored
from pluvia.llm.toxicity import drop_toxic, labelled_sample, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the folder's labels teach to tell them."""
    return drop_toxic(docs, train_toxicity(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat across the remaining documents."""
    return remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences; ``ids`` holds each piece's tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", toxicity),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

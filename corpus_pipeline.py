"""Prepare ``documents`` for training a language model, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the one before it kept and the folder with the other tables, and works on
all of them. Every result is written as Parquet and read again by the next
stage, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import exact_dedup, near_duplicates, packing, quality_rules, secret_scan
from layerflow.llm.common import saved, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or resemble trusted text too little."""
    return quality_rules.accepted(docs, quality_rules.fit_labelled(docs, table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs, exact_dedup.new_index())


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 per cent alike."""
    return near_duplicates.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials that look live; n_chars follows the new text."""
    return secret_scan.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all texts in token sequences of 4096."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``labels`` and ``embeddings``, and returns one row per document,
page, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import centroids, cross_alignment, exact_dedup, html_text, lm_scoring, near_duplicates, packing, pieces, quality_classifier, quality_rules, repeated_spans, secret_scan, token_counts
from layerflow.llm.common import identified_texts, table


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.deduplicate(table(spark, tables_dir, "documents"), exact_dedup.new_index())


def text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, resemblance to trusted text and the verdict for every document."""
    docs = identified_texts(table(spark, tables_dir, "documents"))
    model = quality_rules.fit_labelled(docs, table(spark, tables_dir, "labels"))
    return quality_rules.measure(docs, model)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 per cent alike."""
    rule = near_duplicates.Similarity(words=4, percent=85)
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), rule)


def text_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; its source stands for both repository and owner."""
    return secret_scan.scan(table(spark, tables_dir, "documents"))


def packed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of 4096, with the tokenizer that TOKENIZER_DIR offers."""
    return packing.pack(table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded with the SentencePiece model that TOKENIZER_DIR offers."""
    return pieces.encoded(table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, tables_dir, "documents")
    classifier = quality_classifier.fit(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = quality_classifier.score(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that occur again somewhere, with its text."""
    return repeated_spans.without_repeats(table(spark, tables_dir, "documents"), 400, with_text=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(table(spark, tables_dir, "pages"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under language models of the corpus; a fifth of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    tokenizer = lm_scoring.Tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", size=49408, start=49406, end=49407)
    scored = lm_scoring.score(table(spark, tables_dir, "documents"), ~held_out, tokenizer)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context of 1024 tokens."""
    return token_counts.counted(table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", limit=1024)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer correspond in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return cross_alignment.cross_aligned(table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings grouped around 16 centroids."""
    return centroids.cluster(table(spark, tables_dir, "embeddings"))

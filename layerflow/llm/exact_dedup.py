"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New data is reduced to one
row per digest, matched with the index by a sort-merge anti-join that leaves
the index where it lies, and only unseen digests are appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.common import fold_ascii_case, identified_texts, saved


@dataclass(frozen=True)
class DigestIndex:
    """An index named ``table`` in the session's catalog, so in the warehouse that all executors share.

    ``buckets`` is fixed when the table is made; one bucket should fit a task.
    """

    table: str
    buckets: int = 64

    def rows(self, spark: SparkSession) -> DataFrame | None:
        return spark.table(self.table) if spark.catalog.tableExists(self.table) else None

    def add(self, groups: DataFrame) -> None:
        """Append (text_sha256, keep_id) rows whose digest the index lacks."""
        known = self.rows(groups.sparkSession)
        unseen = groups.select("text_sha256", "keep_id")
        if known is not None:
            unseen = unseen.join(known.hint("merge"), "text_sha256", "left_anti")
        (
            unseen.repartition(self.buckets, "text_sha256")
            .write.bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .mode("append")
            .format("parquet")
            .saveAsTable(self.table)
        )


def new_index(buckets: int = 64) -> DigestIndex:
    """An index of its own for one run."""
    return DigestIndex(f"text_digests_{uuid.uuid4().hex[:12]}", buckets)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays, and add its text to ``index``.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text is an empty one. Of equal new texts the row with the largest id stays,
    unless an earlier run indexed the text: then that run's row stays. A null
    id is smaller than all others. Rows that repeat an id with an equal text
    are one document: all of them carry the same decision. An empty table
    gives an empty result.

    Returns doc_id, keep_id, group_size (rows of ``docs`` with that text), kept, text_sha256.
    """
    spark = docs.sparkSession
    digests = saved(
        identified_texts(docs, id_col, text_col).select("doc_id", F.sha2(fold_ascii_case(F.col("text")), 256).alias("text_sha256")),
        "text-digests",
    )
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    before = index.rows(spark)
    if before is not None:
        earlier = before.select("text_sha256", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("seen"))
        groups = groups.join(earlier, "text_sha256", "left").select(
            "text_sha256",
            F.when(F.col("seen"), F.col("earlier_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            "group_size",
            F.coalesce("seen", F.lit(False)).alias("seen"),
        )
    else:
        groups = groups.withColumn("seen", F.lit(False))
    groups = saved(groups, "digest-groups")
    index.add(groups)
    return digests.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (~F.col("seen") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows without a doc_id cannot be told apart and stay; so do all rows of a doc_id that has any text to keep.
    """
    dropped = deduplicate(docs, index).groupBy("doc_id").agg(F.bool_or("kept").alias("any_kept")).where(~F.col("any_kept"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

"""What the corpus operators share: intermediate tables and Arrow batches of texts."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so later stages neither repeat the work nor depend
    on the executors that did it. What the write shuffled is deleted once it is
    done, so disk use does not add up from step to step. Only a local session
    may lack the folder; it then gets one of its own.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="layerflow-corpus-"))
    path = work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def identified_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_groups(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8, in lists of about ``chars`` characters, each with the position of its first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= chars:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


def in_slices(source: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, for results that are larger than the texts they come from."""
    for batch in source:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def map_texts(docs: DataFrame, rows_of: Callable[[pa.Array, list[str | None]], dict], schema: str) -> DataFrame:
    """Apply ``rows_of(ids, texts)`` to every Arrow batch of (doc_id, text); it returns the columns of ``schema``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(rows_of(batch.column(0), batch.column(1).to_pylist()))

    return docs.mapInArrow(batches, schema)


def bit_filter(values: DataFrame, bits: int) -> np.ndarray:
    """A filter of fixed size that holds all of ``values`` (value long), and by chance a few others.

    ``filter[value % bits]`` tells whether a value may be there.
    """
    words = (
        values.select(F.pmod("value", F.lit(bits)).alias("bit"))
        .groupBy(F.floor(F.col("bit") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)

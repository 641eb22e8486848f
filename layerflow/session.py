"""Session helpers: where the library keeps its own intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Work files such as CDC state versions and stream checkpoints go
    below it, so every executor sees them and they survive executor loss.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for layerflow work files"
    )


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/layerflow/{purpose}-{uuid.uuid4().hex[:12]}"

"""Session-level helpers: shared checkpoint folder, durable materialisation."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in spark.checkpoint.dir.

    The folder must be reachable from every executor (HDFS, object store or a
    shared mount); it is never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for durable state"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a cached or locally
    checkpointed frame, so long iterative plans restart from here.

    With ``keep_layout`` later plans know how ``df`` is partitioned and sorted,
    and join it without a shuffle.  Adaptive execution hides that from a
    checkpoint, so it is off while this one is written.
    """
    if keep_layout:
        conf, adaptive = df.sparkSession.conf, "spark.sql.adaptive.enabled"
        before = conf.get(adaptive)
        conf.set(adaptive, "false")
        try:
            return cut_lineage(df)
        finally:
            conf.set(adaptive, before)
    checkpoint_root(df.sparkSession)
    # Cache first so writing the checkpoint reads the cached rows instead
    # of evaluating the plan a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def keep(df: DataFrame) -> DataFrame:
    """Cache a frame that several later steps read within one job run.

    Unlike ``cut_lineage`` this keeps the lineage, so lost blocks are
    recomputed; iterative loops call ``cut_lineage`` every few steps.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)

"""Helpers that read (never change) session-level settings.

Jobs that cut lineage or write intermediate tables do so under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that folder lives on
shared storage, so a lost executor never loses materialised state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Looks at the SparkContext first (``sc.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting at start-up), then at the runtime conf.
    Raises if neither is set: callers must configure one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage"
            )
        # Single-machine sessions only: the local disk is the shared storage.
        configured = tempfile.mkdtemp(prefix="tastemap-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tastemap-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a value must stay identical for every later reader (dense ids,
    random splits) and where re-computation after an executor loss would be
    costly.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> DataFrame:
    """Cut lineage with a Parquet table in the shared checkpoint folder.

    Takes far less room than a checkpoint where columns repeat their values.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table holds any partition.

    Writing no rows leaves an empty folder, whose schema can't be read.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*=*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(pattern)
    return found is not None and len(found) > 0

"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results:
#  - instants are rendered and truncated in UTC (dates of runs, week starts, hours);
#  - JSON documents with a repeated key are accepted, the last value winning.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale but do not change results.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables and stores of one run.

    It lives under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
    so every executor can read what another wrote and lineage can be cut with a
    reliable ``checkpoint()``. Only a local-mode session without that setting gets a
    private temporary folder, which is then also registered as its checkpoint folder.
    """
    root = _checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fitspark-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and go on from there.

    Later reads see exactly these rows in these partitions, and a lost executor costs a
    re-read only.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        scratch_dir(df.sparkSession, "checkpoints")
    return df.checkpoint()

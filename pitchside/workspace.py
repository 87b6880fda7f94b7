"""Where jobs keep state: the shared checkpoint folder and the stores beneath it.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
it is read from the session. Only when it is unset in a local session is a private
folder created and set; elsewhere an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.pitchside.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh private folder when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="pitchside-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root of the feature, split, run-record and prediction stores.

    ``spark.pitchside.store.dir`` when set, else a folder under the checkpoint folder.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/pitchside-store"


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_dir(spark), *parts])


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    The result has no lineage beyond its files, so lost executors cost one read, and
    later branches do not compute ``df`` again. The files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)

"""Where jobs write when no location is given.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which is shared by all executors. Only when that setting is absent is one
chosen and set: a scratch folder for a local session (as in tests), else a
folder under the session's warehouse directory, which a cluster keeps on
shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new scratch folder
    only when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="fxtide-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/fxtide-checkpoints/{uuid.uuid4().hex[:12]}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def holds_data(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists, in whatever storage Spark reads it from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

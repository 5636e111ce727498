"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Long compositions (a panel built from a dozen datasets) are cut into stages
written as parquet tables under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
the library picks a temporary one itself only for a local-mode session.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    A session with a local master (one machine is the whole cluster) and no
    folder configured gets a new temporary folder; any other session must
    name a shared folder, or this raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="macropanel-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the configured checkpoint root for one run."""
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
            or checkpoint_dir(spark))
    return f"{root.rstrip('/')}/macropanel/{purpose}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    sc = spark.sparkContext
    if sc._jsc is not None and sc._jsc.sc() is not None and not sc._jsc.sc().isStopped():
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


class Scratch:
    """Tables that one run writes under the checkpoint folder and reads again.

    A written table cuts lineage: what follows plans with real sizes and
    recovers from lost executors without recomputing what came before.
    ``drop`` removes a table that nothing reads any more; the others, which a
    returned lazy result may still read, go when the Python process ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root = spark, scratch_folder(spark, purpose)
        atexit.register(remove_folder, spark, self.root)

    def keep(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        df.write.partitionBy(*partitions).parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")  # an empty partitioned table has no file to tell it

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            remove_folder(self.spark, f"{self.root}/{name}")


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the checkpoint folder and continue from it."""
    return Scratch(df.sparkSession, "stage").keep(df, "table")


def no_stage(df: DataFrame) -> DataFrame:
    return df

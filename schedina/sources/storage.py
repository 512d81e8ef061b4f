"""Where jobs keep intermediate tables, checkpoints and outputs.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor (or a restarted driver) can
read it. Only when that setting is unset *and* Spark runs in local mode is a
private temporary folder created and registered, which is what tests and
single-machine runs need; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="schedina-")
        spark.conf.set(_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output (created by the writer)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def named_dir(spark: SparkSession, name: str) -> str:
    """A stable folder path, for state that a restarted job must find again."""
    return f"{work_root(spark)}/{name}"


def kind_of_path(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or None for what is at ``path``, in whatever file system it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(at):
        return None
    return "folder" if fs.getFileStatus(at).isDirectory() else "file"


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what the folder ``path`` holds."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(at))


def ship_package(module: str = "schedina") -> None:
    """Make functions of this package usable by Python workers that don't have it installed.

    Functions handed to Spark are then serialised whole instead of as a name to
    import, so nothing has to be copied to the workers beforehand.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module])


def materialised(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back; ``options`` are the writer's."""
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Where jobs keep their tables and checkpoints.

Everything a job writes lives below the shared folder the cluster names in
``spark.checkpoint.dir``: checkpoints that cut long lineages, streaming
checkpoints and the tables ingest jobs maintain. Executors can be lost at any
time, so nothing is kept on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also makes it the RDD checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_missing(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not file_system.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(hadoop_path) if status.isDirectory()]


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table this library maintains."""
    return f"{shared_dir(spark)}/clickfold/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location, unique to this call, for intermediate tables."""
    return f"{shared_dir(spark)}/clickfold/scratch/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return a DataFrame reading it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_scratch(df: DataFrame, name: str, **options: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh shared folder; return a DataFrame reading it, and the folder.

    Unlike a checkpoint this runs the plan a single time, which matters when it holds Python
    stages. ``options`` are the writer's. Pass the folder to ``remove_scratch`` once nothing reads the table any more.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``save_scratch`` made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

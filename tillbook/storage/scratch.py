"""Write intermediate results to shared storage, so that they survive executor loss.

Scratch folders are created with unique names under ``spark.checkpoint.dir``. They are deleted
when the enclosing ``scratch_scope`` exits or, outside any scope, when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.files import Folder

# Snappy, the default codec, does not compress random IDs; zstd halves their size.
COMPRESSION = "zstd"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage and return its path."""
    path = f"{_get_scratch_root(spark)}/tillbook-{uuid4().hex}"
    folder = Folder(spark, path)
    folder.file_system.mkdirs(folder.hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        scoped_folders.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Intended for long-running loops and streams."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def target_or_scratch(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a scratch folder for a dry run."""
    return target.rstrip("/") if target else scratch_folder(spark)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch and read it back, to truncate lineage and give Spark size statistics."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)

"""Working folders and intermediate tables on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import is_local
from orderlake.sources.files import ManagedFolder

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for results that outlive the application."""
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/orderlake", label).path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is removed when the application exits."""
    return _allocate_scratch_folder(spark, label).path


def _allocate_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{get_shared_folder(spark)}/orderlake-scratch", label
    )
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, lets several consumers
    share one computation, and gives the optimizer an actual size instead of an estimate.
    """
    spark = rows.sparkSession
    folder = _allocate_scratch_folder(spark, label)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

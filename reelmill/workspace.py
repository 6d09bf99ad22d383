"""Scratch storage in the cluster's shared directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.session import runs_in_one_process, clone_session

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names.

    Where none is set, a single-process session gets a temporary one. A cluster does not, because
    its executors would each see a different folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/reelmill-{label}-{uuid.uuid4().hex}"
    filesystem.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path for a temporary table that is deleted when the application exits."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def materialize(
    df: DataFrame, by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, so losing an executor never recomputes earlier stages. It also gives
    Spark accurate size statistics for choosing downstream join strategies. ``by`` names a partition
    column, which enables partition pruning for filters on it. ``compression`` overrides the
    session's Parquet codec.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete the intermediate shuffle files immediately.

    Otherwise they remain on disk until garbage collection, regardless of their size.
    """
    spark = df.sparkSession
    view_name = f"step_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cleanup_enabled_df = clone_session(spark, {_SHUFFLE_CLEANUP_KEY: "true"}).table(
            view_name
        )
    finally:
        spark.catalog.dropTempView(view_name)
    path = scratch_path(spark, "step")
    cleanup_enabled_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

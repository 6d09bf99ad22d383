"""Size-based broadcast and partitioning heuristics. They affect performance, never results."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from reelmill.session import get_size_in_bytes

_STORED_BYTES_PER_PARTITION = 8 * 2**20


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = get_size_in_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return _estimated_bytes(df) <= threshold


def repartition_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a mid-sized table with too few row groups ahead of expensive per-row work.

    A small table is not worth the shuffle, and a large one already has enough splits for all cores.
    """
    spark = scan_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_bytes = get_size_in_bytes(spark, "spark.sql.files.openCostInBytes")
    max_bytes = num_cores * get_size_in_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if not min_bytes < _estimated_bytes(scan_df) < max_bytes:
        return scan_df
    non_empty_partitions = scan_df.select(spark_partition_id()).distinct().count()
    return (
        scan_df.repartition(num_cores)
        if 2 * non_empty_partitions <= num_cores
        else scan_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_fixed_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a shuffle whose small partitions Spark cannot coalesce later.

    Uses the session's shuffle partition count, or fewer if the table is too small to fill them.
    """
    size_based_count = _estimated_bytes(df) // _STORED_BYTES_PER_PARTITION
    return min(
        get_shuffle_partitions(df),
        max(size_based_count, df.sparkSession.sparkContext.defaultParallelism),
    )


def partition_count_for_rows(df: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count for about ``rows_per_partition`` rows each; at least one per core."""
    return max(
        ceil(df.count() / rows_per_partition),
        df.sparkSession.sparkContext.defaultParallelism,
    )

"""Improve cluster utilization by running independent Spark actions concurrently and repartitioning small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.filesystem import Location, input_files

MEGABYTE = 1 << 20


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(
    df: DataFrame, bytes_per_core: int = 2 * MEGABYTE
) -> DataFrame:
    """Repartition a small scan so that expensive per-row work runs on all cores.

    Rows are hash partitioned by the first column, which should be the row key. Inputs with at least one file
    or ``bytes_per_core`` bytes per core are never shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if files := input_files(df):
        file_sizes = (Location(spark, file).size() for file in files)
        is_large = len(files) >= n_cores or sum(file_sizes) >= n_cores * bytes_per_core
    else:
        is_large = df.isStreaming or df.rdd.getNumPartitions() >= n_cores
    return df if is_large else df.repartition(n_cores, df.columns[0])

"""Helpers for controlling partitioning and parallelism."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tiercast.storage.file_system import get_file_size

SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20


def get_num_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    return max(
        get_num_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def freeze_partitioning(df: DataFrame) -> DataFrame:
    """Pin the currently planned partitioning so that every later action uses it. No data is persisted.

    Spark otherwise replans a scan's splits for each query, based on the current configuration and number of cores.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Other inputs are unchanged."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    # Count the files in the JVM; DataFrame.inputFiles would first transfer every path of a large table to Python.
    num_cores = get_num_cores(spark)
    files = df._jdf.inputFiles()
    if (
        0 < len(files) < num_cores
        and sum(get_file_size(spark, unquote(uri)) for uri in files)
        < num_cores * SMALL_INPUT_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df

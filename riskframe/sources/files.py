"""File system helpers built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the sorted integer values of the ``<column>=<value>`` partitions, or ``[]`` if the directory is missing."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(int(value) for name, _, value in name_parts if name == column)

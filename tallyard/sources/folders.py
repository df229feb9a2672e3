"""Directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_folder(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map the name of each entry directly under `path` to whether it is a directory, sorted by name.

    Returns an empty dict if `path` does not exist.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    entries = fs.listStatus(hadoop_path)
    return dict(
        sorted((entry.getPath().getName(), entry.isDirectory()) for entry in entries)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the `_SUCCESS` marker of a completed Spark write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()

"""Runtime utilities for checkpointing, staging, partition sizing and concurrent job submission."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyard.sources.folders import resolve_hadoop_path

BROADCAST_SETTING = "spark.tallyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
CONCURRENCY_SETTING = "spark.tallyard.concurrentJobs"
DEFAULT_CONCURRENCY = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for a job with no explicit output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to a Parquet staging directory and read it back.

    Unlike `materialize`, this allows column pruning and gives Spark accurate size statistics.
    The staging directory is deleted when the application exits.
    """
    path = work_folder(df.sparkSession, "stage")
    df.write.parquet(path, mode="errorifexists")
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A scan that already has enough splits is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or df.rdd.getNumPartitions() > num_cores
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a result that must be small, such as pivot values, to the driver.

    Raises `ValueError` if there are more than `limit` rows, rather than silently truncating.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Unlike `createDataFrame`, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = lit(
        json.dumps([dict(zip(struct_type.names, row)) for row in rows], default=str)
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, ArrayType(struct_type)))
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool, so that short Spark jobs share the cluster."""
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item so each call has its own copy of the local properties, which Spark mutates during a job.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

"""Checkpointing, caching and concurrent actions, all tolerant of executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starload import limits
from starload.errors import StarloadError


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a session on a single machine gets a temporary folder. A cluster is
    refused, because its executors would not see one another's files.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not directory:
        if sc.master.partition("[")[0] != "local":
            raise StarloadError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="starload-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory


def get_java_class(spark: SparkSession, class_name: str) -> Any:
    """Look up a class in the session's JVM. Used for Hadoop's file API, since PySpark has none."""
    return getattr(spark._jvm, class_name)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starload-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, truncating the lineage."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet files so that Spark has accurate size statistics.

    Use this instead of ``materialize`` in iterative jobs. A checkpoint retains Spark's size
    estimate, which every join multiplies, so after a few iterations computing the estimate takes
    longer than the job itself. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_side_table(rows: DataFrame) -> DataFrame:
    """Apply ``materialize_as_table`` to a key or link table that is much smaller than its source.

    Writes one file per core, rather than one small file per task of a large shuffle.
    """
    return materialize_as_table(
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition file input across all cores if it has too few splits to keep them busy.

    Useful before expensive per-row work. Large inputs are returned without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of a join or aggregation over about ``row_count`` rows.

    Spark sizes these tasks by compressed bytes, which can put millions of narrow rows in one sort
    or hash table. This scales the partition count by row count instead. Small inputs are unchanged.
    """
    spark = rows.sparkSession
    required_partitions = math.ceil(row_count / limits.get_max_task_rows(spark))
    shuffle_partitions = limits.get_shuffle_partitions(spark)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(max(required_partitions, shuffle_partitions), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Size thresholds at which operators switch to their large-data execution strategy.

Each threshold can be set in the Spark session config. None of them affects results.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.starload.broadcastBytes"
WINDOW_ROWS = "spark.starload.windowRows"
PAIR_ROWS = "spark.starload.pairRows"
HOT_ROWS = "spark.starload.hotRows"
TASK_ROWS = "spark.starload.taskRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, or -1 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def recurring_broadcast_bytes(spark: SparkSession) -> int:
    """Return the reduced ``broadcast_bytes`` limit for lookup tables rebuilt on every load.

    The driver needs several times a table's size to build its broadcast, builds a load's
    broadcasts concurrently, and frees them only at the next garbage collection.
    """
    return broadcast_bytes(spark) // 8


def get_max_window_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(WINDOW_ROWS, "50000"))


def get_max_pair_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group for pair generation in a single task."""
    return int(spark.conf.get(PAIR_ROWS, "512"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a lookup join spreads a skewed key across tasks."""
    return int(spark.conf.get(HOT_ROWS, "2000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum average number of rows per task for a large join or aggregation."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

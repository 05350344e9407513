"""Spark configuration settings for the library, and a helper to create a local session."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with fewer rows than this are not worth splitting across tasks.
MIN_SLICE_ROWS = IntSetting("spark.vitrine.minSliceRows", 50_000)
# Maximum measured size at which a lookup table is broadcast instead of shuffled.
MAX_BROADCAST_BYTES = IntSetting("spark.vitrine.maxBroadcastBytes", 64 << 20)
# Maximum number of catalog rules to compile into an expression before falling back to a join.
MAX_COMPILED_RULES = IntSetting("spark.vitrine.maxCompiledRules", 5_000)

# Settings under this prefix are passed to Spark's JDBC source: url, user, password and so on.
JDBC_PREFIX = "spark.vitrine.jdbc."


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Get or create a local SparkSession for development and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("vitrine")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        # Recording a Python call site for every column expression slows planning down a lot.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )

"""SparkSession creation and the session configuration used by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, so wide stages run faster without whole-stage codegen.
    METHOD_LIMIT_SETTING: "8000",
    # The mart generates nearly 200 classes. With the default cache size of 100, its tasks would keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let identical stages of different queries share one generated class, so the JVM optimises it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # A task in the mart's final stage holds about 20 sorters and hash maps, each reserving at least one memory page.
    "spark.buffer.pageSize": "4m",
    # Capturing the Python call site of every Column is the main cost of building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def limit_codegen_method_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap generated method size at the JVM's JIT limit, unless the session already sets a limit.

    Without the cap, the mart's wide stages would run interpreted in a session not created by :func:`build_session`.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, DEFAULT_SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)

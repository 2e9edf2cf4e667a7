"""Spark session configuration for the jobs. The library's results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let each task write to several report year partitions concurrently instead of sorting by year first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # One sketch per year and category fits in memory. The default falls back to sort-based aggregation at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

_CLUSTER_SETTINGS = {
    # Keep streaming state on executor disks and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Local mode uses one JVM: favour GC throughput over short pauses, and enlarge the cache for generated code.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"
    ),
    # Local tasks start in milliseconds, so even small inputs are worth parallelising.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Listing local files on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Sessions share one class loader and a larger cache, so generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # On the local filesystem, Hadoop spawns a process for every checksum file it creates and every
    # checkpoint file it renames. These implementations avoid both.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core. ``settings`` override the defaults."""
    conf = (
        _COMMON_SETTINGS
        | _LOCAL_SETTINGS
        | {"spark.sql.shuffle.partitions": str(cores)}
        | dict(settings or {})
    )
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("outlay")
        .config(map=conf)
        .getOrCreate()
    )


def get_cluster_session() -> SparkSession:
    """Return the ``spark-submit`` session, applying defaults only for settings the cluster leaves unset."""
    spark = SparkSession.builder.getOrCreate()
    for key, value in (_COMMON_SETTINGS | _CLUSTER_SETTINGS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when one side's partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load or micro-batch generates more classes than the default cache of 100, so the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``, falling back to local mode.

    ``settings`` override the ``spark-submit`` configuration, which overrides the recommended settings. In local mode,
    shuffle partitions default to one per core.
    """
    overrides = dict(settings or {})
    # The spark-submit configuration is only readable once the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf(False).setAll(list(overrides.items()))
    )
    merged_conf = RECOMMENDED_SETTINGS | dict(SparkConf().getAll()) | overrides
    spark = (
        SparkSession.builder.config(map=merged_conf).appName("fleettune").getOrCreate()
    )
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the recommended adaptive query execution settings to an existing session, keeping any already set."""
    for name, value in RECOMMENDED_SETTINGS.items():
        if (
            name.startswith("spark.sql.adaptive.")
            and spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in a single local process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")

"""SparkSession builder with defaults tuned for this project's jobs."""

import os

from pyspark.sql import SparkSession

# These settings only take effect at application startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative training submits many short jobs; these two settings reduce per-job planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ui.explainMode": "simple",
    # Streaming deduplication retains every ID, so it needs a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "matinee", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``settings`` override ``spark-submit`` options, which override the defaults.

    ``spark-submit`` options cannot be read before startup, so ``STARTUP_DEFAULTS`` are not applied under
    ``spark-submit``. Pass them explicitly when submitting the job.
    """
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    submit_args = os.environ.get("PYSPARK_SUBMIT_ARGS", "")
    startup_conf = {
        key: value
        for key, value in STARTUP_DEFAULTS.items()
        if not is_submitted and key not in submit_args
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_conf | (settings or {}))
        .getOrCreate()
    )
    explicit_conf = dict(spark.sparkContext.getConf().getAll()) | (settings or {})
    for key in SESSION_DEFAULTS.keys() - explicit_conf.keys():
        spark.conf.set(key, SESSION_DEFAULTS[key])
    return spark

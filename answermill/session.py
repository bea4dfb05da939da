"""SparkSession builders with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketch aggregations over a few thousand groups hash-based instead of sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge the codegen cache, since a build compiles several plans per table.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, generated code is recompiled for each session's tasks, and
    # every compiler class lookup goes over the network. No session here adds JARs.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each AQE re-plan sends the full plan description to listeners, which is slow for wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site costs ten JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONF = {
    # In local mode tasks run in the driver JVM, so favor GC throughput over short pauses.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m"
    ),
}


def get_or_create_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster normally configures the master and shared directory."""
    defaults = SPARK_CONF | (
        LOCAL_SPARK_CONF if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("answermill").config(
        map=defaults | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with `spark`'s config plus `conf`, but no shared temp views or functions."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | (conf or {})).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session

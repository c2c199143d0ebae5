"""Spark session setup for the jobs. These settings affect only performance, never results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default of 100 entries is too small to cache the generated code that a single iterative job reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use one eighth of the default, because the JVM keeps several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("tickertalk").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


class IsolatedSession:
    """A cloned session whose config overrides do not affect the caller's session or other threads using it."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, object]):
        self._spark = spark
        self._copy = spark._jsparkSession.cloneSession()
        for key, value in settings.items():
            self._copy.conf().set(key, str(value))

    def reader(self) -> DataFrameReader:
        """Return a reader whose scans use the cloned session's file split settings, even after `hand_back`."""
        reader = self._spark.read
        reader._jreader = self._copy.read()
        return reader

    def take_over(self, df: DataFrame) -> DataFrame:
        """Rebind `df` to the cloned session so that it executes with the config overrides."""
        return self._moved(df, self._copy)

    def hand_back(self, df: DataFrame) -> DataFrame:
        """Rebind `df` to the caller's session."""
        return self._moved(df, self._spark._jsparkSession)

    def _moved(self, df: DataFrame, java_session) -> DataFrame:
        dataset_class = self._spark._jvm.org.apache.spark.sql.classic.Dataset
        return DataFrame(
            dataset_class.ofRows(java_session, df._jdf.queryExecution().analyzed()),
            self._spark,
        )

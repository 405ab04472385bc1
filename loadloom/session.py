"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Java 17 takes the charset for file names and JSON variants from the locale.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Line offsets and load reports have one row per file or split; this fits millions of rows.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Optimize skewed joins even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "loadloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, cluster config, then SQL defaults."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    apply_sql_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_sql_defaults(spark: SparkSession, defaults: Mapping[str, str | int]) -> None:
    """Apply default SQL settings without overriding those already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

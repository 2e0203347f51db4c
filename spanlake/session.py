"""SparkSession creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream uses the same few hundred generated classes in every micro-batch. These settings avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column call takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value and the overrides from active `settings` blocks.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_lock = Lock()


def build_session(
    app_name: str = "spanlake",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_SETTINGS | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings inside a `with` block and restore the original values on exit.

    Blocks from streams that share a session may overlap in any order. The last to exit restores the originals.
    """
    with _lock:
        for key, value in values.items():
            _active_overrides.setdefault((spark, key), (spark.conf.get(key, None), []))[
                1
            ].append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key, value in values.items():
                _remove_override(spark, key, value)


def _remove_override(spark: SparkSession, key: str, value: str) -> None:
    original_value, overrides = _active_overrides[spark, key]
    overrides.remove(value)
    if overrides:
        spark.conf.set(key, overrides[-1])
        return
    del _active_overrides[spark, key]
    if original_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, original_value)

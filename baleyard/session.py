"""SparkSession utilities: defaults, temporary config, code distribution and concurrent actions."""

import contextvars
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from baleyard.storage import Folder
from baleyard.workspace import shared_folder

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each micro-batch needs more generated classes than Spark's default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled. ``settings`` overrides the Spark config."""
    builder = SparkSession.builder.appName("baleyard")
    spark = builder.config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    ).getOrCreate()
    ship_library(spark)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. Repeated calls in an application are no-ops."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder, name = Folder(shared_folder(spark)), f"{__package__}-{uuid.uuid4().hex}.zip"
    folder.write(name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{name}")
    _contexts_with_library.add(sc)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def io_task_count(spark: SparkSession) -> int:
    """Return the task count for an I/O-bound stage, which is slow even with few, narrow rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]

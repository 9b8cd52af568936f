"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there instead of being held by executors, so that losing an
executor costs only its running tasks.
"""

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import lru_cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from baleyard.storage import Folder

_log = logging.getLogger(__name__)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def qualify_uri(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return the fully qualified URI of ``location``, so that tasks resolve it the same way as Spark."""
    location = os.fspath(location)
    if urlparse(location).scheme:
        return location.rstrip("/")
    default_fs = _default_file_system(spark)
    if urlparse(default_fs).scheme in ("", "file"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"{location!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + location.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return qualify_uri(spark, checkpoint_dir)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='baleyard-')}")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Resolve a job's output directory, defaulting to a new path under the shared directory."""
    location = qualify_uri(spark, out_dir) if out_dir else new_folder(spark, job_name)
    _log.info("%s writes to %s", job_name, location)
    return location


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back with ``spark``.

    Besides truncating lineage, this gives the planner accurate size statistics, which it uses
    to decide whether to broadcast one side of a join.
    """
    spark = spark or df.sparkSession
    location = scratch_folder(spark)
    df.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, inside the active scratch scope if there is one."""
    scope = _scope.get()
    return f"{scope}/{uuid.uuid4().hex}" if scope else new_folder(spark, "scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables under a temporary directory that is deleted on exit."""
    folder = Folder(new_folder(spark, "scratch"))
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        with suppress(OSError):
            folder.filesystem.delete_dir(folder.path())

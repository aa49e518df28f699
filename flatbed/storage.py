"""Shared scratch space and file system helpers.

Intermediate results are written to ``spark.checkpoint.dir``, which is shared by all executors,
so they survive executor loss.
"""

from __future__ import annotations

import re
import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatbed.session import is_local

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flatbed-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder in the shared scratch space.

    It is deleted when the innermost :func:`scratch_scope` exits, or else on application exit.
    """
    file_system, path = _resolve_hadoop_path(
        spark, f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    if (scope := _scope.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scope.callback(file_system.delete, path, True)
    return file_system.makeQualified(path).toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(
    rows: DataFrame,
    purpose: str,
    options: Mapping[str, object] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back.

    This truncates the lineage and gives the optimizer size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    rows.write.options(**options or {}).parquet(folder, "append", partition_by)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def append_options() -> dict[str, str]:
    """Return writer options that isolate one append from other writes to the same folder.

    By default, all writes to a folder stage task output in the same directory, so a write could
    commit files left behind by a killed job. A unique attempt ID prevents this.
    """
    return {
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1)
    }


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create_marker(spark: SparkSession, folder: str, name: str) -> Callable[[], None]:
    """Create an empty marker file, failing if it exists, and return a function that deletes it."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not file_system.createNewFile(marker):
        raise FileExistsError(marker.toString())
    return partial(file_system.delete, marker, False)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def uri_without_scheme(spark: SparkSession, location: str) -> str:
    """Return the authority and path of ``location``, percent-encoded as Spark reports them."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

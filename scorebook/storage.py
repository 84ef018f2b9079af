"""Shared storage for intermediate results, and filesystem utilities.

Data that outlives a task is stored under ``spark.checkpoint.dir``, which is accessible to all executors,
so an executor failure never causes data loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_own_folders: set[str] = set()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If that is unset, fall back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify_path(spark, configured_dir)
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
    return context.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage and truncate its lineage.

    The result inherits Spark's size estimate for ``frame``. Joins multiply these estimates,
    so iterative joins must use :func:`scratch_table`, or the estimates grow until query planning stalls.
    """
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    folder = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _own_folders.add(folder)
    _register_cleanup(frame.sparkSession, folder)
    return checkpointed_df


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet that is retained until its :func:`scratch_scope` or the application ends.

    This has more startup overhead than a checkpoint, but uses far less space, has accurate size
    statistics and supports column pruning, so it suits DataFrames as large as the log.
    """
    return _stored(frame, create_scratch_folder(frame.sparkSession))


@contextmanager
def materialize(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as a :func:`scratch_table` that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(frame.sparkSession)
    try:
        yield _stored(frame, folder)
    finally:
        remove_owned_folder(frame.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all checkpoints and scratch tables created inside a ``with`` block when it exits.

    Yields a function that materializes a DataFrame in the enclosing scope, so a result can outlive the block.
    """
    outer_context, folders = copy_context(), []
    token = _scope.set(folders)
    try:
        yield lambda frame: outer_context.copy().run(scratch_table, frame)
    finally:
        _scope.reset(token)
        for folder in folders:
            remove_owned_folder(spark, folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when its :func:`scratch_scope` or the application ends."""
    folder = create_owned_folder(
        spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    _register_cleanup(spark, folder)
    return folder


def new_output_folder(spark: SparkSession) -> str:
    """Name a new folder for lasting results under ``spark.sql.warehouse.dir``.

    A local session that has left that setting alone gets a temporary folder instead of one in its working directory.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if is_local(spark) and qualify_path(spark, warehouse_dir) == qualify_path(
        spark, "spark-warehouse"
    ):
        return tempfile.mkdtemp(prefix="scorebook-tables-")
    return f"{warehouse_dir}/scorebook-{uuid.uuid4().hex}"


def create_owned_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and register it as owned by this process. Fails if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    _own_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if this process created it, and return whether it was deleted."""
    if path not in _own_folders:
        return False
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)
    _own_folders.discard(path)
    return True


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is non-empty and not a table, so that a mistyped output path cannot cause data loss."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        _, table_files_glob = _get_filesystem_and_path(
            spark, f"{path}/{{_SUCCESS,_temporary,part-*,*=*}}"
        )
        if not filesystem.globStatus(table_files_glob):
            raise FileExistsError(
                f"{path} is not a table that Spark wrote, and is left as it is"
            )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of the files that match a glob pattern, including hidden files."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, left empty so that it cannot be partially written. Fails if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its filesystem scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    else:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
        filesystem.deleteOnExit(hadoop_path)


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )

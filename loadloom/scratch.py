"""Intermediate data on shared storage. It survives executor loss and is deleted on exit."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loadloom.filesystem import ManagedDirectory
from loadloom.session import settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, ManagedDirectory] = {}
_scoped_folders: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is used for intermediate data.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This pins nondeterministic values and gives the planner accurate size statistics, so it
    broadcasts the result only if it is small. The upstream shuffle files are no longer needed, so
    eager shuffle cleanup is enabled for the write.
    """
    spark = rows.sparkSession
    folder = ManagedDirectory(spark, _get_application_folder(spark), "rows")
    _scoped_folders.get([]).append(folder)
    with settings(spark, {_SHUFFLE_CLEANUP_SETTING: True}):
        rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_released() -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote inside this context."""
    folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialized[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate data."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_released():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = ManagedDirectory(spark, shared_folder, "loadloom")
        folder.remove_at_exit()
        _application_folders[shared_folder] = folder
    return _application_folders[shared_folder].path

"""Intermediate tables stored in the cluster's shared checkpoint folder.

They survive executor loss, so a node failure only requires retrying its running tasks. Each table is
written to its own new folder, which is deleted by ``release``, when its ``scratch_scope`` exits, or
otherwise on application exit.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from farelane.session import session_settings
from farelane.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Once a table is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# One open writer per value of a boolean partition column lets tasks skip the sort before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scope_folders")
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If it is unset, only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared scratch space and return its path."""
    return _create_temp_folder(spark, purpose).path


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"farelane-{purpose}")
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block or decorated function when it exits.

    Use this for work that writes its result elsewhere: DataFrames created in the scope must not be used afterwards.
    """
    folders: list[TemporaryFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage and freezing its contents.

    Parquet is preferred over ``checkpoint()`` here because it is compressed, supports column pruning
    and gives the optimizer accurate size statistics.
    """
    return materialize_all(df.sparkSession, [df])


def materialize_all(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames with the same schema into a single table, computing them sequentially.

    If ``dfs`` is a generator, any intermediate scratch tables it creates are deleted at the end.
    """
    folder = _create_temp_folder(spark, "table")
    with scratch_scope():
        for df in dfs:
            with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
                df.write.mode("append").parquet(folder.path)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def materialize_partitioned(df: DataFrame, flag_column: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a boolean column, so that filters on it use partition pruning."""
    folder = _create_temp_folder(df.sparkSession, "table")
    with session_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS | _CONCURRENT_WRITER_SETTINGS
    ):
        df.write.mode("append").partitionBy(flag_column).parquet(folder.path)
    table = (
        df.sparkSession.read.schema(df.schema).parquet(folder.path).select(*df.columns)
    )
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Queries that depend on them must not be run afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def materialize_and_release(df: DataFrame, *upstream_tables: DataFrame) -> DataFrame:
    """Materialize a DataFrame, then ``release`` the upstream tables it was computed from."""
    table = materialize(df)
    release(*upstream_tables)
    return table


def storing_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to ``materialize`` its result and then delete its intermediate scratch folders."""

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_folders = _scope_folders.get([])
        with scratch_scope():
            table = materialize(function(*args, **kwargs))
            outer_folders.append(_scope_folders.get().pop())
        return table

    return wrapper

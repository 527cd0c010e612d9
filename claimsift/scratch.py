"""Intermediate tables, written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_roots: dict[tuple[SparkContext, str], str] = {}
_scope_root: ContextVar[str | None] = ContextVar("scope_root", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Location(spark, path or _get_local_temp_dir())


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique temporary path, scoped to the active ``scratch_scope`` or otherwise to the application."""
    return (
        Location(spark, _scope_root.get() or _get_application_root(spark))
        / uuid.uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context. Intended for long-running applications.

    DataFrames backed by those tables are invalid afterwards.
    """
    with get_shared_folder(spark).temporary_folder("scratch") as folder:
        token = _scope_root.set(folder.path)
        try:
            yield
        finally:
            _scope_root.reset(token)


def materialize(
    rows: DataFrame, location: Location | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so it is computed only once.

    Compared with a cache or a checkpoint, downstream steps get column pruning and accurate size statistics, and
    the data survives executor loss.
    """
    path = (location or new_scratch_location(rows.sparkSession)).path
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_root(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext, shared_folder.path)
    if key not in _application_roots:
        _application_roots[key] = shared_folder.new_temporary_folder("scratch").path
    return _application_roots[key]


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="claimsift-")

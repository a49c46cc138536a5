"""Scratch storage in the cluster's shared checkpoint folder.

Data written here survives executor loss, so jobs don't have to recompute it from their inputs.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import Folder, ManagedFolder
from shelfcast.sources.sinks import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, setting it on the SparkContext for MLlib if unset.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_root = Folder(spark, tempfile.gettempdir())
        path = ManagedFolder(temp_root, "shelfcast", temporary=True).folder.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder, deleted when its `scratch_scope` or the application exits."""
    managed = ManagedFolder(get_checkpoint_folder(spark), "shelfcast", temporary=True)
    if (scope := _current_scope.get()) is not None:
        scope.callback(managed.discard)
    return managed.folder


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete scratch folders created in the block on exit. Consume their data before then."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield scope


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage, for reuse by multiple downstream steps.

    Unlike an RDD checkpoint, Parquet allows column pruning and row group skipping, and gives the
    optimizer accurate size statistics for join planning. Pass `spark` to move a micro-batch out
    of its streaming session, which may have adaptive query execution disabled.
    """
    return write_parquet(df, create_scratch_folder(spark or df.sparkSession) / "rows")

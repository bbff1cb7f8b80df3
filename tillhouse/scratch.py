"""Storage for intermediate results that tolerates executor loss, mostly in the cluster's shared scratch directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by the whole cluster."
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this application under the scratch root."""
    return f"{get_scratch_root(spark)}/tillhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, truncating their lineage.

    Unlike an RDD checkpoint, Parquet files give later steps column pruning and accurate size statistics for
    join planning. They are deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    return _materialise_to_parquet(_scoped_dirs.get(), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the directories that ``materialize`` creates within the block and delete them on exit.

    Any result needed afterwards must be written to a warehouse before the block exits, or be passed
    to the yielded function, which materializes it in the outer scope.
    """
    materialize_outer = partial(_materialise_to_parquet, _scoped_dirs.get())
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield materialize_outer
    finally:
        _scoped_dirs.reset(token)
        for path in created_dirs:
            HadoopFileSystem(spark, path).remove(path)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` to the executors' disks, and unpersist them on exit.

    Unlike ``materialize``, this preserves partitioning and sort order, so a join on their grouping
    key avoids another shuffle. Partitions lost with an executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only uses the partitioning once the cache is populated.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _materialise_to_parquet(made: list[str] | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if made is None:
        HadoopFileSystem(spark, path).remove_at_exit(path)
    else:
        made.append(path)
    return spark.read.schema(rows.schema).parquet(path)

"""Checkpointing and materialization in shared scratch storage, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pollhouse.session import is_local_mode
from pollhouse.sources.locations import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writers and readers buffer a row group in memory, and files split only at row group boundaries.
_ROW_GROUP_BYTES = 16 << 20
# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ACTIVE_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_WRITERS_LOCK = Lock()

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory configured in ``spark.checkpoint.dir``.

    In local mode, this falls back to a temporary directory. On a cluster the setting is required,
    because a temporary directory would not be shared between executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="pollhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty directory in shared scratch storage."""
    return ManagedFolder(Location(spark, get_scratch_root(spark)), prefix)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch storage, truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint_rows`, but count the (matching) rows in the same pass for loop control."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    checkpointed_df = checkpoint_rows(
        rows.observe(observation, count_expr.alias("rows"))
    )
    return checkpointed_df, observation.get["rows"]


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the last concurrent writer exits."""
    with _ACTIVE_WRITERS_LOCK:
        num_writers, original_value = _ACTIVE_WRITERS.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _ACTIVE_WRITERS[spark] = num_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITERS_LOCK:
            num_writers, original_value = _ACTIVE_WRITERS.pop(spark)
            if num_writers > 1:
                _ACTIVE_WRITERS[spark] = num_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _write_and_read(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    spark = rows.sparkSession
    path = (folder / uuid.uuid4().hex).path
    with _enable_shuffle_cleanup(spark):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in shared scratch storage.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner
    size statistics. Row numbers and other nondeterministic values are fixed once written.
    The table is deleted when the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    folder.discard_at_exit()
    return _write_and_read(rows, folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "stage")
    try:
        yield lambda rows: _write_and_read(rows, folder)
    finally:
        folder.discard()


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`stored`, but also return the number of (matching) rows."""
    materialized_df = stored(rows)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.where(condition)
        ).count(),
    )

"""Manage the shared checkpoint directory for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cleanup callbacks of the innermost ``temporary_steps`` block, if any.
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "temporary_steps", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearwise-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class _MaterializedFrame:
    """A DataFrame written to its own Parquet directory and read back as ``rows``."""

    def __init__(self, frame: DataFrame):
        self._spark = frame.sparkSession
        self._folder = new_checkpoint_path(self._spark, "step")
        frame.write.parquet(self._folder)
        self.rows = self._spark.read.schema(frame.schema).parquet(self._folder)

    def remove(self) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to the checkpoint directory and read it back.

    This truncates its lineage, computes it once for all consumers, and gives Spark accurate size statistics.
    """
    return materialize_result(lambda: frame)


def materialize_result(build: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``build(*args)``, then delete the intermediate results that ``build`` wrote."""
    with temporary_steps():
        result = _MaterializedFrame(build(*args))
    _register_cleanup(result.remove)
    return result.rows


def materialize_with_shuffle_cleanup(
    spark: SparkSession, build: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Run ``materialize_result`` and have Spark delete shuffle files immediately instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize_result(build, *args)
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value whose size has been checked."""
    broadcast = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast.destroy)
    return broadcast


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, clean up the files and broadcasts that ``materialize`` and ``share`` created within the block.

    They must not be read afterwards. Also works as a decorator for functions that store their result elsewhere.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def _register_cleanup(callback: Callable[[], None]) -> None:
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.callback(callback)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse by actions within the block. Lost partitions are recomputed."""
    if frame.storageLevel.useMemory:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_thread_context(spark, action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _inherit_thread_context(
    spark: SparkSession, action: Callable[[], object]
) -> Callable[[], object]:
    """Wrap ``action`` so that its thread inherits the caller's job group and scheduler pool."""
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action

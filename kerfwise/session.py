"""Spark session setup and shared storage for intermediate tables."""

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from kerfwise.sources.files import locate, write_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Running statistics keep state per segment and channel, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Searches and streaming queries repeatedly execute hundreds of small plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_package_lock = Lock()
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other classic session."""
    builder = SparkSession.builder.appName("kerfwise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can read and write.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerfwise-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable ``checkpoint()`` in the shared folder, even if it was configured after the session started."""
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    parent = (
        _scratch_dir.get()
        or f"{get_shared_folder(spark)}/kerfwise-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a dedicated folder that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    ship_package(spark)
    folder = new_folder(spark, "scratch")
    token = _scratch_dir.set(folder)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        filesystem, path = locate(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_sessions.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_sessions[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Call this before running Python functions on them."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _ship_package_lock:
        # A package imported from a zip was distributed via --py-files, so the executors already have it.
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        if _is_single_machine(spark):
            paths = [str(package_dir.parent), context.environment.get("PYTHONPATH")]
            context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            path = f"{new_folder(spark, 'code')}.zip"
            write_bytes(spark, path, _zip_package(package_dir))
            context.addPyFile(path)
        _shipped_contexts.add(context)


def _zip_package(package_dir: Path) -> bytes:
    """Build an importable zip archive of the package's modules."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], limit: int | None = None
) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results.

    At most ``limit`` steps run at a time. Pending steps are cancelled after the first failure.
    """
    with ThreadPoolExecutor(limit or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]

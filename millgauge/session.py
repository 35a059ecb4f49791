"""Spark session utilities: configuration, shared storage and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from millgauge.sources.filesystem import make_temporary_folder, qualify_path

BLOCK_ROWS_SETTING = "spark.millgauge.blockRows"
DEFAULT_BLOCK_ROWS = 32768

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_folder_lock = threading.Lock()
_scratch_scope_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName("millgauge").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            folder = _create_temporary_folder()
        if not (sc.getCheckpointDir() or "").startswith(qualify_path(spark, folder)):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="millgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, deleted when its ``scratch_scope`` or the application exits."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    cleanup = make_temporary_folder(spark, folder)
    if (scope := _scratch_scope_stack.get()) is not None:
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the scope, including tables written by ``stored``."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope_stack.reset, _scratch_scope_stack.set(scope))
        yield


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column pruning. ``folder`` must be unused."""
    spark = frame.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may hold at once. Larger groups are split."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which Spark would otherwise coalesce by size in bytes.

    This is the number of cores or the configured number of shuffle partitions, whichever is greater.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total storage memory available for caching across all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_sizes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    # On a cluster, one entry is the driver, which caches nothing. Dropping the largest gives a conservative estimate.
    return sum(storage_sizes[:-1] or storage_sizes)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], threads: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_until(
    spark: SparkSession,
    actions: Iterable[Callable],
    should_stop: Callable[[], bool],
    threads: int = 8,
) -> None:
    """Run Spark actions concurrently. Once ``should_stop()`` is true, skip pending actions and cancel running ones."""
    sc = spark.sparkContext
    job_tag = f"millgauge-{uuid.uuid4().hex}"

    def run_action(action: Callable) -> None:
        sc.addJobTag(job_tag)
        try:
            if not should_stop():
                action()
        except (Py4JJavaError, PySparkException):
            if not should_stop():
                raise

    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        while wait(futures, timeout=0.1).not_done:
            if should_stop():
                sc.cancelJobsWithTag(job_tag)
    for future in futures:
        future.result()

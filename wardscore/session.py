"""Spark session setup and helpers for checkpointing, partitioning and concurrent execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4
SMALL_INPUT_BYTES_PER_CORE = 8 << 20
INPUT_BYTES_PER_PARTITION = 8 << 20
INPUT_ROWS_PER_PARTITION = 1 << 20

# Settings that affect only speed and memory.
TUNING_SETTINGS = {
    # Sparse events compress to about five bytes per row, so Spark's default minimum sizes would leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, which the widest projections would otherwise exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state never expires here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Settings that Spark reads only at startup: clean up unreferenced checkpoints and enlarge the codegen cache.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "wardscore") -> SparkSession:
    """Get or create a session with the tuning defaults applied. Jobs never modify its configuration.

    The master and resource allocation are left to ``spark-submit``.
    """
    return apply_tuning_defaults(
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_SETTINGS`` that are not already set, and return the session."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same SparkContext and configuration as ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            # Spark rejects only application-wide settings, which both sessions already share.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to the ``spark`` session. File splits are still determined by the original session."""
    if df.sparkSession is spark:
        return df
    view_name = f"wardscore_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="wardscore-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/wardscore-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is the total file size for a plain scan."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *row_id)
        if estimate_size_bytes(df) < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def materialize_by_input_size(result: DataFrame, input_df: DataFrame) -> DataFrame:
    """Compute a small ``result`` with one shuffle partition for every ``INPUT_BYTES_PER_PARTITION`` of its ``table``.

    A session has a fixed number of partitions and merges them by their compressed size, so what a task sorts or
    hashes after a shuffle grows with the input. The session's own settings are left alone, which is why the result
    of a large table is materialized here.
    """
    return _materialize_with_partitions(
        result, math.ceil(estimate_size_bytes(input_df) / INPUT_BYTES_PER_PARTITION)
    )


def materialize_by_row_count(result: DataFrame, input_df: DataFrame) -> DataFrame:
    """Like :func:`materialize_by_input_size`, but with one partition per ``INPUT_ROWS_PER_PARTITION`` input rows.

    Use this when ``input_df`` may not be a plain scan, since Spark's size estimate can then be arbitrarily high.
    """
    if estimate_size_bytes(input_df) <= INPUT_BYTES_PER_PARTITION:
        return result
    return _materialize_with_partitions(
        result, math.ceil(input_df.count() / INPUT_ROWS_PER_PARTITION)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that independent Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run ``steps`` with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def _materialize_with_partitions(result: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize ``result`` with ``num_partitions`` shuffle partitions, unless its session already provides enough."""
    spark = result.sparkSession
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return result
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return bind_to_session(
        spark, materialize(bind_to_session(clone_session(spark, shuffle_conf), result))
    )

"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def start_session(app_name: str, settings: Mapping[str, Any]) -> SparkSession:
    """Get or create a Spark session, applying `settings` on top of the `spark-submit` config."""
    # Capturing the call site of every column expression slows down query plan construction.
    conf = {"spark.python.sql.dataFrameDebugging.enabled": False, **settings}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the tuning `settings` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and is unset when the
    last context using it exits.
    """
    with _conf_ref_counts_lock:
        keys = [
            k
            for k in settings
            if _conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which outlives any executor.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as compressed Parquet, which, unlike a checkpoint, allows column pruning.

    Shuffle files are cleaned up immediately so that they do not accumulate during a long job.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, prefix)
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent actions do not each recompute the data,
    and so that Spark plans those actions with accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so the cluster is not idle while one commits.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

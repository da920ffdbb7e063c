"""Spark session defaults and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from hushmark.errors import HushmarkError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_SETTING = "spark.hushmark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Our query plans have many expressions, so disable call-site capture and enlarge the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in its own session. Sharing a class loader lets it reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Text is cheap to shuffle but expensive to process, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # A task chains many small sorts and aggregations, each of which reserves at least one memory page.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults. The package also works with any other session."""
    builder = SparkSession.builder.appName("hushmark").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with its own copy of the config of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to actions run inside the ``with`` block and restore the original config on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None)
            or _create_local_checkpoint_folder(sc)
        )
    return sc.getCheckpointDir()


def _is_local(sc: SparkContext) -> bool:
    return sc.master == "local" or sc.master.startswith("local[")


def _create_local_checkpoint_folder(sc: SparkContext) -> str:
    if not _is_local(sc):
        raise HushmarkError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="hushmark-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result is cheap to reuse and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or else the core count (at least Spark's default on a cluster)."""
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    if spark.conf.get(PARTITIONS_SETTING, None) is not None:
        return shuffle_partitions
    return (
        sc.defaultParallelism
        if _is_local(sc)
        else max(sc.defaultParallelism, shuffle_partitions)
    )


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit, in bytes, for tables that grow with the input data."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions before an operation that multiplies the row count.

    Adaptive query execution sizes partitions by input bytes and would otherwise run the fan-out in only a few tasks.
    """
    return rows.repartition(parallelism(rows.sparkSession), *keys)

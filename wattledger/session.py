"""Spark session setup, and helpers to persist intermediate results that survive executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from urllib.parse import urlparse
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.paths import Folder

_CODE_ARCHIVE = "wattledger-code.zip"
_SHIP_PACKAGE_LOCK = Lock()

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has the statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams checkpoint in every micro-batch; clean up the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans every micro-batch, and overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's own folder inside the shared ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster, files on one
    machine's disk are invisible to the others and vanish with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and not (
        current_dir and urlparse(shared_dir).path.rstrip("/") in current_dir
    ):
        sc.setCheckpointDir(shared_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_CODE_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_work_folder(spark, "code"))
        folder.write_bytes(_CODE_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.path(_CODE_ARCHIVE))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so downstream steps reuse it without recomputation."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`materialize` before joins.

    A checkpoint inherits its plan's size estimate, which every join inflates. Files have an
    accurate size, so Spark broadcasts them if they are small and otherwise reshuffles both
    sides, which lets adaptive query execution split skewed partitions.
    """
    staging_dir = new_work_folder(df.sparkSession, "stage")
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)

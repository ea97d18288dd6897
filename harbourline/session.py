"""Session construction and shared storage locations.

Jobs that persist state (alert tables, backups, snapshots, stream
checkpoints) write below one shared root.  On a cluster that root is the
folder named by ``spark.checkpoint.dir`` so every executor can reach it; a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "harbourline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution is on so Spark can coalesce small shuffle
    partitions, split skewed join partitions and turn joins whose measured
    side is small into broadcast joins at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A runtime Bloom filter of a selective join side (flagged quotes,
        # pending changes) prunes the big side's scan before it is
        # aggregated or shuffled.  The filter itself stays bounded by
        # Spark's item and bit limits, so the build side may be larger than
        # the 10 MB default.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:  # else the cluster's own setting holds
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    When the session names none and runs in local mode, a private folder
    is created and registered as the checkpoint folder, so later calls
    agree.  A cluster session without ``spark.checkpoint.dir`` is an error:
    a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="harbourline-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A location below the shared root; ``fresh`` adds a unique suffix."""
    root = shared_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/{leaf}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Later plans that use the result several times scan the written table
    instead of recomputing its lineage, and a lost executor only costs the
    re-read of its files.
    """
    path = work_path(spark, name, fresh=True)
    for tables in _temporary:
        tables.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Tables that ``written`` made inside each open ``temporary_tables`` block.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes inside the block at its end; results must be stored elsewhere by then."""
    tables: list[str] = []
    _temporary.append(tables)
    try:
        yield
    finally:
        _temporary.pop()
        for path in tables:
            discard(spark, path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table this run wrote below the shared root.

    Only paths below the shared root are accepted; callers pass folders
    they created with ``work_path(..., fresh=True)`` in the same run.
    """
    root = shared_root(spark).rstrip("/")
    if not path.startswith(root + "/"):
        raise ValueError(f"{path} is not below the shared folder {root}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)

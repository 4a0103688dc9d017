"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup-sized sides above this many rows are joined by shuffle instead of
# being broadcast. At ~100 bytes a row this keeps a broadcast under ~200 MB.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000


def shared_work_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it. On a cluster it must
    be set to shared storage. Only a local session with no setting gets a
    fresh folder under the machine's temporary directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    folder = tempfile.mkdtemp(prefix="careweave-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path below the shared work folder that no earlier run has used."""
    base = shared_work_dir(spark)
    return f"{base}/careweave/{label}-{uuid.uuid4().hex[:12]}"


def stable_work_path(spark: SparkSession, label: str, root: str) -> str:
    """The same path below the shared work folder for every run over the same root."""
    return f"{shared_work_dir(spark)}/careweave/{label}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_fs_path(path)) or ".", exist_ok=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    Used where one derived frame feeds several branches of a plan: without
    it each branch would recompute it from the source tables. The written
    copy also cuts the lineage, so a lost executor does not send the job
    back to the source scan.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup-sized side only after counting it.

    The side is cached first so counting and broadcasting read it once. Above
    ``max_rows`` the frame is returned unhinted and Spark joins it by shuffle
    (adaptive execution may still broadcast it once it has run).
    """
    cached = df.persist()
    rows = cached.count()
    if rows <= max_rows:
        return F.broadcast(cached)
    return cached


def join_by_shuffle(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two sides that both grow with the activity tables.

    Spark takes the size of a few columns of a wide, well compressed table for
    a small share of its files, and would send millions of rows through the
    driver to broadcast them. The hint rules that out.
    """
    return left.join(right.hint("merge"), on, how)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime SQL settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_python_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers get at most so many rows at once, for the rest of the session.

    Spark's default of 10,000 rows holds tens of megabytes of long texts,
    several times over in each worker and its executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))

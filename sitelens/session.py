"""Session settings and the shared work folder.

Jobs that write intermediate or final tables (ingest, correction builds,
stream state, round trips) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster, so
the library never invents one there; only a local-mode session without the
setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Without it, a JSON body whose objects repeat a key counts as malformed.
ACCEPT_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Settings the library relies on: UTC session time (the feeds are UTC), AQE for
# runtime coalescing and skew splitting, stream state kept in RocksDB (off the
# JVM heap; the card stream holds each card's latest body), and no UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    ACCEPT_REPEATED_KEYS: "true",
}


def build_session(master: str | None = None, app_name: str = "sitelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``; falls back to the context's checkpoint
    folder. A local session with neither gets one private folder per
    application, reused by later jobs of the same session.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage for this cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="sitelens-")
    return _LOCAL_ROOTS[app]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/sitelens/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder that every run of ``job`` over the tables in ``root`` shares, so that it can resume."""
    return f"{work_root(spark)}/sitelens/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of ``job`` and read back, so later steps don't compute it again."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt out by the columns ``by`` over all shuffle partitions.

    For rows that take far longer to work on than to read: Spark cuts tasks by
    bytes, and would leave such rows to few of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)

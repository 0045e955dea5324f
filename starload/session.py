"""Session helpers: a tuned local session for development and a shared work folder.

Jobs that write (snapshots, fact partitions, quarantine, audit folders) put their
output under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, app_name: str = "starload") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, dynamic overwrite).

    The package's folder is put on the Python path of the worker processes, which run the
    few vectorised UDFs and the stateful streaming function.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root, *paths])
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be set by the deployment (``spark.checkpoint.dir``) because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-ckpt-"))
    return sc.getCheckpointDir()


_made: list[str] = []


@contextlib.contextmanager
def intermediate_work(spark: SparkSession):
    """Remove the folders that :func:`work_dir` makes inside this block when it ends.

    Whatever is still needed must have been stored in a folder made before.
    """
    first = len(_made)
    try:
        yield
    finally:
        for made in _made[first:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _made[first:]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder once and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def filed(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`stored`, but Spark knows the size afterwards, so joins can send a small result to every task."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Session construction and the shared working folder.

Jobs that write tables (document versions, postings, stream progress) put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage on a cluster; it is read from the session,
never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "hirelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    UTC wall clock (all timestamps are TIMESTAMP_NTZ anyway), adaptive query
    execution with partition coalescing and skew-join splitting, and no UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).

    A local session (tests, a laptop) without one gets a fresh folder under
    the system temporary folder; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        folder = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/hirelens/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a fresh run folder of the shared folder
    and return a reader of it.

    This cuts the lineage like a checkpoint (a lost executor re-reads the
    files instead of recomputing the plan) but stores columns compressed,
    which is far cheaper than a row checkpoint for large intermediates.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/data"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)

"""Session helpers: shared work folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for index tables, staging copies and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When that
    setting is absent and Spark runs in local mode, a folder under the system
    temporary directory is made and set as Spark's checkpoint folder; on a cluster an unset value is
    an error, since a machine-local folder is not visible to executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="termdex-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work folder (not created yet)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "termdex") -> SparkSession:
    """A local session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("TERMDEX_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df, label: str):
    """Write ``df`` as Parquet to a new folder under the work folder and read it back.

    Used where a plan would otherwise compute the same expensive input more
    than once (Catalyst prunes each use differently, which defeats exchange
    reuse).  It also cuts the lineage, so a lost executor does not recompute
    the whole history.  The folder belongs to this run and is left for the
    work folder's own retention.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

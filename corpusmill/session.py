"""Session helpers: a tuned local session for development and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "corpusmill",
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled.

    In local mode all executors live in the driver JVM, so ``driver_memory`` is
    the memory of the whole application.
    """
    if master.startswith("local"):
        # Local Python workers import this package the same way the driver does.
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if root not in paths:
            os.environ["PYTHONPATH"] = os.pathsep.join([root] + [p for p in paths if p])
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local-mode session
    without the setting gets a private folder, which is then registered as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            # Named in the configuration but not yet registered with the context.
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="corpusmill-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure per-row work can use every core.

    A table stored as one large row group scans as a single task; before
    expensive per-row work (regular expressions, Python UDFs) such an input is
    spread round-robin over the cluster's default parallelism.  Inputs that
    already have enough partitions, as large tables do, are left untouched, so
    no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_rows(df: DataFrame, rows_per_part: int = 500_000) -> DataFrame:
    """Make sure no task gets much more than its share of a table's rows, however the table is stored.

    A large file with one row group is scanned in many partitions of which one has all rows, so this
    goes by the rows of each partition.  Counting them reads no column of a stored table.
    """
    rows, most = df.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    target = max(df.sparkSession.sparkContext.defaultParallelism, (rows or 0) // rows_per_part)
    if rows and most * target > 2 * rows:
        return df.repartition(target)
    return spread(df, target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Jobs with pandas UDFs run this package's code in executor Python processes.
    The package is zipped once per application and added with ``addPyFile``,
    which Spark distributes to every executor, whatever way the session was built.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="corpusmill-pkg-"), "corpusmill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)

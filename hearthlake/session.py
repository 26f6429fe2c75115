"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC wall clock so that dates
# derived from timestamps do not depend on the machine, adaptive execution so
# that skewed keys are split and small join sides are broadcast only when
# their measured size allows it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading on the order of 100 TB. Scans split
# files into 256 MB tasks; shuffles start wide (20,000 partitions, enough
# that even an unreduced shuffle of several TB stays near 256 MB per task)
# and adaptive execution coalesces them to the advisory size; a partition
# five times the median and above 512 MB counts as skewed and is split;
# broadcasts stay below 64 MB of measured size; Arrow batches for the JSON
# and HTML helpers hold at most 2,000 rows, since a payload or page can be
# hundreds of kilobytes. Streams keep their keyed state on disk, not on the heap.
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(
    app_name: str = "hearthlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    profile: str = "local",
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``profile="cluster"`` adds :data:`CLUSTER_CONF`; settings given in
    ``extra_conf`` or ``shuffle_partitions`` win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if profile == "cluster":
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must
    be reachable from every executor. Only a local session without that
    setting gets a private temporary folder, which is then registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="hearthlake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` as a Parquet table in the shared folder and return it
    read back.

    The result no longer depends on its lineage, so a lost executor re-reads
    files instead of recomputing earlier stages. Writing goes through
    adaptive execution, which coalesces small shuffle partitions, and the
    read splits by file size, so iterative jobs do not carry hundreds of
    empty partitions from round to round.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python on executors (vectorised UDFs, ``mapInPandas``)
    refer to functions of this package. On a cluster the package is normally
    installed on every executor; when the shared root is a plain file path
    (local runs) the package is zipped there once per application and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        _SHIPPED.add(app)
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = local_path(f"{root}/_pyfiles/{app}")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "hearthlake.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)

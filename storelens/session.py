"""Spark session settings suited to these jobs, and their shared working folder.

Jobs never create their own session; they take one. ``build_session`` is a
convenience for command-line runs and tests. ``checkpoint_root`` finds the
shared folder a cluster names for checkpoints and working tables, and
``stage_table`` writes an intermediate result there.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew splitting, broadcast switching), naive UTC
# timestamps, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "storelens") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


# Remove a query's shuffle files as soon as it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class NoSharedFolderError(RuntimeError):
    """A job must write, but the cluster names no folder that all its machines share."""


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of this session for checkpoints and working tables.

    ``spark.checkpoint.dir`` names it; else the folder given to
    ``SparkContext.setCheckpointDir`` does. With neither, a session on one
    machine gets a scratch folder of its own, once per application, and a
    cluster raises ``NoSharedFolderError``. Only jobs that write ask for it.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[context.applicationId]
    current = context.getCheckpointDir()
    if current:  # Spark adds a folder of the application's own below the given one
        return current.rstrip("/").rpartition("/")[0]
    if not context.master.startswith("local[") and context.master != "local":
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="storelens-")
    context.setCheckpointDir(root)
    _LOCAL_ROOTS[context.applicationId] = root
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """A small shared result, computed once and kept in the shared folder with its order."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system and all its folders, as Spark would resolve it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


# The staged tables of this process with their folders.
_STAGED: dict[int, tuple[DataFrame, str]] = {}


# Parquet's writer looks at its memory only every hundred rows, and a reader takes up to a row
# group at once. With rows of megabytes both need a look at every row.
LARGE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.page.size.row.check.min": 1,
}


def stage_table(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a result to the shared folder as Parquet and return a read of it.

    This cuts the lineage, survives lost executors and gives later joins the
    table's true size. The folder is new and goes with ``drop_staged`` or when
    the application ends; the write's shuffle files, which nothing reads again,
    go at once. With ``large_rows``, for rows of megabytes, a task holds a few
    of them at a time when it writes or reads the table.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/staged-{uuid.uuid4().hex}-{name}"
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(folder)
    finally:
        spark.conf.unset(CLEAN_SHUFFLES) if before is None else spark.conf.set(CLEAN_SHUFFLES, before)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(folder)
    _STAGED[id(table)] = table, folder
    return table


def drop_staged(*tables: DataFrame) -> None:
    """Remove tables of ``stage_table`` that nothing will read again, before the application ends."""
    for table in tables:
        folder = _STAGED.pop(id(table), (None, None))[1]
        if folder:
            path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Python steps pickle references to functions of this package, so workers
    must be able to import it. When the package is already installed on every
    node this is unnecessary but harmless. Runs once per context.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="storelens-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "storelens"), "zip", root_dir=os.path.dirname(package_dir), base_dir="storelens"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app_id)

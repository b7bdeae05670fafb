"""Session defaults, shared output folders and small file-system helpers.

Jobs that must write (profile tables, text exports, checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared storage on a real cluster; a private one is only created when
the session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is under the threshold, and
# splitting skewed partitions such as the ratings of one very popular film).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cinelex", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prefer_hash_joins(spark: SparkSession) -> None:
    """Let adaptive execution keep the small side of a join in memory instead of sorting both.

    It does so where each partition of that side is no larger than the size it aims at
    for partitions.  Sorting takes memory in proportion to a task's share of the large
    side.  A session that sets a threshold of its own keeps it.
    """
    threshold = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    if spark.conf.get(threshold) in ("0", "0b"):
        spark.conf.set(threshold, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run in here as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, so a job of many steps
    fills the disks with what no step reads again.  Only for queries that run once.
    """
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, None)
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(cleanup)
        else:
            spark.conf.set(cleanup, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a private one only if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "jobs write checkpoints and results under it")
        root = tempfile.mkdtemp(prefix="cinelex-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cinelex-runs/{job}/{uuid.uuid4().hex}"


class WorkTables:
    """Intermediate tables of one run, written as Parquet instead of kept as a lineage.

    They lie in a new folder of their own under the checkpoint folder; ``drop``
    removes it once nothing reads from them any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self._folder, self._paths = spark, run_folder(spark, job), {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from there."""
        path = f"{self._folder}/{len(self._paths)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def path_of(self, table: DataFrame) -> str:
        """Where a table that ``keep`` returned lies, for tasks that read it themselves."""
        fs, path = _fs(self.spark, self._paths[id(table)][1])
        return fs.makeQualified(path).toUri().toString()

    def drop(self) -> None:
        fs, folder = _fs(self.spark, self._folder)
        fs.delete(folder, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in the folder ``path``."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker or manifest file, or None when absent."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small marker or manifest file (write, then rename)."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with a Python step (Arrow-batched UDFs, ``mapInPandas``) pickle
    references to functions of this package; the workers must import it.  The
    package is zipped on the driver and handed to ``SparkContext.addPyFile``,
    the programmatic form of ``--py-files``.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(root):
        # Imported from an archive: it was shipped with --py-files already.
        _SHIPPED.add(app)
        return
    target = os.path.join(tempfile.mkdtemp(prefix="cinelex-pyfiles-"), "cinelex.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of CPU-heavy work over as many tasks as the session is set to.

    A table stored as a few large row groups is scanned by a few tasks, which
    leaves cores idle when each row takes long (HTML extraction, the k-means
    kernel).  ``spark.cinelex.spreadTasks`` sets the number of tasks for such
    inputs.  Where it is unset or 0 the rows stay where they are, which suits
    tables stored in many files and spares a shuffle of all page text.
    """
    tasks = int(df.sparkSession.conf.get("spark.cinelex.spreadTasks", None) or 0)
    return df.repartition(tasks) if tasks else df

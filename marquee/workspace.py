"""Where jobs write the tables they produce.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for ``DataFrame.checkpoint``), so written tables
survive the loss of any executor.  A job never writes to a machine-local folder
of its own choosing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The application's folder under the shared ``spark.checkpoint.dir``.

    Spark creates it when the context starts (``<spark.checkpoint.dir>/<uuid>``),
    so every application writes to its own folder of the shared location.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(for example an object-store prefix) before running jobs that write tables"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for the output tables of one job run.

    With ``key`` the folder is stable (``<root>/marquee/<job>/<hash of key>``), so a
    later job given the same key finds what an earlier one wrote, also in another
    application when ``spark.checkpoint.dir`` is set.  Without it,
    every run gets a fresh folder.
    """
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16] if key is not None else uuid.uuid4().hex
    if key is not None and (shared := spark.sparkContext.getConf().get("spark.checkpoint.dir")):
        return f"{shared.rstrip('/')}/marquee/{job}/{tag}"
    return f"{checkpoint_root(spark)}/marquee/{job}/{tag}"


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, in order of their names.

    Spark adds ``_SUCCESS`` last, so a folder left by a write that was cut short does not count.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath().getParent()) for status in found or [])


#: Whether a query's shuffle files go when it ends, and not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` and free the disk that its shuffles took: later steps read the table."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def written_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read back, so that several steps can start from it."""
    path = job_folder(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def table_state(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table at ``path`` is added, removed or replaced.

    Comes from the files' names, times and sizes; their contents are not read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    state = files.coalesce(shuffle_partitions(spark)).agg(F.bit_xor(F.xxhash64("*")), F.count(F.lit(1))).first()
    return f"{path}|{state[0]}|{state[1]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is a folder."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory())


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for shuffles that precede a fan-out.

    Adaptive execution sizes a shuffle by the bytes going *into* it; before a
    join that multiplies rows (pairs of items, cells x neighbours) that input is
    small and would be coalesced into a handful of tasks.  Repartitioning with
    an explicit count keeps the expansion spread over the cluster.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, spark.sparkContext.defaultParallelism)

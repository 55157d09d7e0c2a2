"""Session settings and the shared work folder for a job's outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured sizes (broadcasting only sides found small), coalesces small
# shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "mailplan",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (and no web UI)."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false") \
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.driver.memory", "8g") \
        .config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Only a local session without one
    gets a fresh temporary folder, since no other machine needs to read it."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="mailplan-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work folder."""
    return os.path.join(work_dir(spark), "outputs", job, uuid.uuid4().hex)


def lasting_path(spark: SparkSession, table: str, folder: str) -> str:
    """The folder, the same in every run, of a table that jobs keep for the inputs in ``folder``."""
    return os.path.join(work_dir(spark), "tables", table, hashlib.sha256(os.path.normpath(folder).encode()).hexdigest()[:16])


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the work folder and continue from it.  For large
    tables that several branches read: each reads only its own columns."""
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Python UDFs and grouped kernels defined here are pickled by reference,
    so executors must import ``mailplan``; this zips the package once per
    application and adds it to the session's Python files."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="mailplan-pyfiles-")
    archive = shutil.make_archive(os.path.join(base, "mailplan"), "zip", os.path.dirname(pkg), "mailplan")
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the write; the copy
    in the checkpoint folder survives the loss of any executor."""
    from pyspark import StorageLevel
    work_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

"""Where jobs put the tables they write for themselves: a folder under the shared checkpoint directory.

On a cluster that folder must be shared storage, so it is taken from ``spark.checkpoint.dir``.  Only on a local
master, when nothing is configured, does a fresh temporary folder stand in.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or given to ``setCheckpointDir``).

    Only on a local master, when neither is set, a fresh temporary folder becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder on shared storage before running silverline jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="silverline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of one job (not created yet)."""
    return f"{shared_root(spark)}/silverline/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a log line) through the Hadoop file system of ``path``."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move_to_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` in one step; False, with nothing changed, when something is there already."""
    jvm = spark._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), spark._jsc.hadoopConfiguration()) \
        if old.toUri().getScheme() else jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(old, new, no_options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def scratch_database_url(spark: SparkSession) -> str:
    """A JDBC URL for an embedded in-memory Derby database that lives inside this JVM.

    Only for local runs and tests: on a cluster every job must be given the URL of a real database.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("pass a JDBC URL: the embedded database is only visible inside one local JVM")
    return f"jdbc:derby:memory:silverline_{sc.applicationId.replace('-', '_')};create=true"

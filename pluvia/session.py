"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # min, max and count over Parquet columns answered from file footers
    "spark.sql.parquet.aggregatePushdown": "true",
    # Python workers multiply small matrices; one BLAS thread each avoids oversubscription.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pluvia") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh folder of its own; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pluvia jobs")
    folder = tempfile.mkdtemp(prefix="pluvia-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: a sibling of the checkpoint folder."""
    configured = spark.conf.get("pluvia.work.dir", None)
    if configured:
        return configured.rstrip("/")
    ensure_checkpoint_dir(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return shared.rstrip("/") + "/pluvia-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists where Spark would read it; bare paths lie in the default filesystem."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; of several jobs that try, exactly one gets True.

    HDFS and other Hadoop filesystems with an atomic create decide that
    themselves. Hadoop's local filesystem looks first and creates afterwards,
    so there the operating system decides.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    hpath = hadoop.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath.getParent())
    if fs.getUri().getScheme() == "file":
        try:
            os.close(os.open(fs.makeQualified(hpath).toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError:
        if not fs.exists(hpath):
            raise
        return False
    return True


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name, so that readers see all of it or nothing."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop.Path(target).getParent())
    if not fs.rename(hadoop.Path(source), hadoop.Path(target)):
        raise OSError(f"cannot write {target}")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pluvia`` importable on the Python workers of this session.

    Functions run by ``applyInPandas`` and ``mapInPandas`` are pickled by
    reference to their module, so the workers must import the package. It is
    zipped once per session and added with ``addPyFile``, Spark's own channel
    for shipping Python code to executors.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pluvia-code-")
    archive = os.path.join(staging, "pluvia.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("pluvia", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

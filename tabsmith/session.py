"""Session helpers: a configured local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "tabsmith", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage that every executor can reach. A session on
    this machine alone may leave it unset; it then gets a private folder for as long as it runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tabsmith-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as tasks need it to open files there themselves."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return str(store.makeQualified(path).toString())


def shared_folder(spark: SparkSession, name: str) -> str:
    """The full address of a new folder in shared storage, for files that tasks write."""
    return full_address(spark, scratch_path(spark, name))


_SHIPPED: set[int] = set()
_SHIP_LOCK = __import__("threading").Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks on every executor (once per context).

    Operators that run NumPy inside tasks (``mapInPandas``) reference this package's functions,
    so the package is zipped and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        _ship(sc)
        _SHIPPED.add(key)


def _ship(sc) -> None:
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tabsmith-pyfiles-")
    archive = os.path.join(out_dir, "tabsmith.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used for small intermediate tables that several later steps read, so their inputs are not
    recomputed for each reader; a lost executor rereads the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

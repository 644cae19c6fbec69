"""Session settings and the shared work folder.

Jobs that write intermediate tables, CSV folders or streaming checkpoints
put them under the folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting (a laptop or a test) gets a fresh local
folder, set once for the session; on a cluster its absence is an error, since
executors and driver share no local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on: adaptive execution with skew handling, and
# RocksDB state for the stateful streaming operators.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName("almanac")
    conf = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(extra or {}),
    }
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which the stateful processors need; takes effect at the next stream start."""
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, RECOMMENDED_CONF[key])


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh one if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="almanac-work-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job under the work root; never reused."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED_CONF = "spark.almanac.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Streaming state processors are Python classes of this package; workers
    unpickle them, so they need the package.  It is zipped and added with
    ``addPyFile``, as ``--py-files`` would, for executors; the folder holding
    it is also put on the Python path of the driver-side runner that checks
    state schemas.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="almanac-pkg-"), "almanac")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="almanac")
    sc = spark.sparkContext
    sc.addPyFile(archive)
    parent = os.path.dirname(pkg_dir)
    current = sc.environment.get("PYTHONPATH", "")
    sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (parent, current) if p)
    spark.conf.set(_SHIPPED_CONF, "true")

"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for large inputs.  Shuffles start
# with many partitions and adaptive execution coalesces them to about the advisory size;
# scans split files into 256 MiB partitions.
CLUSTER_DEFAULTS = {
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Remove checkpoint files of numbering and tallies once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "supplydesk",
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions (one executor can hold a
    large share of all lines).  Timestamps are zone-less wall-clock values,
    so the session zone is pinned to UTC.  ``settings`` override any of these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    conf = dict(CLUSTER_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(settings or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that must write state or snapshots and are given no explicit output
    folder write below it.  Only a local-mode session with no such setting
    gets a fresh folder of its own on the one machine it runs on; on a
    cluster the setting is required, never a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared work folder: set spark.checkpoint.dir to a folder "
                               "every executor can reach")
        path = tempfile.mkdtemp(prefix="supplydesk-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    path = work_dir(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path + "/checkpoints")
    return path


def new_run_id() -> str:
    """A fresh identifier for one run's output folder."""
    return uuid.uuid4().hex[:12]

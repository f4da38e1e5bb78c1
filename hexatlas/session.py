"""Spark session settings and the shared staging folder.

Jobs in this library write intermediate and result tables (the overlay, the
staged fine cells, extracts, the current land-purchase table).  They all go
under one staging root: the folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes a staged table with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here relies on: adaptive execution (runtime join
#: re-planning, partition coalescing and skew-join splitting), UTC time and no
#: web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan sizing for a job reading ``input_bytes`` on a cluster
    with ``total_cores`` task slots.

    Shuffle partitions are sized so one partition holds about
    ``partition_bytes`` of input (and at least two waves of tasks); adaptive
    execution then coalesces small ones and splits skewed ones above four
    times that size.  Scan splits use the same target, so a task's input and
    its shuffle output both fit comfortably in executor memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "hexatlas",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128-256 MB at the target scale; on a laptop it is the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def staging_root(spark: SparkSession) -> str:
    """Return the shared folder for staged tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    session with a local master and no such setting gets a fresh folder of its
    own; on a cluster the setting is required, because a folder on one
    machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hexatlas-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh path for a staged table named ``name`` under :func:`staging_root`.

    Every call gives a new folder (random suffix), so a job never writes over
    files that another run made: writers here never delete, they fail if the
    target exists.
    """
    return f"{staging_root(spark)}/hexatlas/{name}-{uuid.uuid4().hex[:12]}"

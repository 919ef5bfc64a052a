"""Session settings and shared scratch locations.

Every job in this package works in UTC: event times, partition days and
hourly buckets are all defined in UTC, so the session time zone is pinned
before a plan is built.  Scratch output (stream checkpoints, staged tables,
sink folders) goes under the cluster's shared checkpoint folder, which is read
from the session and never invented on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on. AQE re-plans joins and coalesces shuffle partitions
# from runtime sizes; skew-join splits oversized join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Checkpointed chunks and lineage cuts are removed once no longer referenced.
    defaults = {"spark.ui.enabled": "false",
                "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for k, v in {**JOB_SETTINGS, **defaults, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


# Runtime settings every job pins on whatever session it is given: UTC times,
# and a repeated key inside one JSON object keeps its last value (as struct
# parsing does) instead of failing the map parse.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the job's runtime settings (UTC time zone, last-wins JSON keys),
    also on sessions made elsewhere."""
    for k, v in RUNTIME_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a local-mode
    session (a single machine, as in tests) gets a fresh temporary folder;
    any other master raises, because a machine-local folder would break on a
    multi-node cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder "
                "(e.g. --conf spark.checkpoint.dir=hdfs:///checkpoints)")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"

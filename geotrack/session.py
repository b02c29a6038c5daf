"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: times are UTC seconds, and JSON objects with a
# repeated key keep the last value (as common JSON libraries do).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting; a folder in the session's warehouse when
    neither is set). Jobs that write intermediate or output
    tables place them below it, so they live on shared storage, never on a
    machine-local temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    # Tables live in the warehouse, so every executor sees that folder too.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/geotrack-{name}-{uuid.uuid4().hex[:12]}"

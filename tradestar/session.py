"""Session helpers: building a session, the shared work folder and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup sides within both bounds are broadcast; larger ones are shuffle-joined.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def build_session(master: str | None = None, app_name: str = "tradestar", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster pass no master; the cluster's own settings win for anything not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # let Spark delete the checkpoint files it wrote once nothing references them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is; the
    fallback to a fresh local folder serves single-machine runs and tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage (for example HDFS or an "
                             "object store); tables written between stages and stream state live there")
        configured = tempfile.mkdtemp(prefix="tradestar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for tables a job writes."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tradestar/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, store: bool = True,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a lookup side only if its measured rows and their size as text are within bounds.

    With ``store`` the side is checkpointed first, so the measure is of the stored rows and
    the later join reads them instead of recomputing the side (for sides derived from
    large inputs, such as dimensions).  Without it, the side is counted as it is (for
    small stored lookup tables).  Above a bound the side is joined by shuffle.
    """
    side = materialize(df) if store else df
    text_bytes = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    n, size = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(text_bytes), F.lit(0))).first()
    return F.broadcast(side) if n <= max_rows and size <= max_bytes else side

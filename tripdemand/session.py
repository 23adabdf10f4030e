"""Session-level helpers shared by the jobs: storage locations and broadcast guards."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Dimension tables that are broadcast (zone maps, vocabularies, target lists)
# must stay under this many rows and bytes; beyond it the join is left to the planner.
DEFAULT_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 128 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster: the same path on every call.

    This is ``spark.checkpoint.dir``, or else the folder already set on the
    SparkContext.  On a cluster it raises when neither is set: jobs that cut
    lineage or keep state need storage every executor can reach.  A local
    session without one gets one new folder, which it keeps.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not sc.getCheckpointDir():
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError(
                    f"{CHECKPOINT_CONF} is not set; point it at shared storage before running this job"
                )
            root = tempfile.mkdtemp(prefix="tripdemand-checkpoints-")
        sc.setCheckpointDir(root)
    return (root or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one job run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the checkpoint folder and read back.

    Later steps then read the table instead of computing it again, also after
    an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The size is that of the rows written as JSON, so a few huge polygons count
    for what they hold.  A larger table is returned as is, so the planner (and
    AQE at run time) picks a shuffle join instead.
    """
    sizes = df.select(F.length(F.to_json(F.struct("*"))).alias("size")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count("*"), F.sum("size")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df

"""Session-level helpers: the shared checkpoint folder and per-run scratch folders.

On a cluster the folder named by ``spark.checkpoint.dir`` is shared storage that
survives the loss of any executor, so both ``DataFrame.checkpoint`` and the
job's own scratch tables live below it. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, configuring it if needed.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``.
    A local-mode session with neither gets a new temporary folder; a cluster
    session without the setting is an error, because a machine-local folder
    would not survive an executor loss. A session without a SparkContext handle
    (Spark Connect) must name the folder in ``spark.checkpoint.dir``.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if not named:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running strata jobs")
        return named
    current = sc.getCheckpointDir()
    if current:
        return current
    if named:
        sc.setCheckpointDir(named)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running strata jobs")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique token for schema and table names of one run."""
    return uuid.uuid4().hex[:10]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions twice
    (for example counting and numbering in gap-free key assignment), and where a
    retried task must not recompute a nondeterministic step differently.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

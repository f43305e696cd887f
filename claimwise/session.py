"""Where jobs keep their checkpoints, models and outputs.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` so that every executor can read what another one
wrote and a lost executor never takes the only copy with it. A session
without that setting gets a private folder only when it runs in local mode
(tests, notebooks); on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CONF, None) or spark.conf.get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="claimwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "claimwise", *parts])


def kept_workspace(spark: SparkSession, *parts: str) -> str:
    """A path that later sessions with the same ``spark.checkpoint.dir`` find again."""
    root = spark.sparkContext.getConf().get(_CONF, None) or spark.conf.get(_CONF, None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "claimwise", *parts])


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return workspace(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def digest(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage into the shared checkpoint folder.

    The result is written reliably (not kept on one executor), so later
    passes such as cross-validation folds re-read it instead of recomputing
    the cleaning and encoding, and a lost executor costs no recomputation
    of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cache(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


"""Where jobs keep their intermediate tables.

Jobs that cut lineage or stage output write under the shared folder named
by ``spark.checkpoint.dir``. A session without that setting (a local run or
a test) gets a fresh private folder, created once per session; on a cluster
its absence is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, or a local one when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        key = id(spark.sparkContext)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shoplane-")
            spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
        root = _LOCAL_FALLBACK[key]
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shoplane/{name}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new Parquet table: what follows doesn't compute them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept(rows: DataFrame) -> DataFrame:
    """The same rows, cached in as many partitions as their size asks for.

    By default Spark gives a cached table ``spark.sql.shuffle.partitions`` partitions, however
    small it is. For a micro-batch, or a model that reads its features in many passes, the time
    then goes into starting empty tasks.
    """
    conf, adapt = rows.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(adapt)
    conf.set(adapt, True)
    try:
        return rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(adapt, before)

"""Session settings the library relies on.

The library never hard-codes storage locations.  Lineage cuts go to the folder
the cluster names in ``spark.checkpoint.dir``; warehouse tables go under
``strata.warehouse.dir`` (or Spark's own ``spark.sql.warehouse.dir``).  Both are
read from the running session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import SparkSession

AS_OF_SETTING = "strata.as_of"
WAREHOUSE_SETTING = "strata.warehouse.dir"


_default_as_of: _dt.datetime | None = None


def set_default_as_of(as_of: _dt.datetime | None) -> None:
    """Fix "now" for jobs of this process that are not given one, to repeat an earlier run; None for the present."""
    global _default_as_of
    _default_as_of = as_of


def resolve_as_of(spark: SparkSession, as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """The run's point in time, stamped on cleaned rows and used as "now" by date rules:
    the argument, else the setting ``strata.as_of``, else the present."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or _default_as_of or _dt.datetime.now()
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.combine(as_of, _dt.time())
    return as_of


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse's stored tables."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, set from ``spark.checkpoint.dir`` when only the
    setting is present, or under the warehouse root when nothing is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or warehouse_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reliable_checkpoint(df):
    """Checkpoint ``df`` to the session's checkpoint folder, cutting its lineage.

    An eager checkpoint runs the plan once to count it and once more to write it;
    the frame is kept in memory/disk in between so the plan runs only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from several threads so their jobs share the
    cluster, and return their results by name.  The first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

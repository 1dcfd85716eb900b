"""A Spark session configured for the reconciliation jobs.

The settings that matter at scale:

* adaptive execution, with partition coalescing and skew-join splitting, so
  the shuffle partition count can be set high once and right-sized at run
  time, and a hotel holding a large share of rows is split across tasks;
* ANSI mode, so a money value that does not fit ``decimal(10,2)`` raises
  instead of silently becoming NULL;
* the RocksDB state store for the streaming jobs, whose de-duplication
  state grows with the number of line ids.

``spark.checkpoint.dir`` must name a folder every executor can reach; the
jobs write intermediate and published tables beneath it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoints this application wrote are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`SETTINGS` (``extra`` overrides)."""
    builder = SparkSession.builder.appName("stmtrecon")
    if master:
        builder = builder.master(master)
    conf = dict(SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

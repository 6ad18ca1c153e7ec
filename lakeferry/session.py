"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC clock, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions aim at 128 MiB after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # A micro-batch of many small files is listed by a few tasks, not by one for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming de-duplication state lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lakeferry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (UTC clock, AQE)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the whole
    cluster, which must have set it: executors don't see a folder on this
    machine.  Only a local session (a test) gets a private folder, registered so
    that later calls agree.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = d.get() if d.isDefined() else None
    if not d:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        d = tempfile.mkdtemp(prefix="lakeferry-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def materialize(df):
    """Write a reused control table once to the shared checkpoint folder and
    continue from the written copy.

    This cuts a long lineage (e.g. a ledger rebuilt from checkpoint lines) so
    that later uses, and recomputation after a lost executor, read the
    written table instead of replaying the whole plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

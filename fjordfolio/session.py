"""A Spark session configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "fjordfolio", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  advisory_partition_bytes: str = "256m",
                  max_partition_bytes: str = "256m",
                  warehouse: str | None = None, checkpoints: str | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and UTC time.

    Dates in the ledger and rate feed are calendar days in UTC, so the session
    time zone is fixed to UTC.  On a cluster leave ``master`` unset and let
    the launcher decide.

    Sizing: ``shuffle_partitions`` is only the starting point.  Adaptive
    execution coalesces shuffle output toward ``advisory_partition_bytes`` and
    splits skewed join partitions (one instrument may hold a large share of
    all trades).  For a ledger of many terabytes start high (for example
    ``shuffle_partitions`` of 20,000) and let coalescing shrink small stages.
    ``max_partition_bytes`` bounds how much of a Parquet file one scan task
    reads.

    ``warehouse`` and ``checkpoints`` are the folders for published tables and
    for stream state.  On a cluster all executors must share them.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    session = builder.getOrCreate()
    require_shared_folders(session.sparkContext.master, {
        name: session.conf.get(name, None) for name in ("spark.sql.warehouse.dir", "spark.checkpoint.dir")})
    return session


def require_shared_folders(master: str, folders: dict[str, str | None]) -> None:
    """Raise if a cluster's jobs would write to the machine each executor runs on."""
    if master.startswith("local"):
        return
    for name, folder in folders.items():
        if not folder or folder.startswith("file:"):
            raise ValueError(f"{name} is {folder or 'unset'}; name a folder that all executors share")
